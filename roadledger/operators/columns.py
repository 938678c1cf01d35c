"""Helpers for dropping, renaming, filling and adding columns."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, when

from roadledger.errors import SchemaError
from roadledger.functions.names import column


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise a SchemaError listing any required columns that are missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise SchemaError(f"Missing columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, names: Iterable[str], strict: bool = True) -> DataFrame:
    """Drop the given columns. Missing columns raise a SchemaError unless `strict` is False."""
    names = list(names)
    if strict:
        require_columns(df.columns, names)
    return df.drop(*names)


def select_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping` (old name to new name), in mapping order."""
    require_columns(df.columns, column_mapping)
    return df.select(*(column(old).alias(new) for old, new in column_mapping.items()))


def fill_nulls(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with per-column defaults. Empty strings and empty arrays are left unchanged."""
    require_columns(df.columns, defaults)
    return df.withColumns(
        {name: coalesce(column(name), lit(defaults[name])) for name in defaults}
    )


def add_snapshot_date(df: DataFrame, name: str, as_of: date) -> DataFrame:
    """Add a run date column, used downstream to compare snapshots."""
    return df.withColumn(name, lit(as_of))


def set_where_in(
    df: DataFrame,
    target_col: str,
    value: Any,
    source_col: str,
    match_values: Iterable[Any],
) -> DataFrame:
    """Set `target_col` to `value` in rows where `source_col` is in `match_values`."""
    is_match = column(source_col).isin(*match_values)
    return df.withColumn(
        target_col, when(is_match, lit(value)).otherwise(column(target_col))
    )
