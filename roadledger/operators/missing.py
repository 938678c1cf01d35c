"""Missing value profiling and sparse column removal.

Null and NaN count as missing. Empty strings and empty arrays do not.
"""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    explode_outer,
    isnan,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    sort_array,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from roadledger.functions.names import column

MAX_NULL_FRACTION = 0.5

SparseColumns = dict[date, frozenset[str]]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns(
        {name: when(~isnan(column(name)), column(name)) for name in float_cols}
    )


def _count_missing(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's `records` count, a `missing` array with one count per column, and `extra_aggs`."""
    null_counts = array(
        *(F.count("*") - F.count(column(name)) for name in columns)
    ).cast("array<long>")
    return (
        nan_to_null(df)
        .groupBy(*group_by)
        .agg(F.count("*").alias("records"), null_counts.alias("missing"), *extra_aggs)
    )


def null_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    group_by: Sequence[str] = (),
    max_missing: float = MAX_NULL_FRACTION,
) -> DataFrame:
    """Compute `records`, `missing` and `null_fraction` per group and `field` in a single pass.

    A field is `sparse` if its null fraction is strictly greater than `max_missing`.
    """
    columns = df.columns if columns is None else list(columns)
    missing_by_field = map_from_arrays(lit(columns).cast("array<string>"), "missing")
    null_fraction = try_divide("missing", "records")
    return (
        _count_missing(df, columns, group_by)
        .select(
            *group_by, "records", explode(missing_by_field).alias("field", "missing")
        )
        .select(
            *group_by,
            "field",
            "records",
            "missing",
            null_fraction.alias("null_fraction"),
            coalesce(null_fraction > max_missing, lit(False)).alias("sparse"),
        )
    )


def drop_sparse_columns(
    df: DataFrame, max_missing: float = MAX_NULL_FRACTION, keep: Collection[str] = ()
) -> DataFrame:
    """Drop sparse columns, except those in `keep`. An empty DataFrame keeps all its columns.

    The output schema depends on the data, so this eagerly runs one aggregation.
    """
    candidate_cols = [name for name in df.columns if name not in keep]
    sparse_fields = (
        null_profile(df, candidate_cols, max_missing=max_missing)
        .filter("sparse")
        .collect()
    )
    return df.drop(*(row.field for row in sparse_fields))


def drop_sparse_keys(
    df: DataFrame, name: str, max_missing: float = MAX_NULL_FRACTION
) -> DataFrame:
    """Drop the keys of a map column whose values are null or absent in more than `max_missing` of the rows.

    Also drops null values and sorts the keys, so equivalent maps become equal. This eagerly runs an aggregation
    and collects the retained keys, whose count is at most the size of the largest map / (1 - `max_missing`).
    """
    empty_map = create_map().cast(df.schema[name].dataType)
    filtered_map = map_filter(
        coalesce(column(name), empty_map), lambda _, value: value.isNotNull()
    )
    if max_missing < 1:
        row_count = df.count()
        keys_df = df.select(explode_outer(map_keys(filtered_map)).alias("key")).dropna()
        dense_keys_df = (
            keys_df.groupBy("key")
            .count()
            .filter(row_count - col("count") <= max_missing * row_count)
        )
        dense_keys = [row.key for row in dense_keys_df.collect()]
        filtered_map = map_filter(filtered_map, lambda key, _: key.isin(dense_keys))
    return df.withColumn(name, map_from_entries(sort_array(map_entries(filtered_map))))


def profile_by_date(
    df: DataFrame,
    columns: Sequence[str],
    date_col: str,
    extra_agg: Column,
    max_missing: float = MAX_NULL_FRACTION,
) -> tuple[SparseColumns, dict[date, Any]]:
    """Return the sparse subset of `columns` and the value of `extra_agg` for each date in `date_col`."""
    sparse, aggregates = {}, {}
    for day, row_count, null_counts, agg_value in _count_missing(
        df, columns, [date_col], extra_agg
    ).collect():
        sparse[day] = frozenset(
            name
            for name, count in zip(columns, null_counts)
            if count / row_count > max_missing
        )
        aggregates[day] = agg_value
    return sparse, aggregates


def nullify_sparse_columns(
    df: DataFrame, sparse: SparseColumns, date_col: str
) -> DataFrame:
    """Set columns to null for the dates on which they are sparse.

    Each snapshot is pruned by its own null profile, while all share one schema and query plan. A column
    that is sparse on every date is never read.
    """
    masked_cols = {}
    for name in sorted(frozenset().union(*sparse.values())):
        dense_dates = [
            day for day, sparse_cols in sparse.items() if name not in sparse_cols
        ]
        masked_cols[name] = when(
            column(date_col).isin(dense_dates) if dense_dates else lit(False),
            column(name),
        )
    return df.withColumns(masked_cols)
