"""Row filters. Rows with a null in a filtered column are always dropped."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from roadledger.functions.names import column


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def require_not_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep rows where all the given columns are non-null."""
    return df.filter(_all_of(column(name).isNotNull() for name in names))


def reject_matching(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Keep rows where column `name` contains no match for the regex `pattern`."""
    return df.filter(~column(name).rlike(pattern))


def filter_equals(df: DataFrame, expected_values: Mapping[str, Any]) -> DataFrame:
    """Keep rows where every column in `expected_values` equals its given value."""
    return df.filter(
        _all_of(column(name) == lit(value) for name, value in expected_values.items())
    )
