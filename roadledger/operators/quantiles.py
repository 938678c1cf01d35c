"""Exact quantiles, computed from a histogram instead of from sorted rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnan, percentile

from roadledger.functions.names import ColumnOrName, column


def histogram(
    df: DataFrame, value_col: ColumnOrName, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the `frequency` of each `value` per group, excluding nulls and NaN."""
    values_df = df.select(*group_by, column(value_col).alias("value"))
    valid_df = values_df.filter(col("value").isNotNull() & ~isnan("value"))
    return valid_df.groupBy(*group_by, "value").agg(count("*").alias("frequency"))


def histogram_quantile(probability: float) -> Column:
    """Return an aggregate over a `histogram` that linearly interpolates the value at position p * (n - 1)."""
    return percentile("value", probability, col("frequency"))


def exact_quantile(
    df: DataFrame,
    value_col: ColumnOrName,
    probability: float,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact `quantile` for each group.

    Memory usage scales with the number of distinct values rather than rows, which suits low-cardinality
    columns such as counts and durations in days.
    """
    return (
        histogram(df, value_col, group_by)
        .groupBy(*group_by)
        .agg(histogram_quantile(probability).alias("quantile"))
    )


def filter_below_quantile(
    df: DataFrame, value_col: ColumnOrName, probability: float
) -> DataFrame:
    """Keep the rows strictly below the global quantile. A constant column yields an empty result."""
    return df.filter(
        column(value_col) < exact_quantile(df, value_col, probability).scalar()
    )
