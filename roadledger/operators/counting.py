"""Helpers for counting, ranking and numbering rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from roadledger.functions.names import ColumnOrName, column
from roadledger.operators.filters import require_not_null
from roadledger.workspace import materialize


def count_by(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count rows per key, including duplicates. Rows with a null in any key column are excluded."""
    return (
        require_not_null(rows, keys)
        .groupBy(*map(column, keys))
        .agg(count("*").alias(name))
    )


def net_counts(rows: DataFrame, name: str) -> DataFrame:
    """Sum the signed count column `name`, grouping by all other columns. Groups that net to zero are dropped."""
    totals = rows.groupBy(*(column(key) for key in rows.columns if key != name)).agg(
        F.sum(name).alias(name)
    )
    return totals.filter(col(name) != 0).select(*map(column, rows.columns))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Build an aggregate that sums `value` over rows matching `condition`, counting other rows as 0."""
    return F.sum(when(condition, column(value)).otherwise(0))


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group by `order_by`, with a 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so large groups cost no more than small ones.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def assign_row_numbers(rows: DataFrame, order_col: str, start: int = 1) -> DataFrame:
    """Replace the unique column `order_col` with consecutive numbers in the same order, without a global window.

    Each sorted partition is numbered independently, then offset by the row count of the preceding partitions.
    """
    # Materialize because sorting scans its input twice, and the IDs must be stable across the two uses below.
    id_columns = {
        "_range": spark_partition_id(),
        order_col: monotonically_increasing_id(),
    }
    sorted_df = materialize(
        materialize(rows).orderBy(order_col).withColumns(id_columns)
    )
    offsets = {}
    for partition_id, row_count, min_id in sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min(order_col)).collect()
    ):
        offsets[partition_id] = start - min_id
        start += row_count
    partition_offsets = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return sorted_df.withColumn(
        order_col, column(order_col) + partition_offsets[col("_range")]
    ).drop("_range")
