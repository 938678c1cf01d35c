"""Approximate distinct complaint counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
)
from pyspark.sql.types import BinaryType

from roadledger.schemas import DATE, LONG, TEXT, CountTable, struct

SKETCH_TABLE = CountTable(
    "complaint_sketches",
    struct(req_make=TEXT, pulled_on=DATE, records=LONG, sketch=BinaryType()),
    date_column="pulled_on",
    count_column="records",
)

# 2^15 registers take about 16 KB and give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def pull_summaries(records: DataFrame) -> DataFrame:
    """Count the non-null `odiNumber` values per make and pull, and build an HLL sketch of them."""
    return (
        records.filter(col("odiNumber").isNotNull())
        .groupBy("req_make", "pulled_on")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("odiNumber", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself for a deterministic result: an unmerged sketch's estimate depends on input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_distinct_complaints(summaries: DataFrame) -> DataFrame:
    """Estimate each make's distinct complaints per pull (`in_pull`) and cumulatively (`so_far`) from the sketches."""
    cumulative_window = Window.partitionBy("req_make").orderBy("pulled_on")
    return summaries.withColumn(
        "merged", hll_union_agg("sketch").over(cumulative_window)
    ).select(
        "req_make",
        "pulled_on",
        "records",
        _estimate_cardinality(col("sketch")).alias("in_pull"),
        _estimate_cardinality(col("merged")).alias("so_far"),
    )
