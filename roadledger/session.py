"""Build a Spark session tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that must be applied before the session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # One job generates more classes than the default codegen cache holds, and each micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Lets AQE use a shuffled hash join when all build-side partitions are small, avoiding a sort of the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches and short arrays are small, so a task can hold thousands of groups before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Response bodies reach 0.5 MB, so the default batch of 4,096 rows could use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when using `spark-submit`, which sets it."""
    builder = SparkSession.builder.appName("roadledger").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key in DEFAULT_CONFIG.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, DEFAULT_CONFIG[key])
    return spark
