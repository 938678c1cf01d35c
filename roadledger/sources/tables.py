"""Read input tables from a data directory. Each is a Parquet file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.schemas import FEEDS, INPUT_TABLES, Feed


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_responses(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read the landed responses for every feed."""
    return {feed: read_table(spark, data_dir, feed.table) for feed in FEEDS}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob_pattern)
