"""Plain tables that any Spark job can read, overwritten in full or by date partition."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roadledger.functions.names import column
from roadledger.workspace import Folder

Writer = Callable[[DataFrame], DataFrameWriter]

# Name prefixes of the files that Spark writers create in an output folder.
_OUTPUT_FILES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    "_started",
    "_committed",
    "__magic",
    ".part-",
    "._SUCCESS",
)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from unions and joins."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet")


def overwrite(rows: DataFrame, path: str, writer: Writer = parquet_writer) -> None:
    """Overwrite `path`. Raise FileExistsError if it contains anything other than Spark output files."""
    unexpected_files = [
        name
        for name in Folder(rows.sparkSession, path).names()
        if not name.startswith(_OUTPUT_FILES)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"Will not overwrite {path}, because it holds {unexpected_files[0]}"
        )
    writer(rows).mode("overwrite").save(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if `path` does not exist."""
    if not Folder(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*map(column, schema.names))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    overwrite(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_slices(
    rows: DataFrame,
    path: str,
    day: str,
    days: Iterable[date],
    writer: Writer = parquet_writer,
) -> None:
    """Overwrite the partitions for `days` in a table partitioned by the date column `day`.

    Other partitions are left untouched. A date with no data in `rows` gets an empty partition, so no
    stale rows remain from an earlier run.
    """
    folder = Folder(rows.sparkSession, path)
    files_before = {
        partition: folder.names(partition)
        for partition in (f"{day}={value}" for value in days)
    }
    writer(rows).partitionBy(day).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).save(path)
    for partition, files in files_before.items():
        if folder.names(partition) == files:
            overwrite(
                empty_table(rows.sparkSession, rows.schema).drop(day),
                f"{path}/{partition}",
                writer,
            )
