"""Write CSV exports that spreadsheets and other readers can open without data loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from roadledger.functions.names import column
from roadledger.sinks.parquet import overwrite

# Include a header, quote only where needed, escape quotes by doubling them, and preserve whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable on read, so cap their size.
ROWS_PER_FILE = 500_000

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 100


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that uses the export dialect and serializes nested columns as JSON."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    nested_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, nested_types)
    ]
    serialized_df = rows.withColumns(
        {name: to_json(column(name)) for name in nested_columns}
    )
    return serialized_df.write.format("csv").options(
        maxRecordsPerFile=ROWS_PER_FILE, **CSV_DIALECT
    )


@contextmanager
def one_open_file_per_slice(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers so partitioned writes skip the sort. CSV writers need little memory."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, int(previous_limit) or _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def sort_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by `keys`, comparing strings by code point. Output file names follow the sort order."""
    return rows.orderBy(*map(column, keys))


def write_csv(rows: DataFrame, folder: str, sort_by: Sequence[str] = ()) -> None:
    """Overwrite a folder of CSV files, each with a header."""
    overwrite(sort_by_keys(rows, sort_by) if sort_by else rows, folder, csv_writer)
