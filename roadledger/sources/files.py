"""Read saved JSON response bodies and exported CSV files."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    replace,
    try_url_decode,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from roadledger.functions.names import column
from roadledger.operators.columns import require_columns
from roadledger.schemas import TEXT, Feed, struct
from roadledger.sinks.csv import CSV_DIALECT

_NUMBERED_FILE = r"/(\d{1,18})(?:-(\d{1,18}))?\.json\z"


def _partition_value(name: str) -> Column:
    """Extract the value of partition `name` from `path`, undoing both URI encoding and partition value escaping."""
    value = regexp_extract("path", f".*/{name}=([^/]*)/", 1)
    for _ in range(2):
        value = coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)
    return nullif(value, lit("__HIVE_DEFAULT_PARTITION__")).alias(name)


def _read_json_files(
    spark: SparkSession, folder: str, partition_schema: StructType
) -> DataFrame:
    """Read each file's `path`, mtime, partition values and `body`, adding the empty files Spark lists but skips."""
    options = {"wholetext": True, "pathGlobFilter": "*.json"}
    if partition_schema:
        require_columns(
            spark.read.text(folder, **options).columns, partition_schema.names
        )
    files_df = spark.read.schema(struct(struct(value=TEXT), partition_schema)).text(
        folder, **options
    )
    # Normalize the URIs: `inputFiles()` returns `file:///`, while a scan returns `file:/`.
    paths = pa.array(
        [path.replace(":///", ":/", 1) for path in files_df.inputFiles()], pa.string()
    )
    non_empty_files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.json"
    ).select("_metadata.file_path")
    empty_files_df = spark.createDataFrame(pa.table({"path": paths})).subtract(
        non_empty_files_df
    )
    return (
        files_df.select(
            "_metadata.file_path",
            "_metadata.file_modification_time",
            *partition_schema.names,
            "value",
        )
        .union(
            empty_files_df.select(
                "path",
                lit(None),
                *map(_partition_value, partition_schema.names),
                lit(""),
            )
        )
        .toDF("path", "fetched_at", *partition_schema.names, "body")
    )


def read_json_responses(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a folder of saved bodies, one per `.json` file, as responses with status 200.

    Files named `<request_id>.json` or `<request_id>-<response_id>.json` keep their page order, and a
    later response supersedes an earlier one. Any other file is a separate request whose ID is a hash
    of its path. Request parameters come from partition directories, as in
    `req_make=A/req_model=B/req_year=2021/1.json`. An empty file yields an empty body and a null `fetched_at`.
    """
    request_id, response_id = (
        regexp_extract("path", _NUMBERED_FILE, group).try_cast("long")
        for group in (1, 2)
    )
    # Force the hash negative so it never collides with IDs from file names and sorts before them.
    path_hash = xxhash64("path").bitwiseOR(-(2**63))
    return _read_json_files(spark, folder, feed.request_fields).select(
        coalesce(response_id, path_hash).alias("response_id"),
        coalesce(request_id, path_hash).alias("request_id"),
        "fetched_at",
        *feed.request_fields.names,
        lit(200).alias("http_status"),
        "body",
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read exported CSV files, treating empty fields as null.

    The query fails if a header does not match `schema`, a row has the wrong number of fields,
    or a value has the wrong type.
    """
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    df = reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
    non_string_columns = [
        column(field.name)
        for field in schema
        if not isinstance(field.dataType, StringType)
    ]
    # Spark does not validate pruned columns. This always-true filter forces it to parse every non-string column.
    return df.filter(xxhash64(lit(0), *non_string_columns) >= -(2**63))
