"""Builders for small test rows and tables. All data here is synthetic."""

import json
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.schemas import INPUT_TABLES, Feed

JAN, FEB, MAR, APR = (date(2023, month, 3) for month in (1, 2, 3, 4))
RUN_DATE = date(2024, 5, 6)
REQUEST_PARAMS = {"req_make": "ACME", "req_model": "ROVER", "req_year": "2021"}


def make_station(**fields) -> dict:
    defaults = {
        "id": 1,
        "fuel_type_code": "ELEC",
        "country": "US",
        "state": "OR",
        "city": "Salem",
        "access_code": "public",
        "ev_level2_evse_num": 1.0,
        "ev_connector_types": ["AC"],
    }
    return defaults | fields


def make_product(**fields) -> dict:
    return {
        "type": "Vehicle",
        "productYear": "2021",
        "productMake": "ACME",
        "productModel": "ROVER",
    } | fields


def make_complaint(**fields) -> dict:
    defaults = {
        "odiNumber": 1,
        "manufacturer": "Acme, Inc.",
        "components": "ENGINE",
        "products": [make_product()],
    }
    return defaults | fields


def response(feed: Feed, response_id: int, content: object, **fields) -> dict:
    """Build a response row with `content` as its body. A list is nested under the feed's records key."""
    if isinstance(content, list):
        content = {feed.records_key: content}
    defaults = {
        "response_id": response_id,
        "request_id": response_id,
        "vehicle_id": fields.get("request_id", response_id),
        "fetched_at": datetime(2023, 11, 3, 8, tzinfo=timezone.utc),
        "http_status": 200,
        "body": json.dumps(content) if isinstance(content, dict) else content,
    }
    return defaults | REQUEST_PARAMS | fields


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    records = [
        {"record_no": record_no, "pulled_on": JAN} | REQUEST_PARAMS | row
        for record_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame for an input table. By default, `record_no` counts up from 1 and `pulled_on` is `JAN`."""
    return spark.createDataFrame(_to_arrow_table(name, rows), INPUT_TABLES[name])


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a small DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table in `data_dir`."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)
