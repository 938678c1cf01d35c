"""DuckDB SQL equivalents for validating landed responses and extracting their records."""

import json

from pyspark.sql.types import ArrayType, DataType, StructType

from roadledger.sample_pull import SAMPLE_RUN_DATE
from roadledger.schemas import COMPLAINTS, STATION_CORE, STATIONS, Feed


def _json_structure(data_type: DataType) -> object:
    if isinstance(data_type, StructType):
        return {field.name: _json_structure(field.dataType) for field in data_type}
    return (
        [_json_structure(data_type.elementType)]
        if isinstance(data_type, ArrayType)
        else data_type.simpleString()
    )


def outcomes_sql(feed: Feed, responses_table: str | None = None) -> str:
    """Build a query for the distinct responses, each with its `problem` or its list of JSON `records`."""
    json_path = f"'$.{feed.records_key}'"
    is_missing_records = (
        f"json_type(document, {json_path}) IS DISTINCT FROM 'ARRAY'"
        if feed.records_key
        else "false"
    )
    records_expr = (
        f"json_extract(document, '$.{feed.records_key}[*]')"
        if feed.records_key
        else "[document]"
    )
    return f"""
    SELECT * EXCLUDE (body, document),
        CASE WHEN http_status IS NULL THEN 'timeout'
             WHEN http_status <> 200 THEN 'http_error'
             WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
             WHEN {is_missing_records} THEN 'no_records_key' END AS problem,
        CASE WHEN problem IS NULL THEN {records_expr} END AS records
    FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS document FROM {responses_table or feed.table})
    """


def latest_responses_sql(feed: Feed, responses_table: str | None = None) -> str:
    """Build a query for the latest usable response to each request."""
    return f"""
    SELECT * FROM ({outcomes_sql(feed, responses_table)}) WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY {feed.answer_key} ORDER BY response_id DESC) = 1
    """


def exploded_records_sql(feed: Feed, outcomes_query: str) -> str:
    """Build a query that explodes the result of `outcomes_query` to one typed row per record."""
    metadata_columns = ", ".join(["response_id", *feed.request_fields.names])
    return f"""
    SELECT request_id, position, {metadata_columns}, typed.*
    FROM (
        SELECT *, json_transform(record, '{json.dumps(_json_structure(feed.record))}') AS typed
        FROM (
            SELECT request_id, {metadata_columns}, unnest(records) AS record,
                (generate_subscripts(records, 1) - 1)::INTEGER AS position
            FROM ({outcomes_query})
        )
    )
    """


def feed_records_sql(feed: Feed, responses_table: str | None = None) -> str:
    return exploded_records_sql(feed, latest_responses_sql(feed, responses_table))


def landed_pull_sql(feed: Feed, responses_table: str | None = None) -> str:
    """Build a subquery that converts the landed records to the archived pull schema."""
    return f"""(
    SELECT row_number() OVER (ORDER BY request_id, position) AS record_no, DATE '{SAMPLE_RUN_DATE}' AS pulled_on,
        * EXCLUDE (request_id, position, response_id)
    FROM ({feed_records_sql(feed, responses_table)})
    )"""


RAW_STATIONS = f"""
SELECT request_id, position, response_id, {", ".join(STATION_CORE.names)} FROM ({feed_records_sql(STATIONS)})
"""

RAW_COMPLAINTS = f"""
SELECT * EXCLUDE (products), len(products)::INTEGER AS product_count FROM ({feed_records_sql(COMPLAINTS)})
"""
