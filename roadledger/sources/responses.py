"""Parse the JSON bodies of landed HTTP responses.

A response is usable if its status is 200 and its body is a single well-formed JSON object containing the
feed's records array, if the feed has one. Any other response gets a `problem` code:

* `timeout`: no HTTP status was received.
* `http_error`: the status is not 200.
* `bad_json`: the body is missing, truncated, followed by trailing content, or not an object.
* `no_records_key`: the object has no array under the feed's records key.
"""

import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    from_json,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    posexplode,
    posexplode_outer,
    raise_error,
    transform,
    try_parse_json,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from roadledger.functions.names import column, prevent_filter_pushdown
from roadledger.operators.columns import add_snapshot_date
from roadledger.operators.dedup import last_per_key
from roadledger.schemas import (
    OTHER_FIELDS,
    RECORD_NO,
    TEXT,
    Feed,
    get_element_schema,
    struct,
    without_other_fields,
)
from roadledger.workspace import materialize

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_ANY_OBJECT_SCHEMA = struct(_unused=TEXT)
_BODY_KEY = uuid.uuid4().hex
_END_KEY = uuid.uuid4().hex


def _parse_document(schema: StructType) -> Column:
    """Parse `body` as `schema`, returning null unless it is exactly one JSON object matching the schema."""
    # Spark stops parsing after the first JSON value, so wrap the body to detect trailing content. A body that closes
    # the wrapper array early adds or drops a key, and cannot hide this because the key names are random.
    wrapped = concat(
        lit(f'{{"parts":{{"{_BODY_KEY}":['), col("body"), lit(f'],"{_END_KEY}":[]}}}}')
    )
    parsed = from_json(
        wrapped,
        struct(parts=MapType(TEXT, ArrayType(schema)), _error=TEXT),
        _STANDARD_JSON,
    )

    def extract_single_value(result: Column) -> Column:
        values = result["parts"][_BODY_KEY]
        has_expected_keys = map_keys(result["parts"]) == lit([_BODY_KEY, _END_KEY])
        return when(
            result["_error"].isNull() & has_expected_keys & (F.size(values) == 1),
            values[0],
        )

    # Bind the result to a lambda variable so the JSON is parsed once despite multiple references.
    return transform(array(parsed), extract_single_value)[0]


def _parse_records_strict(feed: Feed, record_type: DataType) -> Column:
    """Parse the body's records, returning null if the body is unusable or has any type mismatch."""
    if feed.records_key:
        return _parse_document(struct(**{feed.records_key: ArrayType(record_type)}))[
            feed.records_key
        ]
    return transform(
        array(_parse_document(record_type)), lambda x: when(x.isNotNull(), array(x))
    )[0]


def _parse_records_permissive(feed: Feed, record_type: DataType) -> Column:
    """Parse the body's records individually, so a type mismatch nulls only the affected value."""

    def parse_record(record_json: Column) -> Column:
        # Fall back to `from_json` because `try_parse_json` rejects objects with duplicate keys.
        return coalesce(
            try_parse_json(record_json).try_cast(record_type),
            from_json(record_json, record_type),
        )

    if feed.records_key:
        return transform(_parse_records_strict(feed, TEXT), parse_record)
    return when(
        _parse_document(_ANY_OBJECT_SCHEMA).isNotNull(),
        array(parse_record(col("body"))),
    )


def _parse_records_with_fallback(feed: Feed, record_type: DataType) -> Column:
    return coalesce(
        _parse_records_strict(feed, record_type),
        _parse_records_permissive(feed, record_type),
    )


def _deduplicate_map_keys(json_map: Column) -> Column:
    """Keep the last value for each key in a map parsed from JSON, consistent with record parsing."""
    entries = map_entries(json_map)
    keys = map_keys(json_map)
    size = F.size(json_map)
    last_entries = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size), entry["key"]),
    )
    return when(F.size(array_distinct(keys)) == size, json_map).otherwise(
        map_from_entries(last_entries)
    )


def _has_other_fields(schema: StructType | None) -> bool:
    return any(
        field in OTHER_FIELDS or _has_other_fields(get_element_schema(field))
        for field in schema or ()
    )


def _with_other_fields(
    records: Column, raw_records: Column, schema: StructType
) -> Column:
    """Populate `OTHER_FIELDS` in an array of typed records from their raw JSON, wherever `schema` includes it."""
    declared_names = without_other_fields(schema).names

    def get_field_value(field: StructField, record: Column, json_map: Column) -> Column:
        if field in OTHER_FIELDS:
            return _deduplicate_map_keys(
                map_filter(json_map, lambda key, _: ~key.isin(declared_names))
            )
        if _has_other_fields(element_schema := get_element_schema(field)):
            raw_elements = from_json(
                _deduplicate_map_keys(json_map)[field.name], ArrayType(TEXT)
            )
            return _with_other_fields(record[field.name], raw_elements, element_schema)
        return record[field.name]

    def populate_record(record: Column, record_json: Column) -> Column:
        def build_struct(json_map: Column) -> Column:
            return F.struct(
                *(
                    get_field_value(field, record, json_map).alias(field.name)
                    for field in schema
                )
            )

        return when(
            record.isNotNull(),
            transform(array(from_json(record_json, MapType(TEXT, TEXT))), build_struct)[
                0
            ],
        )

    return zip_with(records, raw_records, populate_record)


def _integral_field_names(feed: Feed, schema: StructType) -> list[str]:
    quoted_fields = [
        schema[name] for name in feed.quoted_numbers if name in schema.names
    ]
    return [
        field.name
        for field in quoted_fields
        if isinstance(field.dataType, IntegralType)
    ]


def _parse_bodies(responses_df: DataFrame, records: Column) -> DataFrame:
    status = col("http_status")
    problem = (
        when(status.isNull(), "timeout")
        .when(status != 200, "http_error")
        .when(_parse_document(_ANY_OBJECT_SCHEMA).isNull(), "bad_json")
        .otherwise("no_records_key")
    )
    parsed_df = responses_df.withColumn(
        "records", prevent_filter_pushdown(when(status == 200, records))
    )
    is_unusable = col("records").isNull()
    return parsed_df.withColumns(
        {"problem": when(is_unusable, problem), "body": when(is_unusable, col("body"))}
    )


def parse_responses_as(
    responses_df: DataFrame, feed: Feed, record_type: DataType
) -> DataFrame:
    """Replace each usable response's body with its parsed `records`, and set `problem` on the rest.

    Also supports streaming DataFrames.
    """
    return _parse_bodies(responses_df, _parse_records_with_fallback(feed, record_type))


def parse_responses(
    responses_df: DataFrame, feed: Feed, schema: StructType
) -> DataFrame:
    """Parse like `parse_responses_as`, using a record schema. Missing keys and mistyped values become null.

    Undeclared keys are dropped unless the schema includes `OTHER_FIELDS`; the same applies to its arrays of structs.
    """
    quoted_names = _integral_field_names(feed, schema)
    declared_schema = without_other_fields(schema)
    read_schema = struct(
        **{
            field.name: TEXT if field.name in quoted_names else field.dataType
            for field in declared_schema
        }
    )
    records = _parse_records_with_fallback(feed, read_schema)
    if _has_other_fields(schema):
        records = _with_other_fields(records, _parse_records_strict(feed, TEXT), schema)
    return _parse_bodies(responses_df, records)


def with_response_outcomes(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Add `problem` and, for usable responses, `record_count`. This is cheap because record fields are skipped."""
    parsed_df = parse_responses(responses_df, feed, _ANY_OBJECT_SCHEMA)
    return parsed_df.withColumn("record_count", array_size("records")).drop("records")


def filter_unusable_responses(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter parsed responses to the distinct unusable ones, with their `problem`."""
    return (
        parsed_df.filter(col("problem").isNotNull())
        .select(*feed.response.names, "problem")
        .distinct()
    )


def get_unusable_responses(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct unusable responses, with their `problem`."""
    return filter_unusable_responses(with_response_outcomes(responses_df, feed), feed)


def _explode_records(
    parsed_df: DataFrame,
    feed: Feed,
    schema: StructType,
    explode_expr: Column,
    *extra_columns: str,
) -> DataFrame:
    metadata_columns = ["response_id", *feed.request_fields.names, *extra_columns]
    records_df = parsed_df.select(
        "request_id", explode_expr.alias("position", "record"), *metadata_columns
    )
    integer_casts = {
        name: column(name).try_cast("decimal(20,0)").try_cast(schema[name].dataType)
        for name in _integral_field_names(feed, schema)
    }
    return records_df.select(
        "request_id", "position", *metadata_columns, "record.*"
    ).withColumns(integer_casts)


def explode_records(parsed_df: DataFrame, feed: Feed, schema: StructType) -> DataFrame:
    """Explode `parse_responses` output to one row per record, with request and response metadata and `position`."""
    return _explode_records(parsed_df, feed, schema, posexplode("records"))


def extract_feed_records(
    responses_df: DataFrame,
    feed: Feed,
    schema: StructType | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract the records from each request's latest usable response, ignoring duplicate deliveries.

    Bodies are parsed first, so only the fields in `schema` are shuffled. Unusable responses
    are skipped, or fail the query if `strict` is set.
    """
    schema = feed.record if schema is None else schema
    parsed_df = parse_responses(responses_df, feed, schema)
    is_usable = col("records").isNotNull()
    if strict:
        error_message = format_string(
            f"Unusable {feed.name} response %d: %s", "response_id", "problem"
        )
        is_usable = when(is_usable, True).otherwise(raise_error(error_message))
    usable_df = parsed_df.filter(is_usable).select(
        "request_id", "response_id", *feed.request_fields.names, "records"
    )
    return explode_records(
        last_per_key(usable_df, [feed.answer_key], "response_id"), feed, schema
    )


class StagedPull(NamedTuple):
    """A pull's `extract_feed_records` and `get_unusable_responses` results, plus a single row of `totals`."""

    records: DataFrame
    unusable: DataFrame
    totals: DataFrame


def stage_pull(responses_df: DataFrame, feed: Feed, schema: StructType) -> StagedPull:
    """Parse every body once into a staging table, for jobs that read the result multiple times."""
    unusable_response = when(
        col("problem").isNotNull(), F.struct(*feed.response.names, "problem")
    )
    parsed_df = parse_responses(responses_df, feed, schema).select(
        "request_id",
        "response_id",
        *feed.request_fields.names,
        "records",
        unusable_response.alias("_unusable"),
    )
    # Deduplicate usable responses per request, but unusable ones per response ID so every failure is retained.
    keyed_df = parsed_df.withColumn("_apart", col("_unusable.response_id"))
    deduplicated_df = last_per_key(keyed_df, [feed.answer_key, "_apart"], "response_id")
    staged_df = materialize(
        _explode_records(
            deduplicated_df, feed, schema, posexplode_outer("records"), "_unusable"
        )
    )

    position = col("position")
    is_usable = col("_unusable").isNull()
    totals_df = staged_df.agg(
        count_if(is_usable & (coalesce(position, lit(0)) == 0)).alias("requests_used"),
        count_if(~is_usable).alias("responses_quarantined"),
        count(position).alias("records_read"),
    )
    records_df = staged_df.filter(position.isNotNull()).drop("_unusable")
    return StagedPull(
        records_df, staged_df.filter(~is_usable).select("_unusable.*"), totals_df
    )


def to_archived_pull(records_df: DataFrame, run_date: date) -> DataFrame:
    """Convert `extract_feed_records` output to the archived pull schema.

    `record_no` is the request ID followed by a ten-digit position, which gives an ordering key without a sort.
    """
    record_no = col("request_id").cast("decimal(19,0)") * 10**10 + col("position")
    data_columns = [
        column(name)
        for name in records_df.columns
        if name not in ("request_id", "position", "response_id")
    ]
    snapshot_df = add_snapshot_date(records_df, "pulled_on", run_date)
    return snapshot_df.select(
        record_no.cast(RECORD_NO).alias("record_no"), "pulled_on", *data_columns
    )
