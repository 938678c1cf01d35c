"""Tests for parsing landed response bodies. Malformed bodies are synthetic and deliberately corrupted."""

import json

import pytest
from pyspark.errors import PySparkException

from roadledger.errors import SchemaError
from roadledger.plans.feeds.fields import profile_delivered_fields, infer_schema
from roadledger.plans.feeds.queries import delivered_stations
from roadledger.plans.vehicles.economy import (
    emission_ratings,
    vehicle_documents,
    vehicle_table,
)
from roadledger.schemas import COMPLAINTS, STATION, STATIONS, VEHICLES
from roadledger.sources.files import read_json_responses
from roadledger.sources.responses import (
    to_archived_pull,
    extract_feed_records,
    with_response_outcomes,
    get_unusable_responses,
)
from roadledger.sources.responses_sql import feed_records_sql
from tests.builders import RUN_DATE, make_complaint, write_input_tables, response, table
from tests.compare import assert_matches_sql, assert_same_rows

VALID_BODY = '{"results": [{"odiNumber": 1}]}'

EXPECTED_PROBLEMS = {
    VALID_BODY: None,
    f"\n {VALID_BODY}\r\n": None,
    '{"results": []}': None,
    '{"results": [1, null, {"crash": "maybe"}]}': None,
    '{"count": 1, "count": 2, "results": [{"crash": [], "vin": "A", "vin": "B"}]}': None,
    '{"results": null}': "no_records_key",
    '{"results": {}}': "no_records_key",
    '{"results": "[]"}': "no_records_key",
    '{"Results": []}': "no_records_key",
    "{}": "no_records_key",
    **dict.fromkeys(
        (
            VALID_BODY + suffix
            for suffix in ("x", "}", "]", "]}", ",", ",{}", VALID_BODY, ',"a":1')
        ),
        "bad_json",
    ),
    **dict.fromkeys(
        (
            VALID_BODY + suffix
            for suffix in ('],"x":[', '],"body":[', f'],"body":[{VALID_BODY}', "]}}")
        ),
        "bad_json",
    ),
    **dict.fromkeys(
        (
            VALID_BODY + suffix
            for suffix in (']},"x":{"y":[', ']},"parts":{"body":[' + VALID_BODY)
        ),
        "bad_json",
    ),
    **dict.fromkeys(
        (VALID_BODY[:length] for length in range(len(VALID_BODY))), "bad_json"
    ),
    **dict.fromkeys(
        [f"[{VALID_BODY}]", "null", "7", '"text"', "<html/>", None], "bad_json"
    ),
    **dict.fromkeys(
        ["{'results': []}", '{"results": [],}', '{"a": NaN, "results": []}'], "bad_json"
    ),
    **dict.fromkeys(
        [
            '{"a": "\t", "results": []}',
            '{"a": "\\q", "results": []}',
            '{"a": 01, "results": []}',
        ],
        "bad_json",
    ),
}


def responses(spark, feed, *rows):
    return table(spark, feed.table, list(rows))


def test_usable_body_must_be_single_json_object_with_records_array(spark):
    responses_df = responses(
        spark,
        COMPLAINTS,
        *(response(COMPLAINTS, n, body) for n, body in enumerate(EXPECTED_PROBLEMS)),
    )
    outcomes_df = with_response_outcomes(responses_df, COMPLAINTS)
    assert_same_rows(
        outcomes_df.select("response_id", "problem"),
        enumerate(EXPECTED_PROBLEMS.values()),
    )
    record_counts_df = outcomes_df.filter("record_count > 0").select(
        "response_id", "record_count"
    )
    assert_same_rows(
        extract_feed_records(responses_df, COMPLAINTS).groupBy("response_id").count(),
        record_counts_df,
    )


def test_deduplicates_to_latest_usable_response_per_request(spark):
    latest_usable = response(
        COMPLAINTS,
        2,
        [make_complaint(odiNumber=2), make_complaint(odiNumber=2)],
        request_id=9,
    )
    http_error = response(
        COMPLAINTS, 3, [make_complaint(odiNumber=3)], request_id=9, http_status=500
    )
    timed_out = response(COMPLAINTS, 4, None, request_id=9, http_status=None)
    older = response(COMPLAINTS, 1, [make_complaint()], request_id=9)
    with_empty_retry = [
        response(COMPLAINTS, 5, [make_complaint()], request_id=8),
        response(COMPLAINTS, 6, [], request_id=8),
    ]
    responses_df = responses(
        spark,
        COMPLAINTS,
        latest_usable,
        http_error,
        http_error,
        timed_out,
        latest_usable,
        older,
        *with_empty_retry,
    )

    records_df = extract_feed_records(responses_df, COMPLAINTS).select(
        "request_id", "position", "odiNumber"
    )
    assert_same_rows(records_df, [(9, 0, 2), (9, 1, 2)])
    unusable_df = get_unusable_responses(responses_df, COMPLAINTS).select(
        "response_id", "problem", "body"
    )
    assert_same_rows(
        unusable_df, [(3, "http_error", http_error["body"]), (4, "timeout", None)]
    )


def test_strict_mode_error_identifies_unusable_response(spark):
    responses_df = responses(spark, STATIONS, response(STATIONS, 7, {"errors": []}))
    with pytest.raises(PySparkException, match="stations response 7: no_records_key"):
        extract_feed_records(responses_df, STATIONS, strict=True).collect()


def test_type_mismatch_nulls_only_affected_field(spark):
    records = [
        {
            "id": "12",
            "ev_level2_evse_num": 2,
            "city": "A",
            "ev_connector_types": ["AC", None],
        },
        {
            "id": 2**62 + 1,
            "ev_level2_evse_num": 2.0,
            "city": "B",
            "ev_connector_types": {"AC": 1},
        },
        "no record",
        {
            "id": "many",
            "ev_level2_evse_num": [],
            "city": "C",
            "ev_connector_types": "AC",
        },
    ]
    responses_df = responses(spark, STATIONS, response(STATIONS, 1, records))
    records_df = extract_feed_records(responses_df, STATIONS).select(
        "position", "id", "ev_level2_evse_num", "city", "ev_connector_types"
    )
    expected = [
        (0, 12, 2.0, "A", ["AC", None]),
        (1, 2**62 + 1, 2.0, "B", None),
        (2, *[None] * 4),
        (3, None, None, "C", None),
    ]
    assert_same_rows(records_df, expected)


def test_malformed_product_does_not_affect_other_products(spark):
    record = {"products": ["tire", {"productMake": "ACME"}], "vin": "V"}
    records_df = extract_feed_records(
        responses(spark, COMPLAINTS, response(COMPLAINTS, 1, [record])), COMPLAINTS
    )
    assert_same_rows(
        records_df.select("products.productMake", "vin"), [([None, "ACME"], "V")]
    )


def test_record_numbers_are_ordered_by_request_then_position(spark):
    pages = [
        response(STATIONS, n, [{"id": n}, {"id": -n}], request_id=request_id)
        for n, request_id in enumerate([2**63 - 1, -5, 0], 1)
    ]
    archived_df = to_archived_pull(
        extract_feed_records(responses(spark, STATIONS, *pages), STATIONS), RUN_DATE
    )
    assert [row.id for row in archived_df.orderBy("record_no").collect()] == [
        2,
        -2,
        3,
        -3,
        1,
        -1,
    ]


def test_invalid_vehicle_value_nulls_only_affected_field(spark):
    document = {
        "make": " Acme",
        "year": "2020.5",
        "engine": "electric",
        "cityMpg": "n/a",
        "highwayMpg": "31",
    }
    vehicles_df = vehicle_table(
        vehicle_documents(responses(spark, VEHICLES, response(VEHICLES, 4, document)))
    )
    assert_same_rows(vehicles_df, [(4, " Acme", *[None] * 7, 31.0, None)])


def test_emission_ratings_accept_object_or_array(spark):
    rating = {"area": "North", "score": "6"}
    payloads = [rating, [rating, {"score": ""}], [], {}, json.dumps(rating), None]
    responses_df = responses(
        spark,
        VEHICLES,
        *(
            response(VEHICLES, n, {"emissions": {"ratings": payload}})
            for n, payload in enumerate(payloads)
        ),
    )
    expected = [
        (0, 0, "North", None, 6.0),
        (1, 0, "North", None, 6.0),
        (1, 1, None, None, None),
    ]
    assert_same_rows(emission_ratings(responses_df), expected)


def test_field_profile_distinguishes_missing_from_null_and_string_from_number(spark):
    page = response(
        STATIONS, 1, [{"id": 1, "zip": None}, {"id": "2", "Zip": [1]}, {}, 5]
    )
    retry = response(
        STATIONS,
        2,
        '{"fuel_stations": [{"id": 3, "more": {"a": 1, "a": 2}, "id": 4}]}',
        request_id=1,
    )
    profile_df = profile_delivered_fields(
        {STATIONS: responses(spark, STATIONS, page, page, retry)}
    ).drop("feed")
    expected = [
        ("id", 3, 3, 1, "number,string"),
        ("zip", 1, 0, 3, ""),
        ("Zip", 1, 1, 3, "array"),
        ("more", 1, 1, 3, "object"),
    ]
    assert_same_rows(profile_df, expected)


def test_inferred_schema_covers_all_keys(spark):
    records = [
        {"city": "A", "id": "1", "volts": 4.5, "City": "B"},
        {"roof": True, "a.b": {"c": 1}, "position": 1},
    ]
    responses_df = responses(spark, STATIONS, response(STATIONS, 1, records))
    schema = infer_schema(responses_df, STATIONS)
    columns = "id:bigint,city:string,a.b:string,roof:boolean,volts:double,other_fields:map<string,string>"
    assert schema.simpleString() == f"struct<{columns}>"
    records_df = extract_feed_records(responses_df, STATIONS, schema).drop(
        "request_id", "response_id"
    )
    expected = [
        (0, 1, "A", None, None, 4.5, [("City", "B")]),
        (1, None, None, '{"c":1}', True, None, [("position", "1")]),
    ]
    assert_same_rows(records_df, expected)


def test_preserves_thousands_of_undocumented_keys_in_one_record(spark, tmp_path):
    extra_fields = {f"key {number}": str(number) for number in range(2_001)} | {
        "position": "x",
        "other_fields": "y",
    }
    page = response(
        STATIONS, 1, [{"city": "A", "City": "B"} | extra_fields, *[{"city": "C"}] * 200]
    )
    data_dir = write_input_tables(tmp_path, station_responses=[page])
    responses_df = responses(spark, STATIONS, page)
    for records_df in (
        delivered_stations(spark, data_dir),
        extract_feed_records(
            responses_df, STATIONS, infer_schema(responses_df, STATIONS)
        ),
    ):
        first_row, *other_rows = records_df.orderBy("position").collect()
        assert (first_row.city, first_row.other_fields) == (
            "A",
            {"City": "B"} | extra_fields,
        )
        assert [row.other_fields for row in other_rows] == [{}] * 200


def test_undocumented_keys_do_not_affect_documented_columns(spark, sample_dir):
    delivered_df = delivered_stations(spark, sample_dir)
    documented_columns = ["request_id", "position", "response_id", *STATION.names]
    assert set(delivered_df.columns) > set(documented_columns)
    assert_matches_sql(
        delivered_df.select(*documented_columns), feed_records_sql(STATIONS), sample_dir
    )


def test_reads_partitioned_json_directory_as_response_table(spark, tmp_path):
    partition_dir = tmp_path / "req_make=ACME" / "req_model=007" / "req_year=2021"
    partition_dir.mkdir(parents=True)
    for filename, odi_number in {
        "1-1.json": 10,
        "1-2.json": 11,
        "2.json": 12,
        "saved.json": 13,
        "notes.txt": 14,
    }.items():
        (partition_dir / filename).write_text(
            json.dumps({"results": [{"odiNumber": odi_number}]}, indent=2)
        )
    (partition_dir / "3.json").write_text(VALID_BODY[:-2])
    special_chars_dir = (
        tmp_path / "req_make=H & K" / "req_model=É+%2F1" / "req_year=2021"
    )
    special_chars_dir.mkdir(parents=True)
    (special_chars_dir / "4.json").touch()

    responses_df = read_json_responses(spark, str(tmp_path), COMPLAINTS)
    assert responses_df.dtypes == table(spark, COMPLAINTS.table, []).dtypes
    records_df = (
        extract_feed_records(responses_df, COMPLAINTS)
        .orderBy("request_id")
        .select("odiNumber", "req_model")
    )
    assert list(map(tuple, records_df.collect())) == [
        (13, "007"),
        (11, "007"),
        (12, "007"),
    ]
    unusable_df = get_unusable_responses(responses_df, COMPLAINTS).select(
        "request_id", "req_make", "req_model", "problem"
    )
    assert_same_rows(
        unusable_df, [(3, "ACME", "007", "bad_json"), (4, "H & K", "É+/1", "bad_json")]
    )
    with pytest.raises(SchemaError, match="req_make"):
        read_json_responses(spark, str(partition_dir), COMPLAINTS)
