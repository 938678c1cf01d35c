"""Tests for building the request plan for the next complaint pull."""

from datetime import datetime, timezone
from urllib.parse import parse_qsl, urlsplit

from roadledger.cli import main
from roadledger.jobs.queries import complaint_request_plan
from roadledger.schemas import COMPLAINTS, INPUT_TABLES, VEHICLES
from tests.builders import make_complaint, write_input_tables, make_product, response
from tests.compare import assert_same_rows, collect_sorted_rows

EMPTY_TABLES = dict.fromkeys(INPUT_TABLES, ())
NOON = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)


def test_plans_one_request_per_vehicle_from_highest_priority_source(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    valid_products = [
        make_product(productMake=" acme\x1f"),
        make_product(productModel="r&d +é"),
        make_product(productModel="\U0001d538"),
    ]
    valid_products.append(make_product(productModel="Ａ"))
    invalid_products = [
        None,
        make_product(type="vehicle", productModel="X"),
        make_product(productMake=" "),
        make_product(productModel=None),
    ]
    invalid_products += [
        make_product(productYear=year) for year in ("9999", "21", "20211", "٢٠٢١", None)
    ]
    economy_vehicles = [
        {"make": "Acme", "model": "R&D +É", "year": year}
        for year in ("2021", "2020", "n/a")
    ]
    data_dir = write_input_tables(
        tmp_path / "data",
        complaint_records=[
            make_complaint(products=valid_products + invalid_products),
            make_complaint(products=None),
        ],
        complaint_responses=[
            response(
                COMPLAINTS,
                1,
                None,
                http_status=None,
                req_make="zed",
                req_year=" 1999\n",
            )
        ],
        vehicle_responses=[
            response(VEHICLES, response_id, vehicle)
            for response_id, vehicle in enumerate(economy_vehicles)
        ],
        planned_requests=[
            {"request_id": 7, "feed": "complaints"},
            {"request_id": 40, "feed": "stations"},
        ],
    )
    plan_df = complaint_request_plan(
        spark, data_dir, str(tmp_path), "https://feed.example/v1?format=json", NOON
    )
    assert plan_df.columns == [
        "make",
        "model",
        "model_year",
        "origin",
        "request_id",
        "url",
    ]
    assert_same_rows(
        plan_df.drop("url"),
        [
            ("ACME", "R&D +É", "2020", "economy", 41),
            ("ACME", "R&D +É", "2021", "named", 42),
            ("ACME", "ROVER", "2021", "requested", 43),
            ("ACME", "Ａ", "2021", "named", 44),
            ("ACME", "\U0001d538", "2021", "named", 45),
            ("ZED", "ROVER", "1999", "requested", 46),
        ],
    )
    rows = plan_df.collect()
    for row in rows:
        expected_params = {
            "format": "json",
            "make": row.make,
            "model": row.model,
            "modelYear": row.model_year,
        }
        assert dict(parse_qsl(urlsplit(row.url).query)) == expected_params

    written_df = spark.read.parquet(f"{tmp_path}/next_pull/planned_requests.parquet")
    assert written_df.schema == INPUT_TABLES["planned_requests"]
    assert_same_rows(
        written_df, [(row.request_id, "complaints", row.url, NOON) for row in rows]
    )


def test_cli_starts_request_ids_at_one_without_previous_plan(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "data", **EMPTY_TABLES | {"complaint_records": [make_complaint()]}
    )
    options = [
        "--output-dir",
        str(tmp_path),
        "--base-url",
        "https://feed.example",
        "--planned-at",
        NOON.isoformat(),
    ]
    main(["complaint_request_plan", data_dir, *options])
    url = "https://feed.example?make=ACME&model=ROVER&modelYear=2021"
    written_df = spark.read.parquet(f"{tmp_path}/next_pull/planned_requests.parquet")
    assert_same_rows(written_df, [(1, "complaints", url, NOON)])


def test_plan_is_empty_without_vehicles(spark, empty_dir):
    assert collect_sorted_rows(complaint_request_plan(spark, empty_dir)) == []
