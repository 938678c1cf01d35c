"""Tests that undocumented response fields round-trip through the detail CSV exports."""

import json

from roadledger.jobs.queries import undocumented_fields_export
from roadledger.schemas import COMPLAINTS, STATIONS
from tests.builders import (
    make_complaint,
    write_input_tables,
    make_product,
    response,
    make_station,
)
from tests.compare import assert_same_rows, read_csv_rows, collect_sorted_rows

OUTLIER_STATION = make_station(id=99, ev_level2_evse_num=50.0)
EDGE_CASE_TEXT = ' a, "b"\r\n\\ é '


def run_export(spark, tmp_path, stations=None, complaints=None):
    data_dir = write_input_tables(
        tmp_path / "data",
        station_responses=[response(STATIONS, 1, stations)],
        complaint_responses=[response(COMPLAINTS, 1, complaints)],
    )
    return undocumented_fields_export(spark, data_dir, str(tmp_path))


def test_exports_undocumented_station_keys_as_extra_fields(spark, tmp_path):
    records = [
        make_station(position=35, City=EDGE_CASE_TEXT, half=True, rare=1, ng_psi="1"),
        make_station(City=EDGE_CASE_TEXT, half=True, position="35", rare=2, ng_psi="2"),
        make_station(position=36, City=EDGE_CASE_TEXT, half="", rare=None, ng_psi="3"),
        make_station(id=None, position=1, ev_connector_types=["AC", "DC"], ng_psi="4"),
        make_station(id=None, position=1, ev_connector_types=["AC", "DC"], half=None),
        OUTLIER_STATION,
    ]
    expected = [
        (1, "position", "35", 1),
        (1, "position", "36", 1),
        (1, "City", EDGE_CASE_TEXT, 2),
        (1, "half", "true", 1),
    ]
    expected.append((None, "position", "1", 2))
    assert_same_rows(
        run_export(spark, tmp_path, stations=records),
        [("stations", *row) for row in expected],
    )
    assert spark.read.parquet(f"{tmp_path}/complaints/quarantine").count() == 1


def test_preserves_all_keys_of_complaints_and_requested_products(spark, tmp_path):
    extra_fields = {f"stray{number}": number for number in range(2_001)}
    edge_case_fields = dict.fromkeys(
        ("other_fields", "record_no", "type", "VIN", "req_make", "", EDGE_CASE_TEXT),
        EDGE_CASE_TEXT,
    )
    products = [
        make_product(trim="GT", vin="V", size="R17"),
        None,
        make_product(productModel="OTHER", trim="XL"),
        make_product(),
    ]
    records = [
        make_complaint(**extra_fields),
        make_complaint(odiNumber=2, blank="", unknown=None, **edge_case_fields),
        make_complaint(
            odiNumber=3, components="ENGINE,BRAKES", products=products, tags=[1, 2]
        ),
        make_complaint(
            odiNumber=4, products=[make_product(trim="GT")], **{"products.trim": "GT"}
        ),
        make_complaint(odiNumber=5, components=None, lost=1),
        make_complaint(
            odiNumber=6, crash={"mistyped": 1}, products=[make_product(trim="GT")]
        ),
        None,
    ]
    expected = [(1, key, str(value), 1) for key, value in extra_fields.items()] + [
        (2, key, EDGE_CASE_TEXT, 1) for key in edge_case_fields
    ]
    expected += [
        (3, "products.trim", "GT", 2),
        (3, "products.vin", "V", 2),
        (3, "tags", "[1,2]", 4),
    ]
    expected += [(4, "products.trim", "GT", 1), (6, "products.trim", "GT", 1)]
    assert_same_rows(
        run_export(spark, tmp_path, complaints=records),
        [("complaints", *row) for row in expected],
    )

    (second_complaint,) = (
        row
        for row in read_csv_rows(tmp_path / "complaints" / "detail.csv")
        if row["odiNumber"] == "2"
    )
    assert json.loads(second_complaint["other_fields"]) == edge_case_fields | {
        "blank": "",
        "unknown": None,
    }


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    body = json.dumps(
        {"results": [make_complaint(a=1, b=2, products=[make_product(a=3, b=4)])]}
    ).replace('"b"', '"a"')
    expected = [("complaints", 1, "a", "2", 1), ("complaints", 1, "products.a", "4", 1)]
    assert_same_rows(run_export(spark, tmp_path, complaints=body), expected)


def test_export_is_empty_without_responses(spark, empty_dir):
    assert collect_sorted_rows(undocumented_fields_export(spark, empty_dir)) == []
