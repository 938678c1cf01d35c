"""Tests for the complaint and vehicle reports, using small synthetic inputs and hand-computed expected results."""

import math
from datetime import date
from itertools import count

import pytest

from roadledger.plans.complaints import queries
from roadledger.plans.vehicles.queries import fuel_economy_trend
from roadledger.schemas import VEHICLES
from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    make_complaint,
    write_input_tables,
    make_product,
    response,
)
from tests.compare import assert_same_rows

ROVER, VAN = ("ACME", "ROVER"), ("ACME", "VAN")
VAN_PRODUCTS = [make_product(productModel="VAN")]


@pytest.fixture
def report(spark, tmp_path):
    run_ids = count()

    def run_query(query, records, **tables):
        return query(
            spark,
            write_input_tables(
                tmp_path / str(next(run_ids)), complaint_records=records, **tables
            ),
        )

    return run_query


def make_complaints(*groups: tuple[int, dict]) -> list[dict]:
    """Build `size` complaints for each `(size, fields)` group, each with a unique ODI number."""
    all_fields = (fields for size, fields in groups for _ in range(size))
    return [
        make_complaint(odiNumber=odi_number, **fields)
        for odi_number, fields in enumerate(all_fields, 1)
    ]


def filing_month_group(size: int, month: int, year: int, **fields) -> tuple[int, dict]:
    return size, {"dateComplaintFiled": f"{month}/15/{year}", **fields}


def component_group(size: int, components: str | None, **fields) -> tuple[int, dict]:
    return size, {"components": components, **fields}


def test_flatten_emits_one_row_per_product_and_keeps_records_without_products(report):
    records = [
        make_complaint(products=[make_product(), None, *VAN_PRODUCTS]),
        make_complaint(products=[]),
        make_complaint(products=None),
    ]
    flattened_df = report(queries.complaint_products_flatten, records)
    assert_same_rows(
        flattened_df.select("record_no", "position", "productModel", "requested"),
        [
            (1, 0, "ROVER", True),
            (1, 1, None, False),
            (1, 2, "VAN", False),
            (2, -1, None, False),
            (3, -1, None, False),
        ],
    )


def test_yearly_trend_treats_missing_previous_year_as_zero(report):
    records = make_complaints(
        filing_month_group(2, 1, 2019),
        filing_month_group(3, 12, 2020),
        filing_month_group(1, 6, 2022),
        filing_month_group(1, 13, 2022),
    )
    assert_same_rows(
        report(queries.component_trend_yearly, records + records[:1]).drop(
            "productMake", "productModel", "component"
        ),
        [(2019, 2, 0, None, 2), (2020, 3, 2, 0.5, 5), (2022, 1, 0, None, 6)],
    )


def test_snapshot_growth_skips_pulls_where_group_is_absent(report):
    records = [
        *[make_complaint()] * 3,
        make_complaint(pulled_on=FEB, components="SEATS"),
        make_complaint(pulled_on=MAR),
    ]
    growth_df = report(queries.complaint_snapshot_growth, records)
    assert_same_rows(
        growth_df.select(
            "components",
            "dateExtraction",
            "previous_extraction",
            "change",
            "change_per_day",
        ),
        [
            ("ENGINE", JAN, None, None, None),
            ("SEATS", FEB, None, None, None),
            ("ENGINE", MAR, JAN, -2, -2 / 59),
        ],
    )


def test_spike_must_strictly_exceed_three_times_trailing_12_month_mean(report):
    records = make_complaints(
        filing_month_group(12, 1, 2020),
        filing_month_group(3, 1, 2021),
        filing_month_group(3, 2, 2021),
        filing_month_group(2, 1, 2023),
    )
    assert_same_rows(
        report(queries.defect_spike_alerts, records).select(
            "filed_month", "complaints", "baseline"
        ),
        [(date(2020, 1, 1), 12, 0.0), (date(2021, 2, 1), 3, 0.25)],
    )


def test_defect_trend_includes_empty_months_and_corrects_for_ties(report):
    rising_groups = [filing_month_group(month, month, 2020) for month in range(1, 6)]
    other_groups = [
        filing_month_group(5, 1, 2020, components="SEATS"),
        filing_month_group(4, 2, 2020, components="HORN"),
    ]
    trends_df = report(
        queries.defect_trend_test,
        make_complaints(
            *rising_groups,
            *other_groups,
            filing_month_group(5, 3, 2020, products=VAN_PRODUCTS),
        ),
    )
    # The Mann-Kendall variance for five months is 5 * 4 * 15 / 18; four tied zeros reduce it by 4 * 3 * 13 / 18.
    expected = [
        (*ROVER, "ENGINE", 15, 5, 10, 9 / math.sqrt(300 / 18), "rising"),
        (*ROVER, "SEATS", 5, 5, -4, -3 / math.sqrt(144 / 18), "none"),
        (*VAN, "ENGINE", 5, 1, 0, 0.0, "none"),
    ]
    assert_same_rows(trends_df, expected)


def test_reporting_ratio_is_null_without_reports_for_other_models(report):
    van_groups = [
        component_group(1, "ENGINE", products=VAN_PRODUCTS),
        component_group(7, "SEATS", products=VAN_PRODUCTS),
    ]
    records = make_complaints(
        component_group(3, "ENGINE"),
        component_group(1, "HORN"),
        component_group(5, ""),
        *van_groups,
    )
    assert_same_rows(
        report(queries.component_reporting_ratio, records),
        [(*ROVER, "ENGINE", 3, 4, 1, 8, 6.0), (*VAN, "SEATS", 7, 8, 0, 4, None)],
    )


def test_top_components_break_ties_by_code_point(report):
    records = make_complaints(
        component_group(1, "a,E,D,C,B,Z, Z"),
        component_group(1, "Z"),
        component_group(1, None),
    )
    assert_same_rows(
        report(queries.top_components_per_model, records).select(
            "place", "component", "complaints", "share"
        ),
        [
            (1, "Z", 2, 1.0),
            (2, "B", 1, 0.5),
            (3, "C", 1, 0.5),
            (4, "D", 1, 0.5),
            (5, "E", 1, 0.5),
        ],
    )


def test_cooccurrence_flags_parts_of_a_split_component_name(report):
    records = make_complaints(
        component_group(2, "PETROL, FUEL"),
        component_group(1, "ENGINE,HORN,ENGINE"),
        component_group(1, "ENGINE"),
        component_group(1, ","),
    )
    assert_same_rows(
        report(queries.component_cooccurrence, records),
        [
            ("FUEL", "PETROL", 2, 2, 2, 2.0, True),
            ("ENGINE", "HORN", 1, 2, 1, 2.0, False),
        ],
    )


def test_harm_summary_attributes_full_counts_to_each_component_and_ignores_negatives(
    report,
):
    severe_group = component_group(
        1, "ENGINE,SEATS", crash=True, fire=True, numberOfInjuries=2
    )
    records = make_complaints(
        severe_group,
        component_group(1, "ENGINE", numberOfDeaths=1),
        component_group(2, "ENGINE", numberOfInjuries=-5),
    )
    assert_same_rows(
        report(queries.component_harm_summary, records),
        [(*ROVER, "ENGINE", 4, 1, 1, 2, 1, 0.5), (*ROVER, "SEATS", 1, 1, 1, 2, 0, 1.0)],
    )


def test_filing_delay_quantiles_interpolate_and_exclude_negative_delays(report):
    records = make_complaints(
        *(
            filing_month_group(1, 3, 2021, dateOfIncident=f"3/{day}/2021")
            for day in (15, 14, 11, 5, 16, 32)
        )
    )
    assert_same_rows(
        report(queries.filing_delay_quantiles, records),
        [("Acme, Inc.", 2021, 4, 2.5, 5.5, 9.1, 10)],
    )


def test_model_years_are_compared_at_same_vehicle_age(report):
    def incident_group(size, model_year, incident_year, **fields):
        return size, {
            "dateOfIncident": f"6/1/{incident_year}",
            "products": [make_product(productYear=model_year, **fields)],
        }

    included = [incident_group(2, "2020", 2020), incident_group(1, "2020", 2021)]
    included += [
        incident_group(1, "2021", 2020),
        incident_group(1, "2021", 2023),
        incident_group(1, "2023", 2023),
    ]
    excluded = [
        incident_group(1, "9999", 2021),
        incident_group(1, "2021", 2021, type="Tire"),
    ]
    by_age_df = report(
        queries.complaints_by_vehicle_age, make_complaints(*included, *excluded)
    )
    assert_same_rows(
        by_age_df.drop("productMake", "productModel"),
        [
            ("2020", 0, 2, 2, 0),
            ("2020", 1, 1, 3, 0),
            ("2021", 0, 1, 1, 2),
            ("2021", 2, 1, 2, 3),
            ("2023", 0, 1, 1, 0),
        ],
    )


def test_complaint_is_counted_once_per_matching_fuel_type(report):
    payloads = [
        {"make": " acme", "model": "Rover", "year": "2021", "fuelType": fuel}
        for fuel in ("Gas", "Gas", "Hybrid")
    ]
    vehicles = [response(VEHICLES, i, payload) for i, payload in enumerate(payloads)]
    records = make_complaints(
        component_group(1, "ENGINE,SEATS"),
        component_group(1, "ENGINE"),
        component_group(1, "HORN", products=VAN_PRODUCTS),
    )
    matched_rows = [
        (fuel, *rest)
        for fuel in ("Gas", "Hybrid")
        for rest in [("ENGINE", 2, 1.0), ("SEATS", 1, 0.5)]
    ]
    by_fuel_df = report(
        queries.complaints_by_fuel_type, records, vehicle_responses=vehicles
    )
    assert_same_rows(by_fuel_df, [*matched_rows, ("N/D", "HORN", 1, 1.0)])


def test_frequent_pairs_require_min_support_of_1_in_500_per_pull(report):
    records = make_complaints(
        component_group(997, "ENGINE"),
        component_group(2, "SEATS"),
        component_group(1, "HORN"),
        component_group(1, "HORN", pulled_on=FEB),
    )
    assert_same_rows(
        report(queries.frequent_model_components, records).drop(
            "productMake", "productModel"
        ),
        [(JAN, "ENGINE", 997, 1_000), (JAN, "SEATS", 2, 1_000), (FEB, "HORN", 1, 1)],
    )


def test_duplicate_cases_link_transitively_by_vin_and_date_or_summary(report):
    summary = "x" * 80
    complaint_fields = [
        {"vin": "V", "dateOfIncident": "1/2/2021"},
        {"vin": "V", "dateOfIncident": "01/02/2021", "summary": summary},
        {"summary": summary},
        {"summary": summary, "manufacturer": "Other"},
        *[{"vin": "", "dateOfIncident": "1/2/2021", "summary": summary[1:]}] * 2,
    ]
    assert_same_rows(
        report(
            queries.duplicate_complaint_cases,
            make_complaints(*((1, fields) for fields in complaint_fields)),
        ),
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)],
    )


def test_amendments_are_detected_against_previous_version(report):
    amended = make_complaint(summary="It stalled twice.", crash=True)
    records = [
        make_complaint(summary="It stalled."),
        amended,
        amended | {"pulled_on": MAR},
        amended | {"pulled_on": APR},
    ]
    assert_same_rows(
        report(queries.complaint_amendments, records), [(1, MAR, JAN, "crash,summary")]
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_withdrawal_requires_later_response_to_any_request_that_last_returned_the_complaint(
    report, direction
):
    occurrences = [
        (1, JAN, "ROVER"),
        (1, JAN, "VAN"),
        (2, JAN, "ROVER"),
        (3, JAN, "VAN"),
        (3, FEB, "COUPE"),
        (4, MAR, "VAN"),
        (4, APR, "VAN"),
    ]
    records = [
        make_complaint(odiNumber=odi_number, pulled_on=pull_date, req_model=model)
        for odi_number, pull_date, model in occurrences
    ]
    assert_same_rows(
        report(queries.withdrawn_complaints, records[::direction]),
        [(1, *VAN, "2021", JAN, MAR)],
    )


def test_fuel_economy_compares_only_consecutive_model_years(report):
    year_mpg_pairs = [
        ("2019", "20"),
        ("2019", "30"),
        ("2020", "27.5"),
        ("2020", "0"),
        ("2021", "n/a"),
        ("2022", "40"),
    ]
    payloads = [
        {"fuelType": "Gas", "vehicleClass": "Van", "year": year, "combinedMpg": mpg}
        for year, mpg in year_mpg_pairs
    ]
    vehicles = [response(VEHICLES, i, payload) for i, payload in enumerate(payloads)]
    assert_same_rows(
        report(fuel_economy_trend, [], vehicle_responses=vehicles + vehicles[:1]).drop(
            "fuelType", "vehicleClass"
        ),
        [(2019, 2, 25.0, None), (2020, 1, 27.5, 1.1), (2022, 1, 40.0, None)],
    )
