"""Tests for station reports, using small synthetic datasets with hand-calculated results."""

from datetime import date

import pytest

from roadledger.errors import BadInputError
from roadledger.jobs.queries import stations_backfill
from roadledger.plans.stations import queries
from tests.builders import FEB, JAN, MAR, write_input_tables, make_station
from tests.compare import assert_same_rows

FIRST = date(2020, 6, 1)
SECOND = date(2022, 1, 9)
THIRD = date(2022, 12, 1)
FOURTH = date(2023, 12, 1)


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, records: query(
        spark, write_input_tables(tmp_path, station_records=records)
    )


@pytest.fixture(scope="module", params=["cleaned anew", "stored"])
def trend(request, spark, tmp_path_factory):
    """Return a function that runs a report on four pulls. The second pull produces no connector counts."""
    listings = [
        (FIRST, "OR", "Salem", ["AC"]),
        (THIRD, "OR", "Salem", ["AC", "AC", "DC"]),
        (THIRD, "ON", "Perth", ["AC"]),
        (FOURTH, "OR", "Salem", ["AC"] * 5),
        (FOURTH, "ME", "Saco", ["AC", "DC"]),
        (FOURTH, "OR", "Bend", ["NEW"]),
    ]
    records = [
        make_station(
            pulled_on=pull_date, state=state, city=city, ev_connector_types=types
        )
        for pull_date, state, city, types in listings
    ]
    # Add outliers so the port count filter drops these rows and keeps the others.
    records += [
        make_station(pulled_on=pull_date, ev_level2_evse_num=50.0)
        for pull_date in (FIRST, SECOND, THIRD, FOURTH)
    ]
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("pulls"), station_records=records
    )
    if request.param == "cleaned anew":
        return lambda query: query(spark, data_dir)
    stations_backfill(spark, data_dir, data_dir)
    return lambda query: query(
        spark, f"{data_dir}/nothing here", f"{data_dir}/connector_history"
    )


def test_city_trend_includes_added_and_removed_groups(trend):
    expected = [
        (SECOND, "Salem", "AC", FIRST, 0, 1, -1, -1.0),
        (THIRD, "Salem", "AC", SECOND, 2, 0, 2, None),
        (THIRD, "Salem", "DC", SECOND, 1, 0, 1, None),
        (THIRD, "Perth", "AC", SECOND, 1, 0, 1, None),
        (FOURTH, "Salem", "AC", THIRD, 5, 2, 3, 1.5),
        (FOURTH, "Salem", "DC", THIRD, 0, 1, -1, -1.0),
        (FOURTH, "Perth", "AC", THIRD, 0, 1, -1, -1.0),
        *(
            (FOURTH, *group, THIRD, 1, 0, 1, None)
            for group in [("Saco", "AC"), ("Saco", "DC"), ("Bend", "NEW")]
        ),
    ]
    assert_same_rows(
        trend(queries.connector_trend_by_city).drop("country", "state"), expected
    )


def test_previous_count_is_null_when_prior_year_has_no_pull(trend):
    expected = [
        (2020, "US", "AC", FIRST, 1, 1.0, None, None),
        (2022, "US", "AC", THIRD, 2, 2 / 3, None, None),
        (2022, "US", "DC", THIRD, 1, 1 / 3, None, None),
        (2022, "CA", "AC", THIRD, 1, 1.0, None, None),
        (2023, "US", "AC", FOURTH, 6, 0.75, 2, 2.0),
        (2023, "US", "DC", FOURTH, 1, 0.125, 1, 0.0),
        (2023, "US", "NEW", FOURTH, 1, 0.125, 0, None),
    ]
    assert_same_rows(trend(queries.connector_trend_yearly), expected)


def test_rollup_totals_are_correct_at_every_level(trend):
    salem_counts = [("AC", 2, 1, 2 / 3), ("DC", 1, 1, 1 / 3)]
    expected = [
        *(
            (*area, *counts)
            for area in [("state", "US", "OR"), ("country", "US", "*")]
            for counts in salem_counts
        ),
        *(
            (*area, "AC", 1, 1, 1.0)
            for area in [("state", "CA", "ON"), ("country", "CA", "*")]
        ),
        ("all", "*", "*", "AC", 3, 2, 0.75),
        ("all", "*", "*", "DC", 1, 1, 0.25),
    ]
    rollup_df = trend(queries.connector_share_rollup)
    assert_same_rows(
        rollup_df.filter(rollup_df.monthYearHistory == THIRD).drop("monthYearHistory"),
        expected,
    )


def test_growing_cities_look_back_365_days_and_break_ties_by_state(trend):
    expected = [
        ("US", 1, "ME", "Saco", 2, 0, 2),
        ("US", 2, "OR", "Salem", 5, 3, 2),
        ("US", 3, "OR", "Bend", 1, 0, 1),
    ]
    assert_same_rows(trend(queries.top_growing_cities), expected)


def test_rejects_directory_without_connector_history(spark, tmp_path):
    with pytest.raises(BadInputError, match="no connector history"):
        queries.top_growing_cities(spark, str(tmp_path), str(tmp_path))


def test_state_overwrite_propagates_nulls_but_fill_does_not(report):
    records = [
        make_station(state=None),
        make_station(state="ON"),
        make_station(state="ME"),
        make_station(state="ME", pulled_on=FEB),
    ]
    repairs_df = report(queries.city_state_repair, records).drop(
        "pulled_on", "city", "state"
    )
    expected = [
        (1, None, False, "ON", "US"),
        (2, None, True, "ON", "CA"),
        (3, None, True, "ME", "US"),
    ]
    assert_same_rows(repairs_df, [*expected, (4, "ME", False, "ME", "US")])


def test_port_threshold_is_interpolated_and_drops_all_rows_for_constant_column(report):
    records = [make_station(ev_level2_evse_num=ports) for ports in (1.0, 2.0, 3.9, 4.0)]
    records += [
        make_station(pulled_on=FEB, ev_level2_evse_num=ports)
        for ports in (None, float("inf"), -0.5)
    ]
    assert_same_rows(
        report(queries.port_outlier_threshold, records),
        [(JAN, 3.25, 3, 0, 1), (FEB, 0.0, 0, 3, 0)],
    )


def test_coverage_attributes_dropped_connectors_to_cleaning_rules(report):
    excluded_records = [
        make_station(id=3, access_code=None),
        make_station(id=4, country=None),
        make_station(id=5, fuel_type_code="LPG"),
    ]
    records = [
        make_station(),
        make_station(),
        make_station(id=2, ev_level2_evse_num=9.0, ev_connector_types=["AC", "DC"]),
        *excluded_records,
    ]
    assert_same_rows(
        report(queries.connector_count_coverage, records),
        [(JAN, "AC", 4, 1, 1, 2, 0.25), (JAN, "DC", 1, 0, 1, 0, 0.0)],
    )


def test_snapshot_diff_reports_returning_station_as_removed_then_added(report):
    baseline_records = [
        make_station(id=1),
        make_station(id=1, pulled_on=FEB, zip="new"),
        make_station(id=1, pulled_on=FEB, city="Stale"),
    ]
    changed_record = make_station(id=1, pulled_on=MAR, state=None, city="SALEM")
    assert_same_rows(
        report(
            queries.station_snapshot_diff,
            [
                *baseline_records,
                changed_record,
                make_station(id=2),
                make_station(id=2, pulled_on=MAR),
            ],
        ),
        [
            (FEB, 2, JAN, "removed", None),
            (MAR, 2, FEB, "added", None),
            (MAR, 1, FEB, "changed", "city,state"),
        ],
    )


def test_cohort_retention_uses_initial_fuel_type_and_counts_returning_stations(report):
    later_records = [
        make_station(id=1, pulled_on=MAR, fuel_type_code="LPG"),
        make_station(id=3, pulled_on=FEB, fuel_type_code=None),
    ]
    expected = [
        (JAN, "ELEC", JAN, 2, 2, 1.0),
        (JAN, "ELEC", FEB, 2, 0, 0.0),
        (JAN, "ELEC", MAR, 2, 1, 0.5),
    ]
    assert_same_rows(
        report(
            queries.station_cohort_retention,
            [
                make_station(id=1),
                make_station(id=2),
                make_station(id=None),
                *later_records,
            ],
        ),
        [*expected, (FEB, "N/D", FEB, 1, 1, 1.0), (FEB, "N/D", MAR, 1, 0, 0.0)],
    )


def test_openings_accumulate_over_gaps_and_skip_placeholders(report):
    open_dates = [
        "2018-01-01",
        "2021-12-31",
        "2021-02-03",
        "1900-01-01",
        "2021-02-30",
        None,
    ]
    records = [
        make_station(id=station_id, open_date=open_date)
        for station_id, open_date in enumerate(open_dates)
    ]
    records.append(
        make_station(id=2, pulled_on=FEB, open_date="2021-02-03", fuel_type_code="LPG")
    )
    assert_same_rows(
        report(queries.station_openings_by_year, records).drop("state"),
        [
            ("ELEC", 2018, 1, 1, 1.0),
            ("ELEC", 2021, 1, 2, 0.5),
            ("LPG", 2021, 1, 1, 0.5),
        ],
    )


def test_tied_networks_have_same_rank(report):
    listings = [("A", 2.9), ("A", -3.0), ("B", None), ("B", 40.0), (None, 1.0)]
    records = [
        make_station(id=n, ev_network=network, ev_level2_evse_num=ports)
        for n, (network, ports) in enumerate(listings)
    ]
    records[0]["ev_workplace_charging"] = True
    shares_df = report(
        queries.network_market_share,
        [*records, make_station(id=0), make_station(id=9, fuel_type_code="LPG")],
    )
    assert_same_rows(
        shares_df.drop("pulled_on", "state"),
        [("A", 2, 2, 1, 0.4, 1), ("B", 2, 40, 0, 0.4, 1), ("N/D", 1, 1, 0, 0.2, 3)],
    )
