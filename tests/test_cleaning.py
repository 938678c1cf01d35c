"""Tests for the station and complaint cleaning rules, with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from roadledger.errors import SchemaError
from roadledger.plans.complaints.cleaning import clean_complaints, complaint_history
from roadledger.plans.stations.cleaning import (
    CleaningRules,
    clean_stations,
    connector_history,
    screen_records,
)
from roadledger.schemas import COMPLAINT_COUNTS, STATION_CORE
from roadledger.sources.tables import read_table
from tests.builders import FEB, JAN, make_complaint, make_product, make_station, table
from tests.compare import assert_same_rows

# With the threshold at the maximum port count, this station is the only outlier.
OUTLIER_STATION = make_station(id=99, city="Bigtown", ev_level2_evse_num=50.0)
MAX_QUANTILE_RULES = CleaningRules(outlier_quantile=1.0)


def make_stations_df(spark, *records):
    return table(spark, "station_records", list(records))


def test_rejection_reason_is_first_failed_rule(spark):
    records_df = make_stations_df(
        spark,
        make_station(id=1),
        make_station(id=2, city="Nowhere", state=None, access_code=None),
        make_station(id=3, city="Nowhere"),
        make_station(id=4, city="12 Main St", access_code=None),
        make_station(id=5, city="x٣"),
        make_station(id=6, city=None),
        make_station(id=7, fuel_type_code="CNG"),
        OUTLIER_STATION | {"fuel_type_code": "CNG"},
    )
    reasons = [
        None,
        "no_state",
        "no_state",
        "no_access",
        "bad_city",
        "bad_city",
        "not_electric",
        "outlier",
    ]
    screened_df = screen_records(records_df, ["id"], MAX_QUANTILE_RULES)
    assert_same_rows(
        screened_df.select("id", "reason"), zip([1, 2, 3, 4, 5, 6, 7, 99], reasons)
    )


@pytest.mark.parametrize(
    "overwrite, expected",
    [
        (True, [("US", "OR", 2), ("CA", "OR", 1)]),
        (False, [("US", "OR", 2), ("CA", "ON", 1)]),
    ],
)
def test_country_is_corrected_before_state(spark, overwrite, expected):
    records_df = make_stations_df(
        spark,
        make_station(id=1),
        make_station(id=2, state="ON"),
        make_station(id=3, state=None),
        OUTLIER_STATION,
    )
    counts_df = connector_history(
        records_df, CleaningRules(overwrite_state=overwrite, outlier_quantile=1.0)
    )
    assert_same_rows(counts_df.select("country", "state", "numDifConnectors"), expected)


def test_outlier_threshold_includes_other_fuels_and_excludes_duplicates(spark):
    electric = [
        make_station(id=ports, ev_level2_evse_num=float(ports))
        for ports in (1, 2, 3, 4)
    ]
    other_fuels = [
        make_station(id=n, fuel_type_code="CNG", ev_level2_evse_num=None, pulled_on=FEB)
        for n in range(10, 15)
    ]
    records_df = make_stations_df(
        spark,
        *electric,
        *[electric[0]] * 9,
        *(row | {"pulled_on": FEB} for row in electric),
        *other_fuels
    )
    assert_same_rows(
        clean_stations(records_df).select("monthYearHistory", "id"),
        [(JAN, 1), (JAN, 2), (JAN, 3), (FEB, 1)],
    )


def test_deduplication_ignores_dropped_columns(spark):
    near_duplicates = [
        make_station(ev_pricing="free", ng_psi="1", latitude=math.nan),
        make_station(ev_pricing="paid", ng_psi="2"),
    ]
    pricing_sparse = [
        *near_duplicates,
        OUTLIER_STATION,
        OUTLIER_STATION,
        OUTLIER_STATION,
    ]
    pricing_half_filled = [
        row | {"pulled_on": FEB}
        for row in (*near_duplicates, OUTLIER_STATION, OUTLIER_STATION)
    ]
    counts_df = connector_history(
        make_stations_df(spark, *pricing_sparse, *pricing_half_filled),
        MAX_QUANTILE_RULES,
    )
    assert_same_rows(
        counts_df.select("monthYearHistory", "numDifConnectors"), [(JAN, 1), (FEB, 2)]
    )


def test_station_detail_fills_defaults_and_keeps_rows_excluded_from_counts(spark):
    sparse_station = make_station(
        ev_connector_types=[], ev_level2_evse_num=2.7, open_date="soon"
    )
    records_df = make_stations_df(
        spark,
        sparse_station,
        make_station(id=2, country=None),
        make_station(id=3, ev_connector_types=["DC", "DC", None]),
        OUTLIER_STATION,
    )
    detail_df = clean_stations(records_df, MAX_QUANTILE_RULES)
    expected_row = (
        "N/D",
        date(1900, 1, 1),
        None,
        datetime(1900, 1, 1),
        2,
        False,
        "N/D",
        "N/D",
        "000-000-0000",
        None,
    )
    assert_same_rows(
        detail_df.filter("id = 1").select(STATION_CORE.names[6:]), [expected_row]
    )
    assert detail_df.count() == 5
    assert_same_rows(
        connector_history(records_df, MAX_QUANTILE_RULES),
        [(JAN, "ELEC", "US", "OR", "Salem", "DC", 2)],
    )


def test_only_core_columns_are_required(spark):
    core_df = make_stations_df(spark, make_station(), OUTLIER_STATION).select(
        "record_no", "pulled_on", *STATION_CORE.names
    )
    assert clean_stations(core_df).count() == 1
    with pytest.raises(SchemaError, match="access_code"):
        clean_stations(core_df.drop("access_code"))


def test_connector_counts_do_not_depend_on_partitioning(spark, awkward_dir):
    records_df = read_table(spark, awkward_dir, "station_records")
    assert_same_rows(
        connector_history(records_df.repartition(7)), connector_history(records_df)
    )


def test_complaints_are_counted_per_product_entry_and_component(spark):
    products = [
        make_product(),
        make_product(),
        make_product(productYear="2019"),
        make_product(productModel="rover"),
        None,
    ]
    records_df = table(
        spark,
        "complaint_records",
        [make_complaint(components="FUEL SYSTEM,\tGASOLINE ,", products=products)],
    )
    counts_df = complaint_history(records_df)
    assert counts_df.columns == COMPLAINT_COUNTS.schema.names
    expected = [
        (year, component, n)
        for year, n in (("2021", 2), ("2019", 1))
        for component in ("FUEL SYSTEM", "GASOLINE", "")
    ]
    assert_same_rows(
        counts_df.select("productYear", "components", "numComplaints"), expected
    )


def test_null_keys_are_kept_in_complaint_detail_but_excluded_from_counts(spark):
    records_df = table(
        spark,
        "complaint_records",
        [
            make_complaint(
                odiNumber=1,
                dateOfIncident="2/30/2021",
                products=[make_product(manufacturer="Plant")],
            ),
            make_complaint(odiNumber=2, manufacturer=None),
            make_complaint(odiNumber=3, products=[make_product(productYear=None)]),
            make_complaint(odiNumber=4, components=None),
            make_complaint(odiNumber=5, products=[]),
        ],
    )
    assert_same_rows(
        clean_complaints(records_df).select("odiNumber", "dateOfIncident"),
        [(1, None), (2, None), (3, None)],
    )
    assert_same_rows(
        complaint_history(records_df),
        [("Acme, Inc.", "ACME", "ROVER", "2021", "ENGINE", 1, JAN)],
    )
