"""Tests for attributing connector count changes to their causes."""

from collections import Counter
from itertools import pairwise

from roadledger.operators.pulls import get_pull_dates
from roadledger.plans.stations.causes import change_causes
from roadledger.plans.stations.cleaning import CleaningRules, connector_history
from roadledger.sources.tables import read_table
from tests.builders import FEB, JAN, MAR, make_station, table
from tests.compare import assert_same_rows


def test_assigns_first_matching_cause_per_station(spark):
    def make_record(pull_date, station_id, *connector_types, **fields):
        return make_station(
            pulled_on=pull_date,
            id=station_id,
            ev_connector_types=list(connector_types),
            **fields
        )

    outliers = [
        make_record(pull_date, 99, "AC", ev_level2_evse_num=50.0)
        for pull_date in (JAN, FEB, MAR)
    ]
    missing_id = [
        make_record(JAN, None, "AC"),
        make_record(FEB, None, "AC", city="Bend"),
        make_record(FEB, None, "DC"),
    ]
    removed_then_added = [
        make_record(JAN, 1, "AC", "AC", None),
        make_record(MAR, 1, "AC"),
    ]
    duplicated = [
        make_record(FEB, 2, "DC"),
        make_record(FEB, 2, "DC"),
        make_record(MAR, 2, "DC"),
    ]
    validity_changed = [
        make_record(JAN, 3, "AC", country=None),
        make_record(FEB, 3, "AC"),
        make_record(MAR, 3, "AC", access_code=None),
    ]
    connector_added = [
        make_record(JAN, 4),
        make_record(FEB, 4, "AC"),
        make_record(MAR, 4, "AC"),
        make_record(MAR, 4, "DC", access_code=None),
    ]
    connector_changed = [
        make_record(JAN, 5, "AC"),
        make_record(FEB, 5, "ac"),
        make_record(MAR, 5, "ac"),
    ]
    rows = (
        outliers
        + missing_id
        + removed_then_added
        + duplicated
        + validity_changed
        + connector_added
        + connector_changed
    )
    assert_same_rows(
        change_causes(
            table(spark, "station_records", rows), CleaningRules(outlier_quantile=1.0)
        ),
        [
            (FEB, "DC", "no_id", JAN, 1, 0),
            (FEB, "AC", "removed", JAN, 0, 2),
            (FEB, "DC", "added", JAN, 1, 0),
            (FEB, "AC", "cleaning", JAN, 1, 0),
            (FEB, "AC", "revised", JAN, 1, 1),
            (FEB, "ac", "revised", JAN, 1, 0),
            (MAR, "AC", "no_id", FEB, 0, 1),
            (MAR, "DC", "no_id", FEB, 0, 1),
            (MAR, "AC", "added", FEB, 1, 0),
            (MAR, "AC", "cleaning", FEB, 0, 1),
        ],
    )


def test_causes_reconcile_with_connector_history(spark, tiny_dir):
    records_df = read_table(spark, tiny_dir, "station_records")
    totals = Counter()
    attributed_deltas = Counter()
    for row in connector_history(records_df).collect():
        totals[row.monthYearHistory, row.ev_connector_types] += row.numDifConnectors
    for row in change_causes(records_df).collect():
        attributed_deltas[row.pulled_on, row.ev_connector_types] += (
            row.gained - row.lost
        )
    pull_pairs = list(pairwise(get_pull_dates(records_df)))
    connector_types = {connector for _, connector in totals}
    expected_deltas = {
        (curr, connector): totals[curr, connector] - totals[prev, connector]
        for prev, curr in pull_pairs
        for connector in connector_types
    }
    assert any(expected_deltas.values()) and attributed_deltas == Counter(
        expected_deltas
    )
