"""Tests that incrementally updated tables match a full rebuild despite reruns, failures and out-of-order pulls."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import coalesce, col, raise_error

from roadledger.errors import BadInputError
from roadledger.jobs import queries_sql
from roadledger.jobs.masters import (
    ComplaintMaster,
    ComponentCounts,
    StationMaster,
    StationVersions,
)
from roadledger.operators.pulls import filter_by_pulls, get_pull_dates
from roadledger.schemas import COMPLAINTS
from roadledger.sinks.journal import Journal
from roadledger.sources.tables import read_table
from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    RUN_DATE,
    make_complaint,
    make_product,
    response,
    make_station,
    table,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows


def test_station_master_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "station_records")
    pull_dates = get_pull_dates(records_df)
    master = StationMaster(spark, str(tmp_path))
    for batch_dates in (pull_dates[-1:], pull_dates[:3], pull_dates[2:]):
        master.merge(filter_by_pulls(records_df, batch_dates))
    assert_matches_sql(master.read(), queries_sql.STATION_MASTER, awkward_dir)
    null_key_df = master.records_without_key()
    assert_same_rows(
        null_key_df.select("record_no"),
        records_df.filter("id IS NULL").select("record_no"),
    )


def test_failed_merge_leaves_master_unchanged(spark, tmp_path):
    master = StationMaster(spark, str(tmp_path))
    master.merge(table(spark, "station_records", [make_station()]))
    original_rows = collect_sorted_rows(master.read())
    updates_df = table(
        spark, "station_records", [make_station(id=2, pulled_on=FEB)]
    ).repartition(2)
    with pytest.raises(Exception, match="power cut"):
        master.merge(
            updates_df.withColumn("city", coalesce(raise_error("power cut"), "city"))
        )
    assert_same_rows(StationMaster(spark, str(tmp_path)).read(), original_rows)


def test_scd2_versions_close_when_station_changes_or_is_missing(spark, tmp_path):
    unchanged_rows = [
        make_station(id=1, pulled_on=pull_date, city=str(pull_date))
        for pull_date in (JAN, FEB, MAR, APR)
    ]
    intermittent_rows = [
        make_station(id=2, pulled_on=pull_date) for pull_date in (JAN, MAR)
    ]
    changed_rows = [
        make_station(id=3, pulled_on=pull_date, status_code=code)
        for pull_date, code in zip((JAN, FEB, MAR, APR), "PEEP")
    ]
    records_df = table(
        spark, "station_records", unchanged_rows + intermittent_rows + changed_rows
    )
    versions = StationVersions(spark, str(tmp_path))
    for pull_date in (JAN, FEB, FEB, APR):
        versions.extend(records_df.filter(col("pulled_on") <= pull_date))

    expected = [
        (1, JAN, None),
        (2, JAN, FEB),
        (2, MAR, APR),
        (3, JAN, FEB),
        (3, FEB, APR),
        (3, APR, None),
    ]
    assert_same_rows(versions.read().select("id", "valid_from", "valid_to"), expected)
    assert_same_rows(
        versions.as_of(FEB).select("id", "status_code"), [(1, None), (3, "E")]
    )
    with pytest.raises(BadInputError, match="older"):
        versions.extend(
            table(
                spark,
                "station_records",
                [make_station(pulled_on=MAR + timedelta(days=1))],
            )
        )


def test_complaint_master_merge_is_idempotent(spark, tmp_path):
    products = [make_product(), make_product(type="Tire")]
    archived_rows = [
        make_complaint(odiNumber=1),
        make_complaint(odiNumber=2, vin="V"),
        make_complaint(odiNumber=3, products=products),
    ]
    landed_rows = [
        make_complaint(odiNumber=1),
        make_complaint(odiNumber=2),
        make_complaint(odiNumber=3, products=products[::-1]),
    ]
    landed_rows += [
        make_complaint(odiNumber=5),
        make_complaint(odiNumber=5, vin="LATER"),
        make_complaint(odiNumber=None),
    ]
    responses_df = table(
        spark,
        COMPLAINTS.table,
        [response(COMPLAINTS, 1, landed_rows), response(COMPLAINTS, 2, "")],
    )
    master = ComplaintMaster(spark, str(tmp_path))
    master.start_from(
        table(spark, "complaint_records", [*archived_rows, make_complaint(odiNumber=4)])
    )

    master.merge(responses_df, RUN_DATE)
    expected_outcomes = enumerate(
        ["unchanged", "updated", "updated", "retained", "inserted"], 1
    )
    assert_same_rows(
        master.read_with_outcomes()
        .filter("vin IS NULL")
        .select("odiNumber", "outcome"),
        expected_outcomes,
    )
    first_merge_rows = collect_sorted_rows(master.read())
    master.merge(responses_df, RUN_DATE)
    assert_same_rows(master.read(), first_merge_rows)
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("quarantine", "landed_without_key")
    ] == [1, 1]


def test_incremental_counts_match_full_recompute_with_out_of_order_pulls(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "complaint_records")
    first_date, second_date, third_date = get_pull_dates(records_df)
    for batch_dates in ([first_date], [third_date], [second_date, third_date]):
        ComponentCounts(spark, str(tmp_path)).refresh(
            filter_by_pulls(records_df, batch_dates)
        )
    counts = ComponentCounts(spark, str(tmp_path))
    assert counts.pulls == [first_date, second_date, third_date]
    assert_matches_sql(counts.read(), queries_sql.COMPONENT_COUNTS, awkward_dir)


def test_amended_complaint_updates_counts_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_, **__):
        raise OSError("power cut")

    counts = ComponentCounts(spark, str(tmp_path))
    counts.refresh(table(spark, "complaint_records", [make_complaint()]))
    amended_df = table(
        spark, "complaint_records", [make_complaint(pulled_on=FEB, components="SEATS")]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "update", simulate_failure)
        counts.refresh(amended_df)
    assert_same_rows(counts.read().select("component", "complaints"), [("ENGINE", 1)])
    for _ in range(2):
        counts.refresh(amended_df)
    assert_same_rows(counts.read().select("component", "complaints"), [("SEATS", 1)])
