"""Tests that incremental jobs handle late records, avoid unnecessary rewrites and resume after a failure."""

import pytest

from roadledger.jobs import counts, queries
from roadledger.jobs.masters import StationMaster
from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    make_complaint,
    write_input_tables,
    make_station,
    table,
)
from tests.compare import assert_same_rows, collect_sorted_rows

PULLS = (JAN, FEB, MAR, APR)


@pytest.fixture
def data_dir(tmp_path):
    stations = [
        make_station(id=ports, pulled_on=pull_date, ev_level2_evse_num=float(ports))
        for pull_date in PULLS
        for ports in (1, 9)
    ]
    stations += [
        make_station(id=5, pulled_on=pull_date) for pull_date in (JAN, MAR, APR)
    ]
    complaints = [make_complaint(pulled_on=pull_date) for pull_date in PULLS]
    return write_input_tables(
        tmp_path / "data", station_records=stations, complaint_records=complaints
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.complaint_counts_refresh,
        queries.station_version_history,
        queries.station_master_upsert,
        queries.approx_distinct_complaints,
        queries.stations_backfill,
        queries.complaints_backfill,
    ],
)
def test_rerun_after_late_records_matches_fresh_run(spark, data_dir, tmp_path, job):
    incremental_dir = tmp_path / "kept"
    before = collect_sorted_rows(job(spark, data_dir, str(incremental_dir)))
    late_fields = {"record_no": 100, "pulled_on": FEB}
    write_input_tables(
        tmp_path / "data",
        station_records=[
            make_station(id=5, **late_fields),
            make_station(id=6, **late_fields | {"record_no": 101}),
        ],
    )
    write_input_tables(
        tmp_path / "data",
        complaint_records=[make_complaint(odiNumber=2, **late_fields)],
    )

    after = collect_sorted_rows(job(spark, data_dir, str(incremental_dir)))
    assert (
        before
        != after
        == collect_sorted_rows(job(spark, data_dir, str(tmp_path / "fresh")))
    )
    files = sorted(incremental_dir.rglob("*"))
    assert (
        collect_sorted_rows(job(spark, data_dir, str(incremental_dir))) == after
        and sorted(incremental_dir.rglob("*")) == files
    )


def test_late_batch_adds_to_quarantine_without_duplicates(spark, tmp_path):
    master = StationMaster(spark, str(tmp_path))
    for record_numbers in ([1], [2], [1, 2]):
        master.merge(
            table(
                spark,
                "station_records",
                [
                    make_station(id=None, record_no=record_no)
                    for record_no in record_numbers
                ],
            )
        )
    assert_same_rows(master.records_without_key().select("record_no"), [(1,), (2,)])


@pytest.mark.parametrize(
    "job", [queries.stations_backfill, queries.complaints_backfill]
)
def test_resumed_backfill_skips_completed_snapshots(
    spark, data_dir, tmp_path, monkeypatch, job
):
    attempted_batches = []
    replace_snapshots = counts.replace_snapshots

    def fail_on_second_call(df, history, path, days):
        attempted_batches.append(days)
        if len(attempted_batches) == 2:
            raise OSError("power cut")
        replace_snapshots(df, history, path, days)

    monkeypatch.setattr(counts, "replace_snapshots", fail_on_second_call)
    with pytest.raises(OSError):
        job(spark, data_dir, str(tmp_path))
    assert job(spark, data_dir, str(tmp_path)).count() == len(PULLS)
    assert attempted_batches[0] == [JAN, FEB] and sum(attempted_batches[2:], []) == [
        MAR,
        APR,
    ]
