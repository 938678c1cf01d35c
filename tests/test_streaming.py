"""Streams give the batch result, wherever batches are cut and however often the job is stopped."""

import pytest
from pyspark.errors import StreamingQueryException

from roadledger import sample_pull
from roadledger.plans.complaints.cleaning_sql import LANDED_COMPLAINT_COUNTS
from roadledger.plans.stations.cleaning_sql import CONNECTOR_HISTORY
from roadledger.schemas import COMPLAINTS
from roadledger.sinks.journal import Journal
from roadledger.sources.tables import stream_table
from roadledger.streaming import queries, queries_sql
from roadledger.streaming.complaints import ComplaintRegister
from roadledger.streaming.job import StreamJob
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    FEB,
    JAN,
    make_complaint,
    write_input_tables,
    response,
    make_station,
)
from tests.compare import assert_matches_sql, assert_same_rows

STREAM_REFERENCE_SQL = {
    sample_pull.stream_complaints_job: LANDED_COMPLAINT_COUNTS,
    queries.stream_connector_history: CONNECTOR_HISTORY,
    queries.stream_station_latest: queries_sql.LATEST_STATIONS,
    queries.stream_new_complaints: queries_sql.COMPLAINT_REGISTER,
    queries.stream_defect_windows: queries_sql.DEFECT_WINDOWS,
    queries.stream_fetch_health: queries_sql.FETCH_HEALTH,
}


def crash_after_each_batch(patched) -> None:
    """Stop at the worst moment: the batch is applied, but Spark has not noted that and will repeat it."""
    start = StreamJob.start

    def start_doomed(job, *arguments):
        apply = job._apply

        def apply_and_crash(batch, batch_id):
            apply(batch, batch_id)
            raise OSError("power cut")

        job._apply = apply_and_crash
        return start(job, *arguments)

    patched.setattr(StreamJob, "start", start_doomed)


@pytest.mark.parametrize(
    "query", STREAM_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_three_batches_and_a_crash_give_the_batch_result(
    spark, tmp_path, monkeypatch, query
):
    tables = generate_edge_case_tables(seed=2)
    output_dir = str(tmp_path / "output")

    def land_third(index: int) -> str:
        return write_input_tables(
            tmp_path / "data", **{name: rows[index::3] for name, rows in tables.items()}
        )

    data_dir = land_third(0)
    assert_matches_sql(
        query(spark, data_dir, output_dir), STREAM_REFERENCE_SQL[query], data_dir
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        crash_after_each_batch(patched)
        query(spark, land_third(1), output_dir)
    assert_matches_sql(
        query(spark, land_third(2), output_dir), STREAM_REFERENCE_SQL[query], data_dir
    )


def test_a_retry_replaces_an_answer_and_a_stale_one_does_not(spark, tmp_path):
    def counts_after(*responses):
        data_dir = write_input_tables(
            tmp_path / "data", complaint_responses=list(responses)
        )
        return queries.stream_complaints_job(spark, data_dir, str(tmp_path)).select(
            "components", "numComplaints"
        )

    def answer(response_id, component):
        return response(
            COMPLAINTS,
            response_id,
            [make_complaint(components=component)],
            request_id=1,
        )

    assert_same_rows(counts_after(answer(2, "ENGINE")), [("ENGINE", 1)])
    assert_same_rows(
        counts_after(answer(3, "SEATS"), response(COMPLAINTS, 4, "{", request_id=1)),
        [("SEATS", 1)],
    )
    assert_same_rows(
        counts_after(answer(1, "STALE"), answer(3, "SEATS")), [("SEATS", 1)]
    )
    quarantine = spark.read.parquet(
        str(next(tmp_path.glob("running_counts/*/quarantine")))
    )
    assert_same_rows(
        quarantine.select("response_id", "problem", "body"), [(4, "bad_json", "{")]
    )


def test_a_late_record_corrects_its_own_snapshot_only(spark, tmp_path):
    def history_after(*records):
        data_dir = write_input_tables(tmp_path / "data", station_records=list(records))
        return queries.stream_connector_history(spark, data_dir, str(tmp_path)).select(
            "monthYearHistory", "state"
        )

    pulls = [
        make_station(pulled_on=day, id=ports, ev_level2_evse_num=float(ports))
        for day in (JAN, FEB)
        for ports in (1, 9)
    ]
    assert_same_rows(history_after(*pulls), [(JAN, "OR"), (FEB, "OR")])
    february_files = sorted(tmp_path.glob(f"*/history/*={FEB}/*"))
    assert_same_rows(
        history_after(make_station(record_no=0, state="ME", access_code=None)),
        [(JAN, "ME"), (FEB, "OR")],
    )
    assert (
        february_files
        and sorted(tmp_path.glob(f"*/history/*={FEB}/*")) == february_files
    )


def test_a_running_job_merges_its_parts_and_sets_keyless_records_aside(spark, tmp_path):
    records = generate_edge_case_tables()["complaint_records"]
    for index in range(5):
        data_dir = write_input_tables(
            tmp_path / "data", complaint_records=records[index::5]
        )
    job = ComplaintRegister(spark, str(tmp_path / "job"), max_parts=2)
    running = job.start(
        stream_table(spark, data_dir, "complaint_records", files_per_batch=1),
        "100 milliseconds",
    )
    try:
        running.processAllAvailable()
    finally:
        running.stop()

    assert_matches_sql(job.read(), queries_sql.COMPLAINT_REGISTER, data_dir)
    notes = Journal(spark, str(tmp_path / "job")).read()
    assert notes["batch"] == 4 and len(notes["tables"]["register"]) <= 2
    keyless = [
        (record["record_no"], record["summary"])
        for record in records
        if record["odiNumber"] is None
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "job" / "quarantine")).select(
            "record_no", "summary"
        ),
        keyless,
    )
