"""Tests for batch job outputs, idempotency and recovery after an interrupted run."""

import logging

import pytest
from pyspark.sql.functions import col, when

from roadledger.errors import BadInputError, SchemaError
from roadledger.jobs import complaints, landing, queries, stations
from roadledger.jobs.counts import backfill
from roadledger.plans.complaints.cleaning import complaint_history
from roadledger.plans.stations.cleaning import (
    clean_stations,
    connector_history,
    landed_connector_counts,
)
from roadledger.schemas import (
    COMPLAINT_COUNTS,
    COMPLAINTS,
    STATION,
    STATION_CORE,
    STATIONS,
    struct,
)
from roadledger.sinks.journal import Journal
from roadledger.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    FEB,
    JAN,
    MAR,
    RUN_DATE,
    make_complaint,
    write_input_tables,
    make_product,
    response,
    make_station,
    table,
)
from tests.compare import assert_same_rows, read_csv_rows, collect_sorted_rows

OUTLIER_STATION = make_station(id=99, ev_level2_evse_num=50.0, zip="9")


def read_parquet(spark, path):
    return spark.read.parquet(str(path))


@pytest.mark.parametrize(
    "feed, export, content, complaint_about",
    [
        (
            STATIONS,
            stations.export_stations,
            "<html/>",
            "1 unusable stations responses",
        ),
        (
            STATIONS,
            stations.export_stations,
            [make_station(updated_at="noon"), OUTLIER_STATION],
            "1 malformed station dates",
        ),
        (
            COMPLAINTS,
            complaints.export_complaints,
            {},
            "1 unusable complaints responses",
        ),
        (
            COMPLAINTS,
            complaints.export_complaints,
            [make_complaint(dateOfIncident="")],
            "1 malformed complaint dates",
        ),
    ],
)
def test_strict_mode_fails_before_writing_csv(
    spark, tmp_path, feed, export, content, complaint_about
):
    with pytest.raises(BadInputError, match=complaint_about):
        export(
            table(spark, feed.table, [response(feed, 1, content)]),
            RUN_DATE,
            str(tmp_path),
            strict=True,
        )
    assert not list(tmp_path.glob("*.csv"))


def test_ingest_is_idempotent_per_run_date(spark, tmp_path):
    responses_df = table(
        spark,
        STATIONS.table,
        [
            response(STATIONS, 1, [make_station(ng_psi="3600")]),
            response(STATIONS, 2, None),
        ],
    )
    for run_date in (JAN, JAN, FEB):
        landing.ingest_stations(responses_df, run_date, str(tmp_path))
    raw_df = read_parquet(spark, tmp_path / "raw")
    assert set(STATION.names) < set(raw_df.columns)
    assert_same_rows(
        raw_df.select("pulled_on", "ng_psi"), [(JAN, "3600"), (FEB, "3600")]
    )
    assert_same_rows(
        read_parquet(spark, tmp_path / "quarantine").select("pulled_on", "response_id"),
        [(JAN, 2), (FEB, 2)],
    )


def test_json_ingest_with_inferred_schema_keeps_undocumented_fields(spark, tmp_path):
    (tmp_path / "saved").mkdir()
    record = dict.fromkeys(STATION_CORE.names) | {"id": "7", "canopy": True}
    (tmp_path / "saved" / "1.json").write_text(response(STATIONS, 1, [record])["body"])
    queries.stations_ingest(
        spark, f"{tmp_path}/saved", str(tmp_path), json_files=True, infer_schema=True
    )
    assert_same_rows(
        read_parquet(spark, tmp_path / "stations" / "raw").select(
            "request_id", "id", "canopy"
        ),
        [(1, 7, True)],
    )


def test_archiving_is_idempotent_and_preserves_connector_counts(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data_dir = write_input_tables(tmp_path, **generate_edge_case_tables())
    first_run, second_run = (
        collect_sorted_rows(
            queries.archive_landed_pull(spark, data_dir, data_dir, RUN_DATE)
        )
        for _ in range(2)
    )
    assert first_run == second_run and all(
        count == max_record_no - min_record_no + 1
        for _, count, min_record_no, max_record_no in first_run
    )

    pull_df = read_table(spark, data_dir, "station_records").filter(
        col("pulled_on") == RUN_DATE
    )
    expected_df = landed_connector_counts(
        read_table(spark, data_dir, STATIONS.table), RUN_DATE
    )
    assert_same_rows(connector_history(pull_df), expected_df)


def test_archive_pull_completes_partial_write(spark, tmp_path):
    existing_records = [
        make_station(record_no=7),
        make_station(id=10, record_no=8, pulled_on=RUN_DATE),
    ]
    data_dir = write_input_tables(tmp_path, station_records=existing_records)
    path = f"{data_dir}/station_records.parquet"
    Journal(spark, path).update(**{f"unfinished {RUN_DATE}": 8})

    responses_df = table(
        spark,
        STATIONS.table,
        [response(STATIONS, 1, [make_station(id=10), make_station(id=11)])],
    )
    pull_df = landing.archive_pull(
        responses_df,
        STATIONS,
        RUN_DATE,
        read_table(spark, data_dir, "station_records"),
        path,
    )
    assert_same_rows(pull_df.select("record_no", "id"), [(8, 10), (9, 11)])


@pytest.mark.parametrize(
    "schema", [None, STATIONS.fields(*make_station())], ids=["inferred", "declared"]
)
def test_schema_error_names_missing_core_field(spark, tmp_path, schema):
    responses_df = table(
        spark, STATIONS.table, [response(STATIONS, 1, [make_station()])]
    )
    with pytest.raises(SchemaError, match="station_phone"):
        landing.ingest_stations(responses_df, JAN, str(tmp_path), schema)


def test_each_pull_partition_is_written_with_its_retained_extra_columns(
    spark, tmp_path
):
    directions = ' Left, at the "Café"\r\nthen right '
    january_rows = [
        make_station(intersection_directions=directions, ng_psi="1"),
        OUTLIER_STATION,
    ]
    february_rows = [
        row | {"pulled_on": FEB, "zip": None}
        for row in (make_station(facility_type="MALL"), OUTLIER_STATION)
    ]
    records_df = table(
        spark,
        "station_records",
        [*january_rows, *february_rows, make_station(pulled_on=MAR)],
    )

    stations.export_archived_detail(records_df, str(tmp_path))
    january_csv, february_csv, march_csv = (
        read_csv_rows(tmp_path / "detail.csv" / f"pulled_on={pull_date}")
        for pull_date in (JAN, FEB, MAR)
    )
    assert list(january_csv[0])[18:] == ["zip", "intersection_directions"]
    assert january_csv[0]["intersection_directions"] == directions
    assert list(february_csv[0])[18:] == ["facility_type"] and march_csv == []

    stations.prune_archive(records_df, str(tmp_path))
    pruned_df = read_parquet(spark, tmp_path / "pruned" / f"pulled_on={FEB}")
    assert (
        pruned_df.columns == ["record_no", *STATION_CORE.names, "facility_type"]
        and pruned_df.count() == 2
    )


def test_archived_detail_reports_each_malformed_date_in_retained_records_once(
    spark, tmp_path
):
    # The malformed dates are synthetic test data.
    malformed_station = make_station(
        open_date="soon", updated_at="", ev_connector_types=["AC", "DC"]
    )
    retained_rows = [
        malformed_station,
        make_station(
            id=None, date_last_confirmed="2023-02-30", ev_connector_types=None
        ),
        make_station(),
    ]
    rejected_rows = [
        malformed_station,
        make_station(city=None, open_date="never"),
        {},
        OUTLIER_STATION | {"open_date": "later"},
    ]
    records_df = table(spark, "station_records", [*retained_rows, *rejected_rows])
    with pytest.raises(BadInputError, match="3 malformed"):
        stations.export_archived_detail(records_df, str(tmp_path), strict=True)
    assert not (tmp_path / "detail.csv").exists()

    detail_df = stations.export_archived_detail(records_df, str(tmp_path))
    cleaned_df = clean_stations(records_df)
    assert detail_df.dtypes == cleaned_df.dtypes
    assert_same_rows(detail_df, cleaned_df)
    assert len(read_csv_rows(tmp_path / "detail.csv" / f"pulled_on={JAN}")) == 4
    expected = [
        (1, 1, "open_date", "soon"),
        (1, 1, "updated_at", ""),
        (2, None, "date_last_confirmed", "2023-02-30"),
    ]
    assert_same_rows(
        read_parquet(spark, tmp_path / "malformed_dates").drop("monthYearHistory"),
        expected,
    )
    assert stations.export_archived_detail(
        records_df.limit(0), str(tmp_path / "empty"), strict=True
    ).isEmpty()


def test_rejected_and_retained_counts_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "station_records")
    rejects_df = stations.account_for_rejects(records_df, str(tmp_path))
    counts_df = read_parquet(spark, tmp_path / "reject_counts")
    assert_same_rows(
        counts_df.groupBy("pulled_on").sum("records"),
        records_df.groupBy("pulled_on").count(),
    )
    assert_same_rows(
        counts_df.filter("reason != 'kept'"),
        rejects_df.groupBy("pulled_on", "reason").count(),
    )
    assert rejects_df.drop("reason").exceptAll(records_df).isEmpty()


def test_rejects_preserve_raw_fields_with_null_and_duplicate_ids(spark, tmp_path):
    cases = [
        (make_station(zip="1", latitude=0.0), None),
        (
            make_station(zip="1", latitude=-0.0, ng_psi="3600", ev_pricing="free"),
            "duplicate",
        ),
        (make_station(zip="", latitude=0.0), None),
        (make_station(latitude=0.0), None),
        (make_station(id=None, zip="1", latitude=float("nan")), None),
        (make_station(id=None, zip="1"), "duplicate"),
        (make_station(city=None, zip="1", latitude=1.0), "bad_city"),
        (make_station(city=None, zip="1", latitude=1.0), "duplicate"),
        ({}, "no_access"),
        (OUTLIER_STATION, "outlier"),
        (OUTLIER_STATION | {"id": 98}, "outlier"),
    ]
    records_df = table(spark, "station_records", [record for record, _ in cases])
    raw_rows = records_df.orderBy("record_no").collect()
    expected = [(*row, reason) for row, (_, reason) in zip(raw_rows, cases) if reason]
    assert_same_rows(stations.account_for_rejects(records_df, str(tmp_path)), expected)


def test_validation_findings_include_invalid_value(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "data",
        station_records=[make_station(station_phone="12345", ev_level2_evse_num=1.5)],
        complaint_records=[make_complaint(dateComplaintFiled="4/9/21")],
    )
    queries.station_field_validation(spark, data_dir, str(tmp_path))
    queries.complaint_validation(spark, data_dir, str(tmp_path))
    findings_dfs = [
        read_parquet(spark, tmp_path / name).select("problem", "value")
        for name in ("station_findings", "complaint_findings")
    ]
    assert_same_rows(
        findings_dfs[0].union(findings_dfs[1]),
        [("phone", "12345"), ("ports", "1.5"), ("filed_date", "4/9/21")],
    )


def test_backfill_resumes_and_reprocesses_only_pending_or_requested_pulls(
    spark, tmp_path
):
    records_df = table(
        spark,
        "complaint_records",
        [make_complaint(pulled_on=pull_date) for pull_date in (JAN, FEB, MAR)],
    )
    attempted_dates = []

    def flaky_count(pull_df):
        attempted_dates.append(pull_df.first().pulled_on)
        if attempted_dates == [JAN, FEB]:
            raise OSError("power cut")
        return complaint_history(pull_df)

    def run_backfill(archive_df, **options):
        return backfill(
            archive_df,
            flaky_count,
            COMPLAINT_COUNTS,
            str(tmp_path),
            pulls_per_step=1,
            **options,
        )

    with pytest.raises(OSError):
        run_backfill(records_df)
    january_files = sorted((tmp_path / f"dateExtraction={JAN}").iterdir())
    assert_same_rows(run_backfill(records_df), complaint_history(records_df))
    assert attempted_dates == [JAN, FEB, FEB, MAR]

    corrected_df = records_df.withColumn(
        "components", when(col("pulled_on") != MAR, "SEATS")
    )
    history_df = run_backfill(corrected_df, redo=[FEB, MAR])
    assert_same_rows(
        history_df.select("dateExtraction", "components"),
        [(JAN, "ENGINE"), (FEB, "SEATS")],
    )
    assert sorted((tmp_path / f"dateExtraction={JAN}").iterdir()) == january_files
