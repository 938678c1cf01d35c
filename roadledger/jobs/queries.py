"""Entry points that run each job on a data folder and return its main result.

Files are written to `output_dir`, or to a new folder under the session's shared folder. Each job uses its own
subfolders, so jobs can share an output folder. A landed pull is dated `run_date`, which defaults to today.
"""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit
from pyspark.sql.types import StructType

from roadledger.jobs import complaints, landing, masters, stations
from roadledger.jobs.catch_up import catch_up, summarise_loaded_snapshots
from roadledger.jobs.counts import (
    PULLS_PER_STEP,
    ExportResult,
    backfill,
    read_exported_detail,
)
from roadledger.jobs.scheduled import Schedule
from roadledger.operators.pulls import resolve_run_date
from roadledger.plans.complaints.cleaning import (
    complaint_history,
    landed_complaint_counts,
)
from roadledger.plans.complaints.quality import find_record_violations
from roadledger.plans.complaints.sketches import (
    SKETCH_TABLE,
    estimate_distinct_complaints,
    pull_summaries,
)
from roadledger.plans.complaints.vehicles import known_vehicles
from roadledger.plans.feeds.outcomes import get_last_attempts
from roadledger.plans.feeds.undocumented import count_undocumented_values
from roadledger.plans.stations.cleaning import (
    connector_history,
    dedup_records,
    landed_connector_counts,
)
from roadledger.plans.stations.quality import find_field_violations
from roadledger.plans.vehicles.economy import vehicle_documents, vehicle_table
from roadledger.schemas import (
    COMPLAINT,
    COMPLAINT_COUNTS,
    COMPLAINTS,
    CONNECTOR_COUNTS,
    STATION,
    STATION_CORE,
    STATION_CURRENT,
    STATIONS,
    Feed,
    with_other_fields,
)
from roadledger.sinks.parquet import write_table
from roadledger.sources.files import read_json_responses
from roadledger.sources.http import COMPLAINTS_URL, Fetcher
from roadledger.sources.tables import read_responses, read_table, table_path
from roadledger.workspace import resolve_output_folder, run_concurrently


def _apply_incrementally(
    apply: Callable[[DataFrame], None], applied_pulls: list[date], records: DataFrame
) -> None:
    """Apply the records to a stored table. A new table is initialized from the earlier pulls before the latest is applied."""
    if not applied_pulls:
        apply(
            records.filter(
                col("pulled_on") < records.agg(F.max("pulled_on")).first()[0]
            )
        )
    apply(records)


def complaint_request_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_url: str = COMPLAINTS_URL,
    planned_at: datetime | None = None,
) -> DataFrame:
    """Plan the next complaint pull: one request per vehicle found in past requests, complaints or fuel-economy data.

    Nothing is fetched. The subfolder `next_pull` of the output is a data folder that `live_feed_fetch` can read.
    """
    vehicles = known_vehicles(
        read_table(spark, data_dir, "complaint_records"),
        read_table(spark, data_dir, "complaint_responses"),
        vehicle_table(
            vehicle_documents(read_table(spark, data_dir, "vehicle_responses"))
        ),
    )
    previous_plan = read_table(spark, data_dir, "planned_requests")
    folder = resolve_output_folder(spark, output_dir)
    return landing.plan_complaint_pull(
        vehicles, previous_plan, f"{folder}/next_pull", base_url, planned_at
    )


def live_feed_fetch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetcher: Fetcher = Fetcher(),
) -> DataFrame:
    """Send every planned request, land the responses and return the last attempt for each request."""
    planned = read_table(spark, data_dir, "planned_requests")
    return get_last_attempts(
        landing.land_pull(planned, resolve_output_folder(spark, output_dir), fetcher)
    )


def requests_to_retry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan retries for an interrupted pull and return each request without a usable response, with the reason."""
    planned = read_table(spark, data_dir, "planned_requests")
    retry_plan = landing.plan_retries(
        planned,
        read_responses(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )
    return retry_plan.drop("planned_at")


def _read_landed_responses(
    spark: SparkSession, data_dir: str, feed: Feed, json_files: bool
) -> DataFrame:
    return (
        read_json_responses(spark, data_dir, feed)
        if json_files
        else read_table(spark, data_dir, feed.table)
    )


def stations_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    strict: bool = False,
    json_files: bool = False,
    infer_schema: bool = False,
) -> DataFrame:
    """Parse landed station responses into a raw table and return its ordering columns and core fields."""
    responses = _read_landed_responses(spark, data_dir, STATIONS, json_files)
    folder = resolve_output_folder(spark, output_dir)
    schema = None if infer_schema else STATION
    raw = landing.ingest_stations(
        responses, resolve_run_date(run_date), f"{folder}/stations", schema, strict
    )
    return raw.select("request_id", "position", "response_id", *STATION_CORE.names)


def complaints_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    strict: bool = False,
    json_files: bool = False,
) -> DataFrame:
    """Parse landed complaint responses into a raw table and return it with `product_count` in place of `products`."""
    responses = _read_landed_responses(spark, data_dir, COMPLAINTS, json_files)
    folder = resolve_output_folder(spark, output_dir)
    raw = landing.ingest_complaints(
        responses, resolve_run_date(run_date), f"{folder}/complaints", strict=strict
    )
    return raw.withColumn("product_count", array_size("products")).drop("products")


def archive_landed_pull(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Archive the landed stations and complaints as the next pull; return each feed's row count and `record_no` range.

    If `output_dir` is the data folder itself, the pull is added to the archive, and all reports include it.
    """
    folder, run_date = resolve_output_folder(spark, output_dir), resolve_run_date(
        run_date
    )

    def archive_feed(feed: Feed, table_name: str) -> DataFrame:
        responses = read_table(spark, data_dir, feed.table)
        archived = read_table(spark, data_dir, table_name)
        pull = landing.archive_pull(
            responses, feed, run_date, archived, table_path(folder, table_name)
        )
        return pull.select(
            lit(feed.name).alias("feed"),
            count("*").alias("records"),
            F.min("record_no").alias("first_record_no"),
            F.max("record_no").alias("last_record_no"),
        )

    station_summary, complaint_summary = run_concurrently(
        spark,
        lambda: archive_feed(STATIONS, "station_records"),
        lambda: archive_feed(COMPLAINTS, "complaint_records"),
    )
    return station_summary.union(complaint_summary)


def vehicle_economy_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse landed fuel-economy documents into a typed table with one row per vehicle."""
    responses = read_table(spark, data_dir, "vehicle_responses")
    folder = resolve_output_folder(spark, output_dir)
    return landing.ingest_vehicles(
        responses, resolve_run_date(run_date), f"{folder}/fuel_economy", strict
    )


def undocumented_fields_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export both feeds' detail including undocumented fields, and count those fields' values in the CSV files."""
    folder, run_date = resolve_output_folder(spark, output_dir), resolve_run_date(
        run_date
    )

    def export_and_count(
        feed: Feed, export: Callable[..., ExportResult], id_column: str
    ) -> DataFrame:
        responses = read_table(spark, data_dir, feed.table)
        feed_folder = f"{folder}/{feed.name}"
        export(
            responses,
            run_date,
            feed_folder,
            strict,
            schema=with_other_fields(feed.record),
        )
        value_counts = count_undocumented_values(
            read_exported_detail(spark, feed_folder), id_column
        )
        return value_counts.select(lit(feed.name).alias("feed"), "*")

    station_value_counts, complaint_value_counts = run_concurrently(
        spark,
        lambda: export_and_count(STATIONS, stations.export_stations, "id"),
        lambda: export_and_count(COMPLAINTS, complaints.export_complaints, "odiNumber"),
    )
    return station_value_counts.union(complaint_value_counts)


def stations_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: tuple[date, ...] = (),
    pulls_per_step: int = PULLS_PER_STEP,
) -> DataFrame:
    """Rebuild the history of connector counts per city from every archived pull."""
    records = read_table(spark, data_dir, "station_records")
    folder = resolve_output_folder(spark, output_dir)
    return stations.backfill_connector_counts(
        records, f"{folder}/connector_history", redo, pulls_per_step
    )


def complaints_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: tuple[date, ...] = (),
    pulls_per_step: int = PULLS_PER_STEP,
) -> DataFrame:
    """Rebuild the history of complaint counts per component from every archived pull."""
    records = read_table(spark, data_dir, "complaint_records")
    folder = resolve_output_folder(spark, output_dir)
    return backfill(
        records,
        complaint_history,
        COMPLAINT_COUNTS,
        f"{folder}/complaint_history",
        redo,
        pulls_per_step,
    )


def stations_detail_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export each archived pull's cleaned electric stations as CSV, one row per connector."""
    records = read_table(spark, data_dir, "station_records")
    detail = stations.export_archived_detail(
        records, f"{resolve_output_folder(spark, output_dir)}/archived_stations", strict
    )
    return detail.select("record_no", "monthYearHistory", *STATION_CORE.names)


def complaints_detail_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the archived complaints as CSV, one row per requested product and component."""
    records = read_table(spark, data_dir, "complaint_records")
    return complaints.export_archived_detail(
        records,
        f"{resolve_output_folder(spark, output_dir)}/archived_complaints",
        strict,
    )


def complaint_counts_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the complaint detail and recompute the counts from those files alone."""
    folder = resolve_output_folder(spark, output_dir)
    complaints_detail_export(spark, data_dir, folder)
    return complaints.recount_exported_detail(spark, f"{folder}/archived_complaints")


def station_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the station pulls into a master table of latest records, marking delisted stations as inactive."""
    master = masters.StationMaster(
        spark, f"{resolve_output_folder(spark, output_dir)}/station_master"
    )
    _apply_incrementally(
        master.merge, master.pulls, read_table(spark, data_dir, "station_records")
    )
    return master.read()


def station_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history table, with validity dates, from the station pulls."""
    versions = masters.StationVersions(
        spark, f"{resolve_output_folder(spark, output_dir)}/station_versions"
    )
    _apply_incrementally(
        versions.extend, versions.pulls, read_table(spark, data_dir, "station_records")
    )
    return versions.read()


def complaint_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Upsert the landed complaints into the master table, which the first run builds from the archive."""
    master = masters.ComplaintMaster(
        spark, f"{resolve_output_folder(spark, output_dir)}/complaint_master"
    )
    master.start_from(read_table(spark, data_dir, "complaint_records"))
    master.merge(
        read_table(spark, data_dir, "complaint_responses"), resolve_run_date(run_date)
    )
    output_columns = [
        "odiNumber",
        "manufacturer",
        "dateComplaintFiled",
        "components",
        "summary",
        "outcome",
    ]
    return master.read_with_outcomes().select(*output_columns)


def complaint_counts_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the distinct complaint counts per product and component."""
    counts = masters.ComponentCounts(
        spark, f"{resolve_output_folder(spark, output_dir)}/component_counts"
    )
    _apply_incrementally(
        counts.refresh, counts.pulls, read_table(spark, data_dir, "complaint_records")
    )
    return counts.read()


def approx_distinct_complaints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a small sketch per make and pull, and estimate distinct complaints from all stored sketches."""
    records = read_table(spark, data_dir, "complaint_records")
    folder = resolve_output_folder(spark, output_dir)
    return estimate_distinct_complaints(
        backfill(records, pull_summaries, SKETCH_TABLE, f"{folder}/{SKETCH_TABLE.name}")
    )


def station_null_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile missing values per station field and pull, and write the pulls without their sparse fields."""
    return stations.prune_archive(
        read_table(spark, data_dir, "station_records"),
        resolve_output_folder(spark, output_dir),
    )


def station_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each pull's deduplicated station records and return each retained record's keys and copy count."""
    deduplicated = dedup_records(read_table(spark, data_dir, "station_records"))
    stored = write_table(
        deduplicated, f"{resolve_output_folder(spark, output_dir)}/distinct_stations"
    )
    return stored.select("record_no", "pulled_on", "id", "copies")


def station_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every station record dropped during cleaning, with the rule that rejected it."""
    records = read_table(spark, data_dir, "station_records")
    rejects = stations.account_for_rejects(
        records, resolve_output_folder(spark, output_dir)
    )
    return rejects.select("record_no", "pulled_on", "id", "reason")


def station_field_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the station values that cleaning would blank out or corrupt; return each violation's record keys and problem."""
    violations = find_field_violations(read_table(spark, data_dir, "station_records"))
    stored = write_table(
        violations, f"{resolve_output_folder(spark, output_dir)}/station_findings"
    )
    return stored.select("record_no", "problem", "pulled_on", "id")


def complaint_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid complaint dates and reasons for exclusion from the counts; return each violation's record keys and problem."""
    violations = find_record_violations(
        read_table(spark, data_dir, "complaint_records")
    )
    stored = write_table(
        violations, f"{resolve_output_folder(spark, output_dir)}/complaint_findings"
    )
    return stored.select("record_no", "problem", "pulled_on", "odiNumber")
