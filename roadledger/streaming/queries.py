"""Entry points that run each streaming job on the available files in a data folder and return its table.

Calling one again with the same `output_dir` processes only the files added since the previous run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.pulls import resolve_run_date
from roadledger.plans.feeds.outcomes import delivery_log
from roadledger.schemas import FEEDS
from roadledger.sources.tables import stream_table
from roadledger.streaming.complaints import (
    ComplaintRegister,
    DefectWindows,
    RunningComplaintCounts,
)
from roadledger.streaming.health import FetchHealth
from roadledger.streaming.stations import ConnectorHistory, LatestStations
from roadledger.workspace import resolve_output_folder


def stream_complaints_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Update complaint counts per component as responses arrive; retries supersede earlier responses."""
    run_date = resolve_run_date(run_date)
    job = RunningComplaintCounts(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/running_counts/{run_date}",
        run_date,
    )
    return job.catch_up(stream_table(spark, data_dir, "complaint_responses"))


def stream_connector_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the connector count history as station records arrive, recomputing snapshots for late data."""
    job = ConnectorHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/running_history"
    )
    return job.catch_up(stream_table(spark, data_dir, "station_records"))


def stream_station_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest record for each station as responses arrive."""
    job = LatestStations(
        spark, f"{resolve_output_folder(spark, output_dir)}/latest_stations"
    )
    return job.catch_up(stream_table(spark, data_dir, "station_responses"))


def stream_new_complaints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate cumulative pulls, keeping the earliest published record for each complaint."""
    job = ComplaintRegister(
        spark, f"{resolve_output_folder(spark, output_dir)}/complaint_register"
    )
    return job.catch_up(stream_table(spark, data_dir, "complaint_records"))


def stream_defect_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct complaints per manufacturer and component in four-week sliding windows."""
    job = DefectWindows(
        spark, f"{resolve_output_folder(spark, output_dir)}/defect_windows"
    )
    return job.catch_up(stream_table(spark, data_dir, "complaint_records"))


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor a running pull by counting responses, failures and records per feed and 15-minute window."""
    job = FetchHealth(spark, f"{resolve_output_folder(spark, output_dir)}/fetch_health")
    return job.catch_up(
        delivery_log(
            {feed: stream_table(spark, data_dir, feed.table) for feed in FEEDS}
        )
    )
