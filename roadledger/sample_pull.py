"""Jobs that assign a run date to a landed pull, preconfigured for the sample tables' pull of 3 November 2023.

Pinning the run date makes the results reproducible and consistent with each job's DuckDB reference SQL.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from roadledger.jobs import queries as jobs
from roadledger.jobs.scheduled import get_unfinished_dates
from roadledger.plans.stations import steps
from roadledger.sinks import queries as sinks
from roadledger.sinks.warehouse import Warehouse
from roadledger.streaming import queries as streams
from roadledger.workspace import resolve_output_folder

SAMPLE_RUN_DATE = date(2023, 11, 3)
VEHICLE = {"make": "ZORVANE", "model": "RIDGEMOTH", "model_year": "2021"}


def _bind_run_date(
    job: Callable[..., DataFrame], **default_kwargs: str
) -> Callable[..., DataFrame]:
    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        return job(
            spark,
            data_dir,
            *args,
            **{"run_date": SAMPLE_RUN_DATE, **default_kwargs, **kwargs}
        )

    return wrapper


def consecutive_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill the archived pulls, stop the landed pull's run after its first load, and resume it the next day."""
    output_folder = resolve_output_folder(spark, output_dir)
    run_scheduled = partial(
        jobs.consecutive_scheduled_runs,
        spark,
        data_dir,
        output_folder,
        warehouse=warehouse,
    )
    first_result = run_scheduled(
        clock=lambda: SAMPLE_RUN_DATE, stop_after="load_stations"
    )
    return (
        run_scheduled(clock=lambda: SAMPLE_RUN_DATE + timedelta(days=1))
        if get_unfinished_dates(spark, output_folder)
        else first_result
    )


stations_job = _bind_run_date(jobs.stations_job)
complaints_job = _bind_run_date(jobs.complaints_job)
complaints_one_vehicle_job = _bind_run_date(jobs.complaints_one_vehicle_job, **VEHICLE)
undocumented_fields_export = _bind_run_date(jobs.undocumented_fields_export)
vehicle_economy_job = _bind_run_date(jobs.vehicle_economy_job)
stations_ingest = _bind_run_date(jobs.stations_ingest)
complaints_ingest = _bind_run_date(jobs.complaints_ingest)
archive_landed_pull = _bind_run_date(jobs.archive_landed_pull)
connector_counts_db_load = _bind_run_date(jobs.connector_counts_db_load)
complaint_counts_db_load = _bind_run_date(jobs.complaint_counts_db_load)
scheduled_run_resume = _bind_run_date(jobs.scheduled_run_resume)
complaint_master_upsert = _bind_run_date(jobs.complaint_master_upsert)
stream_complaints_job = _bind_run_date(streams.stream_complaints_job)
complaint_counts_via_csv = _bind_run_date(sinks.complaint_counts_via_csv)
complaint_counts_via_jdbc = _bind_run_date(sinks.complaint_counts_via_jdbc)
connector_counts_via_jdbc = _bind_run_date(sinks.connector_counts_via_jdbc)
with_run_date = _bind_run_date(steps.with_run_date)
