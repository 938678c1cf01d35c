"""Pull ingestion: plan requests and retries, fetch responses, parse them into raw tables and archive the records."""

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct
from pyspark.sql.types import StructType

from roadledger.jobs.quarantine import quarantine_responses
from roadledger.operators.columns import require_columns
from roadledger.operators.counting import assign_row_numbers
from roadledger.operators.pulls import filter_by_pulls
from roadledger.plans.complaints.vehicles import VEHICLE_KEY
from roadledger.plans.feeds.fields import infer_schema
from roadledger.plans.feeds.outcomes import find_unanswered_requests
from roadledger.plans.vehicles.economy import vehicle_table
from roadledger.schemas import (
    COMPLAINT,
    COMPLAINTS,
    FEEDS,
    STATION,
    STATION_CORE,
    STATIONS,
    VEHICLES,
    Feed,
)
from roadledger.sinks.journal import Journal
from roadledger.sinks.parquet import read_or_empty, write_table
from roadledger.sources.http import COMPLAINTS_URL, Fetcher, as_responses, complaint_url
from roadledger.sources.responses import (
    to_archived_pull,
    extract_feed_records,
    stage_pull,
)
from roadledger.sources.tables import table_path
from roadledger.workspace import (
    split_into_batches,
    materialize,
    iter_adaptive_batches,
    scratch_scope,
    run_concurrently,
)

_FIRST_STEP_REQUESTS = 2_000
# Each batch must run long enough to amortise a second or two of Spark job overhead and retry backoff.
_TARGET_STEP_SECONDS = 30.0


@scratch_scope()
def plan_complaint_pull(
    vehicles: DataFrame,
    earlier_plan: DataFrame,
    folder: str,
    base_url: str = COMPLAINTS_URL,
    planned_at: datetime | None = None,
) -> DataFrame:
    """Write one request for each of the distinct `vehicles` to the `planned_requests` table in `folder`.

    Request ids continue from `earlier_plan`, ordered by make, model and model year. `planned_at` defaults to
    the current time. Returns the vehicles with their `request_id` and `url`, stored as `planned_vehicles`.
    """
    first_id = (earlier_plan.agg(F.max("request_id")).first()[0] or 0) + 1
    numbered_df = assign_row_numbers(
        vehicles.withColumn("request_id", struct(*VEHICLE_KEY)), "request_id", first_id
    )
    with_url_df = numbered_df.withColumn("url", complaint_url(*VEHICLE_KEY, base_url))
    stored_df = write_table(with_url_df, table_path(folder, "planned_vehicles"))
    timestamp = lit(planned_at) if planned_at else current_timestamp()
    plan_df = stored_df.select(
        "request_id",
        lit(COMPLAINTS.name).alias("feed"),
        "url",
        timestamp.alias("planned_at"),
    )
    write_table(plan_df, table_path(folder, "planned_requests"))
    return stored_df


def land_pull(
    planned_requests: DataFrame,
    data_dir: str,
    fetcher: Fetcher = Fetcher(),
    requests_per_step: int | None = None,
) -> DataFrame:
    """Send the planned requests that have no usable response in `data_dir`, and append every attempt there.

    Requests are split into at least two batches, so an interruption or lost task repeats only part of one batch.
    Batches start at 2,000 requests and grow while they take under 30 seconds, up to 10% of the pull. Set
    `requests_per_step` to use a fixed limit instead. Returns this run's attempts, with `error` set for those that
    received no response. New response ids continue from the stored ones.
    """
    spark = planned_requests.sparkSession
    paths = {feed: table_path(data_dir, feed.table) for feed in FEEDS}
    stored_responses = {
        feed: read_or_empty(spark, path, feed.response) for feed, path in paths.items()
    }
    missing_df = find_unanswered_requests(
        planned_requests.select("request_id", "feed", "url"), stored_responses
    )
    pending_df = materialize(
        assign_row_numbers(
            missing_df.withColumn("turn", struct("request_id", "feed")), "turn", 0
        )
    )
    request_indices = range(max(pending_df.count(), 1))
    if requests_per_step is None:
        batches = iter_adaptive_batches(
            request_indices, _FIRST_STEP_REQUESTS, _TARGET_STEP_SECONDS
        )
    else:
        batches = split_into_batches(request_indices, requests_per_step)

    latest_df, batch_dfs = (
        reduce(
            DataFrame.union,
            (df.select("response_id") for df in stored_responses.values()),
        ),
        [],
    )
    for batch in batches:
        first_id = (latest_df.agg(F.max("response_id")).first()[0] or 0) + 1
        latest_df = materialize(
            fetcher.fetch(
                pending_df.filter(col("turn").between(batch[0], batch[-1])), first_id
            )
        )
        writers = {
            path: as_responses(latest_df, feed).write.mode("append")
            for feed, path in paths.items()
        }
        run_concurrently(
            spark, *(partial(writer.parquet, path) for path, writer in writers.items())
        )
        batch_dfs.append(latest_df)
    return spark.read.schema(latest_df.schema).parquet(
        *(file for df in batch_dfs for file in df.inputFiles())
    )


def plan_retries(
    planned_requests: DataFrame, responses: Mapping[Feed, DataFrame], folder: str
) -> DataFrame:
    """Write the requests that have no usable response to the `planned_requests` table in `folder`.

    In addition to the standard plan columns, the table includes the reason for each retry.
    """
    retries_df = find_unanswered_requests(planned_requests, responses).withColumn(
        "planned_at", current_timestamp()
    )
    return write_table(retries_df, table_path(folder, "planned_requests"))


@scratch_scope()
def _ingest(
    responses: DataFrame,
    feed: Feed,
    schema: StructType,
    run_date: date,
    folder: str,
    strict: bool,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Parse once, then store the records and quarantine unusable responses. Strict mode validates before storing."""
    pull = stage_pull(responses, feed, schema)
    store = store or partial(write_table, path=f"{folder}/raw/pulled_on={run_date}")
    quarantine = partial(
        quarantine_responses, pull.unusable, feed, folder, run_date, strict
    )
    if strict:
        quarantine()
        return store(pull.records)
    return run_concurrently(
        responses.sparkSession, partial(store, pull.records), quarantine
    )[0]


def ingest_stations(
    responses: DataFrame,
    run_date: date,
    folder: str,
    schema: StructType | None = STATION,
    strict: bool = False,
) -> DataFrame:
    """Parse station responses, without cleaning, into the run date's partition of `<folder>/raw`, and return it.

    A rerun overwrites the partition. With `schema=None` the schema is inferred; either way it must include every
    core field.
    """
    schema = infer_schema(responses, STATIONS) if schema is None else schema
    require_columns(schema.names, STATION_CORE.names)
    return _ingest(responses, STATIONS, schema, run_date, folder, strict)


def ingest_complaints(
    responses: DataFrame,
    run_date: date,
    folder: str,
    schema: StructType = COMPLAINT,
    strict: bool = False,
) -> DataFrame:
    """Ingest complaint responses in the same way as `ingest_stations`, leaving `products` nested."""
    return _ingest(responses, COMPLAINTS, schema, run_date, folder, strict)


def ingest_vehicles(
    responses: DataFrame, run_date: date, folder: str, strict: bool = False
) -> DataFrame:
    """Write the typed vehicle table to `<folder>/vehicles`, and return it."""

    def write_vehicles(documents: DataFrame) -> DataFrame:
        return write_table(vehicle_table(documents), f"{folder}/vehicles")

    return _ingest(
        responses, VEHICLES, VEHICLES.record, run_date, folder, strict, write_vehicles
    )


@scratch_scope()
def archive_pull(
    responses: DataFrame, feed: Feed, run_date: date, earlier: DataFrame, path: str
) -> DataFrame:
    """Idempotently append a landed pull to the archive table at `path`, and return the archived pull.

    Record numbers continue from the `earlier` records, in feed order. The starting number is checkpointed until
    the pull is complete, so an interrupted run can resume and append only the missing records.
    """
    spark = responses.sparkSession
    journal = Journal(spark, path)
    checkpoint_key = f"unfinished {run_date}"

    def read_archived_pull() -> DataFrame:
        return filter_by_pulls(read_or_empty(spark, path, earlier.schema), [run_date])

    if read_archived_pull().isEmpty():
        journal.update(
            **{checkpoint_key: (earlier.agg(F.max("record_no")).first()[0] or 0) + 1}
        )
    if (first_id := journal.read().get(checkpoint_key)) is not None:
        records_df = assign_row_numbers(
            to_archived_pull(extract_feed_records(responses, feed), run_date),
            "record_no",
            first_id,
        )
        records_df.join(read_archived_pull(), "record_no", "left_anti").write.mode(
            "append"
        ).parquet(path)
        journal.update(**{checkpoint_key: None})
    return read_archived_pull()
