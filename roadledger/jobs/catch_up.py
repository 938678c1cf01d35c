"""Incrementally load archived pulls into a database, one run date at a time."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from roadledger.errors import StepError
from roadledger.jobs.counts import backfill, get_backfilled_pulls
from roadledger.jobs.scheduled import get_load_id
from roadledger.jobs.stations import backfill_connector_counts
from roadledger.plans.complaints.cleaning import complaint_history
from roadledger.schemas import COMPLAINT_COUNTS, CONNECTOR_COUNTS, CountTable
from roadledger.sinks.journal import Journal
from roadledger.sinks.warehouse import Warehouse
from roadledger.workspace import run_concurrently

_HISTORY_TABLES = {
    CONNECTOR_COUNTS: "connector_history",
    COMPLAINT_COUNTS: "complaint_history",
}


def _backfill_histories(
    station_records: DataFrame,
    complaint_records: DataFrame,
    skip_dates: Collection[date],
    paths: dict[CountTable, str],
) -> dict[CountTable, DataFrame]:
    """Backfill and return each table's history, skipping the pulls in `skip_dates`."""
    date_filter = ~col("pulled_on").isin(sorted(skip_dates))
    stations_df = station_records.filter(date_filter)
    complaints_df = complaint_records.filter(date_filter)
    connector_counts_df, complaint_counts_df = run_concurrently(
        stations_df.sparkSession,
        lambda: backfill_connector_counts(stations_df, paths[CONNECTOR_COUNTS]),
        lambda: backfill(
            complaints_df, complaint_history, COMPLAINT_COUNTS, paths[COMPLAINT_COUNTS]
        ),
    )
    return {
        CONNECTOR_COUNTS: connector_counts_df,
        COMPLAINT_COUNTS: complaint_counts_df,
    }


def catch_up(
    station_records: DataFrame,
    complaint_records: DataFrame,
    folder: str,
    warehouse: Warehouse,
) -> None:
    """Load both tables for every date in either archive: partially loaded dates first, then oldest to newest.

    Missing pulls are aggregated together into history tables under `folder`, so the archives are not scanned
    per date and each load reads only its own partition. Completed loads are checkpointed per table and date.
    They use the same load ids as scheduled runs, so a table keeps the first load for a date, even an empty one,
    and late-arriving records are ignored.
    """
    spark = station_records.sparkSession
    journal = Journal(spark, folder)
    paths = {table: f"{folder}/{name}" for table, name in _HISTORY_TABLES.items()}
    loaded_dates = {
        table: set(map(date.fromisoformat, journal.read().get(table.name, ())))
        for table in paths
    }
    started_dates = set.union(*loaded_dates.values())
    completed_dates = set.intersection(*loaded_dates.values())

    histories = _backfill_histories(
        station_records, complaint_records, completed_dates, paths
    )
    archived_dates = {
        pull for path in paths.values() for pull in get_backfilled_pulls(spark, path)
    }
    for run_date in [
        *sorted(started_dates - completed_dates),
        *sorted(archived_dates - started_dates),
    ]:
        for table, history_df in histories.items():
            if run_date in loaded_dates[table]:
                continue
            try:
                warehouse.append(
                    table,
                    history_df.filter(col(table.date_column) == run_date),
                    get_load_id(run_date),
                )
            except Exception as error:
                raise StepError(f"load {table.name} for {run_date}", error) from error
            loaded_dates[table].add(run_date)
            journal.update(
                **{table.name: sorted(map(date.isoformat, loaded_dates[table]))}
            )


def summarise_loaded_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return the number of rows and the sum of their counts for each table and run date in the database."""

    def summarise_table(table: CountTable) -> DataFrame:
        group_keys = lit(table.name).alias("target_table"), col(
            table.date_column
        ).alias("run_date")
        aggregates = count("*").alias("rows_loaded"), F.sum(table.count_column).alias(
            "count_total"
        )
        return warehouse.read(table).groupBy(*group_keys).agg(*aggregates)

    return reduce(DataFrame.union, map(summarise_table, _HISTORY_TABLES))
