"""Count export and history backfill logic shared by the station and complaint jobs."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from roadledger.operators.pulls import (
    PullFingerprints,
    serialize_fingerprints,
    find_changed_pulls,
    filter_by_pulls,
    collect_pull_fingerprints,
)
from roadledger.schemas import TEXT, CountTable, struct
from roadledger.sinks.csv import write_csv
from roadledger.sinks.journal import Journal
from roadledger.sinks.parquet import read_or_empty, replace_slices, write_table
from roadledger.sources.files import read_csv
from roadledger.workspace import split_into_batches, scratch_scope

log = logging.getLogger(__name__)

PULLS_PER_STEP = 12


@dataclass(frozen=True)
class ExportResult:
    """The stored output, input `totals` and data quality issues of one run."""

    counts: DataFrame
    totals: dict[str, int]
    quarantined: DataFrame
    malformed_dates: DataFrame
    sparse_core_fields: tuple[str, ...] = ()

    def reported_in(
        self, folder: str, run_date: date, detail_columns: list[str]
    ) -> Self:
        """Log the run's metrics and record them in the folder's journal along with the detail CSV header."""
        report = {
            "run_date": run_date.isoformat(),
            **self.totals,
            "sparse_core_fields": self.sparse_core_fields,
        }
        log.info("Exported to %s: %s", folder, report)
        Journal(self.counts.sparkSession, folder).update(
            **report, detail_columns=detail_columns
        )
        return self


def export_counts(counts: DataFrame, table: CountTable, folder: str) -> DataFrame:
    """Write the counts as CSV sorted by key, plus a Parquet copy that preserves their types for loading."""
    stored_df = write_table(counts, f"{folder}/counts.parquet")
    write_csv(stored_df, f"{folder}/counts.csv", sort_by=table.keys)
    return stored_df


def read_exported_counts(
    spark: SparkSession, table: CountTable, folder: str
) -> DataFrame:
    """Read the Parquet copy that `export_counts` wrote to `folder`."""
    return spark.read.schema(table.schema).parquet(f"{folder}/counts.parquet")


def read_exported_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest detail CSV in `folder` as strings. Fail if its header differs from the one exported."""
    columns = Journal(spark, folder).read()["detail_columns"]
    return read_csv(
        spark, f"{folder}/detail.csv", struct(**dict.fromkeys(columns, TEXT))
    )


def replace_snapshots(
    counts: DataFrame, table: CountTable, path: str, days: Iterable[date]
) -> None:
    """Overwrite the partitions for `days` in a history table.

    Range partitioning limits the dates, and therefore files, per task while spreading a large date over many tasks.
    """
    partitioned_df = counts.repartitionByRange(table.date_column, xxhash64(*table.keys))
    replace_slices(partitioned_df, path, table.date_column, days)


def backfill(
    records: DataFrame,
    compute_counts: Callable[[DataFrame], DataFrame],
    table: CountTable,
    path: str,
    redo: Iterable[date] = (),
    pulls_per_step: int = PULLS_PER_STEP,
    marks: PullFingerprints | None = None,
) -> DataFrame:
    """Backfill the history table at `path` by applying `compute_counts` to every archived pull, and return it.

    Pulls are split into at least two batches. Completed pulls are checkpointed after each batch and then skipped,
    unless they have new records or are listed in `redo`. An interruption loses at most one batch, whose partitions
    the next run overwrites. Pass precomputed fingerprints as `marks` to avoid an extra scan.
    """
    spark = records.sparkSession
    journal = Journal(spark, path)
    checkpoint = journal.read().get("marks", {})
    if invalidated_pulls := checkpoint.keys() & {day.isoformat() for day in redo}:
        checkpoint = {
            pull: fingerprint
            for pull, fingerprint in checkpoint.items()
            if pull not in invalidated_pulls
        }
        journal.update(marks=checkpoint)
    marks = collect_pull_fingerprints(records) if marks is None else marks
    for pulls in split_into_batches(
        find_changed_pulls(marks, checkpoint), pulls_per_step
    ):
        with scratch_scope():
            replace_snapshots(
                compute_counts(filter_by_pulls(records, pulls)), table, path, pulls
            )
        checkpoint |= serialize_fingerprints(marks, pulls)
        journal.update(marks=checkpoint)
    return read_or_empty(spark, path, table.schema)


def get_backfilled_pulls(spark: SparkSession, path: str) -> list[date]:
    """Return the pull dates that `backfill` has completed for the table at `path`, including those with no rows."""
    return sorted(map(date.fromisoformat, Journal(spark, path).read().get("marks", {})))
