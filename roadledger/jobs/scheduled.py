"""Scheduled runs of the station and complaint jobs for one run date, resumable at any point."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from roadledger.errors import StepError
from roadledger.jobs.complaints import export_complaints
from roadledger.jobs.counts import ExportResult, read_exported_counts
from roadledger.jobs.stations import export_stations
from roadledger.schemas import (
    COMPLAINT_COUNTS,
    COMPLAINTS,
    CONNECTOR_COUNTS,
    STATIONS,
    CountTable,
    Feed,
)
from roadledger.sinks.journal import Journal
from roadledger.sinks.warehouse import Warehouse
from roadledger.workspace import Folder

_TOTALS = ("requests_used", "responses_quarantined", "records_read")
_STEPS = ("export_stations", "load_stations", "export_complaints", "load_complaints")


@dataclass(frozen=True)
class _Job:
    feed: Feed
    responses: DataFrame
    export: Callable[[DataFrame, date, str, bool], ExportResult]
    table: CountTable


def get_load_id(run_date: date) -> str:
    """Return the idempotency key for a run date's loads. A table accepts each load ID only once."""
    return f"run-{run_date}"


def get_unfinished_dates(spark: SparkSession, folder: str) -> list[date]:
    """Return the dates of the runs in `folder` that started but have not completed their last step, in ascending order."""
    date_folders = [
        name
        for name in Folder(spark, folder).names()
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    ]
    journals = {
        date.fromisoformat(name): Journal(spark, f"{folder}/{name}")
        for name in date_folders
    }
    return [
        run_date
        for run_date, journal in journals.items()
        if journal.exists() and _STEPS[-1] not in journal.read()
    ]


def _validate_step_name(name: str | None) -> None:
    if name is not None and name not in _STEPS:
        raise ValueError(
            f"No step is called {name!r}; the steps are {', '.join(_STEPS)}"
        )


class ScheduledRun:
    """Runs the steps `export_stations`, `load_stations`, `export_complaints` and `load_complaints`, in that order.

    Files are written to `<folder>/<run date>`, along with a journal of the completed steps, which a restart skips.
    Load IDs derive from the run date, so even a crash between a load and its journal entry causes no duplicate load.
    """

    def __init__(
        self,
        station_responses: DataFrame,
        complaint_responses: DataFrame,
        run_date: date,
        folder: str,
        warehouse: Warehouse,
        strict: bool = False,
    ):
        self._spark = station_responses.sparkSession
        self._run_date = run_date
        self._folder = f"{folder}/{run_date}"
        self._warehouse = warehouse
        self._strict = strict
        self._journal = Journal(self._spark, self._folder)
        self._jobs = (
            _Job(STATIONS, station_responses, export_stations, CONNECTOR_COUNTS),
            _Job(COMPLAINTS, complaint_responses, export_complaints, COMPLAINT_COUNTS),
        )

    def _export(self, job: _Job) -> dict[str, int]:
        return job.export(
            job.responses,
            self._run_date,
            f"{self._folder}/{job.feed.name}",
            self._strict,
        ).totals

    def _load(self, job: _Job) -> dict[str, str]:
        load_id = get_load_id(self._run_date)
        counts = read_exported_counts(
            self._spark, job.table, f"{self._folder}/{job.feed.name}"
        )
        self._warehouse.append(job.table, counts, load_id)
        return {"load_id": load_id}

    def run(self, stop_after: str | None = None) -> None:
        """Run the unfinished steps, up to and including `stop_after` if given. Raise StepError if a step fails."""
        _validate_step_name(stop_after)
        if not self._journal.exists():
            # Write an empty journal entry to pin the run date even if the first step fails.
            self._journal.update()
        actions = (
            partial(action, job)
            for job in self._jobs
            for action in (self._export, self._load)
        )
        for name, step in zip(_STEPS, actions, strict=True):
            if name not in self._journal.read():
                try:
                    self._journal.update(**{name: step()})
                except Exception as error:
                    raise StepError(name, error) from error
            if name == stop_after:
                return

    def _summary_of(self, job: _Job) -> DataFrame:
        totals = self._journal.read().get(f"export_{job.feed.name}", {})
        loaded_rows = self._warehouse.read(job.table).filter(
            col(job.table.date_column) == self._run_date
        )
        return loaded_rows.select(
            lit(job.table.name).alias("target_table"),
            lit(self._run_date).alias("run_date"),
            *(lit(totals.get(name)).cast("long").alias(name) for name in _TOTALS),
            count("*").alias("rows_loaded"),
            coalesce(F.sum(job.table.count_column), lit(0)).alias("count_total"),
        )

    def summary(self) -> DataFrame:
        """Return each job's input totals (null before its export) and the totals loaded for the run date."""
        return reduce(DataFrame.union, map(self._summary_of, self._jobs))


@dataclass(frozen=True)
class Schedule:
    """A series of runs that share one output folder and one database."""

    station_responses: DataFrame
    complaint_responses: DataFrame
    folder: str
    warehouse: Warehouse
    strict: bool = False
    clock: Callable[[], date] = date.today

    def _run_of(self, run_date: date) -> ScheduledRun:
        responses = self.station_responses, self.complaint_responses
        return ScheduledRun(
            *responses, run_date, self.folder, self.warehouse, self.strict
        )

    def advance(
        self,
        run_date: date | None = None,
        stop_after: str | None = None,
        before_new_run: Callable[[], None] = lambda: None,
    ) -> ScheduledRun:
        """Execute the run for `run_date`, up to `stop_after`, after completing all other unfinished runs.

        Without a `run_date`, the latest unfinished run is resumed, so the landed pull is not loaded again under
        another date. The clock is read only if there is no such run, and then only once.
        """
        _validate_step_name(stop_after)
        unfinished_dates = get_unfinished_dates(
            self.station_responses.sparkSession, self.folder
        )
        target_date = run_date or (
            unfinished_dates[-1] if unfinished_dates else self.clock()
        )
        for unfinished_date in unfinished_dates:
            if unfinished_date != target_date:
                self._run_of(unfinished_date).run()
        if target_date not in unfinished_dates:
            before_new_run()
        run = self._run_of(target_date)
        run.run(stop_after)
        return run
