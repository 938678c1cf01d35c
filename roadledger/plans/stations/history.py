"""Load the connector count history for reports, either from a backfill or by cleaning the raw records."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.errors import BadInputError
from roadledger.operators.pulls import filter_by_pulls, get_pull_dates
from roadledger.plans.stations.cleaning import connector_history
from roadledger.schemas import CONNECTOR_COUNTS
from roadledger.sinks.parquet import read_or_empty
from roadledger.sources.tables import read_table
from roadledger.workspace import Folder


def load_history(
    spark: SparkSession,
    data_dir: str,
    history_dir: str | None = None,
    select_pulls: Callable[[Sequence[date]], Sequence[date]] = list,
) -> tuple[DataFrame, list[date]]:
    """Return connector counts for at least the pulls chosen by `select_pulls`, and all pull dates in ascending order.

    If `history_dir` is given, no raw records are read. It has a partition for every pull, even one without counts.
    """
    if history_dir is None:
        records = read_table(spark, data_dir, "station_records")
        pull_dates = get_pull_dates(records)
        return (
            connector_history(filter_by_pulls(records, select_pulls(pull_dates))),
            pull_dates,
        )
    partitions = (name.partition("=") for name in Folder(spark, history_dir).names())
    pull_dates = [
        date.fromisoformat(value)
        for column, _, value in partitions
        if column == CONNECTOR_COUNTS.date_column
    ]
    if not pull_dates:
        raise BadInputError(f"{history_dir} holds no connector history")
    return read_or_empty(spark, history_dir, CONNECTOR_COUNTS.schema), pull_dates
