"""Quarantine invalid input for later inspection."""

from datetime import date

from pyspark.sql import DataFrame

from roadledger.errors import BadInputError
from roadledger.schemas import Feed
from roadledger.sinks.parquet import write_table


def quarantine_rows(
    invalid_rows: DataFrame, path: str, description: str, strict: bool = False
) -> DataFrame:
    """Write invalid rows and return the stored table. In `strict` mode, raise BadInputError if there are any."""
    stored = write_table(invalid_rows, path)
    if strict and (count := stored.count()):
        raise BadInputError(f"Found {count} {description}; see {path}")
    return stored


def quarantine_responses(
    unusable: DataFrame, feed: Feed, folder: str, run_date: date, strict: bool = False
) -> DataFrame:
    """Write a run's unusable responses, with their bodies and failure reasons, to `<folder>/quarantine`."""
    return quarantine_rows(
        unusable,
        f"{folder}/quarantine/pulled_on={run_date}",
        f"unusable {feed.name} responses",
        strict,
    )
