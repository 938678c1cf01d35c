"""Operators for archived pulls.

A pull is one dated download of a feed. Archived records store its date in `pulled_on` and their
arrival order in `record_no`. There is at most one pull per calendar day regardless of data volume,
so a table with one row per pull is safe to collect or broadcast.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    format_string,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_date,
    when,
)

from roadledger.operators.dedup import first_per_key

# Maps each pull date to its `pull_fingerprint`.
PullFingerprints = dict[date, str]


def resolve_run_date(run_date: date | None) -> date:
    """Return the date of a landed pull: `run_date` if given, otherwise today."""
    return run_date or date.today()


def get_pull_dates(records: DataFrame) -> list[date]:
    """Return the distinct pull dates in ascending order."""
    return sorted(
        row.pulled_on for row in records.select("pulled_on").distinct().collect()
    )


def pull_fingerprint() -> Column:
    """Return an aggregate that changes whenever a record is added to a pull, including late-arriving records."""
    return format_string("%d up to %s", count("*"), F.max("record_no").cast("string"))


def collect_pull_fingerprints(records: DataFrame) -> PullFingerprints:
    return dict(records.groupBy("pulled_on").agg(pull_fingerprint()).collect())


def find_changed_pulls(
    fingerprints: PullFingerprints, stored_fingerprints: Mapping[str, str]
) -> list[date]:
    """Return the sorted dates of pulls that are new or whose fingerprint differs from the stored one."""
    return sorted(
        pull
        for pull, fingerprint in fingerprints.items()
        if stored_fingerprints.get(pull.isoformat()) != fingerprint
    )


def serialize_fingerprints(
    fingerprints: PullFingerprints, pull_dates: Iterable[date]
) -> dict[str, str]:
    """Return the fingerprints of the given pulls keyed by ISO date, as stored in a journal."""
    return {pull.isoformat(): fingerprints[pull] for pull in pull_dates}


def filter_by_pulls(records: DataFrame, pull_dates: Iterable[date]) -> DataFrame:
    """Return the records that belong to the given pulls."""
    return records.filter(col("pulled_on").isin(list(pull_dates)))


def lookup_by_pull(values_by_pull: Mapping[date, float]) -> Column:
    """Look up the value for each row's pull, or null if it has none. Pulls with equal values share one predicate."""
    pulls_by_value = defaultdict(list)
    for pull, value in sorted(values_by_pull.items()):
        pulls_by_value[value].append(pull)
    branches = (
        when(col("pulled_on").isin(pull_dates), value)
        for value, pull_dates in pulls_by_value.items()
    )
    return coalesce(*branches, lit(None))


def _build_calendar(pull_array_df: DataFrame) -> DataFrame:
    indexed_df = pull_array_df.select(
        "pulls", posexplode("pulls").alias("number", "pulled_on")
    )
    calendar_df = indexed_df.select(
        "pulled_on",
        get("pulls", col("number") - 1).alias("previous_pull"),
        get("pulls", col("number") + 1).alias("next_pull"),
    )
    return broadcast(calendar_df)


def build_pull_calendar(records: DataFrame) -> DataFrame:
    """Return one row per `pulled_on` with its `previous_pull` and `next_pull`, marked for broadcast."""
    return _build_calendar(
        records.agg(sort_array(collect_set("pulled_on")).alias("pulls"))
    )


def build_calendar_from_dates(
    spark: SparkSession, pull_dates: Iterable[date]
) -> DataFrame:
    """Build the same calendar as `build_pull_calendar` from known pull dates."""
    return _build_calendar(
        spark.range(1).select(
            lit(sorted(pull_dates)).cast("array<date>").alias("pulls")
        )
    )


def latest_first_order(date_col: str = "pulled_on") -> Column:
    """Return a sort key that orders by pull date descending, then by `record_no` ascending."""
    return struct(-unix_date(date_col), "record_no")


def get_latest_records(
    records: DataFrame, key: str, *fields: str | Column
) -> DataFrame:
    """For each non-null `key`, return the `fields` of its first record in the latest pull that contains it."""
    keyed_df = records.filter(col(key).isNotNull()).select(
        key, "pulled_on", "record_no", *fields
    )
    return first_per_key(keyed_df, [key], latest_first_order())


def get_first_records_per_pull(
    records: DataFrame, key: str, *fields: str | Column
) -> DataFrame:
    """Deduplicate by pull and non-null `key`, returning the `fields` of the first record."""
    keyed_df = records.filter(col(key).isNotNull()).select(
        key, "pulled_on", "record_no", *fields
    )
    return first_per_key(keyed_df, [key, "pulled_on"], "record_no")
