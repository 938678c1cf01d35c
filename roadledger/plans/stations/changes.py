"""Track station changes between pulls.

Each plan first deduplicates to one record per station and pull. A window partitioned by station therefore
holds at most one row per pull, regardless of duplicates in the feed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    map_from_entries,
    min_by,
    stack,
    try_element_at,
    when,
)

from roadledger.functions.series import changed_fields
from roadledger.functions.text import fill_missing_text
from roadledger.operators.pulls import (
    build_calendar_from_dates,
    latest_first_order,
    build_pull_calendar,
    get_first_records_per_pull,
)
from roadledger.schemas import DATE, LONG, STATION_CORE, STATIONS, struct

_MASTER_FIELDS = ("fuel_type_code", "state", "city", "ev_network", "ev_level2_evse_num")
MASTER_SCHEMA = struct(
    struct(id=LONG, record_no=LONG),
    STATIONS.fields(*_MASTER_FIELDS),
    first_seen=DATE,
    last_seen=DATE,
)

_VERSIONED_FIELDS = (
    "fuel_type_code",
    "access_code",
    "status_code",
    "ev_network",
    "ev_level2_evse_num",
    "ev_connector_types",
)
VERSION_SCHEMA = struct(
    struct(id=LONG, valid_from=DATE, valid_to=DATE), STATIONS.fields(*_VERSIONED_FIELDS)
)


def snapshot_changes(records: DataFrame) -> DataFrame:
    """Return the stations `added`, `removed` or `changed` in a core field between consecutive pulls."""
    fields = [name for name in STATION_CORE.names if name != "id"]
    station_window = Window.partitionBy("id").orderBy("pulled_on")
    snapshots = get_first_records_per_pull(records, "id", *fields).select(
        "id",
        "pulled_on",
        lag("pulled_on").over(station_window).alias("listed_before"),
        lead("pulled_on").over(station_window).alias("listed_next"),
        changed_fields(fields, station_window).alias("differences"),
    )

    is_added = ~col("listed_before").eqNullSafe(col("previous_pull"))
    is_removed_next = ~col("listed_next").eqNullSafe(col("next_pull"))
    is_changed = (col("listed_before") == col("previous_pull")) & (
        col("differences") != ""
    )
    change_type = when(is_added, "added").when(is_changed, "changed")
    # Each row can emit two events: an addition or change in its own pull, and a removal in the next.
    events = stack(
        lit(2),
        *(
            "pulled_on",
            "previous_pull",
            change_type,
            when(is_changed, col("differences")),
        ),
        *("next_pull", "pulled_on", when(is_removed_next, "removed"), lit(None)),
    )
    return (
        snapshots.join(build_pull_calendar(records), "pulled_on")
        .select(
            "id", events.alias("pulled_on", "previous_pull", "change", "changed_fields")
        )
        .filter(col("change").isNotNull())
        .select("pulled_on", "id", "previous_pull", "change", "changed_fields")
    )


def extend_versions(
    open_versions: DataFrame, records: DataFrame, pull_dates: Sequence[date]
) -> DataFrame:
    """Extend the open SCD Type 2 versions with the `records` from subsequent `pull_dates`.

    A version is a maximal run of consecutive pulls in which a station has the same tracked values. It is
    valid from the run's first pull (inclusive) to the first pull after the run (exclusive).
    """
    snapshots = (
        get_first_records_per_pull(records, "id", *_VERSIONED_FIELDS)
        .join(build_calendar_from_dates(records.sparkSession, pull_dates), "pulled_on")
        .withColumnsRenamed({"pulled_on": "valid_from", "next_pull": "valid_to"})
    )
    intervals = open_versions.withColumn("valid_to", lit(min(pull_dates))).unionByName(
        snapshots.select(*VERSION_SCHEMA.names)
    )

    station_window = Window.partitionBy("id").orderBy("valid_from")
    start_values, end_values = (
        F.struct(col(name).alias("day"), *_VERSIONED_FIELDS)
        for name in ("valid_from", "valid_to")
    )
    flagged_intervals = intervals.withColumns(
        {
            "opens": ~start_values.eqNullSafe(lag(end_values).over(station_window)),
            "closes": ~end_values.eqNullSafe(lead(start_values).over(station_window)),
        }
    )
    version_start = F.max(when(col("opens"), col("valid_from"))).over(station_window)
    return (
        flagged_intervals.withColumn("valid_from", version_start)
        .filter("closes")
        .select(*VERSION_SCHEMA.names)
    )


def merge_into_master(master: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert `records` into the master table, keeping each station's latest record and first and last seen dates.

    The merge is idempotent and independent of the order in which pulls are merged.
    """
    seen_dates = {"first_seen": col("pulled_on"), "last_seen": col("pulled_on")}
    updates = (
        records.filter(col("id").isNotNull())
        .withColumns(seen_dates)
        .select(*MASTER_SCHEMA.names)
    )
    return (
        master.unionByName(updates)
        .groupBy("id")
        .agg(
            min_by(
                F.struct("record_no", *_MASTER_FIELDS), latest_first_order("last_seen")
            ).alias("newest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select("id", "newest.*", "first_seen", "last_seen")
    )


def cohort_retention(records: DataFrame) -> DataFrame:
    """Compute station retention per pull for cohorts defined by first pull and initial fuel type."""
    cohort_keys = ["first_pull", "fuel_type_code"]
    stations = (
        records.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("pulled_on").alias("first_pull"),
            fill_missing_text(
                min_by("fuel_type_code", F.struct("pulled_on", "record_no"))
            ).alias("fuel_type_code"),
            collect_set("pulled_on").alias("pulls"),
        )
    )
    cohorts = (
        stations.select(*cohort_keys, explode("pulls").alias("pull"))
        .groupBy(*cohort_keys, "pull")
        .count()
        .groupBy(*cohort_keys)
        .agg(
            map_from_entries(collect_list(F.struct("pull", "count"))).alias("listed_in")
        )
    )
    all_pulls = records.agg(collect_set("pulled_on")).scalar()
    cohort_size = try_element_at("listed_in", "first_pull")
    retained_count = coalesce(try_element_at("listed_in", "pulled_on"), lit(0))
    return (
        cohorts.withColumn("pulls", all_pulls)
        .withColumn("pulled_on", explode("pulls"))
        .filter(col("pulled_on") >= col("first_pull"))
        .select(
            *cohort_keys,
            "pulled_on",
            cohort_size.alias("cohort_size"),
            retained_count.alias("listed"),
            (retained_count / cohort_size).alias("retention"),
        )
    )
