"""Attribute connector count changes between snapshots to real station changes or to cleaning effects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode_outer, lit, stack, when

from roadledger.operators.counting import sum_where
from roadledger.operators.filters import require_not_null
from roadledger.operators.pulls import build_calendar_from_dates
from roadledger.plans.stations.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    extra_fields,
    screen_records,
    find_sparse_fields,
)

_CONNECTOR_TYPE_COLUMN = "ev_connector_types"
_PULL_PAIR_COLUMNS = ("pulled_on", "previous_pull")


def _station_changes(records: DataFrame, rules: CleaningRules) -> DataFrame:
    """Compute the `change` in connector count per station, pair of consecutive pulls and connector type.

    `now` and `before` indicate whether any of the group's records is counted in the later and earlier pull,
    respectively, and are null if it has no records in that pull. Records without counted entries have a null type.
    """
    sparse = find_sparse_fields(records, extra_fields(records), rules)
    # Deduplication keeps one of each set of duplicates, so every station in a pull still appears here.
    screened = screen_records(
        records, ["id", "country", _CONNECTOR_TYPE_COLUMN], rules, sparse
    )
    is_counted = col("reason").isNull() & col("country").isNotNull()
    sign = col("sign")
    # Each entry contributes +1 to the delta of its own pull and -1 to that of the next.
    signed_pull_pairs = stack(
        lit(2), *_PULL_PAIR_COLUMNS, lit(1), "next_pull", "pulled_on", lit(-1)
    )
    entries = (
        screened.join(
            build_calendar_from_dates(records.sparkSession, sparse), "pulled_on"
        )
        .withColumn(
            _CONNECTOR_TYPE_COLUMN,
            explode_outer(when(is_counted, col(_CONNECTOR_TYPE_COLUMN))),
        )
        .select(
            "id",
            _CONNECTOR_TYPE_COLUMN,
            is_counted.alias("counted"),
            signed_pull_pairs.alias(*_PULL_PAIR_COLUMNS, "sign"),
        )
    )
    return (
        require_not_null(entries, _PULL_PAIR_COLUMNS)
        .groupBy("id", *_PULL_PAIR_COLUMNS, _CONNECTOR_TYPE_COLUMN)
        .agg(
            F.sum(sign).alias("change"),
            bool_or(when(sign > 0, col("counted"))).alias("now"),
            bool_or(when(sign < 0, col("counted"))).alias("before"),
        )
    )


def change_causes(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the connectors `gained` and `lost` since the previous pull, by connector type and `cause`.

    The cause is `added` or `removed` if the station appears in only one of the two pulls, `cleaning` if it
    appears in both but is counted in only one, and `revised` otherwise. Records with a null id are treated as
    one station with cause `no_id`. Summed over all causes, gains minus losses equal the change in the
    connector history.
    """
    # Each window partition has one row per connector type, regardless of the station's record count.
    station_window = Window.partitionBy("id", "pulled_on")
    counted_now = bool_or("now").over(station_window)
    counted_before = bool_or("before").over(station_window)
    change = col("change")
    cause = (
        when(col("id").isNull(), "no_id")
        .when(counted_before.isNull(), "added")
        .when(counted_now.isNull(), "removed")
        .when(counted_now != counted_before, "cleaning")
        .otherwise("revised")
    )
    return (
        _station_changes(records, rules)
        .withColumn("cause", cause)
        .filter(col(_CONNECTOR_TYPE_COLUMN).isNotNull() & (change != 0))
        .groupBy("pulled_on", _CONNECTOR_TYPE_COLUMN, "cause", "previous_pull")
        .agg(
            sum_where(change > 0, change).alias("gained"),
            sum_where(change < 0, -change).alias("lost"),
        )
    )
