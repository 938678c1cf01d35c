"""Trends in connector counts, station openings by fuel type and charging network market share.

`history` has the schema of the connector count table and may be stored or freshly computed. A pull
can produce no count rows, so plans that compare pulls also take `pulls`, the pull dates in ascending order.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    grouping,
    lit,
    nullif,
    rank,
    stack,
    try_sum,
    when,
)

from roadledger.functions.dates import DEFAULT_DATE, parse_iso_date
from roadledger.functions.numbers import clamp_non_negative, growth, to_integer
from roadledger.functions.series import trailing_sum
from roadledger.functions.text import fill_missing_text
from roadledger.operators.counting import count_by, sum_where, top_per_group
from roadledger.operators.pulls import (
    build_calendar_from_dates,
    get_latest_records,
    get_first_records_per_pull,
)
from roadledger.plans.stations.cleaning import ELECTRIC

_SNAPSHOT = "monthYearHistory"
_TYPE = "ev_connector_types"
_COUNT = "numDifConnectors"
_CITY_KEY = ("country", "state", "city")


def city_trend(history: DataFrame, pulls: Sequence[date]) -> DataFrame:
    """Compare connector counts per city and type with the previous pull, treating missing counts as 0."""
    calendar = build_calendar_from_dates(history.sparkSession, pulls)
    count, zero = col(_COUNT), lit(0).cast("long")
    # Emit each count twice: as the current value for its own pull and as the previous value for the next.
    stacked_counts = stack(
        lit(2),
        *(col("pulled_on"), col("previous_pull"), count, zero),
        *(col("next_pull"), col("pulled_on"), zero, count),
    )
    return (
        history.join(calendar, col(_SNAPSHOT) == col("pulled_on"))
        .select(
            *_CITY_KEY,
            _TYPE,
            stacked_counts.alias(_SNAPSHOT, "previous_pull", "connectors", "previous"),
        )
        .dropna(subset=[_SNAPSHOT, "previous_pull"])
        .groupBy(_SNAPSHOT, *_CITY_KEY, _TYPE, "previous_pull")
        .agg(
            F.sum("connectors").alias("connectors"), F.sum("previous").alias("previous")
        )
        .withColumns(
            {
                "change": col("connectors") - col("previous"),
                "growth": growth("connectors", "previous"),
            }
        )
    )


def year_end_pulls(pulls: Sequence[date]) -> list[date]:
    """Return the latest pull date in each calendar year."""
    return list({pull.year: pull for pull in sorted(pulls)}.values())


def yearly_trend(
    history: DataFrame, pulls: Sequence[date], countries: Sequence[str] = ("US", "CA")
) -> DataFrame:
    """Aggregate connectors per year, country and type, using only each year's latest snapshot."""
    year = col("snapshot_year")
    series_window = Window.partitionBy("country", _TYPE).orderBy("snapshot_year")
    previous_year_count = trailing_sum("connectors", series_window)
    return (
        history.filter(
            col(_SNAPSHOT).isin(year_end_pulls(pulls)) & col("country").isin(*countries)
        )
        .groupBy(
            F.year(_SNAPSHOT).alias("snapshot_year"),
            "country",
            _TYPE,
            col(_SNAPSHOT).alias("snapshot_date"),
        )
        .agg(F.sum(_COUNT).alias("connectors"))
        .withColumn(
            "share",
            col("connectors")
            / F.sum("connectors").over(Window.partitionBy(year, "country")),
        )
        .withColumn(
            "previous",
            when(
                (year - 1).isin([pull.year for pull in year_end_pulls(pulls)]),
                previous_year_count,
            ),
        )
        .withColumn("growth", growth("connectors", "previous"))
    )


def area_rollup(history: DataFrame) -> DataFrame:
    """Roll up connector counts, city counts and type shares per snapshot to `state`, `country` and `all` levels."""
    group_keys = [_SNAPSHOT, _TYPE, "country", "state"]
    area_level = (
        when(grouping("country") == 1, "all")
        .when(grouping("state") == 1, "country")
        .otherwise("state")
    )
    area_keys = [_SNAPSHOT, "area_level", "country", "state"]
    return (
        history.groupingSets([group_keys, group_keys[:3], group_keys[:2]], *group_keys)
        .agg(
            area_level.alias("area_level"),
            F.sum(_COUNT).alias("connectors"),
            F.count("*").alias("cities"),
        )
        .fillna("*", ["country", "state"])
        .select(*area_keys, _TYPE, "connectors", "cities")
        .withColumn(
            "share",
            col("connectors")
            / F.sum("connectors").over(Window.partitionBy(*area_keys)),
        )
    )


def year_apart_pulls(pulls: Sequence[date]) -> list[date]:
    """Return the baseline and latest pull dates, or an empty list if there is no such pair.

    The baseline is the most recent pull at least 365 days before the latest one.
    """
    latest_pull = max(pulls, default=None)
    baseline_candidates = [
        pull for pull in pulls if latest_pull - pull >= timedelta(days=365)
    ]
    return [max(baseline_candidates), latest_pull] if baseline_candidates else []


def growing_cities(
    history: DataFrame, pulls: Sequence[date], top_n: int = 10
) -> DataFrame:
    """Return the `top_n` cities per country by connectors gained over the last year."""
    baseline_pull, latest_pull = year_apart_pulls(pulls) or (None, None)
    gains = (
        history.filter(col(_SNAPSHOT).isin(baseline_pull, latest_pull))
        .groupBy(*_CITY_KEY)
        .agg(
            sum_where(col(_SNAPSHOT) == latest_pull, _COUNT).alias("connectors"),
            sum_where(col(_SNAPSHOT) == baseline_pull, _COUNT).alias("previous"),
        )
        .withColumn("gain", col("connectors") - col("previous"))
        .filter(col("gain") > 0)
    )
    ranked = top_per_group(gains, ["country"], [desc("gain"), "state", "city"], top_n)
    return ranked.select(
        "country", "place", "state", "city", "connectors", "previous", "gain"
    )


def openings_by_year(records: DataFrame) -> DataFrame:
    """Count station openings per fuel, state and year, with a running total and each fuel's share of that year."""
    stations = get_latest_records(records, "id", "fuel_type_code", "state", "open_date")
    open_year = F.year(nullif(parse_iso_date("open_date"), lit(DEFAULT_DATE)))
    opening_counts = count_by(
        stations.withColumn("open_year", open_year),
        ["fuel_type_code", "state", "open_year"],
        "opened",
    )
    return opening_counts.withColumns(
        {
            "opened_so_far": F.sum("opened").over(
                Window.partitionBy("fuel_type_code", "state").orderBy("open_year")
            ),
            "fuel_share": col("opened")
            / F.sum("opened").over(Window.partitionBy("state", "open_year")),
        }
    )


def network_shares(records: DataFrame) -> DataFrame:
    """Compute each charging network's station count, port count, market share and rank per pull and state."""
    stations = get_first_records_per_pull(
        records,
        "id",
        "state",
        "ev_workplace_charging",
        (col("fuel_type_code") == ELECTRIC).alias("electric"),
        fill_missing_text("ev_network").alias("ev_network"),
        clamp_non_negative(to_integer("ev_level2_evse_num")).alias("ports"),
    )
    state_window = Window.partitionBy("pulled_on", "state")
    return (
        stations.filter(col("electric") & col("state").isNotNull())
        .groupBy("pulled_on", "state", "ev_network")
        .agg(
            F.count("*").alias("stations"),
            try_sum("ports").alias("ports"),
            count_if("ev_workplace_charging").alias("workplace_stations"),
        )
        .withColumns(
            {
                "share": col("stations") / F.sum("stations").over(state_window),
                "place": rank().over(state_window.orderBy(desc("stations"))),
            }
        )
    )
