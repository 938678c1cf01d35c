"""Forecast connector counts per state and connector type using damped drift.

Each series is extrapolated from its average daily change since the first snapshot, scaled by a damping
factor shared by all series. The factor is fitted by least squares on rolling-origin forecasts from past
snapshots: 0 repeats the last value, and 1 applies the full drift.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    try_divide,
    try_element_at,
)

from roadledger.schemas import DATE, DOUBLE, LONG, TEXT, struct
from roadledger.sinks.journal import Journal
from roadledger.sinks.parquet import empty_table, write_table
from roadledger.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

HORIZON = 3
_SERIES_KEYS = ("country", "state", "ev_connector_types")
_BACKTEST_SCHEMA = struct(
    monthYearHistory=DATE,
    **dict.fromkeys(_SERIES_KEYS, TEXT),
    actual=LONG,
    last_known=LONG,
    forecast=DOUBLE,
)


def _build_series(history: DataFrame) -> DataFrame:
    """Return one row per series, with a map from snapshot date to count."""
    return (
        history.groupBy(*_SERIES_KEYS, "monthYearHistory")
        .agg(F.sum("numDifConnectors").alias("count"))
        .groupBy(*_SERIES_KEYS)
        .agg(
            map_from_entries(collect_list(F.struct("monthYearHistory", "count"))).alias(
                "counts"
            )
        )
    )


def _count_at_pull(snapshot_date: Column) -> Column:
    return coalesce(try_element_at("counts", snapshot_date), lit(0))


def _drift(first_date: date, origin: Column, target: Column) -> Column:
    """Extrapolate the change from `origin` to `target` at the average daily rate from `first_date` to `origin`."""
    daily_change = (
        _count_at_pull(origin) - _count_at_pull(lit(first_date))
    ) / datediff(origin, lit(first_date))
    return daily_change * datediff(target, origin)


def _fit_damping(series: DataFrame, snapshot_dates: Sequence[date]) -> float:
    origin = col("origin")
    target = col("target")
    dates = lit(list(snapshot_dates[1:]))
    origins = series.select("counts", posexplode(dates).alias("number", "origin"))
    samples = origins.withColumn(
        "target", explode(F.slice(dates, col("number") + 2, HORIZON))
    )
    expected = _drift(snapshot_dates[0], origin, target)
    observed = _count_at_pull(target) - _count_at_pull(origin)
    slope = try_divide(F.sum(expected * observed), F.sum(expected * expected))
    damping = samples.agg(slope).first()[0]
    return min(max(damping or 0.0, 0.0), 1.0)


def _forecast(
    series: DataFrame, snapshot_dates: Sequence[date], target_dates: Sequence[Column]
) -> DataFrame:
    """Fit on `snapshot_dates` only, and forecast `target_dates` for every series observed in those snapshots."""
    train_df = series.filter(array_min(map_keys("counts")) <= snapshot_dates[-1])
    origin = lit(snapshot_dates[-1])
    target = col("monthYearHistory")
    forecast = _count_at_pull(origin) + _fit_damping(train_df, snapshot_dates) * _drift(
        snapshot_dates[0], origin, target
    )
    return train_df.withColumn(
        "monthYearHistory", explode(array(*target_dates))
    ).withColumns(
        {
            "actual": _count_at_pull(target),
            "last_known": _count_at_pull(origin),
            "forecast": greatest(forecast, lit(0.0)),
        }
    )


def forecast_connectors(
    history: DataFrame, snapshot_dates: Sequence[date], folder: str
) -> DataFrame:
    """Backtest the forecast on the last three `snapshot_dates` (sorted ascending) and return the results.

    Writes to `folder` the mean squared errors of the forecast and of a last-value baseline, plus the
    `next_months` table, refitted on all snapshots. With fewer than six snapshots, returns an empty
    DataFrame and writes nothing.
    """
    spark = history.sparkSession
    if len(snapshot_dates) < 2 * HORIZON:
        return empty_table(spark, _BACKTEST_SCHEMA)
    series = materialize(_build_series(history))

    def run_backtest() -> DataFrame:
        held_out_dates = [
            lit(snapshot_date) for snapshot_date in snapshot_dates[-HORIZON:]
        ]
        backtest = _forecast(series, snapshot_dates[:-HORIZON], held_out_dates).select(
            *_BACKTEST_SCHEMA.names
        )
        mse_exprs = (
            avg((col(name) - col("actual")) ** 2).alias(f"{name}_mse")
            for name in ("forecast", "last_known")
        )
        metrics = backtest.agg(*mse_exprs).first().asDict()
        log.info("Held-out errors: %s", metrics)
        Journal(spark, folder).update(**metrics)
        return backtest

    def write_forecast() -> None:
        target_dates = [
            add_months(lit(snapshot_dates[-1]), offset)
            for offset in range(1, HORIZON + 1)
        ]
        forecast_df = (
            _forecast(series, snapshot_dates, target_dates)
            .select(*_BACKTEST_SCHEMA.names)
            .drop("actual")
        )
        write_table(forecast_df, f"{folder}/next_months")

    return run_concurrently(spark, run_backtest, write_forecast)[0]
