"""Registry of built-in queries: functions that take a session and a data folder and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadledger.jobs import queries as jobs
from roadledger.models import queries as models
from roadledger.plans.complaints import queries as complaint_reports
from roadledger.plans.complaints import steps as complaint_steps
from roadledger.plans.feeds import queries as feed_reports
from roadledger.plans.stations import queries as station_reports
from roadledger.plans.stations import steps as station_steps
from roadledger.plans.vehicles import queries as vehicle_reports
from roadledger.sinks import queries as sinks
from roadledger.streaming import queries as streams

_MODULES = (
    jobs,
    streams,
    station_reports,
    complaint_reports,
    vehicle_reports,
    feed_reports,
    models,
    sinks,
    station_steps,
    complaint_steps,
)


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
