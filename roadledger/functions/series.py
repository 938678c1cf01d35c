"""Window expressions that compare a row with earlier rows in a time series. Windows must be ordered by time."""

from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lag, lit, when


def changed_fields(field_names: Iterable[str], window: WindowSpec) -> Column:
    """Return the fields that differ (null-safe) from the previous row, comma-separated in code point order."""
    changed = (
        when(~col(name).eqNullSafe(lag(name).over(window)), name)
        for name in sorted(field_names)
    )
    return concat_ws(",", *changed)


def trailing_sum(name: str, window: WindowSpec, periods: int = 1) -> Column:
    """Sum a count column over the preceding periods, excluding the current one. Missing periods count as 0."""
    return coalesce(F.sum(name).over(window.rangeBetween(-periods, -1)), lit(0))
