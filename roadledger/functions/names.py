"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return the column with this exact name, quoted so that dots are literal. A Column is returned unchanged."""
    if isinstance(value, str):
        return col("`" + value.replace("`", "``") + "`")
    return value


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Spark pushes filters down by inlining the expressions of the columns they reference. It cannot do so
    through a generator, even one that produces a single row.
    """
    return explode(array(value))
