"""Numeric and boolean conversions that never fail on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide, when

from roadledger.functions.names import ColumnOrName, column

_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_LONG_LIMIT = float(2**63)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return when(F.abs(value) < float("inf"), value)


def truncate_or_zero(value: ColumnOrName) -> Column:
    """Truncate toward zero, returning a double. Null and non-finite values become 0."""
    number = coalesce(finite_or_null(column(value).try_cast("double")), lit(0.0))
    return number - number % 1


def to_integer(value: ColumnOrName) -> Column:
    """Apply `truncate_or_zero` and cast to bigint, clamping to that type's range."""
    return greatest(
        least(truncate_or_zero(value), lit(_LONG_LIMIT)), lit(-_LONG_LIMIT)
    ).cast("long")


def to_boolean(value: ColumnOrName) -> Column:
    """Cast to boolean, treating null and invalid values as false."""
    return coalesce(column(value).try_cast("boolean"), lit(False))


def clamp_non_negative(value: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return greatest(column(value), lit(0))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer string as an int. Return null for anything else, including `4.5`."""
    text = column(text)
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Return null for anything else, including `NaN`."""
    text = column(text)
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def growth(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change relative to `previous`, or null if `previous` is null or 0."""
    return try_divide(column(current) - column(previous), column(previous))
