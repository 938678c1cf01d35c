"""Validating parsers for the feeds' date formats.

A date is well-formed if it matches the documented format, in ASCII digits with no surrounding characters, and
is a valid calendar date. Spark's casts are much more lenient, so each parser validates the format first. Malformed
input returns null, or fails the query if `strict` is set. Results do not depend on the session configuration.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    floor,
    lit,
    make_date,
    month,
    raise_error,
    replace,
    substring,
    substring_index,
    when,
    year,
)

from roadledger.functions.names import ColumnOrName, column

# Placeholder for missing dates in cleaned tables.
DEFAULT_DATE = date(1900, 1, 1)

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP = rf"{_ISO_DATE}(?:T{_HOUR_MINUTE}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE})?)?"
_US_DATE = rf"\d\d?/\d\d?/{_YEAR}"


def _parse(text: Column, pattern: str, value: Column, strict: bool) -> Column:
    parsed = when(text.rlike(rf"\A{pattern}\z"), value)
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Malformed date: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def parse_iso_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse `yyyy-MM-dd` as a date."""
    text = column(text)
    return _parse(text, _ISO_DATE, text.try_cast("date"), strict)


def parse_wall_clock(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse `yyyy-MM-dd[THH:mm:ss[zone]]` as a `timestamp_ntz`, ignoring any zone offset."""
    text = column(text)
    without_zone = substring(text, 1, len("yyyy-MM-ddTHH:mm:ss"))
    return _parse(text, _ISO_TIMESTAMP, without_zone.try_cast("timestamp_ntz"), strict)


def parse_us_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse month/day/year as a date, with optional zero padding and a four-digit year."""
    text = column(text)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_month_day = concat_ws("-", substring_index(text, "/", -1), month_and_day)
    return _parse(text, _US_DATE, year_month_day.try_cast("date"), strict)


def fill_missing_date(text: ColumnOrName) -> Column:
    """Replace a null date string with `1900-01-01`."""
    return coalesce(column(text), lit(DEFAULT_DATE.isoformat()))


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential index for the date's calendar month; consecutive months differ by one."""
    return year(column(date_col)) * 12 + month(column(date_col)) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given `month_index`."""
    index = column(index)
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))
