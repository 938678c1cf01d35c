"""String trimming and splitting, and normalisation of hostnames and phone numbers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    collate,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    split,
    upper,
    when,
)

from roadledger.functions.names import ColumnOrName, column

# Placeholders for missing text and phone numbers in cleaned tables.
DEFAULT_TEXT = "N/D"
DEFAULT_PHONE = "0000000000"

# For use in a regex character class: the Unicode White_Space property and the separators U+001C to U+001F.
_WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Matches a decimal digit in any script.
UNICODE_DIGIT = r"\p{Nd}"


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(
        column(text), f"(?s)[^{_WHITE_SPACE}](?:.*[^{_WHITE_SPACE}])?", 0
    )


def lower_case(text: ColumnOrName) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the system locale."""
    return collate(lower(collate(column(text), "UNICODE")), "UTF8_BINARY")


def upper_case(text: ColumnOrName) -> Column:
    """Convert to uppercase using Unicode rules, regardless of the system locale."""
    return collate(upper(collate(column(text), "UNICODE")), "UTF8_BINARY")


def split_delimited(text: ColumnOrName, delimiter: str = ",") -> Column:
    """Split on a literal delimiter, keeping empty and duplicate values."""
    return split(column(text), re.escape(delimiter))


def extract_all_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return an array of all matches of a regular expression."""
    return regexp_extract_all(column(text), lit(pattern), group)


def distinct_pieces(text: ColumnOrName) -> Column:
    """Split on commas and return the distinct, trimmed, non-empty values in order of first appearance."""
    token_char = f"[^,{_WHITE_SPACE}]"
    return array_distinct(
        extract_all_matches(text, f"{token_char}(?:[^,]*{token_char})?")
    )


def fill_missing_text(text: ColumnOrName) -> Column:
    """Replace null with `N/D`. Empty strings are unchanged."""
    return coalesce(column(text), lit(DEFAULT_TEXT))


def url_host(url: ColumnOrName) -> Column:
    """Extract the host (the third slash-separated segment), including any port and username, or null if absent."""
    return get(split(column(url), "/", 4), 2)


def add_www_prefix(host: ColumnOrName) -> Column:
    """Prepend `www.` unless the host already contains it anywhere. `N/D` is unchanged."""
    host = column(host)
    return when((host == DEFAULT_TEXT) | host.contains("www."), host).otherwise(
        concat(lit("www."), host)
    )


def strip_non_alnum(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits."""
    return array_join(extract_all_matches(text, "[a-zA-Z0-9]+"), "")


def format_phone(text: ColumnOrName) -> Column:
    """Format a free-form phone number as `xxx-xxx-xxxx`; null becomes all zeros.

    The first ten alphanumeric characters are used, so a leading country code shifts the number, and a
    short number leaves groups empty.
    """
    alnum = coalesce(strip_non_alnum(text), lit(DEFAULT_PHONE))
    return concat_ws("-", alnum.substr(1, 3), alnum.substr(4, 3), alnum.substr(7, 4))
