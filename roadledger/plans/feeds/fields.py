"""Which keys and value types the feeds really deliver."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_keys,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from roadledger.operators.counting import sum_where
from roadledger.schemas import DOUBLE, FLAG, OTHER_FIELDS, TEXT, Feed
from roadledger.sources.responses import parse_as
from roadledger.workspace import materialize

_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# The text up to the next string that is a value rather than a key, and then that string.
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_JSON_STRING}\s*+:)*+){_JSON_STRING}'
_TYPE_OF_KIND = {"number": DOUBLE, "boolean": FLAG, "array": ArrayType(TEXT)}
_OWN_COLUMNS = (
    "request_id",
    "position",
    "response_id",
    "record_no",
    "pulled_on",
    *OTHER_FIELDS.names,
)


def _record_keys(responses: DataFrame, feed: Feed) -> DataFrame:
    """One row per record and key, with the `initial` of its value. One row of each record `is_last`.

    Read as text, the number 7 and the string "7" look alike. So all string values are emptied first, after
    which a value's first character tells its JSON type, and little is left to shuffle.
    """
    outline = regexp_replace("body", _UP_TO_STRING_VALUE, '$1""').alias("body")
    delivered_once = (
        responses.filter("http_status = 200")
        .select("response_id", "http_status", outline)
        .distinct()
    )
    records = parse_as(delivered_once, feed, MapType(TEXT, TEXT)).select(
        explode("records").alias("record")
    )

    keys, index = map_keys("record"), col("index")
    repeated_keys = when(size(array_distinct(keys)) < size(keys), keys)
    # Of a repeated key only the last value counts, as it does when records are read.
    overridden = array_contains(
        F.slice("repeated_keys", index + 2, col("size")), col("field")
    )
    return (
        records.filter(col("record").isNotNull())
        .select(
            "record", repeated_keys.alias("repeated_keys"), size("record").alias("size")
        )
        .select("*", posexplode_outer("record").alias("index", "field", "value"))
        .filter(~overridden.eqNullSafe(True))
        .select(
            lit(feed.name).alias("feed"),
            "field",
            substring("value", 1, 1).alias("initial"),
            (coalesce(index + 1, lit(0)) == col("size")).alias("is_last"),
        )
    )


def _tally(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Per feed and field, how often it is `present`, `filled` and a record's `last`, and its `kinds`."""
    initial = col("initial")
    kind = (
        when(initial == "", "string")
        .when(initial.isin("t", "f"), "boolean")
        .when(initial == "[", "array")
        .when(initial == "{", "object")
        .when(initial.isNotNull(), "number")
    )
    return (
        reduce(
            DataFrame.union,
            (_record_keys(rows, feed) for feed, rows in responses.items()),
        )
        .groupBy("feed", "field", "initial", "is_last")
        .count()
        .groupBy("feed", "field")
        .agg(
            F.sum("count").alias("present"),
            sum_where(initial.isNotNull(), "count").alias("filled"),
            sum_where(col("is_last"), "count").alias("last"),
            array_join(sort_array(collect_set(kind)), ",").alias("kinds"),
        )
    )


def delivered_fields(responses: Mapping[Feed, DataFrame]) -> DataFrame:
    """Per feed and record key: in how many records it is `present`, `filled` and `absent`, and its `kinds`."""
    tally = materialize(_tally(responses))
    one_total_per_feed = tally.groupBy("feed").agg(F.sum("last").alias("records"))
    absent = col("records") - col("present")
    return (
        tally.filter(col("field").isNotNull())
        .join(broadcast(one_total_per_feed), "feed")
        .select("feed", "field", "present", "filled", absent.alias("absent"), "kinds")
    )


def infer_schema(
    responses: DataFrame, feed: Feed, min_share: float = 0.01
) -> StructType:
    """A record schema that keeps every key of every usable response.

    Documented keys that occur come first, with their documented types. Another key gets a column if at least
    `min_share` of the records have it: a number, flag or list of text if all its values are, and otherwise text.
    `OTHER_FIELDS` holds the rarer keys, and those whose name another column has but for its case.
    """
    tally = materialize(_tally({feed: responses}))
    common = col("present") >= min_share * tally.agg(F.sum("last")).scalar()
    found = tally.filter(common | col("field").isin(feed.record.names))
    kinds = dict(found.select("field", "kinds").dropna().collect())
    fields = [field for field in feed.record if field.name in kinds]
    taken = {
        name.lower()
        for name in (*feed.record.names, *feed.request_fields.names, *_OWN_COLUMNS)
    }
    for name in sorted(kinds):
        if name.lower() not in taken:
            taken.add(name.lower())
            fields.append(StructField(name, _TYPE_OF_KIND.get(kinds[name], TEXT)))
    return StructType([*fields, *OTHER_FIELDS])
