"""Deduplicate complaints to their latest version and explode their models and components.

Pulls are cumulative and repeat complaints, so every report on distinct complaints rather than raw
records builds on this module.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, greatest, inline, posexplode

from roadledger.functions.text import distinct_pieces
from roadledger.operators.filters import require_not_null
from roadledger.operators.nested import select_nested_fields
from roadledger.operators.pulls import get_latest_records

MODEL = ("productMake", "productModel")
PRODUCT = (*MODEL, "productYear")
# The feed's placeholder for `components` when the owner did not specify any.
NOT_STATED = "NOT STATED"


def get_latest_complaints(records: DataFrame, *fields: str | Column) -> DataFrame:
    """Select `fields` from the latest record per non-null `odiNumber`, even if later pulls omit the complaint."""
    return get_latest_records(records, "odiNumber", *fields)


def distinct_products(keys: Sequence[str] = MODEL) -> Column:
    """Project the `products` structs to `keys` and deduplicate the array."""
    return array_distinct(select_nested_fields("products", keys)).alias("products")


def explode_products(complaints: DataFrame) -> DataFrame:
    """Explode and flatten the `distinct_products` array, dropping entries with any null key."""
    keys = complaints.schema["products"].dataType.elementType.names
    return require_not_null(
        complaints.select("*", inline("products")).drop("products"), keys
    )


def explode_components(complaints: DataFrame) -> DataFrame:
    """Explode each input row into one row per distinct `component`.

    `is_first` flags the first component of each input row, so counting the flagged rows counts the
    input rows without a second pass.
    """
    exploded = complaints.select(
        "*", posexplode(distinct_pieces("components")).alias("piece", "component")
    )
    return exploded.withColumn("is_first", col("piece") == 0).drop(
        "components", "piece"
    )


def get_model_mentions(records: DataFrame, *fields: str | Column) -> DataFrame:
    """Return one row per deduplicated complaint, model and component, with the complaint's `fields`."""
    return explode_products(
        explode_components(
            get_latest_complaints(
                records, distinct_products(MODEL), "components", *fields
            )
        )
    )


def is_harmful() -> Column:
    """Return whether a complaint reports a crash, fire, injury or death; null if all four fields are null."""
    return greatest(
        "crash", "fire", col("numberOfInjuries") > 0, col("numberOfDeaths") > 0
    )
