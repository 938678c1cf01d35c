"""Candidate vehicles for complaint feed requests."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, struct

from roadledger.functions.names import prevent_filter_pushdown
from roadledger.functions.text import strip_whitespace, upper_case
from roadledger.operators.nested import select_nested_fields
from roadledger.schemas import COMPLAINTS

VEHICLE_KEY = ("make", "model", "model_year")
# The complaint feed's sentinel value for an unknown product year.
_UNKNOWN_YEAR = "9999"


def known_vehicles(
    records: DataFrame, responses: DataFrame, fuel_economy: DataFrame
) -> DataFrame:
    """Return each distinct vehicle, trimmed and upper-cased, with its highest-priority `origin`.

    The origins, in priority order, are `requested` (for any complaint record or response), `named` (in a
    record's products) and `economy` (in the fuel-economy table). Vehicles without a make, a model or a
    known four-digit year are dropped.
    """
    request_cols = COMPLAINTS.request_fields.names
    product_cols = ("productMake", "productModel", "productYear")
    products = records.select(
        inline(select_nested_fields("products", ["type", *product_cols]))
    )
    sources = {
        "requested": records.select(*request_cols).union(
            responses.select(*request_cols)
        ),
        "named": products.filter(col("type") == "Vehicle").select(*product_cols),
        "economy": fuel_economy.select(
            "make", "model", col("model_year").cast("string")
        ),
    }
    ranked_sources = (
        df.toDF(*VEHICLE_KEY).withColumn("rank", lit(rank))
        for rank, df in enumerate(sources.values())
    )
    # The raw keys have low cardinality, so deduplicate them before the expensive trimming and upper-casing.
    raw_keys = (
        reduce(DataFrame.union, ranked_sources)
        .groupBy(*VEHICLE_KEY)
        .agg(F.min("rank").alias("rank"))
    )
    vehicle = struct(
        *(upper_case(strip_whitespace(name)).alias(name) for name in VEHICLE_KEY)
    )
    normalized = raw_keys.select(
        prevent_filter_pushdown(vehicle).alias("vehicle"), "rank"
    ).select("vehicle.*", "rank")

    make, model, year = map(col, VEHICLE_KEY)
    valid_keys = normalized.filter(
        (make != "")
        & (model != "")
        & year.rlike(r"\A[0-9]{4}\z")
        & (year != _UNKNOWN_YEAR)
    )
    return valid_keys.groupBy(*VEHICLE_KEY).agg(
        lit(list(sources))[F.min("rank")].alias("origin")
    )
