"""Transformations from raw complaint records to detail rows and counts per product and component.

Input records have the complaint's source fields and the request parameters `req_make` and `req_model`.
All steps before the count are narrow transformations, so the count is the only shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, posexplode_outer, struct

from roadledger.functions.dates import parse_us_date
from roadledger.functions.text import split_delimited, strip_whitespace
from roadledger.operators.columns import require_columns
from roadledger.operators.counting import count_by
from roadledger.operators.filters import filter_equals, require_not_null
from roadledger.operators.nested import (
    explode_list,
    flatten_struct,
    select_nested_fields,
)
from roadledger.plans.complaints.current import PRODUCT
from roadledger.schemas import (
    COMPLAINT,
    COMPLAINT_COUNTS,
    COMPLAINTS,
    get_element_schema,
)
from roadledger.sources.responses import to_archived_pull, extract_feed_records

DATE_FIELDS = ("dateOfIncident", "dateComplaintFiled")
# Source fields required to compute the counts.
COUNTED_FIELDS = ("manufacturer", "components", "products")


def is_requested(product: Column) -> Column:
    """Return whether a product matches the requested make and model, ignoring the year. Never null."""
    matches_request = (product["productMake"] == col("req_make")) & (
        product["productModel"] == col("req_model")
    )
    return coalesce(matches_request, lit(False))


def with_product_fields(records: DataFrame) -> DataFrame:
    """Explode to one row per product and flatten its type, year, make and model into top-level columns.

    Undocumented product fields are prefixed with `products.` to avoid collisions with complaint fields.
    """
    exploded_df = explode_list(records, "products")
    documented_fields = get_element_schema(COMPLAINT["products"]).names
    fields = (
        col("products")[name].alias(
            name if name in documented_fields else f"products.{name}"
        )
        for name in exploded_df.schema["products"].dataType.names
    )
    return flatten_struct(
        exploded_df.withColumn("products", struct(*fields)),
        "products",
        drop=("manufacturer", "size"),
    )


def clean_complaints(records: DataFrame) -> DataFrame:
    """Return one row per record, requested product and component, with parsed dates (null if malformed).

    The feed also returns products that were not requested; these are filtered out. Components are split
    on every comma, even inside a name. Records, products and components are not deduplicated.
    """
    require_columns(records.columns, ["req_make", "req_model", *COUNTED_FIELDS])
    parsed_df = records.withColumns(
        {name: parse_us_date(name) for name in DATE_FIELDS if name in records.columns}
    )
    products_df = with_product_fields(require_not_null(parsed_df, ["components"]))
    requested_df = filter_equals(
        products_df, {"productMake": col("req_make"), "productModel": col("req_model")}
    )
    return (
        requested_df.drop("req_make", "req_model", "req_year")
        .withColumn("components", explode(split_delimited("components")))
        .withColumn("components", strip_whitespace("components"))
    )


def complaint_counts(detail_df: DataFrame) -> DataFrame:
    """Count detail rows per manufacturer, product and component, with the pull date as `dateExtraction`."""
    renamed_df = detail_df.withColumnRenamed("pulled_on", COMPLAINT_COUNTS.date_column)
    counts_df = count_by(
        renamed_df, COMPLAINT_COUNTS.keys, COMPLAINT_COUNTS.count_column
    )
    return counts_df.select(*COMPLAINT_COUNTS.schema.names)


def complaint_history(records: DataFrame) -> DataFrame:
    """Compute `complaint_counts` for every pull, reading only the required fields."""
    return complaint_counts(
        clean_complaints(
            records.withColumn("products", select_nested_fields("products", PRODUCT))
        )
    )


def landed_complaint_counts(responses_df: DataFrame, run_date: date) -> DataFrame:
    """Compute `complaint_counts` from the raw responses of a landed pull."""
    records = extract_feed_records(
        responses_df, COMPLAINTS, COMPLAINTS.fields(*COUNTED_FIELDS)
    )
    return complaint_history(to_archived_pull(records, run_date))


def explode_all_products(records: DataFrame) -> DataFrame:
    """Return one row per record and product, with a `requested` flag. Records without products get `position` -1."""
    product = col("product")
    return records.select(
        "*", posexplode_outer("products").alias("position", "product")
    ).select(
        "record_no",
        coalesce("position", lit(-1)).alias("position"),
        "pulled_on",
        "odiNumber",
        "manufacturer",
        *(
            product[name].alias(name)
            for name in ("type", "productYear", "productMake", "productModel")
        ),
        product["manufacturer"].alias("product_manufacturer"),
        product["size"].alias("size"),
        is_requested(product).alias("requested"),
    )
