"""Individual complaint cleaning steps, each applied to a whole data directory.

Use these to debug unexpected counts by inspecting how one step transforms every raw record.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from roadledger.functions.dates import parse_us_date
from roadledger.functions.text import split_delimited, strip_whitespace
from roadledger.operators.nested import explode_list, flatten_struct
from roadledger.plans.complaints.cleaning import (
    DATE_FIELDS,
    clean_complaints,
    complaint_history,
    with_product_fields,
)
from roadledger.schemas import COMPLAINT_COUNTS
from roadledger.sinks.csv import sort_by_keys
from roadledger.sources.tables import read_table


def _read_records(
    spark: SparkSession, data_dir: str, *fields: str | Column
) -> DataFrame:
    """Read `record_no` and `fields` from the archived records, or all columns if no fields are given."""
    records = read_table(spark, data_dir, "complaint_records")
    return records.select("record_no", *fields) if fields else records


def complaint_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's incident and filing dates."""
    return _read_records(
        spark, data_dir, *(parse_us_date(name).alias(name) for name in DATE_FIELDS)
    )


def product_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode `products` into one row per product struct; a record without products keeps one row."""
    return explode_list(_read_records(spark, data_dir, "products"), "products")


def product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and product, with the product struct flattened into columns."""
    return flatten_struct(product_entries(spark, data_dir), "products")


def products_beside_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened product fields with their complaint's columns; `manufacturer` comes from the complaint."""
    return with_product_fields(
        _read_records(
            spark, data_dir, "odiNumber", "manufacturer", "components", "products"
        )
    )


def component_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record's components on every comma."""
    return _read_records(
        spark, data_dir, split_delimited("components").alias("components")
    )


def trimmed_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and component, with both the raw and the trimmed value."""
    exploded = explode_list(component_lists(spark, data_dir), "components")
    return exploded.withColumn("trimmed", strip_whitespace("components"))


def cleaned_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to every archived pull."""
    return clean_complaints(_read_records(spark, data_dir))


def archived_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per component for every archived pull, without writing the result."""
    return complaint_history(_read_records(spark, data_dir))


def sorted_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived complaint counts sorted in export order."""
    return sort_by_keys(
        archived_complaint_counts(spark, data_dir), COMPLAINT_COUNTS.keys
    )
