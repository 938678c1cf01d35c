"""Data quality checks for raw complaint records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    lit,
    struct,
    to_json,
)

from roadledger.functions.dates import parse_us_date
from roadledger.operators.rules import Rule, find_violations, parse_failure_rule
from roadledger.plans.complaints.cleaning import DATE_FIELDS, is_requested


def date_rules() -> list[Rule]:
    """Build the rules that flag dates that are present but fail to parse."""
    rule_columns = {
        "filed_date": "dateComplaintFiled",
        "incident_date": "dateOfIncident",
    }
    return [
        parse_failure_rule(rule_name, column, parse_us_date(column))
        for rule_name, column in rule_columns.items()
    ]


def find_record_violations(records: DataFrame) -> DataFrame:
    """Return one row per record and violation: invalid dates, or issues that exclude a record from the counts."""
    product_count = coalesce(array_size("products"), lit(0))
    products_json = to_json("products")
    filed_before_incident = parse_us_date("dateOfIncident") > parse_us_date(
        "dateComplaintFiled"
    )
    is_missing_year = exists(
        "products",
        lambda product: is_requested(product) & product["productYear"].isNull(),
    )
    rules = [
        *date_rules(),
        Rule("date_order", filed_before_incident, to_json(struct(*DATE_FIELDS))),
        Rule("no_components", col("components").isNull(), "components"),
        Rule("no_manufacturer", col("manufacturer").isNull(), "manufacturer"),
        Rule("no_products", product_count == 0, products_json),
        Rule(
            "off_request",
            (product_count > 0) & ~exists("products", is_requested),
            products_json,
        ),
        Rule("no_year", is_missing_year, products_json),
    ]
    return find_violations(records, rules, ["record_no", "pulled_on", "odiNumber"])
