"""DuckDB SQL equivalents of the complaint cleaning pipeline and its individual steps."""

from roadledger.functions.expressions_sql import pieces, trim_whitespace, parse_us_date
from roadledger.schemas import COMPLAINTS
from roadledger.sources.responses_sql import landed_pull_sql


def _detail_sql(relation: str) -> str:
    return f"""
    SELECT record_no, pulled_on, odiNumber, manufacturer, crash, fire, numberOfInjuries, numberOfDeaths,
        {parse_us_date("dateOfIncident")} AS dateOfIncident, {parse_us_date("dateComplaintFiled")} AS dateComplaintFiled,
        vin, unnest({pieces("components")}) AS components, summary,
        product.type, product.productYear, product.productMake, product.productModel
    FROM (SELECT *, unnest(products) AS product FROM {relation})
    WHERE product.productMake = req_make AND product.productModel = req_model
    """


def _counts_sql(relation: str) -> str:
    return f"""
    SELECT manufacturer, productMake, productModel, productYear, components,
        count(*) AS numComplaints, pulled_on AS dateExtraction
    FROM ({_detail_sql(relation)}) WHERE manufacturer IS NOT NULL AND productYear IS NOT NULL GROUP BY ALL
    """


CLEANED_COMPLAINTS = _detail_sql("complaint_records")

COMPLAINT_HISTORY = _counts_sql("complaint_records")

LANDED_COMPLAINT_COUNTS = _counts_sql(landed_pull_sql(COMPLAINTS))

_ONE_VEHICLE = "(FROM complaint_responses WHERE (req_make, req_model, req_year) = ('ZORVANE', 'RIDGEMOTH', '2021'))"

ONE_VEHICLE_COUNTS = _counts_sql(landed_pull_sql(COMPLAINTS, _ONE_VEHICLE))

COMPLAINT_DATES = f"""
SELECT record_no, {parse_us_date("dateOfIncident")} AS dateOfIncident,
    {parse_us_date("dateComplaintFiled")} AS dateComplaintFiled
FROM complaint_records
"""

PRODUCT_ENTRIES = """
SELECT record_no, unnest(CASE WHEN len(products) > 0 THEN products ELSE [NULL] END) AS products
FROM complaint_records
"""

PRODUCT_FIELDS = f"SELECT record_no, products.* FROM ({PRODUCT_ENTRIES})"

PRODUCTS_BESIDE_COMPLAINTS = f"""
SELECT record_no, odiNumber, complaint_records.manufacturer, components, type, productYear, productMake, productModel
FROM complaint_records JOIN ({PRODUCT_FIELDS}) USING (record_no)
"""

COMPONENT_LISTS = "SELECT record_no, string_split(components, ',') AS components FROM complaint_records"

TRIMMED_COMPONENTS = f"""
SELECT *, {trim_whitespace("components")} AS trimmed
FROM (SELECT record_no, unnest(coalesce(components, [NULL])) AS components FROM ({COMPONENT_LISTS}))
"""
