"""DuckDB SQL equivalents of the complaint reports, written for clarity rather than performance."""

from roadledger.functions.expressions_sql import (
    split_distinct,
    trim_whitespace,
    parse_us_date,
)
from roadledger.plans.complaints.cleaning_sql import COMPLAINT_HISTORY
from roadledger.schemas import COMPLAINT, VEHICLES
from roadledger.sources.responses_sql import feed_records_sql

# Shared CTEs: deduplicated complaints, their products, models and components, and the combinations of these.
WITH_COMPLAINTS = f"""
WITH RECURSIVE complaints AS MATERIALIZED (
    SELECT *, {parse_us_date("dateComplaintFiled")} AS filed, {parse_us_date("dateOfIncident")} AS incident
    FROM complaint_records WHERE odiNumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY odiNumber ORDER BY pulled_on DESC, record_no) = 1
), entries AS (
    SELECT odiNumber, product.* FROM (SELECT odiNumber, unnest(products) AS product FROM complaints)
), models AS (
    SELECT DISTINCT odiNumber, productMake, productModel FROM entries
    WHERE productMake IS NOT NULL AND productModel IS NOT NULL
), named AS (
    SELECT odiNumber, unnest({split_distinct("components")}) AS component FROM complaints
), mentions AS (
    SELECT * FROM complaints JOIN models USING (odiNumber) JOIN named USING (odiNumber)
)"""

ALL_PRODUCTS = """
SELECT record_no, position::INTEGER AS position, pulled_on, odiNumber, manufacturer,
    product.type, product.productYear, product.productMake, product.productModel,
    product.manufacturer AS product_manufacturer, product.size,
    (product.productMake = req_make AND product.productModel = req_model) IS TRUE AS requested
FROM (
    SELECT *, unnest(products) AS product,
        unnest(CASE WHEN len(products) > 0 THEN range(len(products)) ELSE [-1] END) AS position
    FROM complaint_records
)
"""

YEARLY_COMPONENT_TREND = f"""
{WITH_COMPLAINTS}, years AS (
    SELECT productMake, productModel, component, year(filed)::INTEGER AS filed_year, count(*) AS complaints
    FROM mentions WHERE filed IS NOT NULL GROUP BY ALL
)
SELECT *,
    CASE WHEN lag(filed_year) OVER series = filed_year - 1 THEN lag(complaints) OVER series ELSE 0 END AS previous,
    (complaints - previous) / nullif(previous, 0) AS growth, (sum(complaints) OVER series)::BIGINT AS so_far
FROM years WINDOW series AS (PARTITION BY productMake, productModel, component ORDER BY filed_year)
"""

SNAPSHOT_GROWTH = f"""
SELECT *, lag(dateExtraction) OVER series AS previous_extraction,
    numComplaints - lag(numComplaints) OVER series AS change,
    change / (dateExtraction - previous_extraction) AS change_per_day
FROM ({COMPLAINT_HISTORY})
WINDOW series AS (
    PARTITION BY manufacturer, productMake, productModel, productYear, components ORDER BY dateExtraction
)
"""

SPIKE_ALERTS = f"""
{WITH_COMPLAINTS}, monthly AS (
    SELECT productMake, productModel, component, date_trunc('month', filed)::DATE AS filed_month,
        count(*) AS complaints
    FROM mentions WHERE filed IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT later.*, coalesce(sum(earlier.complaints), 0) AS recent
    FROM monthly later LEFT JOIN monthly earlier
        ON earlier.productMake = later.productMake AND earlier.productModel = later.productModel
        AND earlier.component = later.component
        AND date_diff('month', earlier.filed_month, later.filed_month) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT * EXCLUDE (recent), recent / 12 AS baseline FROM compared WHERE complaints >= 3 AND 4 * complaints > recent
"""

TREND_TESTS = f"""
{WITH_COMPLAINTS}, calendar AS (
    SELECT productMake, productModel, unnest(generate_series(min(month_no), max(month_no))) AS month_no
    FROM (SELECT *, 12 * year(filed) + month(filed) AS month_no FROM complaints JOIN models USING (odiNumber))
    GROUP BY productMake, productModel
), monthly AS (
    SELECT productMake, productModel, component, 12 * year(filed) + month(filed) AS month_no, count(*) AS n
    FROM mentions WHERE filed IS NOT NULL GROUP BY ALL
), tested AS (
    SELECT productMake, productModel, component, sum(n)::BIGINT AS complaints FROM monthly
    GROUP BY ALL HAVING sum(n) >= 5
), series AS MATERIALIZED (
    SELECT productMake, productModel, component, month_no, coalesce(n, 0) AS n
    FROM tested JOIN calendar USING (productMake, productModel)
    LEFT JOIN monthly USING (productMake, productModel, component, month_no)
), statistic AS (
    SELECT productMake, productModel, component, sum(sign(b.n - a.n))::BIGINT AS s
    FROM series a JOIN series b USING (productMake, productModel, component)
    WHERE a.month_no <= b.month_no GROUP BY ALL
), spread AS (
    SELECT productMake, productModel, component, sum(t) AS m,
        (sum(t) * (sum(t) - 1) * (2 * sum(t) + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18 AS variance
    FROM (SELECT productMake, productModel, component, n, count(*) AS t FROM series GROUP BY ALL) GROUP BY ALL
)
SELECT productMake, productModel, component, complaints, m::INTEGER AS months, s,
    CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt(variance) END AS z,
    CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM tested NATURAL JOIN statistic NATURAL JOIN spread
"""

FILING_DELAYS = f"""
{WITH_COMPLAINTS}
SELECT manufacturer, year(filed)::INTEGER AS filed_year, count(*) AS complaints,
    quantile_cont(filed - incident, 0.5) AS median_days, quantile_cont(filed - incident, 0.75) AS p75_days,
    quantile_cont(filed - incident, 0.95) AS p95_days, max(filed - incident)::INTEGER AS max_days
FROM complaints WHERE manufacturer IS NOT NULL AND filed >= incident GROUP BY ALL
"""

BY_VEHICLE_AGE = rf"""
{WITH_COMPLAINTS}, aged AS MATERIALIZED (
    SELECT DISTINCT odiNumber, productMake, productModel, productYear,
        TRY_CAST(productYear AS INTEGER) AS model_year, greatest(year(incident) - model_year, 0)::INTEGER AS age
    FROM entries JOIN complaints USING (odiNumber)
    WHERE type = 'Vehicle' AND productMake IS NOT NULL AND productModel IS NOT NULL AND incident IS NOT NULL
        AND regexp_full_match(productYear, '\d\d\d\d') AND productYear <> '9999'
)
SELECT productMake, productModel, own.productYear, own.age,
    count(*) FILTER (other.model_year = own.model_year AND other.age = own.age) AS complaints,
    count(*) FILTER (other.model_year = own.model_year AND other.age <= own.age) AS so_far,
    count(*) FILTER (other.model_year = own.model_year - 1 AND other.age <= own.age) AS previous_so_far
FROM (SELECT DISTINCT * EXCLUDE (odiNumber) FROM aged) own JOIN aged other USING (productMake, productModel)
GROUP BY ALL
"""

TOP_COMPONENTS = f"""
{WITH_COMPLAINTS},
counts AS (SELECT productMake, productModel, component, count(*) AS n FROM mentions GROUP BY ALL),
totals AS (SELECT productMake, productModel, count(DISTINCT odiNumber) AS total FROM mentions GROUP BY ALL)
SELECT productMake, productModel,
    (row_number() OVER (PARTITION BY productMake, productModel ORDER BY n DESC, component))::INTEGER AS place,
    component, n AS complaints, n / total AS share
FROM counts NATURAL JOIN totals QUALIFY place <= 5
"""

REPORTING_RATIOS = f"""
{WITH_COMPLAINTS},
counts AS (SELECT productMake, productModel, component, count(*) AS reports FROM mentions GROUP BY ALL),
per_model AS (SELECT productMake, productModel, count(DISTINCT odiNumber) AS model_reports FROM mentions GROUP BY ALL),
per_component AS (SELECT component, count(*) AS component_reports FROM mentions GROUP BY ALL),
compared AS (
    SELECT productMake, productModel, component, reports, model_reports, component_reports - reports AS other_reports,
        (SELECT sum(model_reports) FROM per_model)::BIGINT - model_reports AS other_total
    FROM counts NATURAL JOIN per_model NATURAL JOIN per_component WHERE reports >= 3
)
SELECT *, (reports / model_reports) / (nullif(other_reports, 0) / other_total) AS ratio FROM compared
"""

COOCCURRENCE = f"""
{WITH_COMPLAINTS}, counted AS (SELECT *, count(*) OVER (PARTITION BY component) AS n FROM named),
pairs AS (
    SELECT a.component AS component_a, b.component AS component_b, count(*) AS together, a.n AS count_a, b.n AS count_b
    FROM counted a JOIN counted b ON a.odiNumber = b.odiNumber AND a.component < b.component GROUP BY ALL
)
SELECT *, together * (SELECT count(DISTINCT odiNumber) FROM named) / (count_a * count_b) AS lift,
    together = count_a AND together = count_b AS inseparable
FROM pairs
"""

HARM_SUMMARY = f"""
{WITH_COMPLAINTS}
SELECT productMake, productModel, component, count(*) AS complaints,
    count(*) FILTER (crash) AS crashes, count(*) FILTER (fire) AS fires,
    sum(greatest(numberOfInjuries, 0))::BIGINT AS injuries, sum(greatest(numberOfDeaths, 0))::BIGINT AS deaths,
    count(*) FILTER (crash OR fire OR numberOfInjuries > 0 OR numberOfDeaths > 0) / count(*) AS harm_share
FROM mentions GROUP BY ALL
"""

DOMINANT_PAIRS = f"""
WITH models AS (
    SELECT DISTINCT record_no, pulled_on, components, product.productMake, product.productModel
    FROM (SELECT *, unnest(products) AS product FROM complaint_records)
    WHERE product.productMake IS NOT NULL AND product.productModel IS NOT NULL
), counts AS (
    SELECT pulled_on, productMake, productModel, component, count(*) AS mentions
    FROM (SELECT *, unnest({split_distinct("components")}) AS component FROM models) GROUP BY ALL
)
SELECT *, (sum(mentions) OVER (PARTITION BY pulled_on))::BIGINT AS total FROM counts QUALIFY 500 * mentions >= total
"""

COMPONENTS_BY_FUEL = f"""
{WITH_COMPLAINTS}, matches AS (
    SELECT DISTINCT odiNumber, fuelType FROM entries JOIN ({feed_records_sql(VEHICLES)}) vehicles
        ON upper({trim_whitespace("make")}) = upper({trim_whitespace("productMake")})
        AND upper({trim_whitespace("model")}) = upper({trim_whitespace("productModel")})
        AND upper({trim_whitespace("vehicles.year")}) = upper({trim_whitespace("productYear")})
    WHERE fuelType IS NOT NULL
), fuelled AS (
    SELECT odiNumber, component, coalesce(fuelType, 'N/D') AS fuelType FROM named LEFT JOIN matches USING (odiNumber)
)
SELECT fuelType, component, count(*) AS complaints, count(*) / any_value(total) AS share
FROM fuelled NATURAL JOIN (SELECT fuelType, count(DISTINCT odiNumber) AS total FROM fuelled GROUP BY ALL)
GROUP BY ALL
"""

DUPLICATE_CASES = f"""
{WITH_COMPLAINTS}, links AS MATERIALIZED (
    SELECT a.odiNumber, b.odiNumber AS other FROM complaints a JOIN complaints b USING (vin, incident)
    WHERE vin <> ''
    UNION
    SELECT a.odiNumber, b.odiNumber FROM complaints a JOIN complaints b USING (manufacturer, summary)
    WHERE length(summary) >= 80
), reach AS (
    SELECT odiNumber, odiNumber AS other FROM complaints
    UNION SELECT reach.odiNumber, links.other FROM reach JOIN links ON links.odiNumber = reach.other
)
SELECT odiNumber, min(other) AS case_id, count(*) AS case_size FROM reach GROUP BY odiNumber
"""

_CHANGED_FIELDS_SQL = ", ".join(
    f"CASE WHEN to_json(later.{name}) IS DISTINCT FROM to_json(earlier.{name}) THEN '{name}' END"
    for name in sorted(COMPLAINT.names)
)

AMENDMENTS = f"""
WITH listings AS (
    SELECT *, dense_rank() OVER (PARTITION BY odiNumber ORDER BY pulled_on) AS listing FROM complaint_records
    QUALIFY row_number() OVER (PARTITION BY odiNumber, pulled_on ORDER BY record_no) = 1
)
SELECT later.odiNumber, later.pulled_on, earlier.pulled_on AS previous_listing,
    concat_ws(',', {_CHANGED_FIELDS_SQL}) AS changed_fields
FROM listings later JOIN listings earlier ON earlier.odiNumber = later.odiNumber AND earlier.listing = later.listing - 1
WHERE changed_fields <> ''
"""

WITHDRAWALS = """
WITH last_listings AS (
    SELECT * FROM complaint_records WHERE odiNumber IS NOT NULL
    QUALIFY pulled_on = max(pulled_on) OVER (PARTITION BY odiNumber)
), answers AS (
    SELECT DISTINCT req_make, req_model, req_year, pulled_on AS missing_since FROM complaint_records
)
SELECT odiNumber, req_make, req_model, req_year, pulled_on AS last_listed, missing_since
FROM last_listings JOIN answers USING (req_make, req_model, req_year) WHERE missing_since > pulled_on
QUALIFY row_number() OVER (PARTITION BY odiNumber ORDER BY missing_since, req_make, req_model, req_year) = 1
"""
