"""DuckDB reference SQL for the fuel-economy tables."""

from roadledger.functions.expressions_sql import parse_decimal, parse_integer
from roadledger.schemas import VEHICLES
from roadledger.sources.responses_sql import latest_responses_sql, feed_records_sql

VEHICLE_TABLE = f"""
SELECT vehicle_id, make, model, {parse_integer("documents.year")} AS model_year, vehicleClass, fuelType,
    {parse_integer("engine.cylinders")} AS cylinders, {parse_decimal("engine.displacement")} AS displacement,
    {parse_decimal("cityMpg")} AS cityMpg, {parse_decimal("highwayMpg")} AS highwayMpg, {parse_decimal("combinedMpg")} AS combinedMpg
FROM ({feed_records_sql(VEHICLES)}) documents
"""

EMISSION_RATINGS = f"""
WITH sent AS (SELECT vehicle_id, records[1] -> '$.emissions.ratings' AS sent FROM ({latest_responses_sql(VEHICLES)})),
listed AS (
    SELECT vehicle_id,
        CASE WHEN len(json_keys(sent)) > 0 THEN [sent] ELSE json_extract(sent, '$[*]') END AS ratings
    FROM sent
), ratings AS (
    SELECT vehicle_id, (generate_subscripts(ratings, 1) - 1)::INTEGER AS position, unnest(ratings) AS rating
    FROM listed
)
SELECT vehicle_id, position, rating ->> 'area' AS area, rating ->> 'standard' AS standard,
    {parse_decimal("(rating ->> 'score')")} AS score
FROM ratings
"""

ECONOMY_TREND = rf"""
WITH means AS (
    SELECT fuelType, vehicleClass, {parse_integer("documents.year")} AS model_year, count(*) AS vehicles,
        avg({parse_decimal("combinedMpg")}) AS mean_mpg
    FROM ({feed_records_sql(VEHICLES)}) documents
    WHERE fuelType IS NOT NULL AND vehicleClass IS NOT NULL
        AND regexp_full_match(documents.year, '\d\d\d\d') AND {parse_decimal("combinedMpg")} > 0
    GROUP BY ALL
)
SELECT later.*, later.mean_mpg / earlier.mean_mpg AS ratio_to_previous
FROM means later LEFT JOIN means earlier ON earlier.fuelType = later.fuelType
    AND earlier.vehicleClass = later.vehicleClass AND earlier.model_year = later.model_year - 1
"""
