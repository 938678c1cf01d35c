"""DuckDB SQL equivalents of the feed reports."""

from roadledger.schemas import FEEDS
from roadledger.sources.responses_sql import outcomes_sql

ALL_OUTCOMES = " UNION ALL BY NAME ".join(
    f"SELECT '{feed.name}' AS feed, * FROM ({outcomes_sql(feed)})" for feed in FEEDS
)

DELIVERED_FIELDS = f"""
WITH objects AS MATERIALIZED (
    SELECT feed, record FROM (SELECT feed, unnest(records) AS record FROM ({ALL_OUTCOMES}))
    WHERE json_type(record) = 'OBJECT'
), members AS (
    SELECT feed, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS sql_type FROM objects
), kinds AS (
    SELECT feed, field,
        CASE WHEN sql_type = 'VARCHAR' THEN 'string'
             WHEN sql_type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(sql_type)
             WHEN sql_type <> 'NULL' THEN 'number' END AS kind
    FROM members
)
SELECT feed, field, count(*) AS present, count(kind) AS filled, any_value(total) - count(*) AS absent,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds
FROM kinds NATURAL JOIN (SELECT feed, count(*) AS total FROM objects GROUP BY feed) GROUP BY ALL
"""
