"""DuckDB SQL batch queries that reproduce the final tables of the streaming jobs."""

from roadledger.functions.expressions_sql import (
    split_distinct,
    parse_us_date,
    parse_local_timestamp,
)
from roadledger.plans.feeds.queries_sql import ALL_OUTCOMES
from roadledger.schemas import STATIONS
from roadledger.sources.responses_sql import outcomes_sql, exploded_records_sql

LATEST_STATIONS = f"""
SELECT id, updated_at, response_id, fuel_type_code, state, city, status_code, ev_network, ev_level2_evse_num
FROM (
    SELECT * REPLACE (coalesce({parse_local_timestamp("updated_at")}, TIMESTAMP '1900-01-01') AS updated_at)
    FROM ({exploded_records_sql(STATIONS, outcomes_sql(STATIONS))})
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, response_id DESC, position) = 1
"""

COMPLAINT_REGISTER = f"""
SELECT odiNumber, pulled_on AS first_pull, record_no, manufacturer, components,
    {parse_us_date("dateComplaintFiled")} AS filed_on, (pulled_on - filed_on)::INTEGER AS days_unseen
FROM complaint_records WHERE odiNumber IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY odiNumber ORDER BY pulled_on, record_no) = 1
"""

DEFECT_WINDOWS = f"""
WITH mentions AS (
    SELECT odiNumber, manufacturer, unnest({split_distinct("components")}) AS component,
        date_trunc('week', {parse_us_date("dateComplaintFiled")})::DATE AS monday
    FROM complaint_records WHERE odiNumber IS NOT NULL AND manufacturer IS NOT NULL AND monday IS NOT NULL
)
SELECT window_start, manufacturer, component, window_start + 28 AS window_end, count(DISTINCT odiNumber) AS complaints
FROM (SELECT *, unnest([monday, monday - 7, monday - 14, monday - 21]) AS window_start FROM mentions)
GROUP BY ALL
"""

FETCH_HEALTH = f"""
SELECT feed, time_bucket(INTERVAL 15 MINUTES, make_timestamp(epoch_us(fetched_at))) AS window_start,
    count(*) AS responses,
    count(*) FILTER (problem IN ('timeout', 'http_error')) AS http_failures,
    count(*) FILTER (problem IN ('bad_json', 'no_records_key')) AS bad_bodies,
    coalesce(sum(len(records)), 0)::BIGINT AS records
FROM ({ALL_OUTCOMES}) GROUP BY ALL
"""
