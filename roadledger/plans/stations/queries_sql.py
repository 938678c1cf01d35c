"""DuckDB reference SQL for the station reports, written for clarity rather than performance."""

from roadledger.functions.expressions_sql import parse_iso_date, trim_whitespace
from roadledger.plans.stations.cleaning_sql import (
    CONNECTOR_HISTORY,
    FIRST_STATE,
    PORTS,
    REPAIRED_COUNTRY,
    screened_records_sql,
)
from roadledger.schemas import STATION_CORE

PULLS = """
SELECT pulled_on, row_number() OVER by_date AS pull_no,
    lag(pulled_on) OVER by_date AS previous_pull, lead(pulled_on) OVER by_date AS next_pull
FROM (SELECT DISTINCT pulled_on FROM station_records) WINDOW by_date AS (ORDER BY pulled_on)
"""

LISTINGS = """
SELECT * FROM station_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pulled_on, id ORDER BY record_no) = 1
"""

LATEST_RECORDS = """
SELECT * FROM station_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY pulled_on DESC, record_no) = 1
"""

_GEOLOCATED_STATIONS = f"""
SELECT id, state, radians(latitude) AS north, radians(longitude) AS east FROM ({LATEST_RECORDS})
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
"""

_HAVERSINE_DISTANCE = """
2 * 6371000 * asin(sqrt(least(1,
    sin((b.north - a.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2)))
"""

STATE_REPAIRS = f"""
SELECT record_no, pulled_on, city, state, {FIRST_STATE} AS first_state,
    first_state IS DISTINCT FROM state AS overwritten,
    coalesce(state, arg_min(state, record_no) OVER (PARTITION BY pulled_on, city)) AS filled_state,
    {REPAIRED_COUNTRY} AS country
FROM station_records
"""

PORT_CUTOFFS = f"""
WITH records AS (SELECT pulled_on, {PORTS} AS ports FROM station_records)
SELECT pulled_on, threshold,
    count(*) FILTER (ports < threshold) AS kept,
    count(*) FILTER (ports = threshold) AS tied,
    count(*) FILTER (ports > threshold) AS above
FROM records
JOIN (SELECT pulled_on, quantile_cont(ports, 0.75) AS threshold FROM records GROUP BY ALL) USING (pulled_on)
GROUP BY ALL
"""

CLEANING_LOSSES = f"""
SELECT pulled_on, kind AS ev_connector_types, count(*) AS listed,
    count(country) FILTER (reason IS NULL) AS counted, count(*) FILTER (reason = 'outlier') AS lost_to_port_cut,
    count(*) FILTER (flaw IS NOT NULL OR (reason IS NULL AND country IS NULL)) AS lost_to_bad_fields,
    counted / listed AS coverage
FROM (SELECT *, unnest(ev_connector_types) AS kind FROM ({screened_records_sql()}) WHERE fuel_type_code = 'ELEC')
WHERE kind IS NOT NULL GROUP BY pulled_on, kind
"""

_CHANGED_FIELDS_SQL = ", ".join(
    f"CASE WHEN later.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in sorted(STATION_CORE.names)
)

SNAPSHOT_CHANGES = f"""
WITH pulls AS ({PULLS}),
later AS ({LISTINGS}),
earlier AS (SELECT later.* REPLACE (next_pull AS pulled_on) FROM later JOIN pulls USING (pulled_on)),
compared AS (
    SELECT pulled_on, id,
        CASE WHEN earlier.record_no IS NULL THEN 'added' WHEN later.record_no IS NULL THEN 'removed'
             ELSE 'changed' END AS change,
        concat_ws(',', {_CHANGED_FIELDS_SQL}) AS differences
    FROM later FULL JOIN earlier USING (pulled_on, id)
)
SELECT pulled_on, id, previous_pull, change, CASE WHEN change = 'changed' THEN differences END AS changed_fields
FROM compared JOIN pulls USING (pulled_on)
WHERE previous_pull IS NOT NULL AND differences <> ''
"""

COHORT_RETENTION = f"""
WITH listings AS ({LISTINGS}),
members AS (
    SELECT id, min(pulled_on) AS first_pull, arg_min(coalesce(fuel_type_code, 'N/D'), pulled_on) AS fuel
    FROM listings GROUP BY id
)
SELECT first_pull, fuel AS fuel_type_code, pulls.pulled_on, count(*) AS cohort_size,
    count(listings.id) AS listed, count(listings.id) / count(*) AS retention
FROM members
JOIN ({PULLS}) pulls ON pulls.pulled_on >= first_pull
LEFT JOIN listings ON listings.id = members.id AND listings.pulled_on = pulls.pulled_on
GROUP BY ALL
"""

CITY_TREND = f"""
WITH history AS ({CONNECTOR_HISTORY}), pulls AS ({PULLS}),
later AS (SELECT * FROM history JOIN pulls ON monthYearHistory = pulled_on WHERE previous_pull IS NOT NULL),
earlier AS (SELECT * FROM history JOIN pulls ON monthYearHistory = previous_pull)
SELECT pulled_on AS monthYearHistory, country, state, city, ev_connector_types, previous_pull,
    coalesce(later.numDifConnectors, 0) AS connectors, coalesce(earlier.numDifConnectors, 0) AS previous,
    connectors - previous AS change, change / nullif(previous, 0) AS growth
FROM later FULL JOIN earlier USING (pulled_on, previous_pull, country, state, city, ev_connector_types)
"""

YEARLY_CONNECTOR_TREND = f"""
WITH years AS (
    SELECT year(pulled_on)::INTEGER AS snapshot_year, max(pulled_on) AS snapshot_date
    FROM station_records GROUP BY ALL
), totals AS (
    SELECT snapshot_year, country, ev_connector_types, snapshot_date, sum(numDifConnectors)::BIGINT AS connectors
    FROM ({CONNECTOR_HISTORY}) JOIN years ON monthYearHistory = snapshot_date
    WHERE country IN ('US', 'CA') GROUP BY ALL
)
SELECT later.*,
    later.connectors / sum(later.connectors) OVER (PARTITION BY later.snapshot_year, later.country) AS share,
    CASE WHEN years.snapshot_year IS NOT NULL THEN coalesce(earlier.connectors, 0) END AS previous,
    (later.connectors - previous) / nullif(previous, 0) AS growth
FROM totals later
LEFT JOIN years ON years.snapshot_year = later.snapshot_year - 1
LEFT JOIN totals earlier ON earlier.snapshot_year = later.snapshot_year - 1
    AND earlier.country = later.country AND earlier.ev_connector_types = later.ev_connector_types
"""

AREA_ROLLUP = f"""
WITH history AS (SELECT *, (country, state, city) AS place FROM ({CONNECTOR_HISTORY})),
areas AS (
    SELECT 'state' AS area_level, * FROM history
    UNION ALL SELECT 'country', * REPLACE ('*' AS state) FROM history
    UNION ALL SELECT 'all', * REPLACE ('*' AS country, '*' AS state) FROM history
), totals AS (
    SELECT monthYearHistory, area_level, country, state, ev_connector_types,
        sum(numDifConnectors)::BIGINT AS connectors, count(DISTINCT place) AS cities
    FROM areas GROUP BY ALL
)
SELECT *, connectors / sum(connectors) OVER (PARTITION BY monthYearHistory, area_level, country, state) AS share
FROM totals
"""

GROWING_CITIES = f"""
WITH newer AS (SELECT max(pulled_on) AS day FROM station_records),
older AS (SELECT max(pulled_on) AS day FROM station_records WHERE pulled_on <= (SELECT day - 365 FROM newer)),
sums AS (
    SELECT country, state, city,
        coalesce(sum(numDifConnectors) FILTER (monthYearHistory = (FROM newer)), 0)::BIGINT AS connectors,
        coalesce(sum(numDifConnectors) FILTER (monthYearHistory = (FROM older)), 0)::BIGINT AS previous
    FROM ({CONNECTOR_HISTORY}) WHERE (FROM older) IS NOT NULL GROUP BY country, state, city
)
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY connectors - previous DESC, state, city))::INTEGER AS place,
    state, city, connectors, previous, connectors - previous AS gain
FROM sums WHERE connectors > previous QUALIFY place <= 10
"""

OPENINGS_BY_YEAR = f"""
WITH openings AS (
    SELECT fuel_type_code, state, year({parse_iso_date("open_date")})::INTEGER AS open_year, count(*) AS opened
    FROM ({LATEST_RECORDS})
    WHERE fuel_type_code IS NOT NULL AND state IS NOT NULL AND open_year IS NOT NULL AND open_date <> '1900-01-01'
    GROUP BY ALL
)
SELECT *, (sum(opened) OVER (PARTITION BY fuel_type_code, state ORDER BY open_year))::BIGINT AS opened_so_far,
    opened / sum(opened) OVER (PARTITION BY state, open_year) AS fuel_share
FROM openings
"""

NETWORK_SHARES = f"""
WITH networks AS (
    SELECT pulled_on, state, coalesce(ev_network, 'N/D') AS ev_network, count(*) AS stations,
        sum(greatest({PORTS}, 0))::BIGINT AS ports, count(*) FILTER (ev_workplace_charging) AS workplace_stations
    FROM ({LISTINGS}) WHERE fuel_type_code = 'ELEC' AND state IS NOT NULL GROUP BY ALL
)
SELECT *, stations / sum(stations) OVER (PARTITION BY pulled_on, state) AS share,
    (rank() OVER (PARTITION BY pulled_on, state ORDER BY stations DESC))::INTEGER AS place
FROM networks
"""

SPELLING_VARIANTS = rf"""
WITH spellings AS (
    SELECT state, city, lower({trim_whitespace("city")}) AS folded, count(*) AS records FROM station_records
    WHERE state IS NOT NULL AND NOT regexp_matches(city, '\p{{Nd}}') AND folded <> '' GROUP BY ALL
), shortened AS (
    SELECT *, list_transform(range(length(folded)), lambda i: left(folded, i) || substr(folded, i + 2)) AS cuts
    FROM spellings
)
SELECT a.state, a.city AS city_a, b.city AS city_b, (a.folded <> b.folded)::INTEGER AS edits,
    a.records AS records_a, b.records AS records_b
FROM shortened a JOIN shortened b ON a.state = b.state AND a.city < b.city
WHERE list_contains(a.cuts, b.folded) OR list_contains(b.cuts, a.folded)
    OR len(list_filter(list_zip(a.cuts, b.cuts), lambda pair: pair[1] = pair[2])) > 0
"""

STATES_FROM_NEIGHBOURS = f"""
WITH located AS MATERIALIZED ({_GEOLOCATED_STATIONS}),
nearest AS (
    SELECT a.id, b.id AS neighbour_id, b.state AS filled_state, round({_HAVERSINE_DISTANCE})::BIGINT AS distance_m
    FROM located a JOIN located b ON a.state IS NULL AND b.state IS NOT NULL
    WHERE distance_m <= 25000
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance_m, b.id) = 1
)
SELECT id, neighbour_id, filled_state, distance_m
FROM ({LATEST_RECORDS}) LEFT JOIN nearest USING (id) WHERE state IS NULL
"""

SITES = f"""
WITH RECURSIVE located AS MATERIALIZED ({_GEOLOCATED_STATIONS}),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM located a JOIN located b ON b.north BETWEEN a.north - 1e-4 AND a.north + 1e-4
    WHERE {_HAVERSINE_DISTANCE} <= 50
), reach AS (
    SELECT id, id AS other FROM ({LATEST_RECORDS})
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT id, min(other) AS site_id, count(*) AS site_size FROM reach GROUP BY id
"""

CHANGE_CAUSES = f"""
WITH steps AS (
    SELECT pulled_on, lag(pulled_on) OVER (ORDER BY pulled_on) AS previous_pull
    FROM (SELECT DISTINCT pulled_on FROM station_records) QUALIFY previous_pull IS NOT NULL
), counted AS (
    SELECT pulled_on AS pull, id, ev_connector_types FROM ({screened_records_sql()})
    WHERE reason IS NULL AND country IS NOT NULL
), changes AS (
    SELECT pulled_on, previous_pull, id, kind, sum(CASE WHEN pull = pulled_on THEN 1 ELSE -1 END) AS change
    FROM (SELECT pull, id, unnest(ev_connector_types) AS kind FROM counted)
    JOIN steps ON pull IN (pulled_on, previous_pull)
    WHERE kind IS NOT NULL GROUP BY ALL HAVING change <> 0
), explained AS (
    SELECT *,
        CASE WHEN id IS NULL THEN 'no_id'
             WHEN NOT EXISTS (FROM station_records r WHERE r.id = c.id AND r.pulled_on = c.previous_pull) THEN 'added'
             WHEN NOT EXISTS (FROM station_records r WHERE r.id = c.id AND r.pulled_on = c.pulled_on) THEN 'removed'
             WHEN EXISTS (FROM counted k WHERE k.id = c.id AND k.pull = c.pulled_on)
                 AND EXISTS (FROM counted k WHERE k.id = c.id AND k.pull = c.previous_pull) THEN 'revised'
             ELSE 'cleaning' END AS cause
    FROM changes c
)
SELECT pulled_on, kind AS ev_connector_types, cause, previous_pull,
    sum(greatest(change, 0))::BIGINT AS gained, sum(greatest(-change, 0))::BIGINT AS lost
FROM explained GROUP BY ALL
"""
