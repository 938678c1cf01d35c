"""DuckDB reference SQL for the individual station cleaning steps."""

from roadledger.functions.expressions_sql import (
    strip_non_alnum,
    parse_iso_date,
    fill_missing_date,
    format_phone,
    url_host,
    parse_local_timestamp,
    normalise_website,
)
from roadledger.plans.stations.cleaning_sql import (
    FIRST_STATE,
    PORTS,
    REPAIRED_COUNTRY,
    nan_to_null_sql,
)
from roadledger.schemas import STATION, STATION_DEPRECATED

WITHOUT_DEPRECATED_FIELDS = (
    f"SELECT * EXCLUDE ({', '.join(STATION_DEPRECATED.names)}) FROM station_records"
)

NULL_FRACTIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS field, avg(({nan_to_null_sql(name)} IS NULL)::INTEGER) AS null_fraction FROM station_records"
    for name in STATION.names
)

DEDUPLICATED_RECORDS = """
SELECT min(record_no) AS record_no, * EXCLUDE (record_no), count(*) AS copies FROM station_records GROUP BY ALL
"""

WITH_PLACEHOLDERS = """
SELECT record_no,
    coalesce(COLUMNS(['access_days_time', 'ev_network', 'ev_network_web']), 'N/D'),
    coalesce(COLUMNS(['date_last_confirmed', 'open_date', 'updated_at']), '1900-01-01'),
    coalesce(ev_level2_evse_num, 0) AS ev_level2_evse_num
FROM station_records
"""

WITH_RUN_DATE = (
    "SELECT record_no, id, DATE '2023-11-03' AS monthYearHistory FROM station_records"
)

WITH_REPAIRED_COUNTRY = (
    f"SELECT record_no, state, {REPAIRED_COUNTRY} AS country FROM station_records"
)

CITY_STATES = (
    "SELECT record_no AS offered_by, city, state AS city_state FROM station_records"
)

FIRST_RECORD_PER_CITY = """
SELECT record_no, pulled_on, city, state FROM station_records
QUALIFY row_number() OVER (PARTITION BY pulled_on, city ORDER BY record_no) = 1
"""

WITH_CITY_STATE = (
    f"SELECT record_no, pulled_on, city, {FIRST_STATE} AS state FROM station_records"
)

WITH_STATE_AND_ACCESS = """
SELECT record_no, state, access_code FROM station_records WHERE state IS NOT NULL AND access_code IS NOT NULL
"""

WITH_VALID_CITY = r"SELECT record_no, city FROM station_records WHERE NOT regexp_matches(city, '\p{Nd}')"

TYPED_DATES = f"""
SELECT record_no,
    {parse_iso_date(fill_missing_date("date_last_confirmed"))} AS date_last_confirmed,
    {parse_iso_date(fill_missing_date("open_date"))} AS open_date
FROM station_records
"""

UPDATE_TIMES = f"""
SELECT record_no, updated_at, {parse_local_timestamp(fill_missing_date("updated_at"))} AS wall_clock FROM station_records
"""

WHOLE_PORT_COUNTS = f"SELECT record_no, ev_level2_evse_num, ({PORTS})::BIGINT AS ports FROM station_records"

WORKPLACE_FLAGS = "SELECT record_no, ev_workplace_charging IS TRUE AS ev_workplace_charging FROM station_records"

NETWORK_HOSTS = f"SELECT record_no, ev_network_web, {url_host('ev_network_web')} AS host FROM station_records"

NETWORK_SITES = (
    f"SELECT *, {normalise_website('ev_network_web')} AS site FROM ({NETWORK_HOSTS})"
)

ALPHANUMERIC_PHONES = f"SELECT record_no, station_phone, {strip_non_alnum('station_phone')} AS symbols FROM station_records"

FORMATTED_PHONES = f"SELECT record_no, station_phone, {format_phone('station_phone')} AS formatted FROM station_records"

PORT_QUARTILE = f"SELECT quantile_cont({PORTS}, 0.75) AS quantile FROM station_records"

BELOW_PORT_QUARTILE = f"SELECT record_no, {PORTS} AS ports FROM station_records WHERE ports < ({PORT_QUARTILE})"

CONNECTOR_ENTRIES = """
SELECT record_no,
    unnest(CASE WHEN len(ev_connector_types) > 0 THEN ev_connector_types ELSE [NULL] END) AS ev_connector_types
FROM station_records
"""

ELECTRIC_RECORDS = "SELECT record_no, id, fuel_type_code FROM station_records WHERE fuel_type_code = 'ELEC'"
