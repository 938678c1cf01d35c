"""DuckDB SQL equivalent of the station cleaning pipeline."""

from roadledger.functions.expressions_sql import (
    parse_iso_date,
    fill_missing_date,
    format_phone,
    parse_local_timestamp,
    normalise_website,
    truncate_or_zero,
)
from roadledger.plans.stations.cleaning import CANADIAN_PROVINCES
from roadledger.schemas import DOUBLE, STATION, STATION_CORE, STATION_EXTRA, STATIONS
from roadledger.sources.responses_sql import landed_pull_sql

PORTS = truncate_or_zero("ev_level2_evse_num")
REPAIRED_COUNTRY = f"CASE WHEN state IN {CANADIAN_PROVINCES} THEN 'CA' ELSE country END"
FIRST_STATE = (
    "first_value(state) OVER (PARTITION BY pulled_on, city ORDER BY record_no)"
)


def nan_to_null_sql(name: str) -> str:
    """Return a SQL expression that replaces NaN with null in a station field."""
    return (
        f"CASE WHEN NOT isnan({name}) THEN {name} END"
        if STATION[name].dataType == DOUBLE
        else name
    )


def dedup_records_sql(records: str = "station_records") -> str:
    core_columns = ", ".join(
        f"{nan_to_null_sql(name)} AS {name}" for name in STATION_CORE.names
    )
    extra_columns = ", ".join(
        f"CASE WHEN 2 * count({nan_to_null_sql(name)}) OVER pull >= count(*) OVER pull THEN {nan_to_null_sql(name)} END AS {name}"
        for name in STATION_EXTRA.names
    )
    return f"""
    SELECT min(record_no) AS record_no, count(*) AS copies, * EXCLUDE (record_no)
    FROM (SELECT record_no, pulled_on, {core_columns}, {extra_columns} FROM {records} WINDOW pull AS (PARTITION BY pulled_on))
    GROUP BY ALL
    """


def screened_records_sql(records: str = "station_records") -> str:
    return rf"""
    WITH placed AS (
        SELECT * REPLACE ({REPAIRED_COUNTRY} AS country, {FIRST_STATE} AS state), {PORTS} AS ports
        FROM ({dedup_records_sql(records)})
    ), checked AS (
        SELECT *,
            CASE WHEN state IS NULL THEN 'no_state'
                 WHEN access_code IS NULL THEN 'no_access'
                 WHEN city IS NULL OR regexp_matches(city, '\p{{Nd}}') THEN 'bad_city' END AS flaw
        FROM placed
    ), cuts AS (
        SELECT pulled_on, quantile_cont(ports, 0.75) AS cut FROM checked WHERE flaw IS NULL GROUP BY ALL
    )
    SELECT *,
        CASE WHEN flaw IS NOT NULL THEN flaw
             WHEN ports >= cut THEN 'outlier'
             WHEN fuel_type_code IS DISTINCT FROM 'ELEC' THEN 'not_electric' END AS reason
    FROM checked LEFT JOIN cuts USING (pulled_on)
    """


def _connector_counts_sql(records: str) -> str:
    return f"""
    SELECT *, count(*) AS numDifConnectors
    FROM (
        SELECT pulled_on AS monthYearHistory, fuel_type_code, country, state, city,
            unnest(ev_connector_types) AS ev_connector_types
        FROM ({screened_records_sql(records)}) WHERE reason IS NULL
    )
    WHERE country IS NOT NULL AND ev_connector_types IS NOT NULL
    GROUP BY ALL
    """


CONNECTOR_HISTORY = _connector_counts_sql("station_records")

LANDED_CONNECTOR_COUNTS = _connector_counts_sql(landed_pull_sql(STATIONS))

CLEANED_STATIONS = f"""
SELECT record_no, pulled_on AS monthYearHistory, id, fuel_type_code, country, state, city, access_code,
    coalesce(access_days_time, 'N/D') AS access_days_time,
    {parse_iso_date(fill_missing_date("date_last_confirmed"))} AS date_last_confirmed,
    {parse_iso_date(fill_missing_date("open_date"))} AS open_date,
    {parse_local_timestamp(fill_missing_date("updated_at"))} AS updated_at,
    ports::BIGINT AS ev_level2_evse_num,
    coalesce(ev_workplace_charging, false) AS ev_workplace_charging,
    coalesce(ev_network, 'N/D') AS ev_network,
    {normalise_website("ev_network_web")} AS ev_network_web,
    {format_phone("station_phone")} AS station_phone,
    unnest(CASE WHEN len(ev_connector_types) > 0 THEN ev_connector_types ELSE [NULL] END) AS ev_connector_types,
    {", ".join(STATION_EXTRA.names)}
FROM ({screened_records_sql()})
WHERE reason IS NULL
"""
