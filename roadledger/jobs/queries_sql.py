"""DuckDB reference queries that recompute the jobs' output tables from scratch."""

from roadledger.functions.expressions_sql import (
    strip_non_alnum,
    parse_iso_date,
    url_host,
    parse_us_date,
    parse_local_timestamp,
)
from roadledger.plans.complaints.cleaning_sql import (
    COMPLAINT_HISTORY,
    LANDED_COMPLAINT_COUNTS,
)
from roadledger.plans.complaints.queries_sql import WITH_COMPLAINTS
from roadledger.plans.feeds.queries_sql import ALL_OUTCOMES
from roadledger.plans.stations.cleaning import CANADIAN_PROVINCES
from roadledger.plans.stations.cleaning_sql import (
    CLEANED_STATIONS,
    CONNECTOR_HISTORY,
    LANDED_CONNECTOR_COUNTS,
    dedup_records_sql,
    nan_to_null_sql,
    screened_records_sql,
)
from roadledger.plans.stations.queries_sql import LISTINGS, LATEST_RECORDS, PULLS
from roadledger.sample_pull import SAMPLE_RUN_DATE
from roadledger.schemas import (
    COMPLAINT_COUNTS,
    COMPLAINTS,
    CONNECTOR_COUNTS,
    STATION,
    STATION_EXTRA,
    STATIONS,
    CountTable,
    Feed,
)
from roadledger.sources.responses_sql import (
    latest_responses_sql,
    landed_pull_sql,
    outcomes_sql,
)


def _run_summary_sql(feed: Feed, table: CountTable, counts_sql: str) -> str:
    return f"""
    SELECT '{table.name}' AS target_table, DATE '{SAMPLE_RUN_DATE}' AS run_date,
        (SELECT count(*) FROM ({latest_responses_sql(feed)})) AS requests_used,
        (SELECT count(problem) FROM ({outcomes_sql(feed)})) AS responses_quarantined,
        (SELECT count(*) FROM {landed_pull_sql(feed)}) AS records_read,
        count(*) AS rows_loaded, coalesce(sum({table.count_column}), 0)::BIGINT AS count_total
    FROM ({counts_sql})
    """


def _findings_sql(table: str, key: str, **rules: str) -> str:
    return " UNION ALL ".join(
        f"SELECT record_no, '{problem}' AS problem, pulled_on, {key} FROM {table} WHERE {predicate}"
        for problem, predicate in rules.items()
    )


RUN_SUMMARY = f"""
{_run_summary_sql(STATIONS, CONNECTOR_COUNTS, LANDED_CONNECTOR_COUNTS)}
UNION ALL
{_run_summary_sql(COMPLAINTS, COMPLAINT_COUNTS, LANDED_COMPLAINT_COUNTS)}
"""

LOADED_CONNECTOR_COUNTS = f"({CONNECTOR_HISTORY}) UNION ALL ({LANDED_CONNECTOR_COUNTS})"

LOADED_COMPLAINT_COUNTS = f"({COMPLAINT_HISTORY}) UNION ALL ({LANDED_COMPLAINT_COUNTS})"


def _loaded_snapshots_sql(table: CountTable, history_sql: str, landed_sql: str) -> str:
    return f"""
    SELECT '{table.name}' AS target_table, {table.date_column} AS run_date, count(*) AS rows_loaded,
        sum({table.count_column})::BIGINT AS count_total
    FROM (
        ({history_sql}) UNION ALL
        SELECT * FROM ({landed_sql}) WHERE {table.date_column} NOT IN (
            SELECT pulled_on FROM station_records UNION SELECT pulled_on FROM complaint_records
        )
    )
    GROUP BY ALL
    """


LOADED_SNAPSHOTS = f"""
{_loaded_snapshots_sql(CONNECTOR_COUNTS, CONNECTOR_HISTORY, LANDED_CONNECTOR_COUNTS)}
UNION ALL
{_loaded_snapshots_sql(COMPLAINT_COUNTS, COMPLAINT_HISTORY, LANDED_COMPLAINT_COUNTS)}
"""

STATION_DETAIL = (
    f"SELECT * EXCLUDE ({', '.join(STATION_EXTRA.names)}) FROM ({CLEANED_STATIONS})"
)

RECOUNTED_COMPLAINTS = f"""
SELECT * FROM ({COMPLAINT_HISTORY}) WHERE '' NOT IN (manufacturer, productMake, productModel, productYear, components)
"""

UNANSWERED_REQUESTS = f"""
SELECT request_id, feed, url, count(response_id) AS attempts, arg_max_null(http_status, response_id) AS last_status,
    coalesce(arg_max(problem, response_id), 'never_answered') AS reason
FROM planned_requests LEFT JOIN ({ALL_OUTCOMES}) USING (feed, request_id)
GROUP BY ALL HAVING count(response_id) = count(problem)
"""

STATION_MASTER = f"""
SELECT id, record_no, fuel_type_code, state, city, ev_network, ev_level2_evse_num, first_seen,
    pulled_on AS last_seen, pulled_on = (SELECT max(pulled_on) FROM station_records) AS active
FROM ({LATEST_RECORDS})
JOIN (SELECT id, min(pulled_on) AS first_seen FROM station_records GROUP BY id) USING (id)
"""

_TRACKED_COLUMNS = "fuel_type_code, access_code, status_code, ev_network, ev_level2_evse_num, ev_connector_types"

STATION_VERSIONS = f"""
SELECT id, min(pulled_on) AS valid_from, arg_max_null(next_pull, pulled_on) AS valid_to, {_TRACKED_COLUMNS}
FROM (
    SELECT *, pull_no - row_number() OVER (PARTITION BY id, {_TRACKED_COLUMNS} ORDER BY pulled_on) AS run
    FROM ({LISTINGS}) JOIN ({PULLS}) USING (pulled_on)
)
GROUP BY id, run, {_TRACKED_COLUMNS}
"""


def _deduplicate_complaints_sql(records: str) -> str:
    return f"""
    SELECT odiNumber, struct_pack({", ".join(COMPLAINTS.record.names)}) AS fields FROM {records}
    WHERE odiNumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY odiNumber ORDER BY pulled_on DESC, record_no) = 1
    """


COMPLAINT_MASTER = f"""
SELECT odiNumber, merged.manufacturer, merged.dateComplaintFiled, merged.components, merged.summary, outcome
FROM (
    SELECT odiNumber, coalesce(landed.fields, archived.fields) AS merged,
        CASE WHEN archived.fields IS NULL THEN 'inserted'
             WHEN landed.fields IS NULL THEN 'retained'
             WHEN to_json(archived.fields) = to_json(landed.fields) THEN 'unchanged'
             ELSE 'updated' END AS outcome
    FROM ({_deduplicate_complaints_sql("complaint_records")}) archived
    FULL JOIN ({_deduplicate_complaints_sql(landed_pull_sql(COMPLAINTS))}) landed USING (odiNumber)
)
"""

COMPONENT_COUNTS = f"""
{WITH_COMPLAINTS}
SELECT productMake, productModel, productYear, component, count(DISTINCT odiNumber) AS complaints
FROM entries JOIN named USING (odiNumber)
WHERE productMake IS NOT NULL AND productModel IS NOT NULL AND productYear IS NOT NULL GROUP BY ALL
"""

FIELD_PROFILE = " UNION ALL ".join(f"""
    SELECT pulled_on, '{name}' AS field, count(*) AS records, count(*) - count({nan_to_null_sql(name)}) AS missing,
        missing / records AS null_fraction, 2 * missing > records AS sparse
    FROM station_records GROUP BY pulled_on
    """ for name in STATION.names)

DISTINCT_STATIONS = (
    f"SELECT record_no, pulled_on, id, copies FROM ({dedup_records_sql()})"
)

REJECTED_STATIONS = f"""
SELECT raw.record_no, raw.pulled_on, raw.id, coalesce(reason, 'duplicate') AS reason
FROM station_records raw LEFT JOIN ({screened_records_sql()}) screened ON screened.record_no = raw.record_no
WHERE screened.record_no IS NULL OR screened.reason IS NOT NULL
"""

STATION_FINDINGS = _findings_sql(
    "station_records",
    "id",
    open_date=f"open_date IS NOT NULL AND {parse_iso_date('open_date')} IS NULL",
    date_last_confirmed=f"date_last_confirmed IS NOT NULL AND {parse_iso_date('date_last_confirmed')} IS NULL",
    updated_at=f"updated_at IS NOT NULL AND {parse_local_timestamp('updated_at')} IS NULL",
    phone=f"length({strip_non_alnum('station_phone')}) <> 10",
    web=f"ev_network_web IS NOT NULL AND coalesce({url_host('ev_network_web')}, '') = ''",
    ports="ev_level2_evse_num < 0 OR isinf(ev_level2_evse_num) OR ev_level2_evse_num <> trunc(ev_level2_evse_num)",
    foreign="country NOT IN ('US', 'CA')",
    province=f"state IN {CANADIAN_PROVINCES} AND country IS DISTINCT FROM 'CA'",
)

_REQUESTED_PRODUCTS = "list_filter(products, lambda p: p.productMake = req_make AND p.productModel = req_model)"

COMPLAINT_FINDINGS = _findings_sql(
    "complaint_records",
    "odiNumber",
    filed_date=f"dateComplaintFiled IS NOT NULL AND {parse_us_date('dateComplaintFiled')} IS NULL",
    incident_date=f"dateOfIncident IS NOT NULL AND {parse_us_date('dateOfIncident')} IS NULL",
    date_order=f"{parse_us_date('dateOfIncident')} > {parse_us_date('dateComplaintFiled')}",
    no_components="components IS NULL",
    no_manufacturer="manufacturer IS NULL",
    no_products="coalesce(len(products), 0) = 0",
    off_request=f"len(products) > 0 AND len({_REQUESTED_PRODUCTS}) = 0",
    no_year=f"len(list_filter({_REQUESTED_PRODUCTS}, lambda p: p.productYear IS NULL)) > 0",
)

ARCHIVED_PULL = " UNION ALL ".join(
    f"""
    SELECT '{feed.name}' AS feed, count(*) AS records, min(n) AS first_record_no, max(n) AS last_record_no
    FROM (SELECT record_no + (SELECT coalesce(max(record_no), 0) FROM {archive_table}) AS n FROM {landed_pull_sql(feed)})
    """
    for feed, archive_table in (
        (STATIONS, "station_records"),
        (COMPLAINTS, "complaint_records"),
    )
)
