"""Check that each built-in query expressible in SQL matches its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadledger import sample_pull
from roadledger.jobs import queries as jobs
from roadledger.jobs import queries_sql as jobs_sql
from roadledger.plans.complaints import cleaning_sql as complaint_cleaning_sql
from roadledger.plans.complaints import queries as complaints
from roadledger.plans.complaints import queries_sql as complaints_sql
from roadledger.plans.complaints import steps as complaint_steps
from roadledger.plans.feeds import queries as feeds
from roadledger.plans.feeds import queries_sql as feeds_sql
from roadledger.plans.stations import cleaning_sql as station_cleaning_sql
from roadledger.plans.stations import queries as stations
from roadledger.plans.stations import queries_sql as stations_sql
from roadledger.plans.stations import steps as station_steps
from roadledger.plans.stations import steps_sql as station_steps_sql
from roadledger.plans.vehicles import queries as vehicles
from roadledger.plans.vehicles import queries_sql as vehicles_sql
from roadledger.sinks import queries_sql as sinks_sql
from roadledger.sources import responses_sql
from roadledger.streaming import queries as streams
from roadledger.streaming import queries_sql as streams_sql
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    sample_pull.stations_job: station_cleaning_sql.LANDED_CONNECTOR_COUNTS,
    sample_pull.complaints_job: complaint_cleaning_sql.LANDED_COMPLAINT_COUNTS,
    sample_pull.complaints_one_vehicle_job: complaint_cleaning_sql.ONE_VEHICLE_COUNTS,
    sample_pull.vehicle_economy_job: vehicles_sql.VEHICLE_TABLE,
    jobs.stations_backfill: station_cleaning_sql.CONNECTOR_HISTORY,
    jobs.complaints_backfill: complaint_cleaning_sql.COMPLAINT_HISTORY,
    jobs.stations_detail_export: jobs_sql.STATION_DETAIL,
    jobs.complaints_detail_export: complaint_cleaning_sql.CLEANED_COMPLAINTS,
    sample_pull.stations_ingest: responses_sql.RAW_STATIONS,
    sample_pull.complaints_ingest: responses_sql.RAW_COMPLAINTS,
    sample_pull.archive_landed_pull: jobs_sql.ARCHIVED_PULL,
    sample_pull.connector_counts_db_load: jobs_sql.LOADED_CONNECTOR_COUNTS,
    sample_pull.complaint_counts_db_load: jobs_sql.LOADED_COMPLAINT_COUNTS,
    sample_pull.scheduled_run_resume: jobs_sql.RUN_SUMMARY,
    sample_pull.consecutive_scheduled_runs: jobs_sql.LOADED_SNAPSHOTS,
    jobs.complaint_counts_from_csv: jobs_sql.RECOUNTED_COMPLAINTS,
    jobs.requests_to_retry: jobs_sql.UNANSWERED_REQUESTS,
    jobs.station_master_upsert: jobs_sql.STATION_MASTER,
    sample_pull.complaint_master_upsert: jobs_sql.COMPLAINT_MASTER,
    jobs.complaint_counts_refresh: jobs_sql.COMPONENT_COUNTS,
    jobs.station_version_history: jobs_sql.STATION_VERSIONS,
    feeds.response_fields: feeds_sql.DELIVERED_FIELDS,
    jobs.station_null_profile: jobs_sql.FIELD_PROFILE,
    jobs.station_dedup: jobs_sql.DISTINCT_STATIONS,
    jobs.station_rejects: jobs_sql.REJECTED_STATIONS,
    jobs.station_field_validation: jobs_sql.STATION_FINDINGS,
    jobs.complaint_validation: jobs_sql.COMPLAINT_FINDINGS,
    stations.city_state_repair: stations_sql.STATE_REPAIRS,
    stations.port_outlier_threshold: stations_sql.PORT_CUTOFFS,
    stations.connector_count_coverage: stations_sql.CLEANING_LOSSES,
    stations.city_spelling_variants: stations_sql.SPELLING_VARIANTS,
    stations.state_fill_by_location: stations_sql.STATES_FROM_NEIGHBOURS,
    stations.station_snapshot_diff: stations_sql.SNAPSHOT_CHANGES,
    stations.connector_change_causes: stations_sql.CHANGE_CAUSES,
    stations.connector_trend_by_city: stations_sql.CITY_TREND,
    stations.connector_trend_yearly: stations_sql.YEARLY_CONNECTOR_TREND,
    stations.connector_share_rollup: stations_sql.AREA_ROLLUP,
    stations.top_growing_cities: stations_sql.GROWING_CITIES,
    stations.station_openings_by_year: stations_sql.OPENINGS_BY_YEAR,
    stations.network_market_share: stations_sql.NETWORK_SHARES,
    stations.station_cohort_retention: stations_sql.COHORT_RETENTION,
    stations.station_site_clusters: stations_sql.SITES,
    complaints.complaint_products_flatten: complaints_sql.ALL_PRODUCTS,
    complaints.component_trend_yearly: complaints_sql.YEARLY_COMPONENT_TREND,
    complaints.complaint_snapshot_growth: complaints_sql.SNAPSHOT_GROWTH,
    complaints.defect_spike_alerts: complaints_sql.SPIKE_ALERTS,
    complaints.defect_trend_test: complaints_sql.TREND_TESTS,
    complaints.component_reporting_ratio: complaints_sql.REPORTING_RATIOS,
    complaints.top_components_per_model: complaints_sql.TOP_COMPONENTS,
    complaints.component_cooccurrence: complaints_sql.COOCCURRENCE,
    complaints.component_harm_summary: complaints_sql.HARM_SUMMARY,
    complaints.filing_delay_quantiles: complaints_sql.FILING_DELAYS,
    complaints.complaints_by_vehicle_age: complaints_sql.BY_VEHICLE_AGE,
    complaints.complaints_by_fuel_type: complaints_sql.COMPONENTS_BY_FUEL,
    complaints.frequent_model_components: complaints_sql.DOMINANT_PAIRS,
    complaints.duplicate_complaint_cases: complaints_sql.DUPLICATE_CASES,
    complaints.complaint_amendments: complaints_sql.AMENDMENTS,
    complaints.withdrawn_complaints: complaints_sql.WITHDRAWALS,
    vehicles.vehicle_emissions_flatten: vehicles_sql.EMISSION_RATINGS,
    vehicles.fuel_economy_trend: vehicles_sql.ECONOMY_TREND,
    sample_pull.stream_complaints_job: complaint_cleaning_sql.LANDED_COMPLAINT_COUNTS,
    streams.stream_connector_history: station_cleaning_sql.CONNECTOR_HISTORY,
    streams.stream_station_latest: streams_sql.LATEST_STATIONS,
    streams.stream_new_complaints: streams_sql.COMPLAINT_REGISTER,
    streams.stream_defect_windows: streams_sql.DEFECT_WINDOWS,
    streams.stream_fetch_health: streams_sql.FETCH_HEALTH,
    sample_pull.complaint_counts_via_csv: sinks_sql.EXPORTED_COMPLAINT_COUNTS,
    sample_pull.complaint_counts_via_jdbc: complaint_cleaning_sql.LANDED_COMPLAINT_COUNTS,
    sample_pull.connector_counts_via_jdbc: station_cleaning_sql.LANDED_CONNECTOR_COUNTS,
    station_steps.without_deprecated_fields: station_steps_sql.WITHOUT_DEPRECATED_FIELDS,
    station_steps.city_states: station_steps_sql.CITY_STATES,
    station_steps.with_placeholders: station_steps_sql.WITH_PLACEHOLDERS,
    sample_pull.with_run_date: station_steps_sql.WITH_RUN_DATE,
    station_steps.with_canada_marked: station_steps_sql.WITH_REPAIRED_COUNTRY,
    station_steps.with_state_and_access: station_steps_sql.WITH_STATE_AND_ACCESS,
    station_steps.with_real_city: station_steps_sql.WITH_VALID_CITY,
    station_steps.electric_records: station_steps_sql.ELECTRIC_RECORDS,
    station_steps.below_port_quartile: station_steps_sql.BELOW_PORT_QUARTILE,
    station_steps.with_city_state: station_steps_sql.WITH_CITY_STATE,
    station_steps.missing_shares: station_steps_sql.NULL_FRACTIONS,
    station_steps.without_identical_records: station_steps_sql.DEDUPLICATED_RECORDS,
    station_steps.first_record_per_city: station_steps_sql.FIRST_RECORD_PER_CITY,
    station_steps.port_quartile: station_steps_sql.PORT_QUARTILE,
    station_steps.typed_dates: station_steps_sql.TYPED_DATES,
    station_steps.update_times: station_steps_sql.UPDATE_TIMES,
    station_steps.whole_port_counts: station_steps_sql.WHOLE_PORT_COUNTS,
    station_steps.workplace_flags: station_steps_sql.WORKPLACE_FLAGS,
    station_steps.network_hosts: station_steps_sql.NETWORK_HOSTS,
    station_steps.network_sites: station_steps_sql.NETWORK_SITES,
    station_steps.phone_symbols: station_steps_sql.ALPHANUMERIC_PHONES,
    station_steps.formatted_phones: station_steps_sql.FORMATTED_PHONES,
    station_steps.connector_entries: station_steps_sql.CONNECTOR_ENTRIES,
    station_steps.cleaned_stations: station_cleaning_sql.CLEANED_STATIONS,
    station_steps.archived_connector_counts: station_cleaning_sql.CONNECTOR_HISTORY,
    complaint_steps.complaint_dates: complaint_cleaning_sql.COMPLAINT_DATES,
    complaint_steps.product_entries: complaint_cleaning_sql.PRODUCT_ENTRIES,
    complaint_steps.product_fields: complaint_cleaning_sql.PRODUCT_FIELDS,
    complaint_steps.products_beside_complaints: complaint_cleaning_sql.PRODUCTS_BESIDE_COMPLAINTS,
    complaint_steps.component_lists: complaint_cleaning_sql.COMPONENT_LISTS,
    complaint_steps.trimmed_components: complaint_cleaning_sql.TRIMMED_COMPONENTS,
    complaint_steps.cleaned_complaints: complaint_cleaning_sql.CLEANED_COMPLAINTS,
    complaint_steps.archived_complaint_counts: complaint_cleaning_sql.COMPLAINT_HISTORY,
    complaint_steps.sorted_complaint_counts: complaint_cleaning_sql.COMPLAINT_HISTORY,
}

# Edge-case data also runs in an unusual time zone, with auto-broadcast disabled to exercise large-table join strategies.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Return a comparison future per selected query on one dataset. Run concurrently, as small queries leave cores idle."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for name, value in SETTINGS[request.param].items():
        session.conf.set(name, value)

    def compare_to_reference(query):
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as executor:
        return {
            query: executor.submit(compare_to_reference, query)
            for query in REFERENCE_SQL
            if query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
