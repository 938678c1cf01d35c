"""Individual station cleaning steps, each applied in isolation to a whole data directory.

Use these to debug a cleaned value or a count by inspecting one step's effect on every raw record.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from roadledger.functions.dates import (
    DEFAULT_DATE,
    fill_missing_date,
    parse_iso_date,
    parse_wall_clock,
)
from roadledger.functions.numbers import to_boolean, to_integer
from roadledger.functions.text import (
    UNICODE_DIGIT,
    DEFAULT_TEXT,
    format_phone,
    fill_missing_text,
    strip_non_alnum,
    url_host,
    add_www_prefix,
)
from roadledger.operators.columns import (
    drop_columns,
    fill_nulls,
    select_rename,
    add_snapshot_date,
)
from roadledger.operators.dedup import dedup_rows, first_per_key
from roadledger.operators.filters import (
    filter_equals,
    reject_matching,
    require_not_null,
)
from roadledger.operators.lookup import fill_from_first_value
from roadledger.operators.missing import drop_sparse_columns, null_profile
from roadledger.operators.nested import explode_list
from roadledger.operators.pulls import resolve_run_date
from roadledger.operators.quantiles import exact_quantile, filter_below_quantile
from roadledger.plans.stations.cleaning import (
    DATE_PARSERS,
    DEFAULT_RULES,
    clean_stations,
    connector_history,
    port_count,
    repair_country,
)
from roadledger.schemas import STATION, STATION_DEPRECATED
from roadledger.sources.tables import read_table


def _read_records(
    spark: SparkSession, data_dir: str, *fields: str | Column
) -> DataFrame:
    """Read the archived records, selecting `record_no` and `fields`, or all columns if no fields are given."""
    records = read_table(spark, data_dir, "station_records")
    return records.select("record_no", *fields) if fields else records


def without_deprecated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the station fields that the feed has deprecated."""
    return drop_columns(_read_records(spark, data_dir), STATION_DEPRECATED.names)


def missing_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of missing values in each station field, across all pulls."""
    return null_profile(_read_records(spark, data_dir), STATION.names).select(
        "field", "null_fraction"
    )


def without_sparse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the station fields that are missing in more than half of the records, across all pulls."""
    return drop_sparse_columns(_read_records(spark, data_dir))


def without_identical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate station records on pull date and all source fields, keeping the first occurrence."""
    return dedup_rows(_read_records(spark, data_dir), "record_no")


def with_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the station fields that have a placeholder value and fill their nulls with it."""
    placeholders = {
        **dict.fromkeys(
            ("access_days_time", "ev_network", "ev_network_web"), DEFAULT_TEXT
        ),
        **dict.fromkeys(DATE_PARSERS, DEFAULT_DATE.isoformat()),
        "ev_level2_evse_num": 0.0,
    }
    return fill_nulls(_read_records(spark, data_dir, *placeholders), placeholders)


def with_run_date(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Add the run date to each station record as its snapshot date."""
    return add_snapshot_date(
        _read_records(spark, data_dir, "id"),
        "monthYearHistory",
        resolve_run_date(run_date),
    )


def with_canada_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the country to Canada for records in a Canadian province."""
    return repair_country(_read_records(spark, data_dir, "state", "country"))


def city_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's candidate city-to-state mapping."""
    return select_rename(
        _read_records(spark, data_dir),
        {"record_no": "offered_by", "city": "city", "state": "city_state"},
    )


def first_record_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per pull and city, which determines the city's state."""
    return first_per_key(
        _read_records(spark, data_dir, "pulled_on", "city", "state"),
        ["pulled_on", "city"],
        "record_no",
    )


def with_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each record's state with that of the first record for the same pull and city."""
    locations = _read_records(spark, data_dir, "pulled_on", "state", "city")
    return fill_from_first_value(locations, ["pulled_on", "city"], "state", "record_no")


def with_state_and_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose state and access code are both non-null."""
    return require_not_null(
        _read_records(spark, data_dir, "state", "access_code"), ["state", "access_code"]
    )


def with_real_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose city contains no digits, since a digit indicates a street address."""
    return reject_matching(
        _read_records(spark, data_dir, "city"), "city", UNICODE_DIGIT
    )


def typed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's confirmation and opening dates."""
    date_cols = ("date_last_confirmed", "open_date")
    return _read_records(
        spark,
        data_dir,
        *(parse_iso_date(fill_missing_date(name)).alias(name) for name in date_cols)
    )


def update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw update time and the parsed local timestamp, without its time zone."""
    return _read_records(
        spark,
        data_dir,
        "updated_at",
        parse_wall_clock(fill_missing_date("updated_at")).alias("wall_clock"),
    )


def whole_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's port count, both raw and cast to an integer."""
    return _read_records(
        spark,
        data_dir,
        "ev_level2_evse_num",
        to_integer("ev_level2_evse_num").alias("ports"),
    )


def workplace_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's workplace charging flag, defaulting to false when missing."""
    return _read_records(
        spark,
        data_dir,
        to_boolean("ev_workplace_charging").alias("ev_workplace_charging"),
    )


def network_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's network URL and the host extracted from it."""
    return _read_records(
        spark, data_dir, "ev_network_web", url_host("ev_network_web").alias("host")
    )


def network_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each record's network host to the `www.` format used in the exports."""
    return network_hosts(spark, data_dir).withColumn(
        "site", add_www_prefix(fill_missing_text("host"))
    )


def phone_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's phone number, both raw and stripped of non-alphanumeric characters."""
    return _read_records(
        spark,
        data_dir,
        "station_phone",
        strip_non_alnum("station_phone").alias("symbols"),
    )


def formatted_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's phone number, both raw and in the hyphenated format used in the exports."""
    return _read_records(
        spark,
        data_dir,
        "station_phone",
        format_phone("station_phone").alias("formatted"),
    )


def port_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact upper quartile of port counts across all pulls."""
    return exact_quantile(
        _read_records(spark, data_dir), port_count(), DEFAULT_RULES.outlier_quantile
    )


def below_port_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose port count is below the upper quartile across all pulls."""
    port_counts = _read_records(spark, data_dir, port_count().alias("ports"))
    return filter_below_quantile(port_counts, "ports", DEFAULT_RULES.outlier_quantile)


def connector_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode connector types into one row per entry; a record without connectors keeps one row."""
    return explode_list(
        _read_records(spark, data_dir, "ev_connector_types"), "ev_connector_types"
    )


def electric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the records to electric stations."""
    return filter_equals(
        _read_records(spark, data_dir, "id", "fuel_type_code"),
        {"fuel_type_code": DEFAULT_RULES.fuel_type},
    )


def cleaned_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to every archived pull; extra fields are null in pulls where they are sparse."""
    return clean_stations(_read_records(spark, data_dir))


def archived_connector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connector counts per city for every archived pull, without storing them."""
    return connector_history(_read_records(spark, data_dir))
