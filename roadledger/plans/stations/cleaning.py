"""Transform raw station records into cleaned detail rows and connector counts per city.

Input records have `pulled_on`, an orderable `record_no` and at least the core station fields; any other
column is treated as an extra field. Pulls are cleaned independently within a single query plan.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, map_filter, when

from roadledger.functions.dates import (
    fill_missing_date,
    parse_iso_date,
    parse_wall_clock,
)
from roadledger.functions.names import column
from roadledger.functions.numbers import to_boolean, to_integer, truncate_or_zero
from roadledger.functions.text import (
    UNICODE_DIGIT,
    DEFAULT_TEXT,
    format_phone,
    fill_missing_text,
    url_host,
    add_www_prefix,
)
from roadledger.operators.columns import (
    drop_columns,
    fill_nulls,
    require_columns,
    set_where_in,
)
from roadledger.operators.counting import count_by
from roadledger.operators.dedup import dedup_rows
from roadledger.operators.lookup import fill_from_first_value
from roadledger.operators.missing import (
    MAX_NULL_FRACTION,
    SparseColumns,
    nullify_sparse_columns,
    drop_sparse_keys,
    nan_to_null,
    profile_by_date,
)
from roadledger.operators.nested import explode_list
from roadledger.operators.pulls import (
    PullFingerprints,
    pull_fingerprint,
    lookup_by_pull,
)
from roadledger.operators.quantiles import exact_quantile
from roadledger.schemas import (
    CONNECTOR_COUNTS,
    OTHER_FIELDS,
    STATION_CORE,
    STATION_CURRENT,
    STATION_DEPRECATED,
    STATIONS,
)
from roadledger.sources.responses import to_archived_pull, extract_feed_records
from roadledger.workspace import materialize

# Stations in these provinces are assigned to Canada, regardless of the country in the feed.
CANADIAN_PROVINCES = ("ON", "QC", "NS", "NB", "MB", "BC", "PE", "SK", "AB", "NL")
ELECTRIC = "ELEC"

DATE_PARSERS = {
    "date_last_confirmed": parse_iso_date,
    "open_date": parse_iso_date,
    "updated_at": parse_wall_clock,
}

# Fields read by the repair steps and the rejection rules.
_SCREENED_FIELDS = (
    "country",
    "state",
    "city",
    "access_code",
    "ev_level2_evse_num",
    "fuel_type_code",
)


@dataclass(frozen=True)
class CleaningRules:
    """Station cleaning configuration. The defaults match the published count history.

    With `overwrite_state`, every record takes the state of its city's first record, so cities with the same
    name are merged and a city whose first state is null is dropped. Otherwise only null states are filled.
    Only records strictly below the `outlier_quantile` cutoff are kept, so ties at the cutoff are removed too.
    """

    max_missing: float = MAX_NULL_FRACTION
    overwrite_state: bool = True
    outlier_quantile: float = 0.75
    fuel_type: str = ELECTRIC


DEFAULT_RULES = CleaningRules()


def port_count() -> Column:
    """Return the Level 2 charging port count, truncated to a whole number."""
    return truncate_or_zero("ev_level2_evse_num")


def extra_fields(records: DataFrame) -> list[str]:
    """Return the names of the pass-through fields."""
    known_fields = {
        "record_no",
        "pulled_on",
        *STATION_CORE.names,
        *STATION_DEPRECATED.names,
    }
    return [name for name in records.columns if name not in known_fields]


def prune_other_fields(
    pull_records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop deprecated and sparse keys from a single pull's `OTHER_FIELDS` map, if present, as is done for columns."""
    (map_column,) = OTHER_FIELDS.names
    if map_column not in pull_records.columns:
        return pull_records
    without_deprecated = map_filter(
        map_column, lambda key, _: ~key.isin(STATION_DEPRECATED.names)
    )
    return drop_sparse_keys(
        pull_records.withColumn(map_column, without_deprecated),
        map_column,
        rules.max_missing,
    )


def repair_country(records: DataFrame) -> DataFrame:
    return set_where_in(records, "country", "CA", "state", CANADIAN_PROVINCES)


def profile_pulls(
    records: DataFrame, fields: list[str], rules: CleaningRules = DEFAULT_RULES
) -> tuple[SparseColumns, PullFingerprints]:
    """Compute each pull's sparse fields and fingerprint in a single pass."""
    return profile_by_date(
        records, fields, "pulled_on", pull_fingerprint(), rules.max_missing
    )


def find_sparse_fields(
    records: DataFrame, fields: list[str], rules: CleaningRules = DEFAULT_RULES
) -> SparseColumns:
    """Return, for each pull, the `fields` whose fraction of missing values exceeds `rules.max_missing`."""
    return profile_pulls(records, fields, rules)[0]


def dedup_records(
    records: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    sparse: SparseColumns | None = None,
    compare_only: Collection[str] = (),
) -> DataFrame:
    """Deduplicate records within each pull, keeping the first occurrence and its number of `copies`.

    Deprecated fields are dropped and the pull's sparse extra fields are set to null before comparing.
    Fields in `compare_only` are compared but omitted from the result. To save a pass, here and in the
    functions below, supply a precomputed `find_sparse_fields` result as `sparse`.
    """
    require_columns(records.columns, ["record_no", "pulled_on", *STATION_CORE.names])
    extras = extra_fields(records)
    sparse = find_sparse_fields(records, extras, rules) if sparse is None else sparse
    sparse_extras = {
        pull_date: fields.intersection(extras) for pull_date, fields in sparse.items()
    }
    normalised = nan_to_null(
        drop_columns(records, STATION_DEPRECATED.names, strict=False)
    )
    return dedup_rows(
        nullify_sparse_columns(normalised, sparse_extras, "pulled_on"),
        "record_no",
        compare_only,
    )


def screen_records(
    records: DataFrame,
    fields: list[str],
    rules: CleaningRules = DEFAULT_RULES,
    sparse: SparseColumns | None = None,
) -> DataFrame:
    """Deduplicate records, repair country and state, and return `fields` with a rejection `reason` (null if valid).

    Rule order matters: the port cutoff is computed across all fuel types, but only over records that pass
    the earlier rules. Both the cutoff and the result read the validated records, so these are projected to
    `fields` and materialized eagerly.
    """
    compare_only = set(records.columns) - {
        "record_no",
        "pulled_on",
        *_SCREENED_FIELDS,
        *fields,
    }
    deduplicated = repair_country(dedup_records(records, rules, sparse, compare_only))
    # Deduplication never drops a city's first record, so the raw table gives the same states more cheaply.
    city_keys = ["pulled_on", "city"]
    repaired = fill_from_first_value(
        deduplicated,
        city_keys,
        "state",
        "record_no",
        rules.overwrite_state,
        source=records,
    )
    validation_columns = {
        "_flaw": when(col("state").isNull(), "no_state")
        .when(col("access_code").isNull(), "no_access")
        .when(col("city").isNull() | col("city").rlike(UNICODE_DIGIT), "bad_city"),
        "_ports": port_count(),
        "_other_fuel": ~col("fuel_type_code").eqNullSafe(rules.fuel_type),
    }
    validated = materialize(
        repaired.withColumns(validation_columns).drop(
            *set(repaired.columns) - {"pulled_on", *fields}
        )
    )

    cutoffs = exact_quantile(
        validated.filter("_flaw IS NULL"),
        "_ports",
        rules.outlier_quantile,
        ["pulled_on"],
    )
    is_outlier = col("_ports") >= lookup_by_pull(dict(cutoffs.collect()))
    reason = coalesce(
        "_flaw", when(is_outlier, "outlier").when(col("_other_fuel"), "not_electric")
    )
    return validated.withColumn("reason", reason).drop(*validation_columns)


def _filter_valid(screened: DataFrame) -> DataFrame:
    return (
        screened.filter("reason IS NULL")
        .drop("reason")
        .withColumnRenamed("pulled_on", "monthYearHistory")
    )


def get_valid_stations(
    records: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    sparse: SparseColumns | None = None,
) -> DataFrame:
    """Return the unformatted records that pass the cleaning rules, with the pull date as `monthYearHistory`."""
    return _filter_valid(
        screen_records(
            records,
            ["record_no", *STATION_CORE.names, *extra_fields(records)],
            rules,
            sparse,
        )
    )


def format_stations(kept: DataFrame) -> DataFrame:
    """Format the output of `get_valid_stations`. Missing values get placeholders, and malformed dates become null."""
    filled = fill_nulls(
        kept, {"access_days_time": DEFAULT_TEXT, "ev_network": DEFAULT_TEXT}
    )
    formatted = filled.withColumns(
        {
            **{
                name: parse(fill_missing_date(name))
                for name, parse in DATE_PARSERS.items()
            },
            "ev_level2_evse_num": to_integer("ev_level2_evse_num"),
            "ev_workplace_charging": to_boolean("ev_workplace_charging"),
            "ev_network_web": add_www_prefix(
                fill_missing_text(url_host("ev_network_web"))
            ),
            "station_phone": format_phone("station_phone"),
        }
    )
    leading_columns = ["record_no", "monthYearHistory", *STATION_CORE.names]
    extra_columns = [
        column(name) for name in formatted.columns if name not in leading_columns
    ]
    return formatted.select(*leading_columns, *extra_columns)


def build_station_detail(kept: DataFrame, formatted: bool = False) -> DataFrame:
    """Format the output of `get_valid_stations`, unless already `formatted`, and explode its connector entries.

    A station without connectors keeps one row.
    """
    return explode_list(
        kept if formatted else format_stations(kept), "ev_connector_types"
    )


def clean_stations(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Run the full cleaning pipeline, returning one formatted row per valid station record and connector entry."""
    return build_station_detail(get_valid_stations(records, rules))


def connector_counts(detail: DataFrame) -> DataFrame:
    """Count detail rows per snapshot, fuel type, city and connector type."""
    return count_by(detail, CONNECTOR_COUNTS.keys, CONNECTOR_COUNTS.count_column)


def connector_history(
    records: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    sparse: SparseColumns | None = None,
) -> DataFrame:
    """Compute `connector_counts` for every pull, selecting only the fields the aggregation needs."""
    valid_stations = _filter_valid(
        screen_records(records, CONNECTOR_COUNTS.keys, rules, sparse)
    )
    return connector_counts(explode_list(valid_stations, "ev_connector_types"))


def landed_connector_counts(
    responses: DataFrame, run_date: date, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute `connector_counts` for a single pull directly from its raw responses."""
    return connector_history(
        materialize(
            to_archived_pull(
                extract_feed_records(responses, STATIONS, STATION_CURRENT), run_date
            )
        ),
        rules,
    )
