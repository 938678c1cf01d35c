"""Data quality checks for raw station records and reports on the impact of cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnan,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    to_json,
)

from roadledger.functions.numbers import to_integer
from roadledger.functions.text import strip_non_alnum, url_host
from roadledger.operators.counting import sum_where
from roadledger.operators.lookup import get_first_values, join_lookup
from roadledger.operators.missing import MAX_NULL_FRACTION, null_profile
from roadledger.operators.nested import explode_list
from roadledger.operators.quantiles import histogram, histogram_quantile
from roadledger.operators.rules import Rule, find_violations, parse_failure_rule
from roadledger.plans.stations.cleaning import (
    CANADIAN_PROVINCES,
    DATE_PARSERS,
    DEFAULT_RULES,
    CleaningRules,
    port_count,
    repair_country,
    screen_records,
)


def date_rules() -> list[Rule]:
    """Build one parse-failure rule per date field, named after the field."""
    return [
        parse_failure_rule(name, name, parse(name))
        for name, parse in DATE_PARSERS.items()
    ]


def find_field_violations(records: DataFrame) -> DataFrame:
    """Find values that cleaning would set to null or silently corrupt, with one row per record and violation."""
    ports = col("ev_level2_evse_num")
    website = col("ev_network_web")
    country = col("country")
    rules = [
        *date_rules(),
        Rule("phone", length(strip_non_alnum("station_phone")) != 10, "station_phone"),
        Rule(
            "web",
            website.isNotNull() & (coalesce(url_host(website), lit("")) == ""),
            website,
        ),
        Rule("ports", ~isnan(ports) & ((ports < 0) | (ports != port_count())), ports),
        Rule("foreign", ~country.isin("US", "CA"), country),
        Rule(
            "province",
            col("state").isin(*CANADIAN_PROVINCES) & ~country.eqNullSafe("CA"),
            to_json(struct("state", "country")),
        ),
    ]
    return find_violations(records, rules, ["record_no", "pulled_on", "id"])


def profile_fields(
    records: DataFrame, max_null_fraction: float = MAX_NULL_FRACTION
) -> DataFrame:
    """Profile missing values per source field and pull."""
    fields = [
        name for name in records.columns if name not in ("record_no", "pulled_on")
    ]
    return null_profile(records, fields, ["pulled_on"], max_null_fraction)


def compare_state_repairs(records: DataFrame) -> DataFrame:
    """Compare each record's raw state with both repairs: overwriting with the city's first state, or filling nulls."""
    city_keys = ["pulled_on", "city"]
    state_lookup = get_first_values(records, city_keys, "state", "record_no")
    locations = repair_country(records).select(
        "record_no", *city_keys, "state", "country"
    )
    return join_lookup(locations, state_lookup, city_keys, "record_no").select(
        "record_no",
        *city_keys,
        "state",
        col("first_value").alias("first_state"),
        (~col("state").eqNullSafe(col("first_value"))).alias("overwritten"),
        coalesce("state", "first_known").alias("filled_state"),
        "country",
    )


def cleaning_losses(
    records: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the connectors that cleaning keeps and drops per pull and type, over deduplicated electric records.

    The port cutoff removes the largest stations, so some connector types can be undercounted far more than others.
    """
    screened = screen_records(
        records, ["fuel_type_code", "country", "ev_connector_types"], rules
    )
    entries = explode_list(
        screened.filter(col("fuel_type_code") == rules.fuel_type), "ev_connector_types"
    )
    total_count = count("*")
    outlier_count = count_if(col("reason") == "outlier")
    valid_count = count_if(col("reason").isNull() & col("country").isNotNull())
    return (
        entries.filter(col("ev_connector_types").isNotNull())
        .groupBy("pulled_on", "ev_connector_types")
        .agg(
            total_count.alias("listed"),
            valid_count.alias("counted"),
            outlier_count.alias("lost_to_port_cut"),
            (total_count - valid_count - outlier_count).alias("lost_to_bad_fields"),
            (valid_count / total_count).alias("coverage"),
        )
    )


def compute_port_cutoffs(records: DataFrame, probability: float = 0.75) -> DataFrame:
    """Compute each pull's exact port count quantile and count the raw records below, at and above it."""
    port_histogram = histogram(records, port_count(), ["pulled_on"])
    cutoffs = port_histogram.groupBy("pulled_on").agg(
        histogram_quantile(probability).alias("threshold")
    )
    value = col("value")
    threshold = col("threshold")
    conditions = {
        "kept": value < threshold,
        "tied": value == threshold,
        "above": value > threshold,
    }
    totals = (
        sum_where(condition, "frequency").alias(name)
        for name, condition in conditions.items()
    )
    return (
        port_histogram.join(broadcast(cutoffs), "pulled_on")
        .groupBy("pulled_on", "threshold")
        .agg(*totals)
    )


def estimate_port_quantiles(
    records: DataFrame,
    percentiles: tuple[int, ...] = (50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate port count percentiles per pull and state using compact, mergeable quantile sketches."""
    ports = to_integer("ev_level2_evse_num")
    estimates = percentile_approx(
        ports, [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    return (
        records.filter(col("state").isNotNull())
        .groupBy("pulled_on", "state")
        .agg(
            count("*").alias("records"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percent", "ports"))
        .select("pulled_on", "state", "percent", "records", "ports")
    )
