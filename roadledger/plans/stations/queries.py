"""Station reports computed from a data directory.

Connector count reports can read a backfill's output from `history_dir` instead of rerunning the cleaning.
"""

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.stations import causes, changes, places, quality, trends
from roadledger.plans.stations.history import load_history
from roadledger.sources.tables import read_table


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_records")


def city_state_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two city-based state repairs for each record: overwriting the state and filling only nulls."""
    return quality.compare_state_repairs(_read_records(spark, data_dir))


def port_outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pull's exact upper-quartile port count and the number of raw records that threshold removes."""
    return quality.compute_port_cutoffs(_read_records(spark, data_dir))


def connector_count_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many connectors of each type are excluded from the counts, by cleaning rule."""
    return quality.cleaning_losses(_read_records(spark, data_dir))


def approx_port_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate port-count quantiles per pull and state, to help choose an outlier threshold."""
    return quality.estimate_port_quantiles(_read_records(spark, data_dir))


def station_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations added, removed or changed between consecutive pulls."""
    return changes.snapshot_changes(_read_records(spark, data_dir))


def connector_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute changes in each connector type's count to added, removed or revised stations, or to cleaning."""
    return causes.change_causes(_read_records(spark, data_dir))


def station_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station retention for cohorts defined by fuel type and first-seen pull."""
    return changes.cohort_retention(_read_records(spark, data_dir))


def connector_trend_by_city(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Compute the change in connector counts between consecutive snapshots, per city and connector type."""
    return trends.city_trend(*load_history(spark, data_dir, history_dir))


def connector_trend_yearly(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Compute the year-over-year trend of each connector type for the US and Canada."""
    return trends.yearly_trend(
        *load_history(spark, data_dir, history_dir, trends.year_end_pulls)
    )


def connector_share_rollup(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Roll up connector counts and shares per snapshot to state, country and overall level."""
    return trends.area_rollup(load_history(spark, data_dir, history_dir)[0])


def top_growing_cities(
    spark: SparkSession, data_dir: str, history_dir: str | None = None
) -> DataFrame:
    """Return the top ten cities per country by connectors gained over the last year."""
    return trends.growing_cities(
        *load_history(spark, data_dir, history_dir, trends.year_apart_pulls)
    )


def station_openings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station openings per alternative fuel, state and opening year."""
    return trends.openings_by_year(_read_records(spark, data_dir))


def network_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each charging network's station count, port count and market share per state and snapshot."""
    return trends.network_shares(_read_records(spark, data_dir))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate city spellings within a state, which split one city's connector counts."""
    return places.find_spelling_variants(_read_records(spark, data_dir))


def state_fill_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing states from the nearest station, avoiding the ambiguity of shared city names."""
    return places.impute_states_from_neighbours(_read_records(spark, data_dir))


def station_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into sites, so that sites can be counted instead of listings."""
    return places.cluster_sites(_read_records(spark, data_dir))
