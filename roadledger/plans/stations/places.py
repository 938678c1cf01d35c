"""Station locations: city spelling variants, nearest-neighbour state imputation and site clustering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadledger.functions.geo import has_valid_coordinates
from roadledger.functions.names import prevent_filter_pushdown
from roadledger.functions.text import UNICODE_DIGIT, lower_case, strip_whitespace
from roadledger.operators.counting import count_by
from roadledger.operators.lookup import join_lookup
from roadledger.operators.pulls import get_latest_records
from roadledger.operators.spatial import nearest_neighbours, proximity_clusters
from roadledger.operators.spelling import one_edit_pairs
from roadledger.workspace import materialize

# Spellings of each normalised name are hashed into this many buckets to spread their pairs across tasks.
_NUM_BUCKETS = 64


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Find pairs of city spellings within a state that are at most one edit apart, ignoring case and padding.

    The search processes each normalised name once, regardless of how many spellings it has.
    """
    normalised_city = when(
        ~col("city").rlike(UNICODE_DIGIT), lower_case(strip_whitespace("city"))
    )
    spellings = count_by(records, ["city", "state"], "records").withColumn(
        "folded", prevent_filter_pushdown(normalised_city)
    )
    by_bucket = spellings.filter("folded != ''").groupBy(
        "state", "folded", pmod(xxhash64("city"), _NUM_BUCKETS).alias("lot")
    )
    buckets = materialize(
        by_bucket.agg(collect_list(struct("city", "records")).alias("spellings"))
    )

    distinct_names = buckets.select("state", "folded").distinct()
    fuzzy_matches = one_edit_pairs(distinct_names, "folded", within=["state"]).select(
        "a.state", "a.folded", "b.folded", "edits"
    )
    pairs = fuzzy_matches.union(
        distinct_names.select("state", "folded", "folded", lit(0))
    ).toDF("state", "one", "other", "edits")
    for side in ("one", "other"):
        pairs = pairs.join(
            buckets.toDF("state", side, f"{side}_lot", f"{side}_spellings"),
            ["state", side],
        )

    # An explicit partition count stops AQE from coalescing partitions, which are small before the explode.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = least("x", "y"), greatest("x", "y")
    return (
        pairs.repartition(
            num_partitions, "state", "one", "other", "one_lot", "other_lot"
        )
        .withColumn("x", explode("one_spellings"))
        .withColumn("y", explode("other_spellings"))
        .filter("edits = 1 OR x.city < y.city")
        .select("state", a["city"], b["city"], "edits", a["records"], b["records"])
        .toDF("state", "city_a", "city_b", "edits", "records_a", "records_b")
    )


def _get_station_locations(records: DataFrame) -> DataFrame:
    """Return each station's latest state and coordinates, with `located` flagging valid coordinates."""
    stations = get_latest_records(records, "id", "state", "latitude", "longitude").drop(
        "pulled_on", "record_no"
    )
    return materialize(
        stations.withColumn(
            "located", has_valid_coordinates(col("latitude"), col("longitude"))
        )
    )


def impute_states_from_neighbours(
    records: DataFrame, max_distance_m: int = 25_000
) -> DataFrame:
    """Impute each missing state from the nearest station with a known state within `max_distance_m`."""
    stations = _get_station_locations(records)
    missing_state = stations.filter("state IS NULL")
    candidates = stations.filter("state IS NOT NULL AND located")
    neighbours = nearest_neighbours(
        missing_state.filter("located"), candidates, max_distance_m
    )
    state_lookup = candidates.select(
        col("id").alias("neighbour_id"), col("state").alias("filled_state")
    )
    imputed = join_lookup(neighbours, state_lookup, ["neighbour_id"], "id")
    return (
        missing_state.select("id")
        .join(imputed, "id", "left")
        .select("id", "neighbour_id", "filled_state", "distance_m")
    )


def cluster_sites(records: DataFrame, max_distance_m: float = 50) -> DataFrame:
    """Cluster stations into sites: the connected components formed by linking stations within `max_distance_m`.

    Each station without valid coordinates forms its own site.
    """
    stations = _get_station_locations(records)
    singleton_sites = stations.filter("NOT located").select(
        "id", "id", lit(1).cast("long")
    )
    return (
        proximity_clusters(stations.filter("located"), max_distance_m)
        .union(singleton_sites)
        .toDF("id", "site_id", "site_size")
    )
