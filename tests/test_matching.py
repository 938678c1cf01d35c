"""Tests comparing connected components, nearest neighbours, clustering and fuzzy matching with brute force."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from roadledger.operators.graph import connected_components
from roadledger.operators.spatial import nearest_neighbours, proximity_clusters
from roadledger.operators.spelling import one_edit_pairs
from roadledger.plans.stations.places import find_spelling_variants
from tests.builders import make_df, make_station, table
from tests.compare import assert_same_rows

POINT_SCHEMA = "id long, latitude double, longitude double"
DEGREES_PER_M = 360 / (2 * math.pi * 6_371_000)


def brute_force_components(nodes, edges) -> list[tuple[int, int, int]]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def haversine_m(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:], *b[1:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def random_points_near(
    rng, latitude, longitude, spread_m, count
) -> list[tuple[float, float]]:
    def jitter(degrees):
        return degrees + rng.uniform(-spread_m, spread_m) * DEGREES_PER_M

    return [
        (min(jitter(latitude), 90.0), (jitter(longitude) + 180) % 360 - 180)
        for _ in range(count)
    ]


def assign_ids(rng, positions) -> list[tuple[int, float, float]]:
    ids = rng.sample(range(-len(positions), len(positions)), len(positions))
    return [(point_id, *position) for point_id, position in zip(ids, positions)]


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(199, n) for n in range(100, 199)]
        + [(300, 300), (1, 0)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(50)]
    nodes_df = spark.range(-2, 302).select(
        col("id").alias("node"), lit(1).alias("weight")
    )
    components_df = connected_components(
        nodes_df, make_df(spark, "a long, b long", [*edges, (5, None)])
    )
    assert_same_rows(
        components_df.drop("weight"), brute_force_components(range(-2, 302), edges)
    )


@pytest.mark.parametrize("capacity", [2, 500])
def test_nearest_neighbours_match_brute_force_across_densities(spark, capacity):
    rng = random.Random(capacity)
    positions = (
        random_points_near(rng, 40, -100, 60_000, 120)
        + random_points_near(rng, 40, -100, 4, 120)
        + [(40.01, -100.0)] * 20
    )
    positions += random_points_near(rng, 10, 180, 20_000, 30) + [
        (89.95, rng.uniform(-180, 180)) for _ in range(20)
    ]
    points = assign_ids(rng, positions + random_points_near(rng, -30, 20, 200_000, 30))
    queries = points[::4]
    targets = [point for index, point in enumerate(points) if index % 4]

    nearest = {
        q[0]: min((math.floor(haversine_m(q, t) + 0.5), t[0]) for t in targets)
        for q in queries
    }
    expected = [
        (query_id, *match) for query_id, match in nearest.items() if match[0] <= 25_000
    ]
    assert 0 < len(expected) < len(queries)
    neighbours_df = nearest_neighbours(
        make_df(spark, POINT_SCHEMA, queries),
        make_df(spark, POINT_SCHEMA, targets),
        25_000,
        capacity,
    )
    assert_same_rows(neighbours_df.select("id", "distance_m", "neighbour_id"), expected)


def test_search_radius_applies_to_rounded_distance(spark):
    queries_df = make_df(
        spark,
        POINT_SCHEMA,
        [
            (1, 10 + 25_000.4 * DEGREES_PER_M, 5.0),
            (2, 10 - 25_000.6 * DEGREES_PER_M, 5.0),
        ],
    )
    neighbours_df = nearest_neighbours(
        queries_df, make_df(spark, POINT_SCHEMA, [(9, 10.0, 5.0)]), 25_000
    )
    assert_same_rows(
        neighbours_df.select("id", "neighbour_id", "distance_m"), [(1, 9, 25_000)]
    )


@pytest.mark.parametrize("capacity", [1, 500])
def test_proximity_clusters_match_brute_force_across_densities(spark, capacity):
    rng = random.Random(capacity)
    positions = (
        random_points_near(rng, 40, -100, 500, 150)
        + random_points_near(rng, 0, 180, 80, 15)
        + [(90.0, 1.0), (90.0, 99.0)]
    )
    # Pairs of dense clusters whose closest points are just inside or just outside the distance threshold.
    for longitude, gap_m in enumerate([52, 53, 53.5, 54.5, 56]):
        positions += random_points_near(rng, 5, longitude, 2, 25) + random_points_near(
            rng, 5 + gap_m * DEGREES_PER_M, longitude, 2, 25
        )
    points = assign_ids(rng, positions + [(7.0, 7.0)] * 10)

    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if haversine_m(a, b) <= 50
    ]
    expected = brute_force_components([point[0] for point in points], edges)
    assert_same_rows(
        proximity_clusters(make_df(spark, POINT_SCHEMA, points), 50, capacity), expected
    )


def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
    )


def test_each_pair_within_one_edit_is_returned_once(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("ab😀", repeat=length)
    ]
    rows = [
        (n, area, word)
        for n, (area, word) in enumerate(
            [("x", word) for word in words + ["ab", ""]] + [("y", "ab")]
        )
    ]
    expected = Counter(
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1]
        and abs(len(a[2]) - len(b[2])) <= 1
        and edit_distance(a[2], b[2]) <= 1
    )
    spellings_df = make_df(
        spark, "n int, area string, word string", [*rows, (-1, "x", None)]
    )
    assert_same_rows(
        one_edit_pairs(spellings_df, "word", ["area"]).select(
            "a.n", col("b.n").alias("m"), "edits"
        ),
        expected.elements(),
    )


def test_long_strings_are_compared_without_truncation(spark):
    text = "".join(random.Random(1).choices("abé😀", k=20_000))
    df = make_df(
        spark,
        "n int, word string",
        [(1, text + "x"), (2, text + "y"), (3, "x" + text + "z")],
    )
    assert_same_rows(
        one_edit_pairs(df, "word").select("a.n", col("b.n").alias("m"), "edits"),
        [(1, 2, 1)],
    )


def test_many_spellings_of_one_city_are_paired_without_partition_skew(spark):
    case_variants = itertools.product(
        *(letter + letter.upper() for letter in "springfield")
    )
    cities = [*map("".join, case_variants), "Springfeld", "Shelbyville"]
    pairs_df = find_spelling_variants(
        table(spark, "station_records", [make_station(city=city) for city in cities])
    )
    partition_sizes = [
        size
        for _, size in pairs_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2_048 * 2_047 // 2 + 2_048
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )
