"""Exact geospatial neighbour searches that stay efficient at any point density.

Space is divided into a grid of cubic cells, each represented by a bounded number of its points: those
with the lowest ids. A cell over capacity is flagged `crowded` and is subdivided only while it could still
affect a result, so no step ever does an all-pairs comparison of two dense areas.

Input DataFrames have the columns `id` (unique), `latitude` and `longitude`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from roadledger.functions.geo import chord_to_arc_m, to_cartesian_m, distance_m
from roadledger.functions.names import prevent_filter_pushdown
from roadledger.operators.counting import top_per_group
from roadledger.operators.graph import connected_components
from roadledger.operators.lookup import join_lookup
from roadledger.workspace import materialize

# Locations closer than this differ only by floating-point error.
_MIN_CELL_SIZE_M = 2.0**-26
# Distance lower bounds are relaxed by this much, so that floating-point error cannot exclude a neighbour.
_TOLERANCE_M = 1e-6
_AXES = ("x", "y", "z")


def _point_struct() -> Column:
    return struct("id", "latitude", "longitude")


def _cell_struct(indexes: list[Column]) -> Column:
    return struct(*(index.alias(axis) for axis, index in zip(_AXES, indexes)))


def _point_to_cell(point: Column, cell_size_m: float) -> Column:
    return _cell_struct([floor(coord / cell_size_m) for coord in to_cartesian_m(point)])


def _ancestor_cell(cell: Column, levels_up: int) -> Column:
    """Return the enclosing cell `levels_up` grid levels higher. Each level up doubles the cell size."""
    return _cell_struct([shiftright(cell[axis], levels_up) for axis in _AXES])


def _explode_cells(
    df: DataFrame, name: str, ranges: list[tuple[Column, Column]]
) -> DataFrame:
    """Explode each row into one row per cell within the given inclusive index range on each axis."""
    for axis, (first, last) in zip(_AXES, ranges):
        df = df.withColumn(f"_{axis}", explode(sequence(first, last)))
    index_cols = [f"_{axis}" for axis in _AXES]
    return df.withColumn(
        name, _cell_struct([col(index_col) for index_col in index_cols])
    ).drop(*index_cols)


def _distance_lower_bound_m(gaps: list[Column]) -> Column:
    """Compute a distance lower bound from the gap along each axis. A negative gap means an overlap."""
    return (
        chord_to_arc_m(sqrt(sum(greatest(gap, lit(0.0)) ** 2 for gap in gaps)))
        - _TOLERANCE_M
    )


def _dedup_locations(points_df: DataFrame) -> DataFrame:
    """Deduplicate by location, returning the `point` with the lowest id and the count of `points` there."""
    by_location = points_df.groupBy(_point_to_cell(_point_struct(), _MIN_CELL_SIZE_M))
    min_id_aggs = (
        min_by(name, "id").alias(name) for name in ("id", "latitude", "longitude")
    )
    return by_location.agg(*min_id_aggs, count("*").alias("points")).select(
        _point_struct().alias("point"), "points"
    )


def _group_by_cell(
    locations_df: DataFrame, cell_size_m: float, capacity: int
) -> DataFrame:
    """Return each non-empty cell (`cube`) with its lowest-id `members`, sorted by id, and a `crowded` flag."""
    indexed_df = locations_df.select(
        "point", _point_to_cell(col("point"), cell_size_m).alias("cube")
    )
    capped_df = top_per_group(indexed_df, ["cube"], ["point.id"], capacity + 1)
    return capped_df.groupBy("cube").agg(
        sort_array(collect_list("point")).alias("members"),
        (count("*") > capacity).alias("crowded"),
    )


def _candidate_match(distance_m: Column, neighbour_id: Column) -> Column:
    """Build a candidate struct that sorts best first: by distance rounded to whole metres, then by id."""
    return struct(
        floor(distance_m + 0.5).alias("distance_m"), neighbour_id.alias("neighbour_id")
    )


def _search_cells(
    frontier_df: DataFrame,
    locations_df: DataFrame,
    cell_size_m: float,
    level_step: int,
    capacity: int,
) -> DataFrame:
    """Search the subcells of size `cell_size_m` within each query's frontier cells.

    Returns each `query` with its `best` match so far and the crowded cells that may hold a better one (`open`).
    """
    query = col("query")
    best = col("best")
    cell = col("cube")
    cells_df = _group_by_cell(locations_df, cell_size_m, capacity).withColumn(
        "visit", _ancestor_cell(cell, level_step)
    )
    centre = [(cell[axis] + 0.5) * cell_size_m for axis in _AXES]
    gaps = [
        F.abs(coord - centre_coord) - cell_size_m / 2
        for coord, centre_coord in zip(to_cartesian_m(query), centre)
    ]
    # The minimum distance to a cell, combined with its lowest id, is a lower bound for every candidate in it.
    lower_bound = _candidate_match(
        _distance_lower_bound_m(gaps), col("members")[0]["id"]
    )
    nearest = array_min(
        transform(
            "members",
            lambda member: _candidate_match(distance_m(query, member), member["id"]),
        )
    )
    return materialize(
        join_lookup(frontier_df, cells_df, ["visit"], query["id"], "inner")
        .withColumn("bound", lower_bound)
        .filter(col("bound") < best)
        .groupBy("query")
        .agg(
            F.min(least(best, nearest)).alias("best"),
            collect_list(when(col("crowded"), struct("cube", "bound"))).alias("open"),
        )
        .withColumn(
            "open", F.filter("open", lambda entry: entry["bound"] < best)["cube"]
        )
    )


def nearest_neighbours(
    queries_df: DataFrame,
    targets_df: DataFrame,
    max_distance_m: int,
    capacity: int = 128,
) -> DataFrame:
    """For each query `id`, return the `neighbour_id` and `distance_m` of the nearest target within `max_distance_m`.

    Distances are rounded to whole metres before comparison, and ties are broken by lowest id. Queries
    without a neighbour are omitted.
    """
    level_step, radius_m = 3, max_distance_m + 1.0
    cell_size_m = 2 * radius_m
    locations_df = materialize(_dedup_locations(targets_df))
    query, best = col("query"), col("best")

    sentinel_match = _candidate_match(lit(radius_m), lit(-(2**63)))
    cell_ranges = [
        (
            floor((coord - radius_m) / cell_size_m),
            floor((coord + radius_m) / cell_size_m),
        )
        for coord in to_cartesian_m(query)
    ]
    frontier_df = _explode_cells(
        queries_df.select(_point_struct().alias("query"), sentinel_match.alias("best")),
        "visit",
        cell_ranges,
    )
    level_dfs = [_search_cells(frontier_df, locations_df, cell_size_m, 0, capacity)]
    while not (
        frontier_df := level_dfs[-1].select(
            "query", "best", explode("open").alias("visit")
        )
    ).isEmpty():
        cell_size_m /= 2**level_step
        level_dfs.append(
            _search_cells(frontier_df, locations_df, cell_size_m, level_step, capacity)
        )
    matches_df = reduce(DataFrame.union, level_dfs).filter(
        best["distance_m"] <= max_distance_m
    )
    return (
        matches_df.groupBy(query["id"].alias("id"))
        .agg(F.min(best).alias("best"))
        .select("id", "best.*")
    )


def _compare_cells(
    pairs_df: DataFrame, cell_size_m: float, max_distance_m: float
) -> DataFrame:
    """Keep the (`left`, `right`) cell pairs that are `linked` by their members or have a crowded cell to subdivide."""
    left, right = col("left"), col("right")
    gaps = [
        (F.abs(left["cube"][axis] - right["cube"][axis]) - 1) * cell_size_m
        for axis in _AXES
    ]

    def has_neighbour(member: Column) -> Column:
        return exists(
            right["members"], lambda other: distance_m(member, other) <= max_distance_m
        )

    return (
        pairs_df.filter(_distance_lower_bound_m(gaps) <= max_distance_m)
        .withColumn(
            "linked", prevent_filter_pushdown(exists(left["members"], has_neighbour))
        )
        .filter(col("linked") | left["crowded"] | right["crowded"])
        .select(
            "a",
            "b",
            "linked",
            left["cube"].alias("left_parent"),
            right["cube"].alias("right_parent"),
        )
    )


def _find_nearby_cell_pairs(cells_df: DataFrame) -> DataFrame:
    """Return all cell pairs at most two indexes apart on each axis, identified by their lowest ids `a` and `b`.

    The join key is a block of eight cells per side, which bounds the size of every join group.
    """
    cell_info = struct("cube", "members", "crowded")
    min_id = col("members")[0]["id"]
    left_df = cells_df.select(
        cell_info.alias("left"),
        min_id.alias("a"),
        _ancestor_cell(col("cube"), 3).alias("block"),
    )
    indexes = [col("right.cube")[axis] for axis in _AXES]
    block_ranges = [
        (shiftright(index - 2, 3), shiftright(index + 2, 3)) for index in indexes
    ]
    right_df = _explode_cells(
        cells_df.select(cell_info.alias("right"), min_id.alias("b")),
        "block",
        block_ranges,
    )
    return left_df.join(right_df, "block").filter(col("a") < col("b"))


def _find_cell_edges(
    locations_df: DataFrame, cell_size_m: float, max_distance_m: float, capacity: int
) -> DataFrame:
    """Return edges between cells, identified by lowest id, that have a pair of points within `max_distance_m`."""
    level_step = 2
    level_dfs = [
        materialize(
            _compare_cells(
                _find_nearby_cell_pairs(
                    _group_by_cell(locations_df, cell_size_m, capacity)
                ),
                cell_size_m,
                max_distance_m,
            )
        )
    ]
    while not (unresolved_df := level_dfs[-1].filter("NOT linked")).isEmpty():
        cell_size_m /= 2**level_step
        subcells_df = materialize(_group_by_cell(locations_df, cell_size_m, capacity))
        pairs_df = unresolved_df.join(
            level_dfs[-1].filter("linked"), ["a", "b"], "left_anti"
        )
        for side in ("left", "right"):
            parent = _ancestor_cell(col("cube"), level_step).alias(f"{side}_parent")
            pairs_df = pairs_df.join(
                subcells_df.select(parent, struct("*").alias(side)), f"{side}_parent"
            )
        level_dfs.append(
            materialize(_compare_cells(pairs_df, cell_size_m, max_distance_m))
        )
    return reduce(DataFrame.union, level_dfs).filter("linked").select("a", "b")


def proximity_clusters(
    points_df: DataFrame, max_distance_m: float, capacity: int = 32
) -> DataFrame:
    """Cluster points by single linkage, transitively connecting those at most `max_distance_m` apart.

    Returns each `id` with its `component` (the lowest id in its cluster) and the cluster's `size`.
    """
    # At this size, a cell's diagonal is shorter than `max_distance_m`, so all its points are connected,
    # and two cell widths are longer, so no edge spans more than two indexes. Rounding to a multiple of
    # the minimum cell size keeps points at the same location in the same cell.
    cell_size_m = 0.56 * max_distance_m // _MIN_CELL_SIZE_M * _MIN_CELL_SIZE_M
    locations_df = materialize(_dedup_locations(points_df))
    nodes_df = locations_df.groupBy(
        _point_to_cell(col("point"), cell_size_m).alias("cube")
    ).agg(F.min("point.id").alias("node"), F.sum("points").alias("weight"))
    components_df = connected_components(
        nodes_df, _find_cell_edges(locations_df, cell_size_m, max_distance_m, capacity)
    )
    indexed_df = points_df.select(
        "id", _point_to_cell(_point_struct(), cell_size_m).alias("cube")
    )
    return join_lookup(indexed_df, components_df, ["cube"], "id").select(
        "id", "component", "size"
    )
