"""Connected components by iterative graph contraction.

In each round, every node is labeled with the lowest-ranked ID among itself and its neighbors, and the
edges are relabeled to match. Rehashing the ranks each round shrinks the graph by a constant factor,
so even a long chain needs only a logarithmic number of rounds (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from roadledger.operators.lookup import join_lookup
from roadledger.workspace import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compute_round_labels(edges: DataFrame, round_index: int) -> DataFrame:
    """Return each `node` in `edges` with its `label` for the given contraction round."""

    def rank(name: Column) -> Column:
        return xxhash64(lit(round_index), name)

    a, b = col("a"), col("b")
    lower_ranked = when(rank(a) < rank(b), a).otherwise(b)
    candidates = edges.select(
        explode(array(a, b)).alias("node"), lower_ranked.alias("label")
    )
    return candidates.groupBy("node").agg(
        min_by("label", rank(col("label"))).alias("label")
    )


def _relabel_nodes(
    df: DataFrame, name: str, labels: DataFrame, spread_by: str, sized_by: DataFrame
) -> DataFrame:
    """Replace the node IDs in column `name` with their labels, leaving unlabeled nodes unchanged."""
    lookup_df = labels.select(col("node").alias(name), col("label").alias("_label"))
    joined_df = join_lookup(df, lookup_df, [name], spread_by, sized_by=sized_by)
    return joined_df.withColumn(name, coalesce("_label", name)).drop("_label")


def _label_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with a `label` unique to its connected component."""
    labels_by_round: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        round_labels = materialize(_compute_round_labels(edges, len(labels_by_round)))
        labels_by_round.append(round_labels)
        relabeled_edges = edges.withColumn("link", xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            relabeled_edges = _relabel_nodes(
                relabeled_edges,
                endpoint,
                round_labels,
                spread_by="link",
                sized_by=edges,
            )
        edges = materialize(_normalize_edges(relabeled_edges))
    labels = labels_by_round.pop() if labels_by_round else edges.toDF("node", "label")
    for round_labels in reversed(labels_by_round):
        labels = _relabel_nodes(
            round_labels, "label", labels, spread_by="node", sized_by=round_labels
        )
    return labels


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the connected components of the graph given by `nodes` (`node`, `weight`) and `edges` (`a`, `b`).

    Adds two columns to each node: `component`, the smallest node ID in its component, and `size`, the
    sum of that component's node weights.
    """
    labeled_nodes = nodes.join(_label_components(edges), "node", "left")
    labeled_nodes = materialize(
        labeled_nodes.withColumn("label", coalesce("label", "node"))
    )
    components = labeled_nodes.groupBy("label").agg(
        F.min("node").alias("component"), F.sum("weight").alias("size")
    )
    return join_lookup(labeled_nodes, components, ["label"], "node").drop("label")
