"""Connected components by iterative local contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018). Each
iteration labels every node with the lowest-ranked node within two hops, under a pseudo-random ranking, and merges
nodes with the same label. The graph shrinks by a constant factor per iteration, so even long chains converge quickly.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.operators.joins import lookup_join
from deskmart.storage.scratch import checkpoint_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph, given as non-null ``node`` and ``other`` columns.

    Returns ``node`` and ``component``, a representative node of its component. Nodes that have only
    self-loops are excluded.
    """
    label_history = []
    for seed in count():
        edges = checkpoint_rows(_symmetrize_edges(edges))
        if edges.isEmpty():
            break
        label_history.append(checkpoint_rows(_min_label_within_two_hops(edges, seed)))
        edges = _contract_edges(edges, label_history[-1])

    labels = (
        label_history.pop()
        if label_history
        else edges.withColumnRenamed("other", "component")
    )
    for earlier_labels in reversed(label_history):
        later_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = lookup_join(
            earlier_labels, later_labels, ["component"], spread_by=["node"]
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions_sql = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return edges.filter("node != other").selectExpr(both_directions_sql).distinct()


def _min_label_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    min_label = F.expr(
        f"min(struct(xxhash64(component, {seed}), component)).component AS component"
    )
    one_hop = (
        edges.selectExpr("node", "explode(array(node, other)) AS component")
        .groupBy("node")
        .agg(min_label)
    )
    candidates = lookup_join(edges, one_hop, ["node"], spread_by=["other"])
    return (
        candidates.selectExpr("explode(array(node, other)) AS node", "component")
        .groupBy("node")
        .agg(min_label)
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("node < other")
    other_labels = labels.selectExpr("node AS other", "component AS other_component")
    labelled = lookup_join(canonical_edges, labels, ["node"], spread_by=["other"])
    labelled = lookup_join(
        labelled, other_labels, ["other"], spread_by=["node"], keys_like=canonical_edges
    )
    return labelled.selectExpr("component AS node", "other_component AS other")
