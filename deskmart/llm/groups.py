"""Group linked near-duplicates into connected components, first within a task and then across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.operators.components import connected_components
from deskmart.operators.joins import lookup_join
from deskmart.storage.scratch import staged


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the edges (``left``, ``right``) and return the minimum index in each node's component.

    ``roots`` is a previous result, or ``arange`` on the first call. Emitting each node with its root preserves
    connectivity and limits a task's output to one row per node, regardless of the number of edges.
    """
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``nodes`` must have one row per ``node``. ``edges`` has the columns ``node`` and ``other``.
    """
    linked_nodes = staged(
        nodes.select("node", "first_id").join(connected_components(edges), "node")
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = lookup_join(
        linked_nodes, component_ids, ["component"], spread_by=["node"]
    ).select("node", "component_id")
    return nodes.join(staged(labelled), "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
