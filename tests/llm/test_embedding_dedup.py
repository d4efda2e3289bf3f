"""Tests that collision counting finds exactly the same near-duplicate pairs as brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskmart.llm.embedding_dedup import (
    CollisionRule,
    find_candidate_pairs,
    group_embeddings,
)
from tests.helpers import create_file_backed_df, collect_sorted_tuples
from tests.llm.samples import INVALID_VECTORS, VECTORS_SCHEMA, label_components


def brute_force_dedup(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = label_components(range(len(labels)), np.argwhere(adjacency).tolist())
    return sorted(
        (
            (n, int(adjacency[n].sum()), min_id, n == min_id)
            for n, min_id in components.items()
        ),
        key=repr,
    )


def test_split_labels_and_sharded_buckets_count_each_edge_once(spark, as_if_large):
    rng = np.random.default_rng(0)
    # Clusters whose cosine similarities straddle the threshold. One holds a third of the rows; some rows are duplicates.
    centroids = rng.normal(size=(60, 16))[
        np.r_[np.zeros(150, int), rng.integers(60, size=300)]
    ]
    matrix = centroids + rng.uniform(0.02, 0.22, size=(450, 1)) * rng.normal(
        size=(450, 16)
    )
    matrix[::10] = matrix[1]
    labels = (np.arange(450) % 9 == 0).astype(int)
    vectors_df = create_file_backed_df(
        spark, list(zip(range(450), matrix.tolist(), labels.tolist())), VECTORS_SCHEMA
    )
    assert collect_sorted_tuples(
        group_embeddings(vectors_df, tile_rows=40)
    ) == brute_force_dedup(matrix, labels)


def test_groups_large_near_duplicate_cluster_without_pairwise_comparison(spark):
    # Comparing these 30,000 vectors pairwise would take minutes.
    cluster_expr = "array(1, id % 200 / 1e4, id div 200 / 1e4)"
    embedding_expr = f"CASE id WHEN 0 THEN array(0, 1, 0) WHEN 1 THEN array(1, -0.15, 0) ELSE {cluster_expr} END AS embedding"
    groups = group_embeddings(
        spark.range(30_002).selectExpr("id AS vec_id", embedding_expr, "0 AS label")
    )
    assert collect_sorted_tuples(groups.groupBy("n_links", "component_id").count()) == [
        (0, 0, 1),
        (30_000, 1, 30_001),
    ]


def test_invalid_and_unmatched_rows_are_singletons(spark):
    ones = [1.0] * 8
    duplicates = [
        (1, ones, 0),
        (1, ones, 0),
        (2, ones, 0),
        (3, [1e300] * 8, 0),
        (4, [1e-300] * 8, 0),
    ]
    singletons = [
        (ones, 1),
        (ones, None),
        (ones, None),
        (ones[1:], 0),
        *((vector, 0) for vector in INVALID_VECTORS * 2),
    ]
    vectors_df = create_file_backed_df(
        spark,
        [
            *duplicates,
            (None, ones, 0),
            *((10 + n, *row) for n, row in enumerate(singletons)),
        ],
        VECTORS_SCHEMA,
    )
    groups = group_embeddings(
        vectors_df.withColumns(dict.fromkeys(["node", "digest", "kept"], F.lit("x")))
    )
    assert groups.columns == ["vec_id", "n_links", "component_id", "kept"]
    expected = [(n, 3, 1, n == 1) for n in range(1, 5)] + [
        (10 + n, 0, 10 + n, True) for n in range(len(singletons))
    ]
    assert sorted(collect_sorted_tuples(groups)) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        group_embeddings(create_file_backed_df(spark, [], VECTORS_SCHEMA)).collect()
        == []
    )


def test_candidate_pairs_match_brute_force_collision_counting():
    queries, candidates = (
        np.random.default_rng(1).integers(0, 9, size=(2, 200, 6)).astype(float)
    )
    pairs = [
        pair
        for rows, columns in find_candidate_pairs(queries, candidates, 1, 4)
        for pair in zip(rows, columns)
    ]
    assert pairs == list(
        zip(*np.nonzero((np.abs(queries[:, None] - candidates) <= 1).sum(axis=2) >= 4))
    )


def test_collision_rule_keeps_pairs_at_threshold_and_drops_unrelated_pairs():
    rule = CollisionRule(miss_rate=0.02)
    projected_diffs = np.random.default_rng(2).normal(size=(20_000, 32))

    def compute_pass_rate(cosine: float) -> float:
        return np.mean(
            (np.abs(projected_diffs * np.sqrt(2 - 2 * cosine)) <= rule.reach).sum(
                axis=1
            )
            >= rule.needed_collisions
        )

    assert 0.99 <= compute_pass_rate(0.98) < 1
    assert compute_pass_rate(0) < 0.001
    with pytest.raises(ValueError):
        CollisionRule(threshold=1.5)
