"""Tests that adaptive nearest-neighbour search matches brute force and prunes distant candidates early."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from deskmart.llm.neighbours import search, prune_candidates
from deskmart.llm.vector_index import build_index
from tests.helpers import create_file_backed_df, collect_sorted_tuples
from tests.llm.samples import INVALID_VECTORS, VECTORS_SCHEMA


def brute_force_knn(
    vectors: dict[int, np.ndarray], query_id: int, k: int
) -> list[tuple[float, int]]:
    distances = (
        (float(np.linalg.norm(vector - vectors[query_id])), vec_id)
        for vec_id, vector in vectors.items()
    )
    return sorted(pair for pair in distances if pair[1] != query_id)[:k]


def compute_recall(
    results: list[tuple], vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> float:
    """Return recall@k, asserting that each query has ranks 1 to k, in order and with exact distances."""
    hits = 0
    for query_id in query_ids:
        ranks, ids, distances = zip(
            *(row[1:] for row in sorted(results) if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1))
        assert list(zip(distances, ids)) == sorted(set(zip(distances, ids)))
        assert distances == pytest.approx(
            [np.linalg.norm(vectors[n] - vectors[query_id]) for n in ids], rel=1e-14
        )
        hits += len(
            set(ids) & {vec_id for _, vec_id in brute_force_knn(vectors, query_id, k)}
        )
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_clustered_data_needs_few_probes_and_splitting_skewed_list_preserves_ties(
    spark,
):
    rng = np.random.default_rng(0)
    matrix = (
        np.repeat(rng.normal(size=(30, 40)), 30, axis=0)
        + rng.normal(size=(900, 40)) / 20
    )
    matrix[::3] = matrix[0]
    vectors_df = create_file_backed_df(
        spark,
        [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(matrix)],
        VECTORS_SCHEMA,
    )
    index = build_index(vectors_df, k=5, sample_rows=600)
    assert index.list_sizes.sum() == 900
    assert index.probes <= 3 and index.recall >= 0.97

    results = collect_sorted_tuples(
        search(index, vectors_df.filter("vec_id < 60"), k=5, cell_rows=50)
    )
    assert compute_recall(results, dict(enumerate(matrix)), list(range(60)), 5) >= 0.9
    assert [row[2] for row in sorted(results) if row[0] == 6] == [0, 3, 9, 12, 15]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0] * 8, 0),
        (2, [2.0] * 8, None),
        (2, [2.0] * 8, None),
        (3, [3.0] * 8, 0),
    ]
    invalid_rows = [
        (None, [1.0] * 8, 0),
        (4, [1.0], 0),
        *((10 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)),
    ]
    vectors_df = create_file_backed_df(
        spark, valid_rows + invalid_rows, VECTORS_SCHEMA
    ).withColumns(dict.fromkeys(["list_id", "radius", "rank"], F.lit("x")))
    results = search(build_index(vectors_df), vectors_df)
    expected = [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)]
    assert collect_sorted_tuples(results, "query_id", "rank", "vec_id") == expected


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_file_backed_df(spark, rows, VECTORS_SCHEMA)
    assert search(build_index(vectors_df), vectors_df).collect() == []


def test_prunes_candidates_with_improbably_large_partial_distance():
    query = np.zeros((1, 256))
    candidates = np.zeros((3, 256))
    candidates[0, :16], candidates[1], candidates[2] = 0.2, 0.8 / 16, 1.1 / 16
    blocks = np.hsplit(query, 16), np.hsplit(candidates, 16)
    assert prune_candidates(*blocks, radii=np.ones(1), epsilon=2.1)[1].tolist() == [1]
    assert prune_candidates(*blocks, radii=np.ones(1), epsilon=100)[1].tolist() == [
        0,
        1,
    ]
