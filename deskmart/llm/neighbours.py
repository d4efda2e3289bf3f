"""Approximate nearest neighbours by an adaptive scan of dimensions.

After Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations" (2023). Within each probed list, distances are summed one block of rotated coordinates at
a time. After each block a test asks whether the candidate can still lie within the query's radius, the distance
of its k-th nearest so far, and abandons it if not. Only survivors are measured on the original vectors.

Queries travel to the lists in a shuffle, so neither side is broadcast. A long list is split into cells of
bounded size; a task holds one cell at a time while that cell's queries stream past.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.llm.batches import (
    lengths_to_offsets,
    sliced_udf,
    slice_by_count,
    slice_by_keys,
)
from deskmart.llm.vector_index import ROWS_PER_PRODUCT, IndexLayout, VectorIndex
from deskmart.llm.vectors import (
    as_matrix,
    dot_products,
    is_valid_embedding,
    compute_pair_metric,
    squared_distances,
    squared_gaps,
)
from deskmart.operators.ordering import top_rows
from deskmart.sources.literal import create_literal_df
from deskmart.storage.scratch import staged

QUERIES_PER_SCAN = 512
# While more than this share of the pairs is left, one matrix product is cheaper than gathering them.
DENSE_SHARE = 1 / 8
# Blocks are stored in single precision; radii are widened by this share of the vectors' length to allow for it.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Points:
    """Some vectors with their ids and their rotated blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    blocks: list[np.ndarray]


def search(
    index: VectorIndex | None,
    queries: DataFrame,
    k: int = 10,
    epsilon: float = 2.1,
    cell_rows: int = 2048,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``distance``.

    ``queries`` has ``vec_id`` and ``embedding``; the indexed row with a query's own id is not its neighbour.
    Distances are Euclidean, exact in double precision, and ties go to the smaller id. A query gets ``k`` rows
    whenever the index holds as many others. A greater ``epsilon`` abandons candidates later and errs less often.

    Queries that could not be indexed (see ``build_index``) get no rows, nor does any query if there is no index.
    Repeated queries count once, and other columns are ignored.
    """
    if index is None:
        return create_literal_df(
            queries.sparkSession,
            [],
            "query_id long, rank int, vec_id long, distance double",
        )
    queries = staged(
        queries.select(F.col("vec_id").cast("long"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_valid_embedding()
            & (F.size("embedding") == len(index.layout.centre))
        )
        .dropDuplicates(["vec_id"])
    )

    def nearest(found: DataFrame) -> DataFrame:
        return top_rows(found, ["query_id"], ["distance", "vec_id"], k, "rank")

    # The nearest list is scanned first, so that all others are entered with a radius.
    unbounded = queries.withColumn("radius", F.lit(None).cast("double"))
    at_home = staged(
        nearest(
            _scan(
                index,
                unbounded,
                _probed_lists(index, k, home=True),
                k,
                epsilon,
                cell_rows,
            )
        )
    )
    radii = at_home.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "distance AS radius"
    )
    bounded = queries.join(radii, "vec_id", "left")
    elsewhere = _scan(
        index, bounded, _probed_lists(index, k, home=False), k, epsilon, cell_rows
    )
    return nearest(at_home.drop("rank").unionByName(elsewhere)).select(
        "query_id", "rank", "vec_id", "distance"
    )


def _probed_lists(index: VectorIndex, k: int, home: bool) -> Column:
    """A query's nearest list, or its other ones: more than the index asks for if those hold too few rows."""
    layout = index.layout
    sizes = index.list_sizes
    probes = index.probes

    def lists(embeddings: pa.Array) -> pa.Array:
        order = layout.lists_by_nearness(as_matrix(embeddings))
        place = np.arange(len(sizes))
        rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
        probed = ((place < probes) | (rows_before <= k)) & ((place == 0) == home)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(probed.sum(axis=1)), order[probed].astype(np.int32)
        )

    return sliced_udf(lists, "array<int>", ROWS_PER_PRODUCT * len(layout.centre))(
        "embedding"
    )


def _scan(
    index: VectorIndex,
    queries: DataFrame,
    lists: Column,
    k: int,
    epsilon: float,
    cell_rows: int,
) -> DataFrame:
    """For each query and each cell of its ``lists``, up to ``k`` rows within its radius."""
    layout = index.layout
    cells_per_list = [
        (number, -(-size // cell_rows))
        for number, size in enumerate(index.list_sizes.tolist())
        if size
    ]
    cells = F.broadcast(
        create_literal_df(
            queries.sparkSession, cells_per_list, "list_id int, cells long"
        )
    )
    members = index.rows.join(cells, "list_id").withColumns(
        {"cell": F.pmod(F.xxhash64("vec_id"), "cells"), "is_query": F.lit(False)}
    )
    visits = (
        queries.withColumn("list_id", F.explode(lists))
        .join(cells, "list_id")
        .selectExpr("*", "explode(sequence(0L, cells - 1)) AS cell", "true AS is_query")
    )
    return (
        members.unionByName(visits, allowMissingColumns=True)
        .drop("cells")
        .repartition("list_id", "cell")
        .sortWithinPartitions("list_id", "cell", "is_query", "vec_id")
        .mapInArrow(
            lambda rows: _scan_cells(rows, layout, k, epsilon),
            "query_id long, vec_id long, distance double",
        )
    )


def _scan_cells(
    batches: Iterable[pa.RecordBatch], layout: IndexLayout, k: int, epsilon: float
) -> Iterator[pa.RecordBatch]:
    current, parts, members = None, [], None
    for batch in batches:
        list_ids, cells, is_query = (
            np.asarray(batch[name]) for name in ("list_id", "cell", "is_query")
        )
        for rows in slice_by_keys(list_ids, cells, is_query):
            if (cell := (list_ids[rows.start], cells[rows.start])) != current:
                current, parts, members = cell, [], None
            if not is_query[rows.start]:
                parts.append(batch[rows])
            elif parts:
                members = members or _load_points(pa.Table.from_batches(parts), layout)
                for some in slice_by_count(rows.stop - rows.start, QUERIES_PER_SCAN):
                    yield _search_cell(members, batch[rows][some], layout, k, epsilon)


def _load_points(rows: pa.Table, layout: IndexLayout) -> Points:
    blocks = [as_matrix(rows[name]) for name in layout.block_names]
    return Points(rows["vec_id"].to_numpy(), as_matrix(rows["embedding"]), blocks)


def _search_cell(
    members: Points, visits: pa.RecordBatch, layout: IndexLayout, k: int, epsilon: float
) -> pa.RecordBatch:
    """Scan a cell in stretches that grow fourfold, tightening each query's radius after every stretch."""
    vectors = as_matrix(visits["embedding"])
    queries = Points(visits["vec_id"].to_numpy(), vectors, layout.blocks(vectors))
    radii = np.array(visits["radius"].fill_null(np.inf))
    asker = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    distances = np.empty(0)
    start, end = 0, 4 * k
    while start < len(members.ids):
        rows, columns = prune_candidates(
            queries.blocks,
            [block[start:end] for block in members.blocks],
            radii,
            epsilon,
        )
        others = queries.ids[rows] != members.ids[start + columns]
        rows = rows[others]
        columns = start + columns[others]
        exact = np.sqrt(
            compute_pair_metric(
                squared_gaps, queries.vectors, rows, members.vectors, columns
            )
        )
        asker, ids, distances = map(
            np.concatenate,
            [(asker, rows), (ids, members.ids[columns]), (distances, exact)],
        )

        order = np.lexsort((ids, distances, asker))
        place = np.arange(len(order)) - np.searchsorted(asker[order], asker[order])
        best = order[place < k]
        kth = order[place == k - 1]
        radii[asker[kth]] = np.minimum(radii[asker[kth]], distances[kth])
        asker = asker[best]
        ids = ids[best]
        distances = distances[best]
        start, end = end, 4 * end
    return pa.record_batch(
        {"query_id": queries.ids[asker], "vec_id": ids, "distance": distances}
    )


def prune_candidates(
    query_blocks: list[np.ndarray],
    candidate_blocks: list[np.ndarray],
    radii: np.ndarray,
    epsilon: float,
) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the (query, candidate) pairs that no test places outside the query's radius.

    With d of D coordinates seen, the distance is estimated as the partial one times sqrt(D / d). The hypothesis
    that it is within the radius is rejected if the estimate exceeds the radius by the factor 1 + epsilon / sqrt(d).
    """
    shape = len(radii), len(candidate_blocks[0])
    lengths = np.sqrt(sum(dot_products(block, block) for block in query_blocks))
    squared_radii = np.square(radii + ROUNDING_TOLERANCE * (lengths + radii))
    dimensions = sum(block.shape[1] for block in query_blocks)
    seen = 0
    rows, columns = np.indices(shape).reshape(2, -1)
    partial = np.zeros(len(rows))
    for queries, candidates in zip(query_blocks, candidate_blocks):
        if len(rows) > DENSE_SHARE * shape[0] * shape[1]:
            partial += squared_distances(queries, candidates)[rows, columns]
        else:
            partial += compute_pair_metric(
                squared_gaps, queries, rows, candidates, columns
            )
        seen += queries.shape[1]
        allowed_share = min(1.0, seen / dimensions * (1 + epsilon / np.sqrt(seen)) ** 2)
        left = ~(partial > allowed_share * squared_radii[rows])
        rows = rows[left]
        columns = columns[left]
        partial = partial[left]
    return rows, columns
