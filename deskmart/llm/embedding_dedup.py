"""Detect near-duplicate embeddings by counting collisions in sorted one-dimensional projections.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015).
Unit vectors are projected onto random Gaussian directions, and each projection is sorted. A pair collides in a
projection if one vector falls in a window centred on the other. The collision probability at the similarity
threshold is known, so the binomial distribution gives a minimum count that nearly every true match reaches.
Candidate pairs that reach it are verified by exact cosine similarity.

Collisions are counted within tasks, on tiles of bounded size, and are never materialized as rows. A label that
spans many tiles is first bucketed by random-hyperplane LSH using several hash tables (the ``division`` column), so
each vector is only compared within its own buckets. A tile emits one row per linked vector, with its link count
and its connected component within the tile.

Large duplicate groups skip pairwise comparison. Identical vectors are deduplicated first. Near-duplicates in the
same ball, whose radius is half the threshold angle, are all linked by the triangle inequality and are only
compared with vectors outside that ball.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.llm.batches import (
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    sliced_udf,
    slice_by_count,
)
from deskmart.llm.groups import find_connected_components, union_find
from deskmart.llm.vectors import (
    as_matrix,
    dot_products,
    sample_vectors,
    is_valid_embedding,
    compute_pair_metric,
)
from deskmart.operators.joins import lookup_join
from deskmart.storage.scratch import staged

QUERIES_PER_COUNT = 128
MAX_SIGN_BITS = 30
# Sample size for fitting ball centres, and the minimum number of sampled near-duplicates needed to form a ball.
BALL_SAMPLE_ROWS = 2048
MIN_SAMPLED_COPIES = 16
NO_BALL = -1
NUMBERS_PER_SLICE = 2**17
SCOPE_KEY = ["label", "dimensions"]
BUCKET_KEY = [*SCOPE_KEY, "division", "bucket"]


@dataclass(frozen=True)
class CollisionRule:
    """LSH parameters that bound the false negative rate by ``miss_rate`` at cosine similarity ``threshold``.

    The error budget is split evenly between too few collisions and never sharing a bucket. More similar pairs
    are less likely to be missed.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    projections: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def reach(self) -> float:
        """The collision window radius: the distance between unit vectors at the threshold, plus a rounding tolerance."""
        return math.sqrt(2 - 2 * self.threshold) + 1e-7

    @property
    def needed_collisions(self) -> int:
        """The highest collision count cutoff that keeps a pair at the threshold within the error budget."""
        trials = self.projections
        probability = math.erf(1 / math.sqrt(2))
        pmf = (
            math.comb(trials, n) * probability**n * (1 - probability) ** (trials - n)
            for n in range(trials)
        )
        return sum(cdf <= self.miss_rate / 2 for cdf in accumulate(pmf))

    def divisions(self, bits: int) -> int:
        """Return how many hash tables of ``bits`` sign bits a pair at the threshold needs to reliably share a bucket."""
        same_bucket_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            1
            if same_bucket_prob == 1
            else math.ceil(math.log(self.miss_rate / 2) / math.log1p(-same_bucket_prob))
        )

    def directions(self, dimensions: int, count: int, purpose: int) -> np.ndarray:
        """Generate seeded Gaussian projection directions that are identical across tasks."""
        return np.random.default_rng([self.seed, purpose]).standard_normal(
            (dimensions, count)
        )


def group_embeddings(
    vectors: DataFrame, rule: CollisionRule = CollisionRule(), tile_rows: int = 2048
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least the rule's threshold.

    Returns one row per vector: ``vec_id``; ``n_links``, the number of other vectors directly linked to it;
    ``component_id``, the minimum id in its connected component; and ``kept``, whether that id is its own.

    A vector has no links if its label is null, or if it is null, all zeros or contains a null or non-finite value.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, duplicate rows count once,
    and other columns are ignored. Empty input produces empty output.
    """
    digest = F.struct(
        F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "embedding", "label")
    )
    hashed = vectors.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        "label",
        "embedding",
        F.when(F.col("label").isNotNull() & is_valid_embedding(), digest).alias(
            "digest"
        ),
    )
    id_digests = staged(hashed.select("vec_id", "digest").distinct())
    digest_counts = (
        id_digests.dropna()
        .groupBy("digest")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    deduplicated = (
        hashed.filter(F.col("digest").isNotNull())
        .drop("vec_id")
        .dropDuplicates(["digest"])
    )
    unique_vectors = staged(
        deduplicated.join(digest_counts, "digest").withColumn(
            "dimensions", F.size("embedding")
        )
    )

    bucketed = staged(_assign_buckets(unique_vectors, rule, tile_rows))
    tiles = _assign_tiles(bucketed, tile_rows).groupBy(
        *BUCKET_KEY, "low_shard", "high_shard"
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: _link_tile(tile, rule), "node long, other long, links long"
    )
    edges = staged(tile_edges.unionByName(_link_within_balls(bucketed)))
    nodes = unique_vectors.select(
        "digest", "copies", "node", F.col("node").alias("first_id")
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = staged(
        find_connected_components(nodes, edges.select("node", "other")).join(
            link_counts, "node", "left"
        )
    )
    return (
        lookup_join(id_digests, components, ["digest"], spread_by=["vec_id"])
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _assign_buckets(
    unique_vectors: DataFrame, rule: CollisionRule, tile_rows: int
) -> DataFrame:
    """Add ``ball`` and ``buckets`` to the deduplicated vectors, with one bucket per hash table of their label."""
    effective_bits = F.lit(
        [
            bits if rule.divisions(bits) < 2**bits else 0
            for bits in range(MAX_SIGN_BITS + 1)
        ]
    )
    target_bits = F.least(
        F.ceil(F.log2(F.ceil(F.col("count") / tile_rows))), F.lit(MAX_SIGN_BITS)
    ).cast("int")
    scopes = staged(
        unique_vectors.groupBy(*SCOPE_KEY)
        .count()
        .select(*SCOPE_KEY, effective_bits[target_bits].alias("bits"))
    )
    centres = _fit_ball_centres(
        sample_vectors(
            unique_vectors, "node", BALL_SAMPLE_ROWS, unique_vectors.count()
        ),
        rule,
    )
    ball_udf = sliced_udf(
        lambda embeddings: _assign_balls(embeddings, centres, rule),
        "int",
        NUMBERS_PER_SLICE,
    )
    buckets_udf = sliced_udf(
        lambda embeddings, bits: _buckets(embeddings, bits, rule),
        "array<int>",
        NUMBERS_PER_SLICE,
    )
    return (
        lookup_join(unique_vectors, scopes, SCOPE_KEY, spread_by=["node"])
        .withColumns(
            {"ball": ball_udf("embedding"), "buckets": buckets_udf("embedding", "bits")}
        )
        .drop("digest", "bits")
    )


def _assign_tiles(bucketed: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per (vector, tile) assignment.

    Buckets too large for one tile are split into shards that are compared pairwise. The bucket's largest ball
    gets dedicated inner shards, numbered last, which are only paired with the outer shards.
    """
    exploded = bucketed.select("*", F.posexplode("buckets").alias("division", "bucket"))
    oversized_buckets = (
        exploded.groupBy(*BUCKET_KEY, "ball")
        .count()
        .groupBy(*BUCKET_KEY)
        .agg(
            F.expr("sum(count) AS total"),
            F.expr(f"max(struct(count, ball)) FILTER (WHERE ball != {NO_BALL}) AS top"),
        )
        .filter(F.col("total") > tile_rows)
        .selectExpr(
            *BUCKET_KEY,
            "top.ball AS inner_ball",
            f"ceil(top.count / {tile_rows}) AS inner_shards",
            f"ceil((total - coalesce(top.count, 0)) / {tile_rows}) AS outer_shards",
        )
    )
    shard_expr = "if(is_inner, outer_shards + pmod(xxhash64(node), inner_shards), pmod(xxhash64(node), outer_shards))"
    return (
        lookup_join(exploded, staged(oversized_buckets), BUCKET_KEY, spread_by=["node"])
        .fillna({"inner_shards": 0, "outer_shards": 1})
        .selectExpr("*", "ball <=> inner_ball AS is_inner")
        .selectExpr(
            *exploded.columns,
            f"{shard_expr} AS shard",
            "outer_shards + if(is_inner, 0, inner_shards) AS partners",
        )
        .filter("partners > 0")
        .selectExpr("*", "explode(sequence(0L, partners - 1)) AS partner")
        .selectExpr(
            "*",
            "least(shard, partner) AS low_shard",
            "greatest(shard, partner) AS high_shard",
        )
        .drop("partners", "partner")
    )


def _link_within_balls(bucketed: DataFrame) -> DataFrame:
    """Link all vectors that share a label and a ball, using the same output schema as ``_link_tile``."""
    members = bucketed.filter(F.col("ball") != NO_BALL).select(
        *SCOPE_KEY, "ball", "node", "copies"
    )
    ball_stats = staged(
        members.groupBy(*SCOPE_KEY, "ball").agg(
            F.min("node").alias("other"), F.sum("copies").alias("total")
        )
    )
    members_with_stats = lookup_join(
        members, ball_stats, [*SCOPE_KEY, "ball"], spread_by=["node"]
    )
    return members_with_stats.selectExpr("node", "other", "total - copies AS links")


def _rescale_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    matrix = as_matrix(embeddings)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _iter_unit_vectors(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimensions, row indices, unit vectors) for each distinct embedding size."""
    lengths = get_lengths(embeddings)
    for dimensions in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == dimensions)
        matrix = _rescale_embeddings(embeddings.take(rows))
        yield dimensions, rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_ball_centres(
    sample: pa.Array, rule: CollisionRule
) -> dict[int, list[np.ndarray]]:
    """Return the normalized centroids of the sample's near-duplicate clusters, keyed by embedding size.

    The centroids are only an optimization and do not affect which vectors are linked.
    """
    centres: dict[int, list[np.ndarray]] = {}
    for dimensions, _rows, unit_vectors in _iter_unit_vectors(sample):
        is_similar = unit_vectors @ unit_vectors.T >= rule.threshold
        is_unassigned = np.ones(len(unit_vectors), bool)
        for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            in_cluster = is_similar[row] & is_unassigned
            if in_cluster.sum() >= MIN_SAMPLED_COPIES:
                direction = unit_vectors[in_cluster].sum(axis=0)
                centres.setdefault(dimensions, []).append(
                    direction / np.linalg.norm(direction)
                )
                is_unassigned &= ~in_cluster
    return centres


def _assign_balls(
    embeddings: pa.Array, centres: dict[int, list[np.ndarray]], rule: CollisionRule
) -> pa.Array:
    """Return the index of each vector's nearest centre if safely within half the threshold angle, else ``NO_BALL``."""
    balls = np.full(len(embeddings), NO_BALL, np.int32)
    min_cosine = math.sqrt((1 + rule.threshold) / 2) + 1e-9
    for dimensions, rows, unit_vectors in _iter_unit_vectors(embeddings):
        if dimensions in centres:
            cosines = unit_vectors @ np.array(centres[dimensions]).T
            balls[rows] = np.where(
                cosines.max(axis=1) >= min_cosine, cosines.argmax(axis=1), NO_BALL
            )
    return pa.array(balls)


def _buckets(
    embeddings: pa.Array, sign_bits: pa.Array, rule: CollisionRule
) -> pa.Array:
    """Compute each vector's LSH bucket in every hash table of its label."""
    shapes, shape_indices = np.unique(
        np.column_stack([get_lengths(embeddings), sign_bits]),
        axis=0,
        return_inverse=True,
    )
    offsets = lengths_to_offsets(
        np.array([rule.divisions(bits) for _, bits in shapes])[shape_indices]
    )
    buckets = np.empty(offsets[-1], np.int32)
    for shape_index, (dimensions, bits) in enumerate(shapes):
        rows = np.flatnonzero(shape_indices == shape_index)
        matrix = _rescale_embeddings(embeddings.take(rows))
        for table_index in range(rule.divisions(bits)):
            signs = (
                matrix @ rule.directions(dimensions, bits, purpose=1 + table_index) > 0
            )
            buckets[offsets[rows] + table_index] = signs @ (1 << np.arange(bits))
    return pa.ListArray.from_arrays(offsets, buckets)


def find_candidate_pairs(
    queries: np.ndarray, targets: np.ndarray, radius: float, min_collisions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices for pairs within ``radius`` in at least ``min_collisions`` projection columns."""
    sort_orders = np.argsort(targets.T, axis=1)
    sorted_projections = np.take_along_axis(targets.T, sort_orders, axis=1)
    for batch in slice_by_count(len(queries), QUERIES_PER_COUNT):
        row_starts = np.arange(batch.stop - batch.start) * len(targets)
        counts = np.zeros(len(row_starts) * len(targets), np.uint8)
        for centres, projection, order in zip(
            queries[batch].T, sorted_projections, sort_orders
        ):
            window_starts = np.searchsorted(projection, centres - radius, "left")
            window_sizes = (
                np.searchsorted(projection, centres + radius, "right") - window_starts
            )
            counts[
                np.repeat(row_starts, window_sizes)
                + order[concat_ranges(window_starts, window_sizes)]
            ] += 1
        rows, columns = np.nonzero(
            counts.reshape(len(row_starts), len(targets)) >= min_collisions
        )
        yield batch.start + rows, columns


def _link_tile(tile: pa.Table, rule: CollisionRule) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copy_counts, shards, balls = (
        tile[name].to_numpy() for name in ("node", "copies", "shard", "ball")
    )
    table_index, low_shard, high_shard = (
        tile[name][0].as_py() for name in ("division", "low_shard", "high_shard")
    )
    earlier_buckets = as_matrix(tile["buckets"]).T[:table_index]
    matrix = _rescale_embeddings(tile["embedding"])
    norms = np.sqrt(dot_products(matrix, matrix))
    projected = (
        matrix
        @ rule.directions(matrix.shape[1], rule.projections, purpose=0)
        / norms[:, None]
    )

    low_rows = np.flatnonzero(shards == low_shard)
    high_rows = np.flatnonzero(shards == high_shard)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows, columns in find_candidate_pairs(
        projected[low_rows], projected[high_rows], rule.reach, rule.needed_collisions
    ):
        left, right = low_rows[rows], high_rows[columns]
        # Avoid double counting: keep one ordering, use the first hash table with a shared bucket, and skip same-ball pairs.
        should_verify = (left < right) | (low_shard != high_shard)
        should_verify &= (balls[left] != balls[right]) | (balls[left] == NO_BALL)
        for buckets in earlier_buckets:
            should_verify &= buckets[left] != buckets[right]
        left = left[should_verify]
        right = right[should_verify]
        cosines = compute_pair_metric(dot_products, matrix, left, matrix, right) / (
            norms[left] * norms[right]
        )
        left = left[cosines >= rule.threshold]
        right = right[cosines >= rule.threshold]
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = union_find(roots, left, right)
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
