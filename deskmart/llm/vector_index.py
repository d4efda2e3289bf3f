"""An inverted file (IVF) index that stores randomly rotated vectors in column blocks.

After a random rotation, any subset of coordinates can be used to estimate a distance. ``neighbours`` relies on
this to prune most candidates before scanning all of their blocks.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.llm.batches import slice_by_count
from deskmart.llm.vectors import (
    as_list_array,
    as_matrix,
    sample_vectors,
    is_valid_embedding,
    squared_distances,
)
from deskmart.operators.ordering import top_rows
from deskmart.storage.scratch import staged

logger = logging.getLogger(__name__)

KMEANS_PASSES = 10
SAMPLE_ROWS_PER_LIST = 16
ROWS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class IndexLayout:
    """Defines how vectors are rotated, split into blocks and assigned to lists. Centroids are in the original space."""

    centre: np.ndarray
    rotation: np.ndarray
    centroids: np.ndarray
    block_width: int

    @property
    def block_names(self) -> list[str]:
        return [
            f"block_{i}" for i in range(math.ceil(len(self.centre) / self.block_width))
        ]

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Centre and rotate the vectors, returning one matrix per block of coordinates."""
        rotated = (vectors - self.centre) @ self.rotation
        return [
            np.ascontiguousarray(rotated[:, block])
            for block in slice_by_count(len(self.centre), self.block_width)
        ]

    def lists_by_nearness(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, sorted by ascending centroid distance."""
        return np.argsort(
            squared_distances(vectors, self.centroids), axis=1, kind="stable"
        )


@dataclass(frozen=True)
class VectorIndex:
    """A materialized IVF index.

    Attributes:
        rows: ``list_id``, ``vec_id``, the original ``embedding`` and one column per block.
        list_sizes: the number of rows in each inverted list.
        probes: the number of lists to probe per query.
        recall: the fraction of true neighbours in the probed lists, measured by brute force over all rows.
    """

    rows: DataFrame
    layout: IndexLayout
    list_sizes: np.ndarray
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    sample_rows: int = 32_768,
    num_calibration_queries: int = 256,
    block_width: int = 16,
    seed: int = 0,
) -> VectorIndex | None:
    """Build an index over the valid rows of ``vectors``, or return None if there are none.

    Centroids are fitted on at most ``sample_rows`` vectors, the only ones collected to the driver. A brute-force
    search over all rows finds the ``k`` nearest neighbours of ``num_calibration_queries`` sampled vectors. The probe
    count is then set to reach ``target_recall``: few lists if the vectors cluster well, most lists otherwise.

    A row is invalid if its id is null, or its vector is null, all zeros, contains a null or non-finite component,
    or does not have the most common dimension. Rows are deduplicated by id. Other columns are ignored.
    """
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_valid_embedding()
    )
    dim_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = dim_counts.orderBy(F.desc("count"), F.desc("length")).first()
    if most_common is None:
        return None
    valid_df = valid_df.filter(F.size("embedding") == most_common["length"])
    num_rows = most_common["count"]

    sample = as_matrix(sample_vectors(valid_df, "vec_id", sample_rows, num_rows))
    num_lists = max(1, min(math.isqrt(num_rows), len(sample) // SAMPLE_ROWS_PER_LIST))
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((sample.shape[1],) * 2)
    )
    layout = IndexLayout(
        np.median(sample, axis=0),
        rotation,
        _fit_centroids(sample, num_lists),
        block_width,
    )

    index_df = staged(_index_rows(valid_df.dropDuplicates(["vec_id"]), layout))
    list_sizes = np.zeros(len(layout.centroids), np.int64)
    for list_id, size in index_df.groupBy("list_id").count().collect():
        list_sizes[list_id] = size
    probe_ranks = _compute_true_neighbour_probe_ranks(
        index_df, layout, sample[:num_calibration_queries], k
    )
    num_probes = int(np.quantile(probe_ranks, target_recall, method="higher")) + 1
    recall = float(np.mean(probe_ranks < num_probes))
    logger.info(
        "Probing %d of %d lists reaches %.3f of the true neighbours",
        num_probes,
        len(list_sizes),
        recall,
    )
    return VectorIndex(index_df, layout, list_sizes, num_probes, recall)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = slice_by_count(len(vectors), ROWS_PER_PRODUCT)
    return np.concatenate(
        [
            squared_distances(vectors[chunk], centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Fit centroids with Lloyd's k-means, initialized from the shuffled sample. Empty clusters are dropped."""
    centroids = sample[-num_lists:]
    for _ in range(KMEANS_PASSES):
        labels = _nearest_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, sample)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _index_rows(vectors: DataFrame, layout: IndexLayout) -> DataFrame:
    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = as_matrix(batch["embedding"])
            list_ids = _nearest_centroids(matrix, layout.centroids).astype(np.int32)
            blocks = [
                as_list_array(block.astype(np.float32))
                for block in layout.blocks(matrix)
            ]
            yield pa.record_batch(
                [list_ids, *batch.columns, *blocks],
                names=["list_id", *batch.column_names, *layout.block_names],
            )

    block_schema = ", ".join(f"{name} array<float>" for name in layout.block_names)
    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(
        index_partition,
        f"list_id int, vec_id long, embedding {embedding_type}, {block_schema}",
    )


def _compute_true_neighbour_probe_ranks(
    index_df: DataFrame, layout: IndexLayout, queries: np.ndarray, k: int
) -> np.ndarray:
    """Return the 0-based probe rank of the list containing each true neighbour of each calibration query."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sq_dists = np.empty((len(queries), 0))
        list_ids = np.empty((len(queries), 0), np.int32)
        for batch in filter(len, batches):
            sq_dists = np.hstack(
                [sq_dists, squared_distances(queries, as_matrix(batch["embedding"]))]
            )
            list_ids = np.hstack(
                [list_ids, np.tile(batch["list_id"].to_numpy(), (len(queries), 1))]
            )
            nearest = np.argpartition(sq_dists, min(k, sq_dists.shape[1] - 1), axis=1)[
                :, : k + 1
            ]
            sq_dists = np.take_along_axis(sq_dists, nearest, 1)
            list_ids = np.take_along_axis(list_ids, nearest, 1)
        query_idx = np.repeat(np.arange(len(queries)), sq_dists.shape[1])
        yield pa.record_batch(
            {"trial": query_idx, "gap": sq_dists.ravel(), "list_id": list_ids.ravel()}
        )

    candidates = index_df.select("list_id", "embedding").mapInArrow(
        search_partition, "trial long, gap double, list_id int"
    )
    # Skip rank 1, which is the query's own row.
    ground_truth = (
        top_rows(candidates, ["trial"], ["gap", "list_id"], k + 1)
        .filter("place > 1")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return np.zeros(1)
    probe_ranks = np.argsort(layout.lists_by_nearness(queries), axis=1)
    return probe_ranks[
        ground_truth["trial"].to_numpy(), ground_truth["list_id"].to_numpy()
    ]
