"""Embeddings as columns and as matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.llm.batches import slice_by_count
from deskmart.llm.fitting import HASH_RANGE, compute_hash_threshold

# The most numbers that are gathered at once when rows are compared in pairs.
MAX_GATHER_ELEMENTS = 2**18


def is_valid_embedding(embedding: str = "embedding") -> Column:
    """Whether a vector is present, not zero, and free of null and non-finite components."""
    finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        finite & F.exists(embedding, lambda value: value != 0), F.lit(False)
    )


def sample_vectors(
    rows: DataFrame, id_column: str, wanted: int, available: int
) -> pa.Array:
    """Collect at most ``wanted`` of the ``available`` embeddings, chosen and ordered by a hash of their ids."""
    draw = F.pmod(F.xxhash64(id_column), F.lit(HASH_RANGE))
    drawn = (
        rows.filter(draw < compute_hash_threshold(wanted, available))
        .orderBy(draw, id_column)
        .limit(wanted)
    )
    return drawn.select("embedding").toArrow()["embedding"].combine_chunks()


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more vectors of equal length as the rows of a matrix of doubles."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list array."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of each row with the row at the same place."""
    return (left * right).sum(axis=1)


def squared_gaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The squared distance of each row from the row at the same place."""
    return np.square(left - right).sum(axis=1)


def compute_pair_metric(
    measure: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left: np.ndarray,
    left_rows: np.ndarray,
    right: np.ndarray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """``measure`` for the listed pairs of rows, in bounded memory."""
    values = np.empty(len(left_rows))
    for pairs in slice_by_count(
        len(values), max(1, MAX_GATHER_ELEMENTS // left.shape[1])
    ):
        values[pairs] = measure(left[left_rows[pairs]], right[right_rows[pairs]])
    return values


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """From every row of ``left`` to every row of ``right``, by one matrix product and so up to rounding."""
    return (
        dot_products(left, left)[:, None]
        + dot_products(right, right)
        - 2 * (left @ right.T)
    )
