"""Helpers for processing Arrow batches in size-bounded slices within a task."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A slice exceeds this by at most one row, so task memory scales with the longest text, not the partition size.
SLICE_BYTES = 2 * 1024**2
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * SLICE_BYTES


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size for the rest of the session, unless it is already configured.

    Each batch is copied several times off-heap, which at Spark's default size takes hundreds of
    megabytes per executor. This setting does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def encode_utf8(texts: pa.Array) -> pa.Array:
    """Cast strings to UTF-8 bytes, replacing nulls with empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array, including the final end offset."""
    values = encode_utf8(values)
    _validity, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def slice_by_keys(*keys: np.ndarray) -> list[slice]:
    """Return one slice per run of consecutive rows with equal keys."""
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(keys[0])])
        if start < end
    ]


def slice_by_size(values: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split rows into consecutive slices of about ``size`` bytes or list elements each."""
    return slice_by_keys(lengths_to_offsets(get_lengths(values))[:-1] // size)


def slice_by_count(count: int, size: int) -> list[slice]:
    """Split ``range(count)`` into slices of at most ``size`` items."""
    return [slice(start, min(start + size, count)) for start in range(0, count, size)]


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that processes each batch in slices sized by the first argument."""

    # Spark infers the UDF type from these type hints, and does not wrap a single argument in a tuple.
    def apply_in_slices(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(arguments[0], size):
                yield func(*(argument[row_slice] for argument in arguments))

    return F.arrow_udf(apply_in_slices, return_type)
