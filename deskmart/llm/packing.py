"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer than the context
window are split, into full windows and a remainder. Chunks are then assigned, longest first, to the open sequence
with the smallest sufficient capacity. A segment tree over the remaining capacities finds that sequence in
time that depends on the window size rather than the number of sequences.

Chunks are hash-partitioned into pools of several thousand, which are packed independently. This needs one shuffle,
bounds per-task memory, mixes the sources, and makes the result independent of the input partitioning.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.llm.batches import (
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    sliced_udf,
    slice_by_size,
    unique_column_name,
)
from deskmart.llm.text_tokenizer import TextTokenizer
from deskmart.llm.token_cache import ID_TYPE, pack_token_ids
from deskmart.storage.sizes import get_shuffle_partitions

WINDOW = 2048
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class OpenSequences:
    """Segment tree of sequences indexed by remaining capacity. Each node stores its subtree's maximum capacity."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._by_capacity: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, sequence_id: int, capacity: int) -> None:
        self._by_capacity[capacity].append(sequence_id)
        self._mark(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and capacity, or None if nothing fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        sequence_id = self._by_capacity[capacity].pop()
        if not self._by_capacity[capacity]:
            self._mark(capacity, 0)
        return sequence_id, capacity

    def _mark(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node = node // 2


def best_fit_decreasing(
    lengths: Sequence[int], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 0-based sequence id and offset for each length (1 to ``window``). Ties preserve input order."""
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = OpenSequences(window)
    num_sequences = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        if not 0 < lengths[item] <= window:
            raise ValueError(
                f"A piece of {lengths[item]} tokens does not fit a window of {window}."
            )
        sequence_id, capacity = open_sequences.take_tightest(lengths[item]) or (
            num_sequences,
            window,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids[item], offsets[item] = sequence_id, window - capacity
        open_sequences.add(sequence_id, capacity - lengths[item])
    return sequence_ids, offsets


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id`` and split the ids into full windows and a remainder.

    ``tokenizer_path`` is a local Hugging Face tokenizer JSON file. Returns one row per chunk: ``doc_id``, ``start``
    and ``length`` in tokens, the document's token count ``doc_tokens``, ``ids`` as little-endian int32 values, and
    ``piece_hash``, a hash of the chunk.

    Null or empty text yields only the EOS token. Rows with a null id are split like any other. Other columns are
    ignored, and empty input gives empty output. Duplicates are partially removed here and fully removed in ``pack``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in filter(len, batches):
            tokenizer = tokenizer or TextTokenizer(tokenizer_json)
            for rows in slice_by_size(batch["text"]):
                distinct = (
                    pa.table(batch[rows])
                    .group_by(["doc_id", "text"], use_threads=False)
                    .aggregate([])
                )
                doc_ids = distinct["doc_id"].combine_chunks()
                texts = distinct["text"].combine_chunks()
                yield _split_token_lists(doc_ids, tokenizer.ids(texts), eos_id, window)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
    )
    return texts.mapInArrow(tokenize_partition, PIECE_SCHEMA).withColumn(
        "piece_hash", F.xxhash64("doc_id", "start", "doc_tokens", "ids")
    )


def estimate_piece_count(docs: DataFrame, window: int = WINDOW) -> int:
    """Estimate the number of chunks without tokenizing, assuming one token per byte."""
    num_docs, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return num_docs + (total_bytes or 0) // window


def pack(
    chunks: DataFrame,
    num_chunks: int,
    window: int = WINDOW,
    chunks_per_pool: int = 8192,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``. The ``ids`` column is optional.

    ``num_chunks`` may be an estimate; it only sets the number of pools. Chunks are contiguous from offset 0;
    sequence ids are unique but not consecutive. Chunks are deduplicated, and those of equal length are placed in
    hash order. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    """
    chunks = chunks.drop("sequence_id", "offset")
    num_pools = max(1, math.ceil(num_chunks / chunks_per_pool))
    pool_col = unique_column_name(chunks, "pool")

    def pack_pool(table: pa.Table) -> pa.Table:
        dedup_keys = zip(
            *(
                table[name].fill_null(0).to_pylist()
                for name in ("piece_hash", "doc_id", "start")
            )
        )
        unique_idx = np.array(
            [idx for _, idx in sorted(dict(zip(dedup_keys, range(len(table)))).items())]
        )
        sequence_ids, offsets = best_fit_decreasing(
            table["length"].take(unique_idx).to_pylist(), window
        )
        order = np.lexsort((offsets, sequence_ids))
        return (
            table.drop_columns(pool_col)
            .take(unique_idx[order])
            .append_column(
                "sequence_id",
                pa.array(sequence_ids[order] * num_pools + table[pool_col][0].as_py()),
            )
            .append_column("offset", pa.array(offsets[order]))
        )

    schema = chunks.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(None).cast("long"))
    ).schema
    pooled_df = chunks.withColumn(
        pool_col, F.pmod("piece_hash", F.lit(num_pools)).cast("int")
    )
    # Pools are few and large, so assign them to partitions round-robin; hash partitioning would cause skew.
    num_partitions = min(num_pools, get_shuffle_partitions(chunks.sparkSession))
    return (
        pooled_df.repartitionById(num_partitions, pool_col)
        .groupBy(pool_col)
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``input_ids``, and its chunks' ``doc_ids`` and ``lengths``.

    ``input_ids`` is padded to ``window`` unless its length is a power of two.
    """

    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        rows = [
            np.frombuffer(b"".join(chunks), ID_TYPE) for chunks in sequences.to_pylist()
        ]
        pad_widths = [
            0 if len(row).bit_count() == 1 else window - len(row) for row in rows
        ]
        return pa.array(
            [
                np.pad(row, (0, width), constant_values=pad_id)
                for row, width in zip(rows, pad_widths)
            ]
        )

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            sliced_udf(concat_and_pad, "array<int>", 1024)("pieces.ids").alias(
                "input_ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_token_lists(
    doc_ids: pa.Array, token_lists: pa.ListArray, eos_id: int, window: int
) -> pa.RecordBatch:
    token_counts = get_lengths(token_lists).astype(np.int64)
    ids = np.insert(
        token_lists.flatten().to_numpy(), lengths_to_offsets(token_counts)[1:], eos_id
    )
    chunk_counts = token_counts // window + 1
    doc_idx = np.repeat(np.arange(len(doc_ids)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
    doc_tokens = token_counts[doc_idx] + 1
    lengths = np.minimum(window, doc_tokens - starts)
    packed_ids = pack_token_ids(ids, lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "ids": packed_ids,
        }
    )
