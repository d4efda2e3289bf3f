"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over each text: each step shifts it left by one bit and adds a random value for the
next byte, so its 16 bits depend only on the last 16 bytes. In each window of ``chunk_words`` word ends, the one with
the minimum hash is a chunk boundary. Boundaries thus depend on content, and an insertion only affects nearby chunks.
Unlike a bit mask with a forced maximum, this rule bounds the chunk size without depending on an earlier boundary.

Chunks are compared by digest. A chunk is a duplicate if it occurs in a document with a smaller id, and runs of
duplicates are removed. As a corpus grows, more short chunks match unrelated documents by chance, so each run must be
confirmed by a witness: a longer word n-gram that starts at one of the run's boundaries, is selected by the same
hash, and also occurs in an earlier document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.llm.batches import (
    get_byte_buffers,
    lengths_to_offsets,
    sliced_udf,
    slice_by_size,
    slice_by_keys,
    unique_column_name,
    encode_utf8,
)

GEAR_BYTES = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) >> 16 for value in range(256)], np.uint16
)
SPACE = ord(" ")
# Set only in witness digests, which avoids shuffling a separate flag column.
WITNESS_BIT = 1
SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings to detect every shared passage longer than ``passage_words`` using chunks of up to ``chunk_words``."""

    passage_words: int = 50
    chunk_words: int = 10

    def __post_init__(self) -> None:
        if not 0 < 2 * self.chunk_words <= self.witness_words:
            raise ValueError(
                f"Chunks of {self.chunk_words} words cannot single out passages of {self.passage_words}."
            )

    @property
    def witness_words(self) -> int:
        """The witness length: the number of words guaranteed to remain in a passage from its first witness on.

        The rolling hash can take eight one-letter words to become independent of the preceding text, and witnesses
        start up to two chunks apart.
        """
        return self.passage_words + 1 - GEAR_BYTES // 2 - 2 * self.chunk_words


@dataclass(frozen=True)
class Chunks:
    """The ordered chunks of a batch of texts, as parallel arrays of row indices, byte offsets and digests.

    A chunk's byte range includes trailing whitespace, but its digest does not. ``witnessed`` marks the chunks
    that start a witness, and ``witnesses`` holds the digests of those witnesses.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    witnessed: np.ndarray
    witnesses: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling gear hash at every byte, doubling the window size on each iteration."""
    hashes, window_size = GEAR_TABLE[data], 1
    while window_size < GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_texts(texts: pa.Array, config: ChunkingConfig) -> Chunks:
    """Split texts into chunks at word boundaries. All ASCII whitespace is normalized to spaces."""
    data, offsets = get_byte_buffers(texts)
    data = np.where((data >= ord("\t")) & (data <= ord("\r")), np.uint8(SPACE), data)
    in_word = data != SPACE
    mid_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
        : len(data) + 1
    ]
    mid_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~mid_word[:-1])
    word_ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    word_offsets = np.searchsorted(word_starts, offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(word_offsets))

    # Subtract the previous text's contribution from the hashes near the start of each text.
    rolling_hashes = np.concatenate([np.zeros(1, np.uint16), gear_hashes(data)])
    shifts = np.minimum(word_ends - offsets[rows], GEAR_BYTES)
    hashes = (
        rolling_hashes[word_ends]
        - (rolling_hashes[offsets[rows]].astype(np.int64) << shifts)
    ) & 0xFFFF

    content = data.tobytes()

    def hash_spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        spans = map(
            content.__getitem__,
            map(slice, word_starts[first].tolist(), word_ends[last].tolist()),
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(first)
        ).view(np.int64)

    words_left = word_offsets[rows + 1] - np.arange(len(rows)) - 1
    last = np.flatnonzero(
        _is_window_minimum(hashes, rows, config.chunk_words) | (words_left == 0)
    )
    first = last - np.diff(last, prepend=-1) + 1
    is_anchor = _is_window_minimum(hashes, rows, 2 * config.chunk_words) & (
        words_left >= config.witness_words
    )
    has_witness = np.roll(is_anchor[last], 1)
    witnesses = np.zeros(len(last), np.int64)
    witnesses[has_witness] = (
        hash_spans(first[has_witness], first[has_witness] + config.witness_words - 1)
        | WITNESS_BIT
    )

    starts, rows = word_starts[first], rows[last]
    ends = np.where(words_left[last] == 0, offsets[rows + 1], np.roll(starts, -1))
    chunk_digests = hash_spans(first, last) & ~WITNESS_BIT
    return Chunks(
        rows,
        starts - offsets[rows],
        ends - offsets[rows],
        chunk_digests,
        has_witness,
        witnesses,
    )


def _is_window_minimum(
    hashes: np.ndarray, rows: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag each hash that is the leftmost minimum of any sliding window of ``window_size`` hashes within its text."""
    keys = hashes << 32 | np.arange(len(hashes))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        keys = np.minimum(keys[:-step], keys[step:])
        current_size = current_size + step
    is_minimum = np.zeros(len(hashes), bool)
    is_minimum[keys[rows[: len(keys)] == rows[window_size - 1 :]] & 0xFFFFFFFF] = True
    return is_minimum


def remove_repeated_passages(
    docs_df: DataFrame,
    passage_words: int = 50,
    chunk_words: int = 10,
    spans: str = "removed_spans",
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Every shared passage longer than ``passage_words`` words is removed, except for a few words at either end.
    Shorter ones may be removed too, down to the witness length (23 words by default). The column named by ``spans``
    lists the ``start`` and exclusive ``end`` of each removed span, as code point offsets into the original text.
    An existing column with that name is replaced and other columns are preserved.

    Null, empty and short texts are unchanged, and long texts are scanned in full. Passages repeated only within one
    document are kept. Duplicate rows count as one document and get the same result. Rows with a null id are neither
    modified nor matched against. Empty input returns an empty DataFrame.
    """
    config = ChunkingConfig(passage_words, chunk_words)
    join_key, digests_col, result_col = (
        unique_column_name(docs_df, f"{spans}_{suffix}")
        for suffix in ("key", "repeats", "outcome")
    )
    dedup_udf = sliced_udf(
        lambda texts, digests: _remove_duplicate_runs(texts, digests, config),
        f"struct<text: string, spans: {SPANS_TYPE}>",
    )
    return (
        docs_df.join(
            _find_duplicate_chunks(docs_df, config).toDF(join_key, digests_col),
            F.col("doc_id") == F.col(join_key),
            "left",
        )
        .withColumn(
            result_col,
            dedup_udf(
                F.when(F.col(digests_col).isNotNull(), F.col("text")), digests_col
            ),
        )
        .withColumns(
            {
                "text": F.coalesce(F.col(result_col)["text"], "text"),
                spans: F.col(result_col)["spans"],
            }
        )
        .drop(join_key, digests_col, result_col)
    )


def _find_duplicate_chunks(docs_df: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return each ``doc_id`` with the ``digests`` of its chunks and witnesses that occur in an earlier document.

    Documents with no duplicate witness have nothing to remove, so they are filtered out to avoid chunking them again.
    """
    valid_df = docs_df.select(F.col("doc_id").cast("long"), "text").dropna()
    digests_df = valid_df.mapInArrow(
        lambda batches: _emit_chunk_digests(batches, config),
        "digest long, doc_id long, salt long",
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("digest", "salt"))
    return (
        digests_df.withColumn(
            "is_repeat", F.col("salt").isNotNull() | (F.col("doc_id") > min_doc_id)
        )
        .filter("is_repeat")
        .select("doc_id", "digest")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("digests"))
        .filter(F.exists("digests", lambda digest: digest.bitwiseAND(WITNESS_BIT) != 0))
    )


def _emit_chunk_digests(
    batches: Iterable[pa.RecordBatch], config: ChunkingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct digests, salted to avoid skew.

    Within a batch, only the smallest id for each digest is unsalted. The rest are known duplicates and are salted
    with their id, so a very common passage sends only one row per batch to its digest's partition.
    """
    for batch in filter(len, batches):
        doc_ids, digests = [], []
        for row_slice in slice_by_size(batch["text"]):
            chunks = chunk_texts(batch["text"][row_slice], config)
            chunk_doc_ids = batch["doc_id"][row_slice].to_numpy()[chunks.rows]
            doc_ids += [chunk_doc_ids, chunk_doc_ids[chunks.witnessed]]
            digests += [chunks.digests, chunks.witnesses[chunks.witnessed]]
        doc_ids = np.concatenate(doc_ids)
        digests = np.concatenate(digests)
        sort_indices = np.lexsort((doc_ids, digests))
        doc_ids = doc_ids[sort_indices]
        digests = digests[sort_indices]
        is_first, is_distinct = np.ones((2, len(doc_ids)), bool)
        is_first[1:] = digests[1:] != digests[:-1]
        is_distinct[1:] = is_first[1:] | (doc_ids[1:] != doc_ids[:-1])
        digest_batch = pa.record_batch(
            {
                "digest": digests,
                "doc_id": doc_ids,
                "salt": pa.array(doc_ids, mask=is_first),
            }
        )
        yield digest_batch.filter(is_distinct)


def _remove_duplicate_runs(
    texts: pa.Array, duplicates: pa.Array, config: ChunkingConfig
) -> pa.Array:
    chunks = chunk_texts(texts, config)
    contents = encode_utf8(texts)
    results = [{"text": None, "spans": []}] * len(texts)
    for doc_slice in slice_by_keys(chunks.rows):
        row = int(chunks.rows[doc_slice.start])
        if not duplicates[row].is_valid:
            continue
        lookup = np.sort(duplicates[row].values.to_numpy())
        digests = np.array([chunks.digests[doc_slice], chunks.witnesses[doc_slice]])
        is_duplicate, is_witness_match = (
            lookup[np.searchsorted(lookup, digests) % len(lookup)] == digests
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        cumulative_matches = lengths_to_offsets(
            is_witness_match & chunks.witnessed[doc_slice]
        )
        is_confirmed = cumulative_matches[run_ends] > cumulative_matches[run_starts]
        if is_confirmed.any():
            byte_ranges = zip(
                chunks.starts[doc_slice][run_starts[is_confirmed]].tolist(),
                chunks.ends[doc_slice][run_ends[is_confirmed] - 1].tolist(),
            )
            results[row] = _remove_byte_ranges(contents[row].as_py(), byte_ranges)
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
    )


def _remove_byte_ranges(content: bytes, byte_ranges: Iterable[tuple[int, int]]) -> dict:
    """Return the text with ``byte_ranges`` removed, along with the removed spans as code point offsets."""
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in byte_ranges:
        segments.append(content[byte_offset:start].decode(errors="replace"))
        span_start = char_offset + len(segments[-1])
        char_offset = span_start + len(content[start:end].decode(errors="replace"))
        byte_offset = end
        spans.append({"start": span_start, "end": char_offset})
    return {
        "text": "".join(segments) + content[byte_offset:].decode(errors="replace"),
        "spans": spans,
    }
