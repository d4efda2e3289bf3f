"""Vectorized byte-level BPE tokenization.

Text is pre-tokenized into pieces with a regex. The distinct pieces are bucketed by length, and each bucket
becomes a padded matrix with one piece per row. Each pass merges the leftmost lowest-rank pair in every row, shifts
the remaining tokens left and looks up the two new pairs in a hash table. Finished rows are removed from the matrix.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from deskmart.llm.batches import (
    get_byte_buffers,
    get_lengths,
    lengths_to_offsets,
    sliced_udf,
    encode_utf8,
)
from deskmart.llm.token_cache import ID_TYPE, TokenCache

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Sentinel used for row padding and as the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max
# Matrix merging is quadratic in row length, so longer pieces use an equivalent heap-based merge.
MAX_ROW_BYTES = 1024
FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash table that maps token id pairs to merged token ids, with vectorized lookups."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        keys, merged = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._merged = np.full(2**self._bits, NO_TOKEN, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.astype(np.uint64) * FIBONACCI_MULTIPLIER >> np.uint64(64 - self._bits)
        ).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, which is also its rank, or ``NO_TOKEN`` if there is none."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._merged[slots].reshape(left.shape)


class Vocabulary:
    """A mapping from token bytes to ranks, which also serve as token ids. It must include all 256 single bytes."""

    def __init__(
        self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        self.ranks = dict(ranks)
        self.split_pattern = split_pattern
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)

    @classmethod
    def from_rank_file(
        cls, path: str, split_pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a vocabulary from a local file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            split_pattern,
        )

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Return the packed token ids of each piece. A piece in the vocabulary maps directly to its token."""
        contents = [piece.encode() for piece in pieces]
        encoded, buckets = [b""] * len(contents), {}
        for index, content in enumerate(contents):
            if content in self.ranks:
                encoded[index] = self.ranks[content].to_bytes(
                    ID_TYPE.itemsize, "little"
                )
            elif len(content) > MAX_ROW_BYTES:
                encoded[index] = self._merge_long(content)
            elif content:
                buckets.setdefault((len(content) - 1).bit_length(), []).append(index)
        for indices in buckets.values():
            for row, ids in self._merge_rows([contents[index] for index in indices]):
                encoded[indices[row]] = ids
        return encoded

    def _merge_rows(self, contents: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """Yield each row's index and packed ids once fully merged. Padding on both sides avoids bounds checks."""
        lengths = np.array([len(content) for content in contents])
        tokens = np.full((len(contents), lengths.max() + 2), NO_TOKEN, ID_TYPE)
        token_mask = np.arange(lengths.max()) < lengths[:, None]
        tokens[:, 1:-1][token_mask] = self._byte_ids[
            np.frombuffer(b"".join(contents), np.uint8)
        ]
        ranks, indices = self._pairs.merged(tokens[:, :-1], tokens[:, 1:]), np.arange(
            len(contents)
        )
        while len(indices):
            cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(indices)), cols]
            active = merged != NO_TOKEN
            for index, row, length in zip(
                indices[~active].tolist(),
                tokens[~active, 1:],
                lengths[~active].tolist(),
            ):
                yield index, row[:length].tobytes()
            tokens, ranks, indices, cols, merged = (
                array[active] for array in (tokens, ranks, indices, cols, merged)
            )
            lengths = lengths[active] - 1
            rows = np.arange(len(indices))

            prefix_mask = np.arange(tokens.shape[1] - 1) <= cols[:, None]
            tokens = np.where(prefix_mask, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            tokens[rows, cols] = merged
            ranks[rows, cols - 1] = self._pairs.merged(tokens[rows, cols - 1], merged)
            ranks[rows, cols] = self._pairs.merged(merged, tokens[rows, cols + 1])

    def _merge_long(self, content: bytes) -> bytes:
        """Encode a long piece using a linked list of token offsets and a heap of (rank, start, middle, end) merges."""
        size = len(content)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := next_start[start]) < size:
                end = next_start[middle]
                if (rank := self.ranks.get(content[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _rank, start, middle, end = heapq.heappop(heap)
            if next_start[start] == middle and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, 0, start
                push_candidate(prev_start[start])
                push_candidate(start)
        ids = [
            self.ranks[content[start:end]]
            for start, end in enumerate(next_start[:size])
            if end
        ]
        return np.array(ids, ID_TYPE).tobytes()


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` of each row into ``ids``, without a shuffle. No special tokens are used.

    Null and empty texts produce an empty array. Rows are encoded independently, regardless of ids or duplicates.
    An existing ``ids`` column is replaced and other columns are preserved. Empty input returns an empty DataFrame.
    """
    cache = TokenCache()

    def encode_uncached(pieces: pa.Array) -> pa.Array:
        return pa.array(vocabulary.encode_pieces(pieces.to_pylist()), pa.binary())

    def encode_batch(texts: pa.Array) -> pa.Array:
        pretokenize = regex.compile(vocabulary.split_pattern).findall
        pieces = [
            pretokenize(text.decode(errors="replace"))
            for text in encode_utf8(texts).to_pylist()
        ]
        return cache.ids(pa.array(pieces, pa.list_(pa.string())), encode_uncached)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every Python UDF that reads the ids.
    return docs_df.withColumn(
        "ids", sliced_udf(encode_batch, "array<int>").asNondeterministic()("text")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into the binary column ``decoded``. A partial token sequence may not be valid UTF-8.

    Null and empty arrays decode to empty bytes, and arrays containing a null or unknown id decode to null.
    An existing ``decoded`` column is replaced and other columns are preserved.
    """
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(unknown_id + 1)], pa.large_binary()
    )

    def decode_batch(batch: pa.Array) -> pa.Array:
        ids = batch.flatten().fill_null(unknown_id).to_numpy()
        list_offsets = lengths_to_offsets(get_lengths(batch))
        token_bytes = tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, token_offsets = get_byte_buffers(token_bytes)
        is_valid = (
            np.diff(
                np.searchsorted(np.flatnonzero(token_bytes.is_null()), list_offsets)
            )
            == 0
        )
        buffers = (
            np.packbits(is_valid, bitorder="little"),
            token_offsets[list_offsets].astype(np.int32),
            data,
        )
        return pa.Array.from_buffers(
            pa.binary(), len(batch), [pa.py_buffer(buffer) for buffer in buffers]
        )

    return df.withColumn("decoded", sliced_udf(decode_batch, "binary", 2**19)("ids"))
