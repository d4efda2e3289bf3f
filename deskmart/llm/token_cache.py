"""Cache token ids per word, since a small set of distinct words makes up most of a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskmart.llm.batches import get_byte_buffers, get_lengths, lengths_to_offsets

# Token ids are packed as little-endian int32 values.
ID_TYPE = np.dtype("<i4")
CACHE_BYTES = 24 * 1024**2


class TokenCache:
    """Arrow-backed cache mapping words to packed token ids.

    When full, it evicts the newer half of its entries, since the older half contains the most frequent words.
    """

    def __init__(self, max_bytes: int = CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._packed = pa.array([], pa.binary())

    def ids(
        self, words: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return the concatenated token ids for each word list. ``encode`` supplies packed ids for cache misses."""
        while (
            len(self._words)
            and self._words.nbytes + self._packed.nbytes > self._max_bytes
        ):
            self._words, self._packed = (
                self._words[: len(self._words) // 2],
                self._packed[: len(self._words) // 2],
            )
        dict_encoded = words.flatten().dictionary_encode()
        # Look up cached words in the batch's dictionary so that the hash table is built on the smaller side.
        matches = (
            pc.index_in(self._words, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(dict_encoded.dictionary), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = dict_encoded.dictionary.filter(cache_idx < 0)
        if len(uncached_words):
            cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._packed = pa.concat_arrays([self._packed, encode(uncached_words)])

        data, word_offsets = get_byte_buffers(
            self._packed.take(cache_idx).take(dict_encoded.indices)
        )
        offsets = (
            word_offsets[lengths_to_offsets(get_lengths(words))] // ID_TYPE.itemsize
        )
        return pa.ListArray.from_arrays(offsets, data.view(ID_TYPE))


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` into consecutive slices of the given ``lengths`` and pack each as one binary value."""
    offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
