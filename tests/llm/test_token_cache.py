"""Tests that caching affects how often a word is encoded, but never its token IDs."""

import numpy as np
import pyarrow as pa
import pytest

from deskmart.llm.token_cache import ID_TYPE, TokenCache
from tests.llm.samples import prose


@pytest.mark.parametrize(
    ("max_bytes", "encodes_again"), [(0, True), (2000, True), (10**6, False)]
)
def test_token_ids_are_correct_regardless_of_cache_size(max_bytes, encodes_again):
    cache, encoded_words = TokenCache(max_bytes), []

    def encode_code_points(words: pa.Array) -> pa.Array:
        encoded_words.extend(words.to_pylist())
        return pa.array(
            [
                np.array(list(map(ord, word)), ID_TYPE).tobytes()
                for word in words.to_pylist()
            ]
        )

    for seed in [0, 1, 2, 0]:
        word_lists = [prose(seed, 300).split(), [], [""]]
        expected = [list(map(ord, "".join(words))) for words in word_lists]
        assert (
            cache.ids(pa.array(word_lists), encode_code_points).to_pylist() == expected
        )
    assert (len(encoded_words) > len(set(encoded_words))) == encodes_again
