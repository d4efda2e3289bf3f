"""Tests that sequence packing assigns each token exactly one position, following best-fit decreasing."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskmart.llm import packing
from tests.helpers import collect_sorted_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's 1,234 ΟΔΟΣ\u00a0e \u0301 \x1c😀",
    "a<|endoftext|>b <|endoftext|>",
    "x" * 3000,
]


@settings(database=None, deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_tree_based_best_fit_matches_linear_search(case):
    window, lengths = case
    expected: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (size for size in expected if size + length <= window), default=0
        )
        if best_fit:
            expected.remove(best_fit)
        expected.append(best_fit + length)
    sequence_ids, offsets = packing.best_fit_decreasing(lengths, window)
    sequence_sizes = defaultdict(int)
    for offset, sequence_id, length in sorted(zip(offsets, sequence_ids, lengths)):
        assert offset == sequence_sizes[sequence_id]
        sequence_sizes[sequence_id] += length
    assert sorted(sequence_sizes.values()) == sorted(expected)
