"""Tests that SimHash fingerprints match a reference and covering masks find every pair within the Hamming radius."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from deskmart.llm.simhash import (
    build_covering_masks,
    compute_fingerprint,
    group_near_duplicates,
    link_fingerprints,
)
from tests.helpers import create_file_backed_df, collect_sorted_tuples
from tests.llm.samples import documents, prose, label_components

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def is_near_duplicate(left: int, right: int) -> bool:
    return ((left ^ right) & UINT64_MASK).bit_count() <= 3


@pytest.mark.parametrize(
    "text",
    ["", " \t\n", "One", "a B", "a b c d", "É é\u00a0x\x1c y\x0bz İ", "x y " * 9],
)
def test_fingerprint_matches_reference_simhash(text):
    assert compute_fingerprint(text.encode(), 3) & UINT64_MASK == reference_simhash(
        text
    )


def test_fingerprints_long_text_without_truncation():
    text = "early " * 70_000 + "late " * 80_000
    assert compute_fingerprint(text.encode(), 3) == compute_fingerprint(
        b"late late late", 3
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("agreed", [0, -(2**40), -4])
def test_masks_cover_all_bit_differences_within_radius(radius, agreed):
    masks = build_covering_masks(radius, agreed)
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    assert len(masks) < 2 ** (radius + 1)
    for differing_bits in map(
        sum, combinations(free_bits, min(radius, len(free_bits)))
    ):
        assert any(not mask & differing_bits for mask in masks)


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, at_both_sizes
):
    rng = random.Random(0)
    cluster = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        for _ in range(150)
    }
    fingerprints = sorted(cluster | {rng.getrandbits(63) for _ in range(50)})
    edges = collect_sorted_tuples(
        link_fingerprints(
            create_file_backed_df(
                spark, [(value,) for value in fingerprints], "fingerprint long"
            ),
            bucket_rows=8,
        )
    )
    expected = label_components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)),
    )
    assert 50 < len(set(expected.values())) < len(fingerprints) - 20
    assert label_components(fingerprints, edges) == expected


def test_assigns_components_to_edge_case_rows(spark):
    text = prose(0, 3000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (5, f"{text} end"),
        (6, prose(1, 50)),
        (None, text),
    ]
    groups = group_near_duplicates(
        documents(spark, rows, "fingerprint", "component_id")
    )
    expected = [(1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 4), (6, 6), (None, None)]
    assert collect_sorted_tuples(groups, "doc_id", "component_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
