"""Tests that content-defined chunking detects duplicate passages at any offset."""

import random

import numpy as np
import pyarrow as pa
import pytest

from deskmart.llm.chunk_dedup import (
    GEAR_TABLE,
    ChunkingConfig,
    chunk_texts,
    gear_hashes,
    remove_repeated_passages,
)
from tests.helpers import collect_by_key, collect_sorted_tuples
from tests.llm.samples import documents, prose

PASSAGE = prose(1000, 51)


def digests(*texts: str | None) -> list[list[int]]:
    chunks = chunk_texts(pa.array(texts, pa.string()), ChunkingConfig())
    return [chunks.digests[chunks.rows == row].tolist() for row in range(len(texts))]


def test_gear_hash_matches_bytewise_reference():
    data = random.Random(0).randbytes(100)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_cover_text_and_are_independent_of_batching():
    texts = [
        prose(0, 200),
        None,
        "",
        "x",
        " \n",
        *(prose(seed, seed) for seed in range(40)),
    ]
    assert digests(*texts) == [digests(text)[0] for text in texts]
    chunks = chunk_texts(pa.array(texts[:1]), ChunkingConfig())
    assert [0, *chunks.ends] == [*chunks.starts, len(texts[0].encode())]
    word_counts = [
        len(texts[0].encode()[start:end].split())
        for start, end in zip(chunks.starts, chunks.ends)
    ]
    assert sum(word_counts) == 200 and max(word_counts) <= 10


def test_insertion_changes_only_nearby_chunks():
    before, after = digests(
        f"{prose(0, 500)} {prose(1, 500)}", f"{prose(0, 500)} inserted {prose(1, 500)}"
    )
    assert 0 < len(set(before) - set(after)) <= 4


def test_removes_at_least_the_middle_of_duplicate_passages_over_fifty_words(spark):
    rows = []
    for seed in range(600):
        passage = " ".join(
            random.Random(seed).choices(
                "ab" if seed % 2 else ("long", "words", "here"), k=51
            )
        )
        rows.append((seed, f"{prose(seed, 17)} {passage} {prose(seed + 600, 30)}"))
        rows.append(
            (
                seed + 600,
                f"{prose(seed + 1200, seed % 20)}\n{passage} {prose(seed + 1800, seed % 7)}",
            )
        )
    texts = dict(rows)
    for row in (
        remove_repeated_passages(documents(spark, rows))
        .filter("doc_id >= 600")
        .collect()
    ):
        assert (
            max(
                len(texts[row.doc_id][start:end].split())
                for start, end in row.removed_spans
            )
            >= 24
        )


def test_chunks_scattered_across_documents_are_not_a_duplicate_passage(spark):
    words = prose(7, 150).split()
    fragments = [(start, " ".join(words[start : start + 22])) for start in range(150)]
    assert set(digests(" ".join(words))[0]) <= {
        digest for _, text in fragments for digest in digests(text)[0]
    }
    result = remove_repeated_passages(
        documents(spark, [*fragments, (150, " ".join(words))])
    )
    assert result.filter("size(removed_spans) > 0").collect() == []


def test_keeps_passage_only_in_first_document_and_preserves_other_text(
    spark, at_both_sizes
):
    shared = ["a short common line", PASSAGE, PASSAGE]
    texts = {
        n: f"{prose(n, 10 + n)} 😀 {shared[n % 3]} {prose(500 + n, 40)}"
        for n in range(60)
    }
    rows = collect_by_key(
        remove_repeated_passages(documents(spark, reversed(texts.items()))), "doc_id"
    )
    for doc_id, row in rows.items():
        if doc_id % 3 == 0 or doc_id == 1:
            assert (row.text, row.removed_spans) == (texts[doc_id], [])
        else:
            ((start, end),) = row.removed_spans
            assert row.text == texts[doc_id][:start] + texts[doc_id][end:]
            assert " ".join(PASSAGE.split()[17:41]) in texts[doc_id][start:end]
            assert len(texts[doc_id][start:end].split()) <= 60


def test_handles_edge_case_rows(spark):
    long_text = prose(5, 200_000)
    repetitive_text = f"{prose(6, 80)} " * 3
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, repetitive_text),
        (4, long_text),
        (4, long_text),
        (6, PASSAGE),
        (None, PASSAGE),
        (None, repetitive_text),
    ]
    docs = documents(
        spark,
        [*unchanged_rows, (5, long_text), (5, long_text)],
        "removed_spans",
        "removed_spans_key",
        "digest",
    )
    result = remove_repeated_passages(docs)
    assert result.columns == docs.columns
    assert collect_sorted_tuples(result, "doc_id", "text") == sorted(
        [*unchanged_rows, (5, ""), (5, "")], key=repr
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_duplicate_rows_across_partitions_match_single_row_result(spark):
    first_doc = (1, PASSAGE)
    later_doc = (2, f"{prose(2, 30)} {PASSAGE}")
    clean_doc = (3, prose(3, 80))
    baseline = collect_sorted_tuples(
        remove_repeated_passages(documents(spark, [first_doc, later_doc, clean_doc]))
    )
    assert [len(spans) for _, _, spans in baseline] == [0, 1, 0]
    result = remove_repeated_passages(
        documents(spark, [first_doc, *[later_doc] * 50, clean_doc]).repartition(7)
    )
    assert collect_sorted_tuples(result) == [
        baseline[0],
        *[baseline[1]] * 50,
        baseline[2],
    ]


def test_rejects_passage_length_too_short_for_chunk_size(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), passage_words=20)
