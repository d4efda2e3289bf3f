"""Tests for the compression-based quality classifier on held-out documents and edge cases."""

import zlib
from statistics import mean

import pytest
from deskmart.llm.compression_quality import fit_quality_model, score_quality
from deskmart.llm.fitting import sample_texts
from tests.helpers import (
    get_physical_plan,
    create_file_backed_df,
    collect_sorted_tuples,
)
from tests.llm.samples import documents, prose

LABELS_SCHEMA = "doc_id long, quality int"


def shouted(seed: int, words: int) -> str:
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(n, (prose if n % 4 else shouted)(n, 300)) for n in range(80)] + [(80, None)],
    )
    labels = [(n, int(n % 4 > 0)) for n in range(80)] + [(None, 0), (1, None), (2, 7)]
    return fit_quality_model(docs, create_file_backed_df(spark, labels, LABELS_SCHEMA))


def test_scores_full_text_without_truncation(model):
    texts = prose(100, 50_000), prose(100, 600) + shouted(101, 50_000)
    clean_score, clean_prefix_score = model.scores([text.encode() for text in texts])
    assert clean_score > 0.9 and clean_prefix_score < 0.2


def test_scores_edge_case_rows_without_shuffle(spark, model):
    text = prose(200, 100)
    docs = documents(
        spark, [(1, None), (2, ""), (3, text), (3, text), (None, text)], "score", "x"
    )
    scored = score_quality(docs, model)
    text_score = model.scores([text.encode()])[0]
    assert model.prior == pytest.approx(61 / 82)
    assert collect_sorted_tuples(scored, "doc_id", "score") == [
        (1, model.prior),
        (2, model.prior),
        (3, text_score),
        (3, text_score),
        (None, text_score),
    ]
    assert scored.columns == ["doc_id", "text", "score", "x"]
    assert "Exchange" not in get_physical_plan(scored)
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)],
)
def test_uninformative_labels_fall_back_to_prior(spark, labels, expected):
    model = fit_quality_model(
        documents(spark, [(1, "abc"), (2, "abc")]),
        create_file_backed_df(spark, labels, LABELS_SCHEMA),
    )
    assert model.scores([b"abc", b""]) == pytest.approx([expected] * 2)


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [(n, f"{n:010}") for n in range(600)])
    labels = docs.selectExpr("doc_id", "doc_id < 5 AS label")
    row_limited = sample_texts(docs, labels, max_rows=40, max_bytes=10**6)
    assert {label: len(texts) for label, texts in row_limited.texts.items()} == {
        False: 20,
        True: 5,
    }
    assert row_limited.label_counts == {False: 595, True: 5}
    byte_limited = sample_texts(
        docs.repartition(5), labels.repartition(2), max_rows=40, max_bytes=60
    )
    assert byte_limited.texts == {
        label: texts[:3] for label, texts in row_limited.texts.items()
    }
