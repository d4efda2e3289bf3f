"""End-to-end tests that each stage's output feeds the next and that every stage handles edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskmart.storage.scratch import staged
from tests.helpers import collect_by_key
from tests.llm.samples import documents, prose

COLLIDING_COLUMNS = (
    "score",
    "key",
    "is_first",
    "row",
    "spans",
    "secrets",
    "fingerprint",
    "offset",
    "a.b",
)
# A fake credential.
SECRET = "password=madeup123"
PASSAGE = prose(900, 120)


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    """Write a synthetic labelled corpus in which the uppercase documents are low quality."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark,
        [(n, prose(n, 300) if n % 5 else prose(n, 300).upper()) for n in range(100)],
    )
    docs.coalesce(1).write.parquet(str(corpus_dir / "documents.parquet"))
    docs.selectExpr("doc_id", "int(doc_id % 5 > 0) AS quality").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, source_dir):
    rows = [
        (1, prose(101, 30_000)),
        (2, prose(101, 30_000) + " end"),
        (3, prose(103, 300).upper()),
        (4, f"{prose(104, 200)} {PASSAGE}"),
        (5, f"{PASSAGE} {prose(105, 200)}"),
        *[(6, f"{prose(106, 300)} {SECRET} {prose(107, 20)}")] * 2,
        (7, None),
        (8, ""),
        (None, prose(109, 200)),
    ]
    docs = documents(spark, rows, *COLLIDING_COLUMNS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = staged(stage(spark, docs, source_dir))
    return stage_outputs


def test_filters_low_quality_documents_then_removes_near_duplicates(results):
    assert {row.doc_id for row in results["quality"].collect()} == {
        1,
        2,
        4,
        5,
        6,
        7,
        8,
        None,
    }
    assert set(collect_by_key(results["near_dedup"], "doc_id")) == {1, 4, 5, 6, 7, None}


def test_removes_only_repeated_passages_and_secrets(results):
    before, after = (
        collect_by_key(results[name], "doc_id") for name in ("near_dedup", "secrets")
    )
    assert {doc_id for doc_id in before if before[doc_id] != after[doc_id]} == {5, 6}
    assert PASSAGE[:300] not in after[5].text and after[5].text.endswith(
        prose(105, 200)[50:]
    )
    assert after[6].text == before[6].text.replace(SECRET, "password=[REDACTED]")
    assert all(after[doc_id].n_chars == len(after[doc_id].text) for doc_id in (5, 6))


def test_preserves_input_columns_until_packing(results):
    for name, _stage in corpus_pipeline.STAGES[:-1]:
        assert results[name].columns == [
            "doc_id",
            "text",
            *COLLIDING_COLUMNS,
            "n_chars",
        ]
    assert {row[2:-1] for row in results["secrets"].collect()} == {COLLIDING_COLUMNS}
    assert {row.doc_id for row in results["packing"].collect()} == {1, 4, 5, 6, 7, None}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, source_dir, name):
    assert (
        staged(
            dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), source_dir)
        ).collect()
        == []
    )
