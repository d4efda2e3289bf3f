"""Tests for running the corpus jobs from the command line."""

from deskmart.cli import main
from deskmart.llm.__main__ import JOBS
from tests.helpers import collect_sorted_tuples
from tests.llm.samples import documents, prose


def test_job_writes_result_to_new_output_directory(spark, tmp_path):
    text = prose(0, 100)
    documents(spark, [(1, text), (2, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = [
        "repeated_passages",
        "--source-dir",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(args, {job.__name__: job for job in JOBS}) == 0
    result = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(result, "doc_id", "text", "removed_chars") == [
        (1, text, 0),
        (2, "", len(text)),
    ]
