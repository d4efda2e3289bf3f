"""Tests for the WARC write/read round trip and the ordering of the merged capture index."""

import base64
import gzip
from collections import Counter
from hashlib import sha1

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from deskmart.llm.capture_index import build_capture_index, merge_runs, url_key
from deskmart.llm.warc import read_archives, write_archives
from tests.helpers import create_file_backed_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics a WARC record boundary.
FAKE_WARC_RECORD = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def get_length_and_digest(html: str) -> tuple[int, str]:
    return len(html.encode()), base64.b32encode(sha1(html.encode()).digest()).decode()


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://me@WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("About:blank", "about:blank"),
        ("", ""),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_edge_case_pages_round_trip(spark, tmp_path, at_both_sizes):
    rows = [
        (3, "c", FAKE_WARC_RECORD),
        (1, "a b\r\n", FAKE_WARC_RECORD),
        (1, "a b\r\n", FAKE_WARC_RECORD),
        (None, "n", FAKE_WARC_RECORD),
    ]
    rows += [(5, None, None), (4, "", "")]
    pages_df = create_file_backed_df(spark, rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["content", "original", "payload"], F.lit("x"))
    )
    write_archives(pages_df, str(tmp_path / "out"), F.lit(None))
    records_df = read_archives(spark, str(tmp_path / "out"))
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert collect_sorted_tuples(records_df, *columns) == [
        *[
            (
                1,
                "a%20b%0D%0A",
                "response",
                None,
                FAKE_WARC_RECORD.encode(),
                *get_length_and_digest(FAKE_WARC_RECORD),
            )
        ]
        * 2,
        (3, "c", "revisit", 1, None, *get_length_and_digest(FAKE_WARC_RECORD)),
        (4, "", "response", None, b"", *get_length_and_digest("")),
        (5, "about:blank", "revisit", 4, None, *get_length_and_digest("")),
        (
            None,
            "n",
            "response",
            None,
            FAKE_WARC_RECORD.encode(),
            *get_length_and_digest(FAKE_WARC_RECORD),
        ),
    ]
    for archive, offset, length in collect_sorted_tuples(
        records_df, "archive", "offset", "length"
    ):
        member = gzip.decompress(
            (tmp_path / "out" / archive).read_bytes()[offset : offset + length]
        )
        assert (
            member.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 1970-01-01T00:00:00Z" in member
        )


def test_small_payloads_are_not_deduplicated_and_large_record_keeps_archive_valid(
    spark, tmp_path
):
    large_size = 2**24
    pages_df = spark.range(5, numPartitions=1).selectExpr(
        "id AS page_id",
        "'u' AS url",
        f"repeat('x', array(2, 2, {large_size}, 3, 3)[id]) AS html",
    )
    write_archives(pages_df, str(tmp_path / "out"), F.lit(None), min_revisit_bytes=3)
    records = collect_sorted_tuples(
        read_archives(spark, str(tmp_path / "out")),
        "page_id",
        "payload_bytes",
        "refers_to",
    )
    assert records == [
        (0, 2, None),
        (1, 2, None),
        (2, large_size, None),
        (3, 3, None),
        (4, 3, 3),
    ]
    assert (
        sum(
            len(gzip.decompress(path.read_bytes()))
            for path in tmp_path.glob("out/*.warc.gz")
        )
        > large_size
    )


def test_capture_numbers_are_consecutive_across_range_partitions(spark, tmp_path):
    rows = [
        (n, f"http://{'www.' * (n % 2)}example.org/{'hot' if n % 3 else n % 7}", str(n))
        for n in range(150)
    ]
    write_archives(
        create_file_backed_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "out"),
        F.timestamp_seconds(F.col("page_id") * 7 % 10),
    )
    index_df = build_capture_index(spark, str(tmp_path / "out"), range_rows=25)
    capture_counts, expected = Counter(), []
    for position, (key, _, page_id) in enumerate(
        sorted((url_key(url), n * 7 % 10, n) for n, url, _ in rows)
    ):
        capture_counts[key] += 1
        expected.append((position, page_id, capture_counts[key]))
    assert (
        sorted(collect_sorted_tuples(index_df, "position", "page_id", "capture_number"))
        == expected
    )


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\n\r\n")[:-3])
    with pytest.raises(Exception, match="is cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_gives_empty_index_and_output_dir_is_not_overwritten(
    spark, tmp_path
):
    write_archives(
        create_file_backed_df(spark, [], PAGES_SCHEMA),
        str(tmp_path / "out"),
        F.lit(None),
    )
    assert build_capture_index(spark, str(tmp_path / "out")).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_archives(
            create_file_backed_df(spark, [], PAGES_SCHEMA),
            str(tmp_path / "out"),
            F.lit(None),
        )
