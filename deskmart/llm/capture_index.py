"""Build a global index of WARC archives, ordered by URL key and capture time, using an external merge sort.

Each archive's captures are sorted by the task that reads it, and the sorted runs are staged. They are then
range-partitioned into roughly equal parts, and each task merges its part of every run with a loser tree. The sort
key ends with the capture's archive and offset, so even a single URL's captures can span several partitions.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from deskmart.llm.warc import RECORD_SCHEMA, read_archive_files, parse_archives
from deskmart.sources.literal import create_literal_df
from deskmart.storage.scratch import staged

SORT_COLUMNS = ["url_key", "captured_at", "page_id", "archive", "offset"]
CAPTURE_SCHEMA = pa.schema(
    [
        ("url_key", pa.string()),
        *(field for field in RECORD_SCHEMA if field.name != "payload"),
    ]
)
MERGED_SCHEMA = pa.schema(
    [*CAPTURE_SCHEMA, ("position", pa.int64()), ("capture_number", pa.int64())]
)
WEB_URL_PATTERN = re.compile(
    r"(https?)://(?:[^/?#@]*@)?([^/?#:]+)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key that sorts a site's pages together: ``org,example)/a?x=1``.

    The key is lowercase and omits the scheme, user info, leading ``www.``, default port, trailing slash and
    fragment. Query parameters are sorted. Anything other than an HTTP(S) URL is only lowercased.
    """
    url_match = WEB_URL_PATTERN.fullmatch(url.lower())
    if url_match is None:
        return url.lower()
    scheme, host, port, path, query = url_match.groups("")
    host_key = ",".join(reversed(host.removeprefix("www.").strip(".").split(".")))
    if port not in ("", DEFAULT_PORTS[scheme]):
        host_key += f":{port}"
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    return f"{host_key}){path.rstrip('/') or '/'}{'?' if sorted_query else ''}{sorted_query}"


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Perform a k-way merge of sorted runs using a loser tree. Items must not be None.

    Each internal node stores the run that lost its comparison. When the winning run advances, only the path from
    its leaf to the root is updated, which takes one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def build_capture_index(
    spark: SparkSession, archive_dir: str, range_rows: int = 200_000
) -> DataFrame:
    """Index the archives in ``archive_dir``, returning one row per record with the columns of ``MERGED_SCHEMA``.

    ``position`` is the global 0-based row number by URL key and time, and ``capture_number`` is the 1-based row
    number within a URL key. Ties are broken by page id (nulls first), then by archive and offset. Each task merges
    at most about ``range_rows`` captures. Empty archives produce no rows.
    """
    runs_df = staged(
        read_archive_files(spark, archive_dir).mapInArrow(
            _build_sorted_runs, from_arrow_schema(CAPTURE_SCHEMA)
        )
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(runs_df.count() / range_rows)
    )
    # Range boundaries are sampled, so materialize the merged partitions before relying on their partition ids.
    merged_df = staged(
        runs_df.repartitionByRange(num_partitions, *SORT_COLUMNS)
        .mapInArrow(_merge_range, from_arrow_schema(MERGED_SCHEMA))
        .withColumn("range", F.spark_partition_id())
    )
    return (
        merged_df.join(F.broadcast(_compute_range_offsets(merged_df)), "range")
        .withColumn("position", F.expr("position + captures_before"))
        .withColumn(
            "capture_number",
            F.expr("capture_number + if(url_key = open_key, open_captures, 0)"),
        )
        .select(*MERGED_SCHEMA.names)
    )


def _build_sorted_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for records in parse_archives(batches):
        captures = [
            record | {"url_key": url_key(record["url"]), "payload": None}
            for record in records
        ]
        run = pa.RecordBatch.from_pylist(captures, CAPTURE_SCHEMA)
        yield run.sort_by(
            [(name, "ascending") for name in SORT_COLUMNS], null_placement="at_start"
        )


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := list(filter(len, batches))):
        return
    captures = pa.Table.from_batches(non_empty_batches)
    columns = {name: captures[name] for name in SORT_COLUMNS}
    columns["captured_at"] = columns["captured_at"].cast(pa.int64())
    columns["page_id"] = columns["page_id"].fill_null(np.iinfo(np.int64).min)
    keys = list(
        zip(*(column.to_pylist() for column in columns.values()), range(len(captures)))
    )
    # Start a new run wherever the sort key decreases, so the merge does not depend on shuffle order.
    run_ends = [row for row in range(1, len(keys)) if keys[row] < keys[row - 1]]
    sort_indices = []
    capture_numbers = []
    prev_key = None
    for key, *_, row in merge_runs(
        [keys[start:end] for start, end in pairwise([0, *run_ends, len(keys)])]
    ):
        sort_indices.append(row)
        capture_numbers.append(capture_numbers[-1] + 1 if key == prev_key else 1)
        prev_key = key
    merged = captures.take(sort_indices).append_column(
        "position", pa.array(range(len(sort_indices)))
    )
    yield from merged.append_column(
        "capture_number", pa.array(capture_numbers)
    ).to_batches()


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each partition's row offset, the last URL key before it and that key's running capture count."""
    stats_df = merged_df.groupBy("range").agg(
        F.count("*"), F.max("url_key"), F.max_by("capture_number", "position")
    )
    offsets = []
    row_offset = 0
    prev_key = None
    prev_key_count = 0
    for partition_id, row_count, last_key, last_key_count in sorted(stats_df.collect()):
        offsets.append((partition_id, row_offset, prev_key, prev_key_count))
        row_offset += row_count
        prev_key, prev_key_count = last_key, last_key_count + (
            prev_key_count if last_key == prev_key else 0
        )
    schema = "range int, captures_before long, open_key string, open_captures long"
    return create_literal_df(merged_df.sparkSession, offsets, schema)
