"""Size estimates used to choose join strategies and storage layouts."""

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from deskmart.storage import files

# Session config: the maximum total size of input files for a DataFrame to count as small.
SMALL_INPUT_BYTES_KEY = "spark.deskmart.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = "16m"
# Files may be highly compressed, so broadcast candidates above this size also get a row count check.
SKIP_ROW_COUNT_BYTES = 3 * 1024**2
MAX_BROADCAST_ROWS = 1_000_000
# A table is partitioned once it exceeds this multiple of the small-input threshold.
PARTITIONING_FACTOR = 64
# The size Spark reports for an input with no statistics.
UNKNOWN_BYTES = 2**63 - 1
# Byte and file limits for a task that sorts its entire input. Rows are about eight times larger in memory.
SORTED_BYTES = 32 * 1024**2
MAX_FILES_PER_SORT_TASK = 256


def parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as '10485760b', '64MB' or '-1', into bytes."""
    match = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower())
    if match is None:
        raise ValueError(f"Not a size: {size!r}")
    return int(match[1]) * 1024 ** ["", "k", "m", "g", "t", "p"].index(match[2])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the files and checkpoints that ``rows`` reads, without running a Spark job.

    Spark's own estimate multiplies the sizes of join inputs, so it reports even tiny joins as large.
    """
    return sum(size for _source_hash, size in _iter_scan_sizes(rows))


def _iter_scan_sizes(rows: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield the semantic hash and size in bytes of each scan in the analyzed plan of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            yield leaf.semanticHash(), files.size_in_bytes(
                rows.sparkSession, leaf.rdd().getCheckpointFile().get()
            )
        else:
            yield leaf.semanticHash(), int(leaf.stats().sizeInBytes())


def _get_small_input_bytes(rows: DataFrame) -> int:
    return parse_bytes(
        rows.sparkSession.conf.get(SMALL_INPUT_BYTES_KEY, DEFAULT_SMALL_INPUT_BYTES)
    )


def estimate_task_count(rows: DataFrame, growth: int) -> int:
    """Estimate the task count for a step that expands ``rows`` by a factor of ``growth``, sizing tasks as for a scan.

    Spark sizes tasks by shuffle bytes, so it cannot account for data that expands after the shuffle.
    """
    spark = rows.sparkSession
    size = get_input_bytes(rows)
    if size >= UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    bytes_per_task = parse_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size * growth / bytes_per_task)
    )


def sorted_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that pack each scan task with as many files as it can sort without spilling."""
    bytes_per_task = min(
        SORTED_BYTES, parse_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(bytes_per_task),
        "spark.sql.files.openCostInBytes": str(
            bytes_per_task // MAX_FILES_PER_SORT_TASK
        ),
        "spark.sql.files.minPartitionNum": "1",
    }


def is_small(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` is small enough to fit in a single task."""
    return get_input_bytes(rows) <= _get_small_input_bytes(rows)


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small and within both the session's broadcast threshold and the row limit."""
    size = get_input_bytes(rows)
    broadcast_threshold = parse_bytes(
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if size > min(_get_small_input_bytes(rows), broadcast_threshold):
        return False
    return size <= SKIP_ROW_COUNT_BYTES or rows.count() <= MAX_BROADCAST_ROWS


def is_worth_partitioning(rows: DataFrame) -> bool:
    """Return whether ``rows`` is large enough to partition without producing only small files.

    An input that is scanned several times is counted once.
    """
    return sum(
        size for _source_hash, size in set(_iter_scan_sizes(rows))
    ) > PARTITIONING_FACTOR * _get_small_input_bytes(rows)
