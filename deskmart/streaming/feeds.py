"""Streaming file sources and exactly-once table sinks."""

import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from deskmart.operators.skew import find_hot_keys
from deskmart.session import AQE_ENABLED_KEY, session_settings
from deskmart.sources.raw import SCHEMAS
from deskmart.storage import files
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.sizes import get_input_bytes, is_small
from deskmart.storage.tables import Table

ROW_ID_COLUMNS = {"tickets": "ticket_id", "ticket_updates": "update_id"}
MIN_BATCHES = 3
MAX_BATCH_BYTES = 128 * 1024**3
SMALL_STATE_PARTITIONS = 4

# Rows can arrive months late, so state cannot be expired with a watermark. RocksDB keeps state on disk instead of
# the heap, and with changelog checkpointing each batch uploads only the keys that it changed.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Queries start one at a time, so that none mistakes another's overrides for the session's original settings.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A stream of raw source rows, with ``row_id`` as the deduplication key.

    ``state_partitions`` overrides the session's number of shuffle partitions for the stream.
    """

    rows: DataFrame
    row_id: str
    has_much_copied_rows: bool = False
    state_partitions: int | None = None

    def first_arrivals(self, df: DataFrame) -> DataFrame:
        """Deduplicate a stream derived from this feed, keeping the first row per ID. The state holds all seen IDs."""
        if self.has_much_copied_rows:
            df = _pre_deduplicate(df, self.row_id)
        return df.dropDuplicates([self.row_id])


def _pre_deduplicate(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate within each Arrow batch, since ``dropDuplicates`` on a stream shuffles all of a key's rows to one task.

    This reduces skew without affecting the result, so it can be enabled or disabled between runs.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def read_feed(
    spark: SparkSession, source: str, path: str, is_trial: bool = False
) -> Feed:
    """Stream a Parquet file, or a growing flat or partitioned directory, from ``path`` with the schema of ``source``.

    Each file is read once, regardless of age. A backlog is split into several batches to limit the work lost on failure.
    A trial run is never resumed with more data, so a small one needs only a few state partitions.
    """
    id_column = ROW_ID_COLUMNS[source]
    schema = StructType.fromDDL(SCHEMAS[source])
    path = files.qualify_path(spark, path)
    has_partition_columns = not set(schema.names).isdisjoint(
        _discover_partition_columns(spark, path)
    )
    static_df = spark.read.schema(schema).parquet(
        path, recursiveFileLookup=not has_partition_columns
    )
    reader = spark.readStream.schema(static_df.schema).options(
        recursiveFileLookup=not has_partition_columns,
        maxBytesPerTrigger=min(
            max(get_input_bytes(static_df) // MIN_BATCHES, 1), MAX_BATCH_BYTES
        ),
        maxFileAge="36500d",
    )
    # Passing the path as a glob pattern allows it to be a single file and to change between runs.
    parent, name = path.rsplit("/", 1)
    return Feed(
        reader.parquet(
            path if has_partition_columns else f"{parent}/{{{name}}}"
        ).select(*schema.names),
        id_column,
        has_much_copied_rows=find_hot_keys(static_df, [id_column]) is not None,
        state_partitions=(
            SMALL_STATE_PARTITIONS if is_trial and is_small(static_df) else None
        ),
    )


def _discover_partition_columns(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the partition columns found in the directory names under ``path``, outermost first."""
    while partition_dirs := files.glob_paths(spark, f"{path}/*=*"):
        path = partition_dirs[0]
        yield path.rsplit("/", 1)[1].split("=")[0]


def build_table_writer(
    stream: DataFrame,
    table: Table,
    apply_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``apply_batch(batch_df, batch_name)``, which must write to ``table`` last.

    On restart, Spark replays an interrupted micro-batch with the same rows and name. Tables skip batches
    that they have already applied, which gives exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the full batch exactly once, which commits the stream's state.
        batch_df = checkpoint_rows(batch_df)
        # Stateful streams disable AQE, but the remaining work is ordinary batch processing.
        with session_settings(
            batch_df.sparkSession,
            {AQE_ENABLED_KEY: table.spark.conf.get(AQE_ENABLED_KEY)},
        ):
            apply_batch(batch_df, f"stream_{batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.path}/stream_checkpoint")


def run_available_now(feed: Feed, writer: DataStreamWriter) -> None:
    """Process the files that have arrived in a feed since the last run, then stop."""
    spark = feed.rows.sparkSession
    settings = {
        key: value
        for key, value in STATE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    if feed.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(feed.state_partitions)
    # A streaming query copies the session settings when it starts, so they can be restored right afterwards.
    with _QUERY_START_LOCK, session_settings(spark, settings):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
