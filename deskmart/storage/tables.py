"""Parquet tables with atomic replace and merge operations.

Plain ``overwrite`` deletes a table before writing the new data and cannot read the table it replaces. Instead,
each write goes to a new numbered directory and is committed once Spark writes the ``_SUCCESS`` marker::

    fct_tickets/commit=00000001-replace/            all rows
    fct_tickets/commit=00000002-merge-2026-01-02/   upserts and deletes from one batch
    fct_tickets/commit=00000003-fold/               affected partitions, rewritten by compaction

Tables are merge-on-read: a merge writes only its batch, and readers apply it to the base data. Changes are
compacted every few batches and at the end of a job, so that reads become plain scans again. No files are deleted
here; see ``superseded_folders``.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskmart.operators.joins import lookup_join
from deskmart.operators.ordering import best_row
from deskmart.operators.sieve import (
    Transform,
    transform_matching_keys,
    bloom_filter_by_keys,
)
from deskmart.session import session_settings
from deskmart.sources.literal import create_literal_df
from deskmart.storage import files
from deskmart.storage.partitions import Partitioning
from deskmart.storage.sizes import (
    can_broadcast,
    is_worth_partitioning,
    sorted_scan_settings,
)

MAX_PENDING_CHANGES = 8
# Used unless the session sets a codec. IDs and email addresses dominate a table and compress poorly with Snappy.
DEFAULT_CODEC = "zstd"
_FULL_COPIES = ("replace", "rewrite")
_CHANGES = ("merge", "append")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key and the partitioning to use once it is large."""

    namespace: str
    name: str
    ddl: str
    key: tuple[str, ...]
    partitioning: Partitioning | None = None

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the DDL."""
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()


class Commit(NamedTuple):
    """A single write to a table: its directory, sequence number, action and optional batch name."""

    folder: str
    number: int
    action: str
    batch: str = ""

    @classmethod
    def of(cls, commit_dir: str) -> "Commit":
        """Parse a commit from its directory path."""
        number, *rest = commit_dir.rsplit("/commit=", 1)[1].split("-", 2)
        return cls(commit_dir, int(number), *rest)


class Snapshot(NamedTuple):
    """A table's current files: base data in one directory (``whole``) or in ``partitions``, plus ``pending`` changes."""

    whole: str | None
    partitions: dict[str, str]
    pending: list[Commit]


class Table:
    """A stored table that supports concurrent readers but only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._commits())

    def applied_batches(self) -> set[str]:
        """Return the names of the batches applied since the last replace."""
        return {
            commit.batch for commit in self._commits(since=("replace",)) if commit.batch
        }

    def snapshot(self) -> Snapshot:
        """Return the current snapshot, resolving each partition to the latest commit that wrote it."""
        unpartitioned_dir = None
        partitions = {}
        pending = []
        for commit in self._commits(since=_FULL_COPIES):
            if commit.action in _CHANGES:
                pending.append(commit)
                continue
            if self.spec.partitioning:
                partitions |= self.spec.partitioning.folders_in(
                    self.spark, commit.folder
                )
            unpartitioned_dir = None if partitions else commit.folder
            pending = []
        return Snapshot(unpartitioned_dir, partitions, pending)

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty if the table has never been written."""
        snapshot = self.snapshot()
        return self._overlaid(self._settled(snapshot), snapshot)

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match the distinct keys in ``keys_df``, with partition pruning.

        The columns of ``keys_df`` must determine the partition and be immutable for a given primary key.
        """
        snapshot = self.snapshot()
        if snapshot.partitions:
            snapshot = _prune_partitions(
                snapshot, self.spec.partitioning.names_of(keys_df)
            )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            candidates = (
                rows if can_broadcast(keys_df) else bloom_filter_by_keys(rows, keys_df)
            )
            return lookup_join(
                candidates,
                keys_df,
                keys_df.columns,
                self.spec.key,
                "semi",
                keys_like=rows,
            )

        return self._with_changes(
            filter_by_keys(self._settled(snapshot)), snapshot, filter_by_keys
        )

    def read_as_built(self) -> DataFrame:
        """Read the table as of its last replace, ignoring later changes."""
        return self._read_folders([self._commits(since=("replace",))[0].folder])

    def read_batch(self, batch: str) -> DataFrame:
        """Read the changes written by one merge or append, with ``is_deleted`` marking deleted keys."""
        commits = [
            commit
            for commit in self._commits(since=("replace",))
            if commit.batch == batch
        ]
        return self._read_changes(commits).drop("commit_number")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` and reset its batch history."""
        self._write_full_copy(rows, "replace")

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, preserving its batch history and the ``read_as_built`` baseline."""
        self._write_full_copy(rows, "rewrite")

    def merge(
        self, upserts: DataFrame, deletes: DataFrame | None = None, batch: str = ""
    ) -> None:
        """Delete the keys in ``deletes``, then apply ``upserts`` by key, in one atomic commit.

        A named batch that has already been applied is skipped, so a restarted job can safely replay it.
        """
        changes = upserts.selectExpr(*self.spec.columns, "false AS is_deleted")
        if deletes is not None:
            tombstones = deletes.selectExpr(*self.spec.key, "true AS is_deleted")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write_changes(changes, "merge", batch)

    def append(self, rows: DataFrame, batch: str = "") -> None:
        """Append rows whose keys must not already be in the table. Cheaper to read and compact than a merge."""
        self._write_changes(
            rows.selectExpr(*self.spec.columns, "false AS is_deleted"), "append", batch
        )

    def compact(self) -> int:
        """Compact pending commits, rewriting only the affected partitions, and return the number of commits compacted."""
        snapshot = self.snapshot()
        if snapshot.pending and snapshot.partitions:
            affected_partitions = self._touched_partitions(snapshot)
            commit = self._next_commit(
                "rewrite"
                if affected_partitions >= snapshot.partitions.keys()
                else "fold"
            )
            # If all rows leave a partition, its empty directory supersedes the previous version.
            for name in affected_partitions & snapshot.partitions.keys():
                files.make_folder(self.spark, f"{commit.folder}/{name}")
            base_df = self._settled_by_partition(
                _prune_partitions(snapshot, affected_partitions)
            )
            rows = self._overlaid(base_df, snapshot, self.spec.partitioning.gathered)
            self._write(rows, commit, self.spec.partitioning)
        elif snapshot.pending:
            self.rewrite(self._overlaid(self._settled(snapshot), snapshot))
        return len(snapshot.pending)

    def superseded_folders(self) -> list[str]:
        """List the commit directories that are no longer referenced and that a retention policy may delete."""
        in_use = {
            partition_dir.rsplit("/", 1)[0]
            for partition_dir in self.snapshot().partitions.values()
        }
        in_use |= {commit.folder for commit in self._commits(since=_FULL_COPIES)[:1]}
        in_use |= {
            c.folder
            for c in self._commits(since=("replace",))
            if c.action in ("replace", *_CHANGES)
        }
        return [
            commit.folder for commit in self._commits() if commit.folder not in in_use
        ]

    def _commits(self, since: tuple[str, ...] = ()) -> list[Commit]:
        """List completed commits, starting from the latest one whose action is in ``since``, if any."""
        markers = files.glob_paths(self.spark, f"{self.path}/commit=*/_SUCCESS")
        commits = [Commit.of(marker.removesuffix("/_SUCCESS")) for marker in markers]
        return commits[
            max(
                (
                    index
                    for index, commit in enumerate(commits)
                    if commit.action in since
                ),
                default=0,
            ) :
        ]

    def _next_commit(self, action: str, batch: str = "") -> Commit:
        """Return the next commit. Numbers of incomplete commits are not reused, to avoid their partial output."""
        commit_dirs = files.glob_paths(self.spark, f"{self.path}/commit=*")
        number = (
            max((Commit.of(commit_dir).number for commit_dir in commit_dirs), default=0)
            + 1
        )
        return Commit.of(
            f"{self.path}/commit={number:08d}-{action}" + (f"-{batch}" if batch else "")
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.spec.ddl)
        reader = self.spark.read.schema(self.spec.ddl).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.spec.columns)

    def _read_changes(self, commits: list[Commit]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.spec.ddl}, is_deleted boolean, commit_number int"
        )
        return reader.parquet(*(commit.folder for commit in commits))

    def _by_key(self, base_df: DataFrame, changes: DataFrame, how: str) -> DataFrame:
        join_condition = " AND ".join(
            f"settled.{column} <=> changed.{column}" for column in self.spec.key
        )
        return base_df.alias("settled").join(
            changes.alias("changed"), F.expr(join_condition), how
        )

    def _settled(self, snapshot: Snapshot) -> DataFrame:
        return self._read_folders(
            [snapshot.whole] if snapshot.whole else list(snapshot.partitions.values())
        )

    def _settled_by_partition(self, snapshot: Snapshot) -> DataFrame:
        """Read the base data with no task spanning two partitions, so a rewrite compacts small files without a shuffle."""
        partition_dfs = [
            self._read_folders([partition_dir])
            for partition_dir in snapshot.partitions.values()
        ]
        return (
            reduce(DataFrame.union, partition_dfs)
            if partition_dfs
            else self._settled(snapshot)
        )

    def _overlaid(
        self,
        base_df: DataFrame,
        snapshot: Snapshot,
        rebalance: Transform = lambda rows: rows,
    ) -> DataFrame:
        """Apply pending changes to ``base_df``. When merging, rows with unchanged keys skip the join and the rebalance."""

        def apply_changes(rows: DataFrame) -> DataFrame:
            return rebalance(self._with_changes(rows, snapshot))

        if not _has_merges(snapshot):
            return apply_changes(base_df)
        changed_keys = self._read_changes(snapshot.pending).select(*self.spec.key)
        return transform_matching_keys(base_df, changed_keys, apply_changes)

    def _with_changes(
        self,
        rows: DataFrame,
        snapshot: Snapshot,
        filter_fn: Transform = lambda rows: rows,
    ) -> DataFrame:
        if snapshot.pending:
            changes = filter_fn(self._read_changes(snapshot.pending))
            if _has_merges(snapshot):
                rows = self._by_key(rows, changes, "left_anti")
                changes = best_row(
                    changes, self.spec.key, [F.desc("commit_number"), "is_deleted"]
                )
            rows = rows.unionByName(
                changes.filter("NOT is_deleted").selectExpr(*self.spec.columns)
            )
        return rows.selectExpr(*self.spec.columns)

    def _touched_partitions(self, snapshot: Snapshot) -> set[str]:
        """Return the names of the partitions for both the old and new versions of changed rows."""
        changes = self._read_changes(snapshot.pending)
        rows = changes.filter("NOT is_deleted").selectExpr(*self.spec.columns)
        if _has_merges(snapshot):
            candidates = bloom_filter_by_keys(
                self._settled(snapshot), changes.select(*self.spec.key)
            )
            rows = rows.unionByName(self._by_key(candidates, changes, "left_semi"))
        return self.spec.partitioning.names_of(rows)

    def _write_full_copy(self, rows: DataFrame, action: str) -> None:
        partitioning = (
            self.spec.partitioning
            if self.spec.partitioning and is_worth_partitioning(rows)
            else None
        )
        rows = rows.selectExpr(*self.spec.columns)
        if partitioning and partitioning.gathers_full_copies:
            rows = partitioning.gathered(rows)
        self._write(rows, self._next_commit(action), partitioning)

    def _write_changes(self, changes: DataFrame, action: str, batch: str) -> None:
        if batch not in self.applied_batches():
            commit = self._next_commit(action, batch)
            self._write(
                changes.withColumn("commit_number", F.lit(commit.number)), commit
            )
        if len(self.snapshot().pending) >= MAX_PENDING_CHANGES:
            self.compact()

    def _write(
        self, rows: DataFrame, commit: Commit, partitioning: Partitioning | None = None
    ) -> None:
        for field in self.spec.schema:
            if rows.schema[field.name].dataType != field.dataType:
                raise TypeError(
                    f"{self.spec.name}.{field.name} must be {field.dataType.simpleString()}"
                )
        writer = partitioning.writer(rows) if partitioning else rows.write
        writer.option(
            "compression",
            self.spark.conf.get("spark.sql.parquet.compression.codec", None)
            or DEFAULT_CODEC,
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        # In a partitioned write, each task first sorts its rows by the partition column.
        with session_settings(
            self.spark, sorted_scan_settings(self.spark) if partitioning else {}
        ):
            writer.parquet(commit.folder, mode="append")


def _has_merges(snapshot: Snapshot) -> bool:
    return any(commit.action == "merge" for commit in snapshot.pending)


def _prune_partitions(snapshot: Snapshot, names: set[str]) -> Snapshot:
    return snapshot._replace(
        partitions={
            name: path for name, path in snapshot.partitions.items() if name in names
        }
    )
