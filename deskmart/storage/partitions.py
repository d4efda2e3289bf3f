"""Partitioning schemes for large tables, so that reads and rewrites can skip most partitions."""

from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from deskmart.storage import files

# Spark's placeholder for null in a partition directory name.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
KEY_BUCKETS = 64


class Partitioning(NamedTuple):
    """A partition column and its SQL expression: either a table column or a bucket derived from one.

    ``gathers_full_copies`` controls whether full writes shuffle the whole table to produce fewer, larger files.
    """

    column: str
    expression: str
    gathers_full_copies: bool = True

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that a small partition goes to one task and a large one is split across many."""
        return (
            df.withColumn("_partition", F.expr(self.expression))
            .hint("rebalance", "_partition")
            .drop("_partition")
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer. Each task writes one file per partition that it has rows for."""
        return df.withColumn(self.column, F.expr(self.expression)).write.partitionBy(
            self.column
        )

    def names_of(self, df: DataFrame) -> set[str]:
        """Collect the partition directory names for ``df``. The result is bounded by the number of months or buckets."""
        values = (
            row[0]
            for row in df.selectExpr(f"string({self.expression})").distinct().collect()
        )
        return {
            f"{self.column}={NULL_PARTITION_VALUE if value is None else quote(value, safe=' ')}"
            for value in values
        }

    def folders_in(self, spark: SparkSession, base_path: str) -> dict[str, str]:
        """Return the partition paths under ``base_path``, keyed by directory name."""
        return {
            path.rsplit("/", 1)[1]: path
            for path in files.glob_paths(spark, f"{base_path}/{self.column}=*")
        }

    def value_of(self, partition_name: str) -> str:
        """Extract the partition value from a directory name, unescaped as the catalog expects."""
        return unquote(partition_name.removeprefix(f"{self.column}="))


# Fact rows are so wide that rebalancing them would shuffle twice as much data as attribution does.
BY_MONTH = Partitioning("ticket_month", "ticket_month", gathers_full_copies=False)
# Consecutive IDs share a bucket because updates concentrate on recent tickets. Rebalancing the tickets would move
# four times as much data as writing them does.
BY_TICKET = Partitioning(
    "key_bucket",
    f"pmod(xxhash64(ticket_id div 16384), {KEY_BUCKETS})",
    gathers_full_copies=False,
)
BY_ADDRESS = Partitioning(
    "key_bucket", f"pmod(xxhash64(requester_email), {KEY_BUCKETS})"
)
