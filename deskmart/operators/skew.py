"""Data skew detection: find hot keys, which have too many rows for a single task."""

from collections.abc import Sequence
from contextlib import suppress

from pyarrow.compute import field
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.measures import grand_total
from deskmart.storage.sizes import is_small, get_shuffle_partitions

# Session config: the fraction of rows sampled for hot key detection.
SAMPLE_FRACTION_KEY = "spark.deskmart.hotKeySampleFraction"
DEFAULT_SAMPLE_FRACTION = "0.01"
# Keys with fewer sampled rows than this are never considered hot, regardless of sample size.
MIN_SAMPLED_ROWS = 10
# The hot key threshold and the target split size, as fractions of an average shuffle partition.
HOT_KEY_PARTITION_SHARE = 1 / 4
SPLIT_PARTITION_SHARE = 1 / 16


def _get_sample_fraction(spark: SparkSession) -> float:
    setting = spark.conf.get(SAMPLE_FRACTION_KEY, DEFAULT_SAMPLE_FRACTION)
    with suppress(ValueError):
        if 0 < float(setting) <= 1:
            return float(setting)
    raise ValueError(
        f"{SAMPLE_FRACTION_KEY} must be above 0 and at most 1, not {setting!r}."
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns as strings, so equal values of different integer widths have the same hash."""
    return F.xxhash64(F.lit(0), *(F.col(key).cast("string") for key in keys))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], even_if_small: bool = False
) -> DataFrame | None:
    """Return each hot key's ``_key_hash`` and split count (``_pieces``), or None if there are no hot keys.

    Frequencies are estimated from a sample; they affect only partitioning, never query results.
    Small inputs are skipped unless ``even_if_small`` is set.
    """
    return find_hot_keys_per_key_set(rows, [keys], even_if_small)[0]


def find_hot_keys_per_key_set(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], even_if_small: bool = False
) -> list[DataFrame | None]:
    """Find hot keys for several sets of key columns in one pass. See ``find_hot_keys``.

    The size threshold limits each set to four hot keys per shuffle partition, regardless of the data. They
    are collected to the driver because both sides of a join must see the same list.
    """
    spark = rows.sparkSession
    fraction = _get_sample_fraction(spark)
    if is_small(rows) and not even_if_small:
        return [None] * len(key_sets)
    hashes = F.posexplode(F.array(*map(key_hash, key_sets))).alias(
        "key_set", "_key_hash"
    )
    key_counts = (
        rows.sample(fraction, seed=0)
        .select(hashes)
        .groupBy("key_set", "_key_hash")
        .count()
    )
    avg_partition_rows = (
        grand_total(key_counts, "count") / len(key_sets) / get_shuffle_partitions(spark)
    )
    all_hot_keys = (
        key_counts.withColumn("share", F.col("count") / avg_partition_rows)
        .filter(f"share > {HOT_KEY_PARTITION_SHARE} AND count >= {MIN_SAMPLED_ROWS}")
        .withColumn("_pieces", F.ceil(F.col("share") / SPLIT_PARTITION_SHARE))
        .toArrow()
    )
    tables = (
        all_hot_keys.filter(field("key_set") == i).select(["_key_hash", "_pieces"])
        for i in range(len(key_sets))
    )
    return [
        spark.createDataFrame(hot_keys) if hot_keys.num_rows else None
        for hot_keys in tables
    ]


def with_split_counts(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add the split count ``_pieces`` from the result of ``find_hot_keys``, defaulting to 1 for other keys."""
    joined = rows.withColumn("_key_hash", key_hash(keys)).join(
        F.broadcast(hot_keys), "_key_hash", "left"
    )
    return joined.withColumn("_pieces", F.expr("coalesce(_pieces, 1)")).drop(
        "_key_hash"
    )
