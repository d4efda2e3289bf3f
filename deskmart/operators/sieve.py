"""Bloom filter prefiltering, to avoid shuffling rows that a transform cannot affect.

The relevant keys are hashed into a bounded-size Bloom filter, which is broadcast (Bloom, "Space/Time Trade-offs in
Hash Coding with Allowable Errors", 1970). It matches every row with one of those keys, including null, plus a few
false positives. The exact operation runs afterwards, so the filter affects only data movement, never the result.

Inputs are read more than once and must be deterministic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.operators.skew import key_hash
from deskmart.storage.sizes import MAX_BROADCAST_ROWS, is_small

Transform = Callable[[DataFrame], DataFrame]

# The low 18 bits of the key hash select three bits within a word; the remaining bits select the word.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)
_BLOOM_WORD_INDEX_SQL = f"pmod(shiftright(_hash, 18), {MAX_BROADCAST_ROWS})"


def bloom_filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows matching ``keys`` on its columns, plus all rows of any false-positive keys."""
    return (
        df
        if is_small(df)
        else _with_bloom_match_flag(df, keys).filter("_caught").drop("_caught")
    )


def transform_matching_keys(
    df: DataFrame, keys: DataFrame, transform: Transform
) -> DataFrame:
    """Apply ``transform``, which must leave rows not matching ``keys`` unchanged. Most of those rows bypass it."""
    if is_small(df):
        return transform(df)
    flagged = _with_bloom_match_flag(df, keys)
    return transform(flagged.filter("_caught").drop("_caught")).unionByName(
        flagged.filter("NOT _caught").drop("_caught")
    )


def transform_duplicate_keys(
    df: DataFrame,
    by: Sequence[str],
    transform: Transform,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform``, which must leave rows with a unique key unchanged. For most, only the key is shuffled.

    Pass ``key_counts``, with the precomputed ``count`` of each duplicate key, to avoid a scan.
    """
    key_counts = df.groupBy(*by).count() if key_counts is None else key_counts
    return transform_matching_keys(
        df, key_counts.filter("count > 1").select(*by), transform
    )


def _with_bloom_match_flag(df: DataFrame, keys: DataFrame) -> DataFrame:
    def with_bit_positions(input_df: DataFrame) -> DataFrame:
        hashed = input_df.withColumn("_hash", key_hash(keys.columns))
        return hashed.withColumns(
            {"_word": F.expr(_BLOOM_WORD_INDEX_SQL), "_mask": F.expr(_BLOOM_MASK_SQL)}
        )

    bloom_filter = (
        with_bit_positions(keys).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))
    )
    joined = with_bit_positions(df).join(F.broadcast(bloom_filter), "_word", "left")
    return joined.selectExpr(
        *df.columns, "coalesce(_bits, 0L) & _mask = _mask AS _caught"
    )
