"""Skew-aware many-to-one joins that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.operators.skew import (
    find_hot_keys,
    find_hot_keys_per_key_set,
    with_split_counts,
)
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.sizes import (
    can_broadcast,
    is_small,
    get_shuffle_partitions,
    estimate_task_count,
)

# A join task reads this many times less input than a scan task, because it sorts both before and after the join.
JOIN_GROWTH = 6


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Checkpoint a lookup unless broadcastable, so the join is planned on its actual size, not its source files'."""
    return lookup if can_broadcast(lookup) else checkpoint_rows(lookup)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    is_partitioned: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per join key, or at most a few.

    A small lookup is broadcast. If only ``rows`` is small, such as an incremental batch, its keys are
    broadcast to prefilter the lookup. Otherwise both sides are shuffled and the hot keys of ``rows``,
    including null, are salted; only the lookup rows for those keys are replicated.

    Args:
        spread_by: columns that vary within a join key. The salt is their hash rather than a random
            number, so partitioning is deterministic across task retries.
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        keys_like: a DataFrame with a similar key distribution to ``rows`` that is cheaper to sample.
        is_partitioned: whether ``lookup`` is already partitioned by ``on``. Salting would reshuffle it, so
            the lookup rows for the hot keys (at most four keys per partition) are broadcast instead.
    """
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    if can_broadcast(rows):
        filtered_lookup = lookup.join(
            F.broadcast(rows.select(*on).distinct()), list(on), "left_semi"
        )
        return rows.join(filtered_lookup, list(on), how)
    # Spark's built-in skew join optimisation only applies when both sides are shuffled.
    hot_keys = find_hot_keys(
        rows if keys_like is None else keys_like, on, even_if_small=is_partitioned
    )
    if is_partitioned and hot_keys is not None:
        return _split_join_hot_keys(rows, lookup, on, how, hot_keys)
    rows, lookup, join_keys = _salt_join_inputs(rows, lookup, on, spread_by, hot_keys)
    return rows.join(lookup, join_keys, how).drop("_salt")


def distinct_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], id_column: str
) -> DataFrame:
    """Perform a left ``lookup_join`` and drop exact duplicates, identified by ``id_column``.

    Duplicates have the same join key and salt, so deduplication can reuse the join's shuffle. If any row
    has too many duplicates for one task, the input is deduplicated first.
    """
    if is_small(rows) or can_broadcast(lookup):
        return lookup_join(rows.dropDuplicates([id_column]), lookup, on, [id_column])
    num_tasks = estimate_task_count(rows, JOIN_GROWTH)
    hot_keys, hot_ids = find_hot_keys_per_key_set(rows, [on, [id_column]])
    if hot_ids is not None:
        rows = rows.dropDuplicates([id_column])
    rows, lookup, join_keys = _salt_join_inputs(rows, lookup, on, [id_column], hot_keys)
    needs_more_tasks = num_tasks > get_shuffle_partitions(rows.sparkSession)
    repartitioned = (
        rows.repartition(num_tasks, *join_keys)
        if needs_more_tasks
        else rows.repartition(*join_keys)
    )
    deduplicated = repartitioned.dropDuplicates([*join_keys, id_column])
    return deduplicated.join(lookup, join_keys, "left").drop("_salt")


def _split_join_hot_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Use a broadcast join for rows with hot keys, and shuffle only the remaining rows."""
    with_splits = with_split_counts(rows, on, hot_keys)
    hot_lookup = (
        with_split_counts(lookup, on, hot_keys).filter("_pieces > 1").drop("_pieces")
    )
    hot_joined = (
        with_splits.filter("_pieces > 1")
        .drop("_pieces")
        .join(F.broadcast(hot_lookup), list(on), how)
    )
    non_hot_joined = (
        with_splits.filter("_pieces = 1").drop("_pieces").join(lookup, list(on), how)
    )
    return non_hot_joined.unionByName(hot_joined)


def _salt_join_inputs(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    hot_keys: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, with ``_salt`` added if there are hot keys."""
    if hot_keys is None:
        return rows, lookup, list(on)
    salt = F.pmod(F.xxhash64(*spread_by), "_pieces")
    all_salts = F.expr("explode(sequence(0L, _pieces - 1))")
    return (
        with_split_counts(rows, on, hot_keys).withColumn("_salt", salt).drop("_pieces"),
        with_split_counts(lookup, on, hot_keys)
        .withColumn("_salt", all_salts)
        .drop("_pieces"),
        [*on, "_salt"],
    )
