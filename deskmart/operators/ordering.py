"""Skew-aware window operations: top-N rows per group, lag values and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.measures import sum_columns
from deskmart.operators.skew import find_hot_keys, with_split_counts
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.sizes import is_small


def top_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark pushes a ``row_number`` limit down to each input partition before the shuffle, so the task for
    a hot group receives at most ``limit`` of its rows per input partition.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(f"{rank_column} <= {limit}")


def best_row(
    df: DataFrame, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order``."""
    return top_rows(df, by, order, 1, "_place").drop("_place")


def with_lag_and_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_<column>`` (lag) and ``running_<column>`` (cumulative sum) within each ordered group.

    ``order`` is ascending and must be unique within a group; ``running`` columns must be bigint.

    A plain window sorts each group in a single task, so hot groups are range-partitioned into slices that
    are processed in parallel. Each slice after the first starts with a carry-over row holding the preceding
    row's values and the cumulative totals. Carry-over rows are dropped from the result.
    """
    sliced = _split_hot_groups(df, by, order, previous, running)
    window = Window.partitionBy(*by, "_slice").orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windowed = sliced.select(
        "*",
        *(
            F.lag(column).over(window).alias(f"previous_{column}")
            for column in previous
        ),
        *(
            F.sum(f"_add_{column}").over(running_window).alias(f"running_{column}")
            for column in running
        ),
    )
    temp_columns = ["_slice", "_stand_in", *(f"_add_{column}" for column in running)]
    return windowed.filter("NOT _stand_in").drop(*temp_columns)


def _split_hot_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
    running: Sequence[str],
) -> DataFrame:
    increment_columns = {f"_add_{column}": column for column in running}
    df = df.selectExpr(
        "*",
        "0 AS _slice",
        "false AS _stand_in",
        *(f"{column} AS {name}" for name, column in increment_columns.items()),
    )
    if is_small(df):
        return df
    df = checkpoint_rows(df)
    hot_keys = find_hot_keys(df, by)
    if hot_keys is None:
        return df
    with_splits = with_split_counts(df, by, hot_keys)
    # Range boundaries are sampled, so checkpoint to keep the slice IDs stable.
    hot_rows = checkpoint_rows(
        with_splits.filter("_pieces > 1")
        .repartitionByRange(*by, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    carry_over_columns = list(dict.fromkeys([*order, *previous]))
    slice_window = Window.partitionBy(*by).orderBy("_slice")
    carry_over_rows = (
        hot_rows.groupBy(*by, "_slice")
        .agg(
            F.max(F.struct(*carry_over_columns)).alias("_last"),
            *sum_columns(increment_columns),
        )
        .select(
            *by,
            "_last.*",
            *(F.sum(name).over(slice_window).alias(name) for name in increment_columns),
            F.lead("_slice").over(slice_window).alias("_slice"),
            F.lit(True).alias("_stand_in"),
        )
    )
    non_hot_rows = with_splits.filter("_pieces = 1")
    return (
        non_hot_rows.unionByName(hot_rows)
        .drop("_pieces")
        .unionByName(carry_over_rows, allowMissingColumns=True)
    )
