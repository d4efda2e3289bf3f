"""Operators for daily time series.

Inputs are pre-aggregated to daily grain. This bounds each window partition by the number of calendar
days, regardless of the group's ticket count, and avoids range joins.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from deskmart.functions.measures import sum_columns

BLOCK_DAYS = 365


class DayRange(NamedTuple):
    """A measure summed from ``first`` through ``last`` days after an anchor date; negative offsets precede it."""

    measure: str
    first: int
    last: int


def build_date_spine(spark: SparkSession, first_day: date, num_days: int) -> DataFrame:
    """Return one row per ``day`` for ``num_days`` consecutive days starting at ``first_day``."""
    return spark.range(num_days, numPartitions=1).select(
        F.date_add(F.lit(first_day), F.expr("int(id)")).alias("day")
    )


def day_range_window(
    by: Sequence[str], start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a per-group range window from ``start_offset`` to ``end_offset`` days after the current row's ``day``."""
    return (
        Window.partitionBy(*by)
        .orderBy(F.unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def sum_over_day_ranges(
    anchors: DataFrame,
    daily: DataFrame,
    by: Sequence[str],
    ranges: Mapping[str, DayRange],
) -> DataFrame:
    """Sum ``daily`` measures over ranges around each distinct (``by``, day) in ``anchors``, ignoring null days.

    ``ranges`` is keyed by output column name. An empty range sums to 0. Dates are partitioned into blocks, each
    padded with the neighbouring days its ranges need, so even a single series is processed in parallel.
    """
    measures = list(dict.fromkeys(day_range.measure for day_range in ranges.values()))
    min_offset = min(0, *(day_range.first for day_range in ranges.values()))
    max_offset = max(0, *(day_range.last for day_range in ranges.values()))

    def get_block_id(days_earlier: int) -> Column:
        return F.floor((F.col("_day_number") - days_earlier) / BLOCK_DAYS)

    anchor_days = anchors.selectExpr(
        *by, "day", *(f"0L AS {name}" for name in measures), "true AS _anchor"
    )
    series = (
        daily.selectExpr(*by, "day", *measures, "false AS _anchor")
        .unionByName(anchor_days)
        .filter("day IS NOT NULL")
        .groupBy(*by, "day")
        .agg(F.max("_anchor").alias("_anchor"), *sum_columns(measures))
        .withColumn("_day_number", F.unix_date("day"))
        .withColumn(
            "_block",
            F.explode(F.sequence(get_block_id(max_offset), get_block_id(min_offset))),
        )
    )
    window = Window.partitionBy(*by, "_block").orderBy("_day_number")
    totals = [
        F.sum(measure).over(window.rangeBetween(start_offset, end_offset)).alias(name)
        for name, (measure, start_offset, end_offset) in ranges.items()
    ]
    is_block_anchor = F.col("_anchor") & (F.col("_block") == get_block_id(0))
    anchor_totals = series.select(
        *by, "day", is_block_anchor.alias("_wanted"), *totals
    ).filter("_wanted")
    return anchor_totals.drop("_wanted").fillna(0, list(ranges))


def fill_gaps(
    series: DataFrame,
    by: Sequence[str],
    count_columns: Sequence[str],
    step_days: int = 1,
    end: date | None = None,
) -> DataFrame:
    """Zero-fill the missing periods of each group, from its first ``day`` to its last, or to ``end`` if given.

    ``series`` must have one row per group and day, with no rows after ``end``.
    """
    next_day = F.lead("day").over(Window.partitionBy(*by).orderBy("day"))
    fill_end = F.coalesce(
        F.date_sub(next_day, step_days), F.lit(end) if end else F.col("day")
    )
    return (
        series.withColumn("_span", F.datediff(fill_end, "day"))
        .withColumn("_offset", F.expr(f"explode(sequence(0, _span, {step_days}))"))
        .selectExpr(
            *by,
            "date_add(day, _offset) AS day",
            *(f"if(_offset = 0, {column}, 0) AS {column}" for column in count_columns),
        )
    )


def assign_run_ids(
    spans: DataFrame,
    by: Sequence[str],
    max_gap: int,
    start_column: str = "day",
    end_column: str = "day",
) -> DataFrame:
    """Add a ``run`` ID shared by a group's consecutive spans at most ``max_gap`` days apart (gaps and islands).

    Each span covers ``start_column`` through ``end_column``; spans may overlap or be nested.
    """
    window = Window.partitionBy(*by).orderBy(start_column)
    previous_max_end: Column = F.max(end_column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_run = F.when(
        F.datediff(start_column, previous_max_end) <= max_gap, 0
    ).otherwise(1)
    flagged = spans.withColumn("_starts_run", starts_run)
    return flagged.withColumn("run", F.sum("_starts_run").over(window)).drop(
        "_starts_run"
    )


def merge_spans(
    spans: DataFrame, by: Sequence[str], max_gap: int, totals: Sequence[str]
) -> DataFrame:
    """Merge each group's ``first_day``..``last_day`` spans at most ``max_gap`` days apart, summing ``totals``."""
    last_day = F.max("last_day").alias("last_day")
    by_start = spans.groupBy(*by, "first_day").agg(last_day, *sum_columns(totals))
    return (
        assign_run_ids(by_start, by, max_gap, "first_day", "last_day")
        .groupBy(*by, "run")
        .agg(F.min("first_day").alias("first_day"), last_day, *sum_columns(totals))
        .drop("run")
    )
