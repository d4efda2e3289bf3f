"""Data quality checks on the raw sources: unparseable dates, freshness and column profiling."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import timestamp_ntz_literal, whole_hours_between
from deskmart.functions.serials import serial_error_reason
from deskmart.functions.text import folded
from deskmart.operators.skew import find_hot_keys, with_split_counts
from deskmart.quality.verdict import CheckResult
from deskmart.sources.literal import create_literal_df
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.sizes import estimate_task_count

# Columns of each raw source that hold spreadsheet serial dates.
SERIAL_COLUMNS = {
    "tickets": ("created_at", "resolved_at"),
    "investors": ("created_at",),
    "fund_closes": ("scheduled_close_date",),
}
# Approximate ratio of a table's in-memory size to its file size when every value is its own aggregation group.
PROFILE_GROWTH = 16


def find_unparseable_serials(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-empty serial dates in raw ``sources`` that staging converts to null, once per row and column."""
    unpivoted_dfs = [
        raw_df.selectExpr(
            f"'{source}' AS source_table", f"string({raw_df.columns[0]}) AS row_id", "*"
        ).unpivot(
            ["source_table", "row_id"],
            list(SERIAL_COLUMNS[source]),
            "column_name",
            "raw_value",
        )
        for source, raw_df in sources.items()
    ]
    checked_serials = reduce(DataFrame.unionByName, unpivoted_dfs).select(
        "source_table",
        "column_name",
        "row_id",
        "raw_value",
        serial_error_reason("raw_value").alias("problem"),
    )
    return checked_serials.filter("problem IS NOT NULL").distinct()


def check_serials(unparseable_serials: DataFrame) -> CheckResult:
    """Return a check result that passes if ``find_unparseable_serials`` returned no rows."""
    counts = (
        unparseable_serials.groupBy("source_table", "column_name").count().collect()
    )
    problems = sorted(
        f"{source}.{column} is unreadable in {row_count} rows"
        for source, column, row_count in counts
    )
    return CheckResult("serial date check", unparseable_serials, tuple(problems))


def check_freshness(
    load_times: Mapping[str, DataFrame],
    check_time: datetime,
    warn_after_hours: int,
    error_after_hours: int,
) -> CheckResult:
    """Classify each source as 'pass', 'warn' or 'error' by the age of its latest row. Only 'error' fails the check.

    ``load_times`` holds one timestamp column per source. Timestamps after ``check_time`` are ignored so that a
    mistyped date cannot mask a stale export.
    """
    check_ts = timestamp_ntz_literal(check_time)
    latest_loads = [
        timestamps.toDF("loaded_at")
        .filter(F.col("loaded_at") <= check_ts)
        .agg(F.lit(source).alias("source_table"), F.max("loaded_at").alias("newest_at"))
        for source, timestamps in load_times.items()
    ]
    age = F.col("age_hours")
    status = (
        F.when(age <= warn_after_hours, "pass")
        .when(age <= error_after_hours, "warn")
        .otherwise("error")
    )
    freshness = checkpoint_rows(
        reduce(DataFrame.unionByName, latest_loads)
        .withColumn("age_hours", whole_hours_between(F.col("newest_at"), check_ts))
        .withColumn("freshness", status)
    )
    stale_sources = freshness.filter("freshness = 'error'").collect()
    problems = sorted(
        f"{row.source_table} was last loaded {row.newest_at or 'never'}"
        for row in stale_sources
    )
    return CheckResult("freshness check", freshness, tuple(problems))


def profile_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each source column: null and blank counts, maximum length, and raw and normalised distinct counts.

    All columns share one chain of increasingly coarse aggregations: cells, values, normalised values, columns. One
    shuffle co-locates the variants of each value, using enough partitions to bound the number of values per task.
    """
    source_columns = [
        (source, name) for source, raw_df in sources.items() for name in raw_df.columns
    ]

    def unpivot_source(source: str) -> DataFrame:
        columns = sources[source].columns
        stack_args = ", ".join(
            f"{source_columns.index((source, name))}, string({name})"
            for name in columns
        )
        return sources[source].selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_number, value)"
        )

    cells = reduce(DataFrame.unionByName, map(unpivot_source, sources))
    value_counts = (
        _preaggregate_hot_values(cells)
        .repartition(
            estimate_task_count(cells, PROFILE_GROWTH), "column_number", folded("value")
        )
        .withColumn("folded", folded("value"))
        .groupBy("column_number", "folded", "value")
        .agg(F.sum("cells").alias("cells"))
    )
    normalised_counts = value_counts.groupBy("column_number", "folded").agg(
        F.sum("cells").alias("cells"),
        F.count("value").alias("spellings"),
        F.max(F.length("value")).alias("max_length"),
    )
    count_exprs = {
        "row_count": "sum(cells)",
        "null_count": "sum(cells) FILTER (WHERE folded IS NULL)",
        "blank_count": "sum(cells) FILTER (WHERE folded = '')",
        "distinct_count": "sum(spellings)",
        "folded_distinct_count": "count(folded)",
    }
    profile = normalised_counts.groupBy("column_number").agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
        F.max("max_length").alias("max_length"),
    )
    # An empty source has no cells, but its columns must still be reported.
    all_columns = create_literal_df(
        profile.sparkSession,
        ((index, *source_column) for index, source_column in enumerate(source_columns)),
        "column_number int, source_table string, column_name string",
    )
    return (
        all_columns.join(profile, "column_number", "left")
        .drop("column_number")
        .fillna(0, list(count_exprs))
    )


def _preaggregate_hot_values(cells: DataFrame) -> DataFrame:
    """Pre-aggregate each hot value into one row with a ``cells`` count to avoid skew. Other rows get a count of 1.

    Map-side aggregation of all values would make each task hold every distinct value of its input files in memory.
    """
    unit_counts = cells.withColumn("cells", F.expr("1L"))
    hot_keys = find_hot_keys(cells, cells.columns)
    if hot_keys is None:
        return unit_counts
    flagged_cells = with_split_counts(unit_counts, cells.columns, hot_keys)
    hot_counts = (
        flagged_cells.filter("_pieces > 1")
        .groupBy(*cells.columns)
        .agg(F.sum("cells").alias("cells"))
    )
    return flagged_cells.filter("_pieces = 1").drop("_pieces").unionByName(hot_counts)
