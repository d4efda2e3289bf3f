"""Ticket volume and backlog reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day, truncate_to_week, day_of_week
from deskmart.functions.measures import (
    grand_total,
    is_high_priority,
    resolved_hours,
    sum_columns,
)
from deskmart.models.closes import with_next_close
from deskmart.models.tickets import external_tickets
from deskmart.operators.days import day_range_window, fill_gaps
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.sizes import estimate_task_count

# Inclusive upper bound, in days, of each open-ticket age band; older tickets fall into 'over_90'.
AGE_BANDS = {"up_to_7": 7, "8_to_30": 30, "31_to_90": 90}


def count_by_hour_of_week(timed_tickets: DataFrame) -> DataFrame:
    """Count external tickets in each of the week's 168 hours. Exact midnight means an unknown time and is excluded."""
    hourly_counts = checkpoint_rows(
        external_tickets(timed_tickets)
        .filter("created_ts != CAST(date(created_ts) AS TIMESTAMP_NTZ)")
        .groupBy(
            day_of_week("created_ts").alias("day_of_week"),
            F.hour("created_ts").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if(is_high_priority()).alias("high_priority_tickets"),
        )
    )
    hour_spine = timed_tickets.sparkSession.range(7 * 24, numPartitions=1)
    hour_spine = hour_spine.selectExpr(
        "int(id div 24) AS day_of_week", "int(id % 24) AS hour_of_day"
    )
    share = F.try_divide(
        F.col("ticket_count"), grand_total(hourly_counts, "ticket_count")
    )
    return (
        hour_spine.join(hourly_counts, hour_spine.columns, "left")
        .fillna(0)
        .withColumn("ticket_share", share)
    )


def compute_weekly_volume(daily_load: DataFrame) -> DataFrame:
    """Aggregate ``daily_load`` to gap-filled weeks per partner, with change, moving average and running total."""
    count_columns = ["ticket_count", "investor_tickets", "rm_tickets"]
    weekly_load = (
        daily_load.filter("day IS NOT NULL")
        .groupBy("partner_id", truncate_to_week("day").alias("day"))
        .agg(*sum_columns(count_columns))
    )
    partner_window = Window.partitionBy("partner_id").orderBy("day")
    return fill_gaps(weekly_load, ["partner_id"], count_columns, step_days=7).select(
        "partner_id",
        F.col("day").alias("week_start"),
        *count_columns,
        (F.col("ticket_count") - F.lag("ticket_count").over(partner_window)).alias(
            "week_change"
        ),
        F.avg("ticket_count")
        .over(partner_window.rowsBetween(-3, 0))
        .alias("avg_4_weeks"),
        F.sum("ticket_count").over(partner_window).alias("running_total"),
    )


def backlog(fact: DataFrame, run_date: date) -> DataFrame:
    """Compute each partner's end-of-day backlog as the running sum of opened minus resolved tickets.

    Status determines whether a ticket is resolved. The resolution date is clamped to no earlier than creation.
    """
    events_expr = """inline(array(
        struct(date(created_at) AS day, 1L AS opened, 0L AS ended),
        struct(if(is_resolved, date(greatest(created_at, resolved_at)), NULL) AS day, 0L AS opened, 1L AS ended)
    ))"""
    daily_counts = (
        fact.filter("created_at IS NOT NULL")
        .selectExpr("partner_id", events_expr)
        .filter(F.col("day") <= F.lit(run_date))
        .groupBy("partner_id", "day")
        .agg(*sum_columns(["opened", "ended"]))
    )
    open_count = F.sum(F.expr("opened - ended")).over(
        Window.partitionBy("partner_id").orderBy("day")
    )
    gap_filled_counts = fill_gaps(
        daily_counts, ["partner_id"], ["opened", "ended"], end=run_date
    )
    return gap_filled_counts.withColumn("backlog", open_count).withColumnRenamed(
        "day", "backlog_date"
    )


def compute_backlog_ageing(unresolved_tickets: DataFrame, run_date: date) -> DataFrame:
    """Count unresolved fact rows per partner, priority and age band, and identify each group's oldest ticket."""
    age = F.col("age")
    age_band = F.when(age.isNull(), "unknown")
    for band_name, max_age in AGE_BANDS.items():
        age_band = age_band.when(age <= max_age, band_name)
    return (
        unresolved_tickets.withColumn(
            "age", F.datediff(F.lit(run_date), truncate_to_day("created_at"))
        )
        .groupBy(
            "partner_id", "priority", age_band.otherwise("over_90").alias("age_band")
        )
        .agg(
            F.count("*").alias("open_tickets"),
            F.max("age").alias("oldest_days"),
            F.expr("min_by(ticket_id, struct(-age, ticket_id)) AS oldest_ticket_id"),
        )
    )


def build_kpi_cube(fact: DataFrame) -> DataFrame:
    """Aggregate support KPIs over all 16 grouping sets of month, partner type, requester type and priority.

    ``totalled`` is a grouping ID with a bit set per rolled-up dimension, which distinguishes subtotals from real nulls.
    Spark's ``cube`` would shuffle every requester once per grouping set for an exact distinct count. Repartitioning
    by requester first lets the grouping sets be aggregated within each partition. The partition count must scale
    with the fact table, or each task would have more groups than fit in memory.
    """
    dimensions = ["ticket_month", "partner_type", "requester_type", "priority"]
    measures = {
        "ticket_count": F.count("*"),
        "resolved_tickets": F.count_if("is_resolved"),
        "hours": F.sum(resolved_hours()),
        "timed": F.count(resolved_hours()),
    }
    num_grouping_sets = 2 ** len(dimensions)
    # Spark holds each group twice, as a partial and as a final aggregate.
    num_partitions = estimate_task_count(fact, growth=2 * num_grouping_sets)
    masked_dimensions = {
        name: F.expr(f"if(getbit(totalled, {bit}) = 0, {name}, NULL)")
        for bit, name in enumerate(dimensions[::-1])
    }
    return (
        fact.withColumn("ticket_month", truncate_to_day("ticket_month"))
        .groupBy("requester_email", *dimensions)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .repartition(num_partitions, "requester_email")
        .withColumn(
            "totalled", F.expr(f"explode(sequence(0, {num_grouping_sets - 1}))")
        )
        .withColumns(masked_dimensions)
        .groupBy("requester_email", "totalled", *dimensions)
        .agg(*sum_columns(measures))
        .groupBy("totalled", *dimensions)
        .agg(
            *sum_columns(["ticket_count", "resolved_tickets"]),
            F.count("requester_email").alias("requester_count"),
            F.expr("try_divide(sum(hours), sum(timed)) AS avg_resolution_hours"),
        )
    )


def detect_volume_spikes(
    daily_load: DataFrame,
    closes: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_tickets: int = 3,
) -> DataFrame:
    """Find the days in ``daily_load`` more than ``z_threshold`` standard deviations above the trailing mean.

    Days without tickets need no rows, as they add nothing to the sums. The comparison is scaled to integers, so
    rounding error never flags a day exactly on the threshold.
    """
    baseline_window = day_range_window(["partner_id"], -baseline_days, -1)
    ticket_count = F.col("ticket_count").cast("decimal(15, 0)")
    with_baseline = (
        daily_load.filter("partner_id IS NOT NULL AND day IS NOT NULL")
        .select(
            "partner_id",
            "day",
            "ticket_count",
            F.sum(ticket_count).over(baseline_window).alias("total"),
            F.sum(ticket_count * ticket_count).over(baseline_window).alias("squares"),
        )
        .fillna(0)
        .withColumn("excess", F.expr(f"{baseline_days} * ticket_count - total"))
        .withColumn("spread", F.expr(f"{baseline_days} * squares - total * total"))
    )
    spikes = with_baseline.filter(
        f"ticket_count >= {min_tickets} AND excess > 0 AND excess * excess > {z_threshold**2} * spread"
    )
    return with_next_close(spikes, closes).selectExpr(
        "partner_id",
        "day AS ticket_date",
        "ticket_count",
        f"double(total) / {baseline_days} AS baseline_mean",
        f"sqrt(spread) / {baseline_days} AS baseline_sd",
        "closes_in_runup > 0 AS before_close",
    )
