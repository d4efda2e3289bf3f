"""Ticket resolution time reports.

Durations are whole days, so the distributions are computed from counts per duration. This avoids sorting
individual tickets and bounds each window partition by the number of distinct durations.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day, timestamp_ntz_literal

PERCENTILES = (50, 90, 99)


def compute_mean_hours_by_partner(fact: DataFrame) -> DataFrame:
    """Compute the mean resolution time of each partner's resolved tickets, slowest first."""
    mean_hours = F.round(F.avg("resolution_time_hours"), 1).alias("avg_resolution_hrs")
    partner_means = fact.filter("is_resolved").groupBy("partner_name").agg(mean_hours)
    return partner_means.orderBy(
        F.desc_nulls_first("avg_resolution_hrs"), "partner_name"
    )


def compute_exact_percentiles(fact: DataFrame) -> DataFrame:
    """Compute nearest-rank percentiles of resolution time per partner and priority."""
    group_window = Window.partitionBy("partner_id", "priority")
    return (
        fact.filter("is_resolved AND resolution_time_hours >= 0")
        .groupBy(
            "partner_id", "priority", F.col("resolution_time_hours").alias("hours")
        )
        .agg(F.count("*").alias("tickets"))
        .withColumn("reached", F.sum("tickets").over(group_window.orderBy("hours")))
        .withColumn("ticket_count", F.sum("tickets").over(group_window))
        .groupBy("partner_id", "priority", "ticket_count")
        .agg(
            *(
                F.expr(
                    f"min(hours) FILTER (WHERE 100 * reached >= {p} * ticket_count) AS p{p}_hours"
                )
                for p in PERCENTILES
            ),
            F.max("hours").alias("max_hours"),
        )
    )


def compute_survival_curve(tickets: DataFrame, run_date: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of tickets still open after each duration, per priority.

    Tickets unresolved on ``run_date`` are right-censored: they stay in the risk set for their observed duration.
    """
    end_date = F.when(F.col("is_resolved"), truncate_to_day("resolved_at")).otherwise(
        F.lit(run_date)
    )
    priority_window = Window.partitionBy("priority")
    return (
        tickets.filter(F.col("created_at") <= timestamp_ntz_literal(run_date))
        .withColumn(
            "duration_days", F.datediff(end_date, truncate_to_day("created_at"))
        )
        .filter("duration_days >= 0")
        .groupBy("priority", "duration_days")
        .agg(
            F.count("*").alias("ended"),
            F.count_if("is_resolved").alias("resolved_count"),
        )
        .withColumn(
            "at_risk",
            F.sum("ended").over(priority_window.orderBy(F.desc("duration_days"))),
        )
        .select(
            "priority",
            "duration_days",
            "at_risk",
            "resolved_count",
            F.expr("ended - resolved_count AS censored_count"),
        )
        .withColumn(
            "still_open",
            F.product(F.expr("1 - resolved_count / at_risk")).over(
                priority_window.orderBy("duration_days")
            ),
        )
    )
