"""Rota reports: agent utilisation in past weeks and forecast staffing shortfalls in upcoming weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.measures import sum_columns


def utilisation(worked_hours: DataFrame, rota: DataFrame, run_date: date) -> DataFrame:
    """Return one row per agent and week completed by ``run_date`` in which the agent was on the rota or logged time.

    ``utilisation`` is busy hours divided by rota hours, or null if rota hours are 0 or missing.
    """
    return (
        rota.withColumn("is_on_rota", F.lit(True))
        .join(worked_hours, ["agent_id", "week_start"], "full")
        .filter(F.col("week_start") <= F.lit(run_date - timedelta(weeks=1)))
        .fillna({"is_on_rota": False, "logged_hours": 0.0, "busy_hours": 0.0})
        .withColumn("utilisation", F.try_divide("busy_hours", "rota_hours"))
    )


def compute_staffing_shortfall(
    staffing_plan: DataFrame, rota: DataFrame, agent_hours_per_week: float
) -> DataFrame:
    """Compute the required hours, rota hours and additional agents needed for each week of ``staffing_plan``.

    Agents with null rota hours add no capacity and are counted in ``agents_without_hours``, which distinguishes
    missing rota data from understaffing.
    """
    weekly_demand = staffing_plan.groupBy("week_start").agg(
        *sum_columns(["forecast_tickets", "hours_needed"])
    )
    weekly_capacity = rota.groupBy("week_start").agg(
        F.count("*").alias("agents_on_rota"),
        F.count_if(F.col("rota_hours").isNull()).alias("agents_without_hours"),
        *sum_columns(["rota_hours"]),
    )
    return (
        weekly_demand.join(weekly_capacity, "week_start", "left")
        .fillna(0)
        .withColumn(
            "hours_short", F.expr("round(greatest(hours_needed - rota_hours, 0), 2)")
        )
        .withColumn("agents_short", F.ceil(F.col("hours_short") / agent_hours_per_week))
        .orderBy("week_start")
    )
