"""Weekly staffing requirements based on the ticket forecast and current backlog."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day, truncate_to_week
from deskmart.functions.measures import is_high_priority
from deskmart.learning.daily_forecast import BASELINE_DAYS, forecast_days
from deskmart.models.closes import active_closes, aggregate_closes_by_day
from deskmart.operators.days import DayRange, sum_over_day_ranges
from deskmart.settings import RUNUP_DAYS
from deskmart.storage.scratch import checkpoint_rows

# Number of full weeks that fit in a quarter, regardless of which weekday it starts on.
PLAN_WEEKS = 12


@dataclass(frozen=True)
class Capacity:
    """Planning assumptions for ticket handling time and agent capacity."""

    routine_minutes: float = 20.0
    high_priority_minutes: float = 45.0
    agent_hours_per_week: float = 30.0
    weeks_to_clear_backlog: int = PLAN_WEEKS

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0:
            raise ValueError("Every planning assumption must be positive.")


def build_staffing_plan(
    tickets: DataFrame,
    closes: DataFrame,
    run_date: date,
    weeks: int,
    capacity: Capacity,
) -> DataFrame:
    """Build one plan row for each of the next ``weeks`` full weeks (Monday to Sunday) from staged external tickets.

    Weekly workload is the forecast tickets plus an equal share of the backlog, with handling time weighted by
    the preceding quarter's priority mix. Close counts are included because they drive the forecast.
    """
    daily_counts = checkpoint_rows(
        tickets.groupBy(truncate_to_day("created_at").alias("day")).agg(
            F.count("*").alias("ticket_count"),
            F.count_if(is_high_priority()).alias("high_priority_tickets"),
            F.count_if(~F.col("is_resolved")).alias("open_tickets"),
        )
    )
    backlog, high_priority_share = _get_backlog_and_high_priority_share(
        daily_counts, _get_forecast_start(daily_counts, run_date)
    )
    minutes_per_ticket = (
        high_priority_share * capacity.high_priority_minutes
        + (1 - high_priority_share) * capacity.routine_minutes
    )
    is_clearing_backlog = (
        F.datediff("day", F.lit(monday_on_or_after(run_date)))
        < 7 * capacity.weeks_to_clear_backlog
    )
    return (
        forecast_weekly_tickets(daily_counts, closes, run_date, weeks)
        .withColumn(
            "backlog_tickets",
            F.when(
                is_clearing_backlog, backlog / capacity.weeks_to_clear_backlog
            ).otherwise(0.0),
        )
        .withColumn(
            "work_hours",
            F.round(
                F.expr("forecast_tickets + backlog_tickets") * minutes_per_ticket / 60,
                1,
            ),
        )
        .withColumn(
            "agents_needed", F.ceil(F.col("work_hours") / capacity.agent_hours_per_week)
        )
        .withColumnRenamed("day", "week_start")
        .orderBy("week_start")
    )


def monday_on_or_after(day: date) -> date:
    """Return ``day`` if it is a Monday, otherwise the following Monday."""
    return day + timedelta(days=-day.weekday() % 7)


def forecast_weekly_tickets(
    daily_counts: DataFrame, closes: DataFrame, run_date: date, weeks: int
) -> DataFrame:
    """Return close counts and ``forecast_tickets`` for the next ``weeks`` full weeks, keyed by Monday in ``day``."""
    forecast_start = _get_forecast_start(daily_counts, run_date)
    first_monday = monday_on_or_after(run_date)
    forecast = forecast_days(
        daily_counts,
        closes,
        forecast_start,
        (first_monday - forecast_start).days + 7 * weeks,
    )
    forecast = forecast.withColumnRenamed("forecast_date", "day")
    week_starts = forecast.filter(
        (F.col("day") == truncate_to_week("day"))
        & (F.col("day") >= F.lit(first_monday))
    )
    series = forecast.unionByName(
        aggregate_closes_by_day(active_closes(closes)), allowMissingColumns=True
    )
    weekly_ranges = {
        "closes_due": DayRange("close_count", 0, 6),
        "closes_in_runup": DayRange("close_count", 1, 6 + RUNUP_DAYS),
        "forecast_tickets": DayRange("predicted_tickets", 0, 6),
    }
    return sum_over_day_ranges(week_starts, series, [], weekly_ranges).withColumn(
        "forecast_tickets", F.round("forecast_tickets", 1)
    )


def _get_forecast_start(daily_counts: DataFrame, run_date: date) -> date:
    """Return the day after the last observed day before ``run_date``, or ``run_date`` if there is none.

    Days between the last export and the run date are missing data, not zero-ticket days, so they are forecast too.
    """
    last_observed_day = (
        daily_counts.filter(F.col("day") < F.lit(run_date)).agg(F.max("day")).first()[0]
    )
    return last_observed_day + timedelta(days=1) if last_observed_day else run_date


def _get_backlog_and_high_priority_share(
    daily_counts: DataFrame, as_of: date
) -> tuple[int, float]:
    """Return the unresolved ticket count (including undated tickets) and the recent share of high or urgent tickets."""
    recent_filter = f"FILTER (WHERE age BETWEEN 1 AND {BASELINE_DAYS})"
    totals = daily_counts.withColumn("age", F.datediff(F.lit(as_of), "day")).selectExpr(
        "sum(open_tickets) FILTER (WHERE age IS NULL OR age >= 0) AS backlog",
        f"sum(high_priority_tickets) {recent_filter} / sum(ticket_count) {recent_filter} AS high_share",
    )
    return tuple(totals.fillna(0).first())
