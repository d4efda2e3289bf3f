"""Allocate the desk-wide ticket forecast to partners and estimate the agents each one needs.

A partner's historical share of tickets is adjusted by its pressure: its upcoming close count relative to its own
historical mean. A single slope for all partners is fitted on past weeks. The adjusted shares are then applied to
the desk-wide forecast, so the partner plans sum to the desk total.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day, timestamp_ntz_literal
from deskmart.functions.measures import sum_columns
from deskmart.learning.staffing import monday_on_or_after, forecast_weekly_tickets
from deskmart.models.closes import active_closes, aggregate_closes_by_day
from deskmart.models.effort import sum_minutes_per_ticket
from deskmart.operators.days import DayRange, sum_over_day_ranges
from deskmart.operators.joins import lookup_join, materialize_lookup
from deskmart.storage.scratch import checkpoint_rows

FACT_COLUMNS = ("ticket_id", "partner_id", "created_at", "resolved_at", "is_resolved")
BASELINE_WEEKS = 13
# Look-ahead windows for counting closes, in days from each Monday. They overlap so that nearer closes weigh more.
CLOSE_HORIZONS = (10, 20, 36)


def build_partner_plan(
    fact: DataFrame,
    partners: DataFrame,
    closes: DataFrame,
    plan_date: date,
    weeks: int,
    known_until: date,
) -> DataFrame:
    """Return the forecast, baseline and backlog per partner (including null) and full week from ``plan_date``.

    Only tickets created before ``plan_date`` are used; later ones populate ``actual_tickets`` for weeks completed
    by ``known_until``. The baseline is the weekly mean over the preceding quarter, and the backlog is the number
    of tickets unresolved on the plan date.
    """
    was_open = ~F.col("is_resolved") | (
        F.col("resolved_at") >= timestamp_ntz_literal(plan_date)
    )
    daily_counts = checkpoint_rows(
        fact.groupBy("partner_id", truncate_to_day("created_at").alias("day")).agg(
            F.count("*").alias("ticket_count"),
            F.count_if(was_open).alias("backlog_tickets"),
        )
    )
    history = daily_counts.filter(F.col("day") < F.lit(plan_date))
    partner_weeks = checkpoint_rows(
        _build_partner_weeks(
            daily_counts,
            _build_partner_profiles(history, partners, plan_date),
            closes,
            plan_date,
            weeks,
        )
    )

    slope = _fit_pressure_slope(partner_weeks.filter("is_past"))
    future_weeks = partner_weeks.filter(F.col("day") >= F.lit(plan_date)).withColumn(
        "weight",
        F.col("history_tickets")
        * F.greatest(1 + slope * F.col("pressure"), F.lit(0.01)),
    )
    desk_history = history.groupBy("day").agg(*sum_columns(["ticket_count"]))
    desk_forecast = forecast_weekly_tickets(
        desk_history, closes, plan_date, weeks
    ).select("day", "forecast_tickets")
    weekly_totals = materialize_lookup(
        future_weeks.groupBy("day")
        .agg(F.sum("weight").alias("all_weights"))
        .join(desk_forecast, "day")
    )
    return lookup_join(
        future_weeks, weekly_totals, ["day"], spread_by=["partner_id"]
    ).select(
        F.lit(plan_date).alias("plan_date"),
        F.col("day").alias("week_start"),
        "partner_id",
        F.expr(
            "coalesce(forecast_tickets * try_divide(weight, all_weights), 0) AS forecast_tickets"
        ),
        "baseline_tickets",
        F.when(F.date_add("day", 7) <= F.lit(known_until), F.col("tickets")).alias(
            "actual_tickets"
        ),
        "backlog_tickets",
    )


def compute_mean_ticket_minutes(
    fact: DataFrame, time_entries: DataFrame, plan_date: date
) -> float | None:
    """Return the mean minutes per ticket with logged time as of ``plan_date``, or None if no ticket has any."""
    logged_minutes = sum_minutes_per_ticket(
        time_entries.filter(F.col("started_at") < timestamp_ntz_literal(plan_date))
    )
    past_tickets = fact.filter(F.col("created_at") < timestamp_ntz_literal(plan_date))
    return (
        logged_minutes.join(past_tickets, "ticket_id", "left_semi")
        .agg(F.avg("minutes"))
        .first()[0]
    )


def with_required_agents(
    plan: DataFrame,
    minutes_per_ticket: float,
    weeks_to_clear_backlog: int,
    agent_hours_per_week: float,
) -> DataFrame:
    """Add the hours and agent equivalents needed for each week's new tickets and its share of the backlog."""
    hours_needed = (
        (F.col("forecast_tickets") + F.col("backlog_tickets") / weeks_to_clear_backlog)
        * minutes_per_ticket
        / 60
    )
    return plan.withColumns(
        {
            "hours_needed": hours_needed,
            "agent_equivalents": hours_needed / agent_hours_per_week,
        }
    )


def _build_partner_profiles(
    history: DataFrame, partners: DataFrame, plan_date: date
) -> DataFrame:
    is_recent = F.col("day") >= F.lit(plan_date - timedelta(weeks=BASELINE_WEEKS))
    return (
        history.unionByName(partners.select("partner_id"), allowMissingColumns=True)
        .groupBy("partner_id")
        .agg(
            F.sum("ticket_count").alias("history_tickets"),
            (F.sum(F.when(is_recent, F.col("ticket_count"))) / BASELINE_WEEKS).alias(
                "baseline_tickets"
            ),
            *sum_columns(["backlog_tickets"]),
            F.min("day").alias("first_day"),
        )
        .fillna(0)
    )


def _build_partner_weeks(
    daily_counts: DataFrame,
    profiles: DataFrame,
    closes: DataFrame,
    plan_date: date,
    weeks: int,
) -> DataFrame:
    """Return each partner's weekly ticket count and pressure, from its first ticket to the end of the plan."""
    first_monday = monday_on_or_after(plan_date)
    first_week = F.coalesce(F.trunc("first_day", "week"), F.lit(first_monday))
    week_starts = F.sequence(
        first_week,
        F.lit(first_monday + timedelta(weeks=weeks - 1)),
        F.expr("INTERVAL 7 DAYS"),
    )
    daily_closes = aggregate_closes_by_day(
        active_closes(closes).filter("partner_id IS NOT NULL")
    )
    close_ranges = {
        f"closes_within_{days}": DayRange("close_count", 1, days)
        for days in CLOSE_HORIZONS
    }
    totals = sum_over_day_ranges(
        profiles.select("partner_id", F.explode(week_starts).alias("day")),
        daily_counts.unionByName(daily_closes, allowMissingColumns=True),
        ["partner_id"],
        {"tickets": DayRange("ticket_count", 0, 6), **close_ranges},
    )
    is_past = F.date_add("day", 7) <= F.lit(plan_date)
    upcoming_closes = F.expr(" + ".join(close_ranges))
    mean_closes = F.coalesce(
        F.avg(F.when(is_past, upcoming_closes)).over(Window.partitionBy("partner_id")),
        F.lit(0),
    )
    return (
        totals.withColumns(
            {
                "is_past": is_past,
                "pressure": (upcoming_closes - mean_closes) / (mean_closes + 1),
            }
        )
        .join(
            profiles.withColumnRenamed("partner_id", "profiled"),
            F.expr("partner_id <=> profiled"),
        )
        .drop("profiled", *close_ranges)
    )


def _fit_pressure_slope(past_weeks: DataFrame) -> float:
    """Fit the relative increase over a partner's expected tickets per unit of pressure, by weighted least squares."""
    weekly_rates = past_weeks.groupBy("day").agg(
        F.expr("sum(tickets) / sum(history_tickets) AS per_history_ticket")
    )
    expected = lookup_join(
        past_weeks, materialize_lookup(weekly_rates), ["day"], spread_by=["partner_id"]
    ).withColumn("usual", F.expr("history_tickets * per_history_ticket"))
    slope_sql = (
        "sum(pressure * (tickets - usual)) / (1 + sum(usual * pressure * pressure))"
    )
    return expected.selectExpr(f"round(coalesce({slope_sql}, 0), 6)").first()[0]
