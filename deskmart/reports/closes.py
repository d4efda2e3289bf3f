"""Ticket volume around fund closes. ``closes`` holds staged fund closes and ``daily_load`` is the daily load model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day
from deskmart.functions.measures import grand_total
from deskmart.models.closes import (
    active_closes,
    attach_next_close,
    aggregate_closes_by_day,
    with_ticket_window_totals,
    with_next_close,
)
from deskmart.models.tickets import explode_tags_with_total_row
from deskmart.operators.days import DayRange, merge_spans
from deskmart.operators.joins import lookup_join
from deskmart.operators.ordering import with_lag_and_running_totals
from deskmart.settings import RUNUP_DAYS
from deskmart.storage.scratch import checkpoint_rows

BASELINE_DAYS = 60


def _filter_completed_closes(closes: DataFrame) -> DataFrame:
    return closes.filter("close_status = 'completed'").dropna(
        subset=["scheduled_close_date", "partner_id"]
    )


def get_upcoming_closes(close_volume: DataFrame) -> DataFrame:
    """Return the closes marked upcoming in the close-pressure mart, earliest first."""
    upcoming = close_volume.filter("close_status = 'upcoming'")
    return upcoming.orderBy("scheduled_close_date", "close_id").select(
        "fund_name",
        "partner_name",
        "scheduled_close_date",
        "days_until_close",
        "tickets_30d_before_close_same_partner",
        "high_priority_tickets_30d",
    )


def find_unapproved_investors(
    unresolved_tickets: DataFrame, closes: DataFrame, run_date: date
) -> DataFrame:
    """Return investors with unresolved tickets and no KYC approval whose partner has an upcoming close.

    The close must be scheduled on ``run_date`` or up to ``RUNUP_DAYS`` days after it.
    """
    unapproved_investors = (
        unresolved_tickets.filter(
            "investor_id IS NOT NULL AND partner_resolution_source = 'email_match'"
        )
        .filter("investor_kyc_status IS DISTINCT FROM 'approved'")
        .groupBy(
            "investor_id",
            "investor_name",
            "investor_kyc_status",
            "investor_rm_id",
            "partner_id",
        )
        .agg(
            F.count("*").alias("open_tickets"),
            F.min(truncate_to_day("created_at")).alias("waiting_since"),
        )
    )
    next_closes = (
        closes.filter("close_status = 'upcoming'")
        .filter(
            F.datediff("scheduled_close_date", F.lit(run_date)).between(0, RUNUP_DAYS)
        )
        .groupBy("partner_id")
        .agg(F.min("scheduled_close_date").alias("next_close_date"))
    )
    at_risk = lookup_join(
        checkpoint_rows(unapproved_investors),
        next_closes,
        ["partner_id"],
        ["investor_id"],
        "inner",
    )
    return at_risk.select(*unapproved_investors.columns, "next_close_date")


def compute_volume_by_window(
    closes: DataFrame, daily_load: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Count the tickets before each active close, with one row per close and lookback window length."""
    window_lengths = sorted(set(window_days))
    if not window_lengths or window_lengths[0] < 1:
        raise ValueError("Give at least one window length, each of at least one day.")
    partner_ranges = {}
    global_ranges = {}
    stack_rows = []
    for days in window_lengths:
        partner_ranges[f"same_{days}"] = DayRange("ticket_count", -days, -1)
        partner_ranges[f"high_{days}"] = DayRange("high_priority_tickets", -days, -1)
        global_ranges[f"all_{days}"] = DayRange("ticket_count", -days, -1)
        stack_rows.append(f"{days}, same_{days}, all_{days}, high_{days}")
    return with_ticket_window_totals(
        active_closes(closes), daily_load, partner_ranges, global_ranges
    ).selectExpr(
        "close_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) "
        "AS (window_days, same_partner_tickets, all_partner_tickets, high_priority_tickets)",
    )


def compute_uplift(closes: DataFrame, daily_load: DataFrame) -> DataFrame:
    """For each completed close, divide the partner's daily ticket rate in the run-up by that of the prior 60 days."""
    day_ranges = {
        "window_tickets": DayRange("ticket_count", -RUNUP_DAYS, -1),
        "baseline_tickets": DayRange(
            "ticket_count", -RUNUP_DAYS - BASELINE_DAYS, -RUNUP_DAYS - 1
        ),
        "after_tickets": DayRange("ticket_count", 0, RUNUP_DAYS - 1),
    }
    return with_ticket_window_totals(
        _filter_completed_closes(closes), daily_load, day_ranges
    ).selectExpr(
        "close_id",
        "partner_id",
        "scheduled_close_date",
        *day_ranges,
        f"try_divide(window_tickets / {RUNUP_DAYS}, baseline_tickets / {BASELINE_DAYS}) AS uplift",
    )


def compute_lead_curve(
    closes: DataFrame, daily_load: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Count same-partner tickets by day offset from a completed close, in total and averaged per close."""
    daily_closes = aggregate_closes_by_day(_filter_completed_closes(closes))
    totals = (
        daily_closes.withColumn(
            "day_offset", F.expr(f"explode(sequence({-days_before}, {days_after}))")
        )
        .withColumn("day", F.date_add("day", "day_offset"))
        .join(daily_load, ["partner_id", "day"])
        .groupBy("day_offset")
        .agg(
            F.expr("sum(close_count * ticket_count) AS pair_count"),
            F.expr("sum(close_count * high_priority_tickets) AS high_priority_pairs"),
        )
    )
    offsets = closes.sparkSession.range(
        -days_before, days_after + 1, numPartitions=1
    ).select(
        F.expr("int(id) AS day_offset"),
        grand_total(daily_closes, "close_count").alias("close_count"),
    )
    curve = offsets.join(totals, "day_offset", "left").fillna(0)
    return curve.withColumn(
        "tickets_per_close", F.try_divide("pair_count", "close_count")
    )


def find_next_close_per_ticket(fact: DataFrame, closes: DataFrame) -> DataFrame:
    """For each ticket, return its partner's next close and the number of run-up windows that contain the ticket."""
    tickets = fact.select(
        "ticket_id", "partner_id", truncate_to_day("created_at").alias("day")
    )
    return attach_next_close(tickets, closes, spread_by=["ticket_id"]).selectExpr(
        "ticket_id",
        "next_close_id AS close_id",
        "next_close_date AS scheduled_close_date",
        "days_to_close",
        "closes_in_runup AS closes_within_30d",
    )


def charged_hours(
    fact: DataFrame, ticket_minutes: DataFrame, closes: DataFrame
) -> DataFrame:
    """Allocate the time logged on run-up tickets to each active close, as hours and hours per million GBP committed.

    A ticket in several run-up windows is split evenly among them. Tickets with the same partner and day fall in
    the same windows, so the allocation uses daily totals and avoids joining individual tickets to closes.
    """
    daily_hours = (
        fact.filter("partner_id IS NOT NULL AND created_at IS NOT NULL")
        .join(ticket_minutes, "ticket_id", "left")
        .groupBy("partner_id", truncate_to_day("created_at").alias("day"))
        .agg(
            F.expr("count(minutes) AS timed_tickets"),
            F.expr("count_if(minutes IS NULL) AS untimed_tickets"),
            F.expr("sum(minutes) / 60 AS hours"),
        )
    )
    allocated = with_next_close(daily_hours, closes).withColumn(
        "charged_hours", F.try_divide("hours", "closes_in_runup")
    )
    day_ranges = {
        name: DayRange(name, -RUNUP_DAYS, -1)
        for name in ("timed_tickets", "untimed_tickets", "charged_hours")
    }
    return with_ticket_window_totals(
        active_closes(closes), allocated, day_ranges
    ).selectExpr(
        "close_id",
        "partner_id",
        "scheduled_close_date",
        *day_ranges,
        "if(total_committed_aum_gbp > 0, charged_hours * 1e6 / total_committed_aum_gbp, NULL) AS hours_per_million_gbp",
    )


def build_pressure_calendar(closes: DataFrame, run_date: date) -> DataFrame:
    """Count the closes due and the closes in their run-up on each day from ``run_date`` to the last upcoming close."""
    upcoming = closes.filter("close_status = 'upcoming'").filter(
        F.col("scheduled_close_date") >= F.lit(run_date)
    )
    in_runup = f"lead_days BETWEEN 1 AND {RUNUP_DAYS}"
    runup_dates = (
        aggregate_closes_by_day(upcoming)
        .withColumn("lead_days", F.expr(f"explode(sequence(0, {RUNUP_DAYS}))"))
        .withColumn("calendar_date", F.date_sub("day", "lead_days"))
    )
    date_spine = (
        upcoming.agg(
            F.datediff(F.max("scheduled_close_date"), F.lit(run_date)).alias("span")
        )
        .selectExpr("explode(sequence(0, span)) AS days_ahead")
        .select(F.date_add(F.lit(run_date), "days_ahead").alias("calendar_date"))
    )
    return (
        runup_dates.filter(F.col("calendar_date") >= F.lit(run_date))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("calendar_date")
        .agg(
            F.expr("sum(if(lead_days = 0, close_count, 0)) AS closes_today"),
            F.expr(f"sum(if({in_runup}, close_count, 0)) AS closes_in_runup"),
            F.expr(
                f"count(DISTINCT if({in_runup}, partner_id, NULL)) AS partners_in_runup"
            ),
            F.expr(f"sum(if({in_runup}, aum_gbp, 0)) AS aum_in_runup_gbp"),
        )
    )


def find_busy_periods(closes: DataFrame, daily_load: DataFrame) -> DataFrame:
    """Merge each partner's overlapping or adjacent run-up windows into periods, counting each ticket once."""
    daily_closes = aggregate_closes_by_day(
        active_closes(closes).filter("partner_id IS NOT NULL")
    ).drop("first_close_id")
    # A day in any run-up window is also in the next close's window, so attribute its tickets to that close only.
    runup_tickets = (
        with_next_close(daily_load.select("partner_id", "day", "ticket_count"), closes)
        .filter("closes_in_runup > 0")
        .selectExpr("partner_id", "next_close_date AS day", "ticket_count")
    )
    sum_columns = ["close_count", "aum_gbp", "ticket_count"]
    runup_windows = (
        daily_closes.unionByName(runup_tickets, allowMissingColumns=True)
        .fillna(0, sum_columns)
        .withColumns(
            {
                "first_day": F.date_sub("day", RUNUP_DAYS),
                "last_day": F.date_sub("day", 1),
            }
        )
    )
    return merge_spans(runup_windows, ["partner_id"], max_gap=1, totals=sum_columns)


def compute_topic_lift(fact: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute each tag's lift: its share of tickets in their partner's run-ups divided by its share of the rest."""
    daily_tag_counts = (
        explode_tags_with_total_row(
            fact.filter("partner_id IS NOT NULL AND created_at IS NOT NULL")
        )
        .groupBy("partner_id", truncate_to_day("created_at").alias("day"), "tag")
        .agg(F.count("*").alias("tickets"))
    )
    tag_counts = checkpoint_rows(
        attach_next_close(daily_tag_counts, closes, spread_by=["tag"])
        .groupBy("tag")
        .agg(
            F.expr("sum(if(closes_in_runup > 0, tickets, 0)) AS pre_close_tickets"),
            F.expr("sum(if(closes_in_runup > 0, 0, tickets)) AS other_tickets"),
        )
    )
    totals = tag_counts.filter("tag IS NULL")
    share_exprs = {
        f"{period}_share": F.try_divide(
            f"{period}_tickets", grand_total(totals, f"{period}_tickets")
        )
        for period in ("pre_close", "other")
    }
    tag_shares = tag_counts.filter("tag IS NOT NULL").withColumns(share_exprs)
    return tag_shares.withColumn("lift", F.try_divide("pre_close_share", "other_share"))


def build_fund_close_sequence(close_volume: DataFrame) -> DataFrame:
    """Number each fund's dated closes, with cumulative AUM and the gap and ticket change since the previous close."""
    closes = close_volume.dropna(subset=["fund_id", "scheduled_close_date"]).selectExpr(
        "fund_id",
        "close_id",
        "scheduled_close_date AS day",
        "close_number IS NULL AS unnumbered",
        "close_number",
        "tickets_30d_before_close_same_partner AS window_tickets",
        "1L AS closes",
        "coalesce(total_committed_aum_gbp, 0) AS aum_gbp",
    )
    return with_lag_and_running_totals(
        closes,
        by=["fund_id"],
        order=["day", "unnumbered", "close_number", "close_id"],
        previous=["close_id", "day", "window_tickets"],
        running=["closes", "aum_gbp"],
    ).selectExpr(
        "close_id",
        "fund_id",
        "int(running_closes) AS sequence_no",
        "previous_close_id",
        "datediff(day, previous_day) AS gap_days",
        "window_tickets",
        "window_tickets - previous_window_tickets AS ticket_change",
        "running_aum_gbp AS cumulative_aum_gbp",
    )
