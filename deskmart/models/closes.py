"""Support ticket volume around fund closes.

Tickets are never joined directly to closes. They are pre-aggregated by partner and day, and each close sums its
window from those daily counts, so the cost scales with tickets plus closes rather than their product.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day
from deskmart.functions.measures import (
    is_investor_ticket,
    is_manager_ticket,
    is_high_priority,
)
from deskmart.operators.days import DayRange, sum_over_day_ranges
from deskmart.operators.joins import lookup_join, materialize_lookup
from deskmart.settings import RUNUP_DAYS
from deskmart.storage.layout import FCT_TICKET_VOLUME_BY_CLOSE
from deskmart.storage.scratch import checkpoint_rows

_SAME_PARTNER_RUNUP = {
    "tickets_30d_before_close_same_partner": DayRange("ticket_count", -RUNUP_DAYS, -1),
    "investor_tickets_30d": DayRange("investor_tickets", -RUNUP_DAYS, -1),
    "rm_tickets_30d": DayRange("rm_tickets", -RUNUP_DAYS, -1),
    "high_priority_tickets_30d": DayRange("high_priority_tickets", -RUNUP_DAYS, -1),
}
_ALL_PARTNERS_RUNUP = {
    "tickets_30d_before_close_all_partners": DayRange("ticket_count", -RUNUP_DAYS, -1)
}
RUNUP_COUNTS = (*_SAME_PARTNER_RUNUP, *_ALL_PARTNERS_RUNUP)

# The fact columns required for ticket counts, and the staged ticket columns they are derived from.
LOAD_COLUMNS = ("ticket_id", "created_at", "priority", "requester_type", "partner_id")
COUNTED_COLUMNS = (
    "ticket_id",
    "created_at",
    "priority",
    "requester_email",
    "partner_label_raw",
)


def active_closes(closes: DataFrame) -> DataFrame:
    """Filter staged closes to those that generate investor activity: any non-null status except cancelled."""
    return closes.filter("close_status != 'cancelled'")


def daily_load(fact: DataFrame) -> DataFrame:
    """Count tickets by ``partner_id`` and ``day``. Nulls in either key form their own group."""
    return fact.groupBy("partner_id", truncate_to_day("created_at").alias("day")).agg(
        F.count("*").alias("ticket_count"),
        F.count_if(is_investor_ticket()).alias("investor_tickets"),
        F.count_if(is_manager_ticket()).alias("rm_tickets"),
        F.count_if(is_high_priority()).alias("high_priority_tickets"),
    )


def aggregate_closes_by_day(closes: DataFrame) -> DataFrame:
    """Aggregate close count, committed AUM and lowest close id by ``partner_id`` and ``day``."""
    dated_closes = closes.filter("scheduled_close_date IS NOT NULL")
    return dated_closes.groupBy(
        "partner_id", F.col("scheduled_close_date").alias("day")
    ).agg(
        F.count("*").alias("close_count"),
        F.expr("sum(coalesce(total_committed_aum_gbp, 0)) AS aum_gbp"),
        F.min("close_id").alias("first_close_id"),
    )


def with_ticket_window_totals(
    closes: DataFrame,
    daily_counts: DataFrame,
    partner_ranges: Mapping[str, DayRange],
    overall_ranges: Mapping[str, DayRange] | None = None,
) -> DataFrame:
    """Add sums of ``daily_counts`` over day ranges around each close, for its partner and across all partners.

    All totals are zero for a close with no date. The ``partner_ranges`` totals are zero for a close with no partner.
    """
    anchors = closes.withColumn("day", F.col("scheduled_close_date"))
    with_totals = anchors
    if overall_ranges:
        daily_counts = checkpoint_rows(daily_counts)
        overall_totals = materialize_lookup(
            sum_over_day_ranges(anchors, daily_counts, [], overall_ranges)
        )
        with_totals = lookup_join(
            with_totals, overall_totals, ["day"], spread_by=["close_id"]
        )
    partner_totals = materialize_lookup(
        sum_over_day_ranges(anchors, daily_counts, ["partner_id"], partner_ranges)
    )
    with_totals = lookup_join(
        with_totals,
        partner_totals,
        ["partner_id", "day"],
        spread_by=["close_id"],
        keys_like=anchors,
    )
    return with_totals.drop("day").fillna(0, [*partner_ranges, *(overall_ranges or ())])


def with_runup_counts(closes: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Add the five ``RUNUP_COUNTS`` columns to staged closes, using the output of ``daily_load``."""
    return with_ticket_window_totals(
        closes, daily_counts, _SAME_PARTNER_RUNUP, _ALL_PARTNERS_RUNUP
    )


def get_runup_days(closes: DataFrame) -> DataFrame:
    """Return each distinct ``day`` in any run-up window. Row count is bounded by the date range, not the close count."""
    close_dates = closes.select("scheduled_close_date").dropna().distinct()
    with_offsets = close_dates.withColumn(
        "lead", F.explode(F.sequence(F.lit(1), F.lit(RUNUP_DAYS)))
    )
    return with_offsets.select(
        F.date_sub("scheduled_close_date", "lead").alias("day")
    ).distinct()


def with_days_until_close(closes: DataFrame, run_date: date) -> DataFrame:
    """Set ``days_until_close``, which is negative for a past close."""
    return closes.withColumn(
        "days_until_close", F.datediff("scheduled_close_date", F.lit(run_date))
    )


def close_volume(
    closes: DataFrame, daily_counts: DataFrame, partners: DataFrame, run_date: date
) -> DataFrame:
    """Build the close volume mart: each active close with its run-up ticket counts, from ``daily_load`` output."""
    partner_names = partners.select("partner_id", "partner_name")
    with_partner = lookup_join(
        active_closes(closes), partner_names, ["partner_id"], spread_by=["close_id"]
    )
    with_counts = with_runup_counts(with_partner, daily_counts)
    return with_days_until_close(with_counts, run_date).selectExpr(
        *FCT_TICKET_VOLUME_BY_CLOSE.columns
    )


def with_next_close(partner_days: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the partner's first active close after each day. Input rows must be unique by partner and ``day``.

    Adds ``next_close_id``, ``next_close_date``, ``days_to_close`` and ``closes_in_runup``, the number of closes
    whose run-up window contains the day. This as-of join scans each partner's dates once, in descending order.
    """
    schedule = aggregate_closes_by_day(
        active_closes(closes).filter("partner_id IS NOT NULL")
    ).drop("aum_gbp")
    calendar = partner_days.unionByName(schedule, allowMissingColumns=True)
    # Null dates sort first in this window, so those rows never match a close.
    desc_window = Window.partitionBy("partner_id").orderBy("_countdown")
    future_window = desc_window.rangeBetween(Window.unboundedPreceding, -1)
    with_close_columns = calendar.withColumn("_countdown", -F.unix_date("day")).select(
        *partner_days.columns,
        F.expr("close_count IS NOT NULL AS _is_close"),
        F.last("first_close_id", ignorenulls=True)
        .over(future_window)
        .alias("next_close_id"),
        F.min(F.expr("if(close_count IS NULL, NULL, day)"))
        .over(future_window)
        .alias("next_close_date"),
        F.sum("close_count")
        .over(desc_window.rangeBetween(-RUNUP_DAYS, -1))
        .alias("closes_in_runup"),
    )
    return (
        with_close_columns.filter("NOT _is_close")
        .drop("_is_close")
        .withColumn("days_to_close", F.datediff("next_close_date", "day"))
        .fillna(0, ["closes_in_runup"])
    )


def attach_next_close(
    df: DataFrame, closes: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Add the ``with_next_close`` columns to rows that need not be unique by ``partner_id`` and ``day``.

    The calendar lookup is built from the closes alone and broadcast if small enough, so ``df`` is scanned once
    without a shuffle. It starts the day before the first run-up window; earlier days are clamped to that date.
    """
    date_bounds = checkpoint_rows(
        active_closes(closes)
        .groupBy("partner_id")
        .agg(
            F.min("scheduled_close_date").alias("first_close"),
            F.max("scheduled_close_date").alias("last_close"),
        )
        .dropna()
    )
    start_date = F.lit(
        date_bounds.agg(F.date_sub(F.min("first_close"), RUNUP_DAYS + 1)).first()[0]
    ).cast("date")
    partner_days = date_bounds.select(
        "partner_id", F.explode(F.sequence(start_date, "last_close")).alias("day")
    )
    calendar = (
        with_next_close(partner_days, closes)
        .drop("days_to_close")
        .withColumnRenamed("day", "calendar_day")
    )
    with_join_key = df.withColumn(
        "calendar_day",
        F.when(F.col("day") < start_date, start_date).otherwise(F.col("day")),
    )
    return (
        lookup_join(
            with_join_key,
            checkpoint_rows(calendar),
            ["partner_id", "calendar_day"],
            spread_by,
        )
        .drop("calendar_day")
        .withColumn("days_to_close", F.datediff("next_close_date", "day"))
        .fillna(0, ["closes_in_runup"])
    )
