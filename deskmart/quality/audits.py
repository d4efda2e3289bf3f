"""Audit the staged data for quality issues that would distort the marts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_month
from deskmart.functions.measures import resolved_hours
from deskmart.models.closes import active_closes
from deskmart.models.tickets import distinct_tickets, external_tickets
from deskmart.operators.joins import lookup_join, materialize_lookup


def audit_join_cardinality(
    name: str, left_keys: DataFrame, right_keys: DataFrame
) -> DataFrame:
    """Return a one-row summary of the unmatched rows and fan-out of a left join between two key columns.

    Only the counts per key are joined, so the audit is cheap even where the join itself would explode.
    """
    left_counts = left_keys.toDF("key").groupBy("key").agg(F.count("*").alias("copies"))
    right_counts = (
        right_keys.toDF("key").groupBy("key").agg(F.count("*").alias("matches"))
    )
    totals = left_counts.join(right_counts, "key", "left").selectExpr(
        f"'{name}' AS lookup",
        "sum(copies) AS left_rows",
        "sum(copies) FILTER (WHERE matches IS NULL) AS unmatched_rows",
        "sum(copies) FILTER (WHERE matches > 1) AS fanned_rows",
        "sum(copies * coalesce(matches, 1)) AS result_rows",
    )
    return totals.fillna(0).withColumn("grain_kept", F.expr("result_rows = left_rows"))


def find_state_conflicts(tickets: DataFrame) -> DataFrame:
    """Find external staged tickets with inconsistent status and dates, one row per ticket and conflict type."""
    conflicts = """array(
        if(is_resolved AND resolved_at IS NULL, 'resolved_without_date', NULL),
        if(NOT is_resolved AND resolved_at IS NOT NULL, 'date_without_resolution', NULL),
        if(resolved_at < created_at, 'resolved_before_created', NULL))"""
    inconsistent_tickets = tickets.filter(
        "is_resolved = (resolved_at IS NULL) OR resolved_at < created_at"
    )
    return (
        external_tickets(inconsistent_tickets)
        .selectExpr(
            "ticket_id",
            f"explode({conflicts}) AS conflict",
            "status",
            "created_at",
            "resolved_at",
        )
        .filter("conflict IS NOT NULL")
    )


def measure_internal_ticket_bias(tickets: DataFrame) -> DataFrame:
    """Compute the monthly share of staged tickets that are internal tests, and their effect on resolution time."""
    staff_sender = F.expr("if(is_internal, requester_email, NULL) AS staff_sender")
    sender_totals = (
        distinct_tickets(tickets)
        .groupBy(truncate_to_month("created_at").alias("ticket_month"), staff_sender)
        .agg(
            F.count("*").alias("tickets"),
            F.sum(resolved_hours()).alias("hours"),
            F.count(resolved_hours()).alias("timed"),
        )
    )
    internal_count_sql = "sum(if(staff_sender IS NULL, 0, tickets))"
    external_filter = "FILTER (WHERE staff_sender IS NULL)"
    return sender_totals.groupBy("ticket_month").agg(
        F.expr("sum(tickets) AS all_tickets"),
        F.expr(f"{internal_count_sql} AS internal_tickets"),
        F.expr("count(staff_sender) AS internal_senders"),
        F.expr(f"{internal_count_sql} / sum(tickets) AS internal_share"),
        F.expr("try_divide(sum(hours), sum(timed)) AS avg_hours_all"),
        F.expr(
            f"try_divide(sum(hours) {external_filter}, sum(timed) {external_filter}) AS avg_hours_external"
        ),
    )


def find_schedule_conflicts(closes: DataFrame, run_date: date) -> DataFrame:
    """Find active staged closes with an inconsistent date, status or number, one row per close and conflict type."""
    closes = active_closes(closes)
    close_date = F.col("scheduled_close_date")
    date_conflict = (
        F.when(close_date.isNull(), "undated")
        .when(
            (F.col("close_status") == "upcoming") & (close_date < F.lit(run_date)),
            "upcoming_but_past",
        )
        .when(
            (F.col("close_status") == "completed") & (close_date > F.lit(run_date)),
            "completed_in_future",
        )
    )
    numbered = closes.dropna(subset=["fund_id", "close_number"])
    number_key = ["fund_id", "close_number"]
    duplicate_keys = materialize_lookup(
        numbered.groupBy(*number_key).count().filter("count > 1").drop("count")
    )
    duplicates = lookup_join(
        numbered, duplicate_keys, number_key, spread_by=["close_id"], how="left_semi"
    )

    # A close is out of order if any later date has a lower number. Each fund's window partition has one row per date.
    date_key = ["fund_id", "scheduled_close_date"]
    later_dates_window = (
        Window.partitionBy("fund_id")
        .orderBy(close_date.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_later_numbers = (
        numbered.filter(close_date.isNotNull())
        .groupBy(*date_key)
        .agg(
            F.min(F.min("close_number")).over(later_dates_window).alias("lowest_later")
        )
    )
    out_of_order = lookup_join(
        numbered, min_later_numbers, date_key, ["close_id"], "inner"
    ).filter("lowest_later < close_number")

    def select_conflict_columns(df: DataFrame, conflict: Column) -> DataFrame:
        return df.select(
            "close_id",
            conflict.alias("conflict"),
            *number_key,
            "scheduled_close_date",
            "close_status",
        )

    return (
        select_conflict_columns(closes, date_conflict)
        .filter("conflict IS NOT NULL")
        .union(select_conflict_columns(duplicates, F.lit("repeated_number")))
        .union(select_conflict_columns(out_of_order, F.lit("before_lower_number")))
    )
