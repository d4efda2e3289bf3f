"""Streams of ticket versions. Each function returns a writer that keeps a table up to date once started."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from deskmart.functions.dates import (
    SECONDS_PER_HOUR,
    seconds_between,
    whole_hours_between,
)
from deskmart.functions.measures import sum_columns
from deskmart.functions.serials import serial_date_sql
from deskmart.functions.text import folded
from deskmart.models.history import build_initial_periods, build_state_periods
from deskmart.models.staging import stage
from deskmart.models.tickets import Lookups, attribute, ticket_fact
from deskmart.operators.ordering import with_lag_and_running_totals
from deskmart.plans.merges import read_rows_for_tickets
from deskmart.plans.versions import VERSION_COLUMNS, with_null_version
from deskmart.settings import RESOLVED_STATUSES, UNRESOLVED_STATUSES
from deskmart.sources.raw import TICKET_TEXT_COLUMNS
from deskmart.storage import layout
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.warehouse import Warehouse
from deskmart.streaming.feeds import Feed, build_table_writer
from deskmart.streaming.tickets import increment_counts


def open_queue_writer(
    feed: Feed, exported_tickets: DataFrame, lookups: Lookups, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain unresolved ticket counts per partner and priority, initialized from the staged full export.

    The streaming state holds each ticket's latest version. Each micro-batch looks up its tickets' previous state and
    applies deltas to the counts per group and creation day. These daily counts are used to recompute a group's
    oldest creation date when a ticket leaves it.
    """
    group_keys = layout.OPEN_TICKETS_BY_DAY.key
    open_tickets = warehouse.ensure(
        layout.OPEN_TICKETS,
        lambda: ticket_fact(exported_tickets.filter("NOT is_resolved"), lookups),
    )
    daily_counts = warehouse.ensure(
        layout.OPEN_TICKETS_BY_DAY,
        lambda: open_tickets.read()
        .groupBy(*group_keys)
        .agg(F.expr("count(*) AS open_tickets")),
    )

    def compute_open_queue() -> DataFrame:
        grouped = (
            daily_counts.read()
            .filter("open_tickets > 0")
            .groupBy("partner_id", "priority")
        )
        return grouped.agg(
            *sum_columns(["open_tickets"]),
            F.min("created_at").alias("oldest_created_at"),
        )

    queue_table = warehouse.ensure(layout.LIVE_OPEN_QUEUE, compute_open_queue)

    def apply_batch(batch_df: DataFrame, batch_id: str) -> None:
        open_df = attribute(
            batch_df.filter("NOT is_resolved AND NOT is_internal"), lookups
        )
        increments = open_df.selectExpr("ticket_id", *group_keys, "1L AS open_tickets")
        decrements = read_rows_for_tickets(open_tickets, batch_df).selectExpr(
            "ticket_id", *group_keys, "-1L AS open_tickets"
        )
        deltas = checkpoint_rows(increments.unionByName(decrements))
        # Update the counts first: the merge overwrites the previous ticket state that the deltas are derived from.
        increment_counts(
            daily_counts,
            deltas.groupBy(*group_keys).agg(*sum_columns(["open_tickets"])),
            ["open_tickets"],
            batch_id,
        )
        open_tickets.merge(
            deltas.filter("open_tickets > 0"),
            deltas.filter("open_tickets < 0"),
            batch_id,
        )
        queue_table.replace(compute_open_queue())

    version = F.struct("updated_at", "update_id", *TICKET_TEXT_COLUMNS)
    latest_df = (
        feed.rows.groupBy("ticket_id")
        .agg(F.max(version).alias("newest"))
        .select("ticket_id", "newest.*")
    )
    return build_table_writer(
        stage("tickets", latest_df), queue_table, apply_batch, mode="update"
    )


def compute_status_history(versions: DataFrame) -> DataFrame:
    """Aggregate status changes, reopenings and pending time per ticket from its deduplicated versions."""
    transitions = with_lag_and_running_totals(
        versions,
        ["ticket_id"],
        ["updated_at", "update_id"],
        previous=["status", "updated_at"],
    )
    is_reopened = F.col("previous_status").isin(*RESOLVED_STATUSES) & F.col(
        "status"
    ).isin(*UNRESOLVED_STATUSES)
    elapsed_seconds = seconds_between(F.col("previous_updated_at"), F.col("updated_at"))
    pending_seconds = F.when(
        F.col("previous_status") == "pending", elapsed_seconds
    ).otherwise(0)
    return transitions.groupBy("ticket_id").agg(
        F.count("*").alias("version_count"),
        F.expr(
            "count_if(previous_updated_at IS NOT NULL AND NOT status <=> previous_status) AS status_changes"
        ),
        F.count_if(is_reopened).alias("reopenings"),
        F.floor(F.sum(pending_seconds)).cast("bigint").alias("pending_seconds"),
        F.expr("max_by(status, struct(updated_at, update_id)) AS last_status"),
        F.max("updated_at").alias("last_updated_at"),
    )


def status_changes_writer(feed: Feed, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each ticket's status history (see ``compute_status_history``).

    A late-arriving version changes the transitions before and after it, so all versions are retained. They are stored
    in a table because a per-ticket list in the streaming state would grow too large for frequently updated tickets.
    """
    versions_table = warehouse.table(layout.STATUS_VERSIONS)
    history_table = warehouse.table(layout.LIVE_STATUS_CHANGES)

    def apply_batch(batch_df: DataFrame, batch_id: str) -> None:
        versions_table.append(batch_df, batch_id)
        history_table.merge(
            compute_status_history(read_rows_for_tickets(versions_table, batch_df)),
            batch=batch_id,
        )

    statuses = feed.rows.select(
        "ticket_id", folded("status").alias("status"), "update_id", "updated_at"
    )
    return build_table_writer(feed.first_arrivals(statuses), history_table, apply_batch)


def state_history_writer(
    feed: Feed, exported_tickets: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain each ticket's state periods (see ``build_state_periods``), initialized from the staged full export.

    All versions are retained because a late-arriving one can split a period at a version that was previously a no-op.
    Adding a version never reduces a ticket's period count, so the merge needs no deletes.
    """
    versions_table = warehouse.ensure(
        layout.STATE_VERSIONS, lambda: with_null_version(exported_tickets)
    )
    history_table = warehouse.ensure(
        layout.LIVE_STATE_HISTORY,
        lambda: build_initial_periods(versions_table.read_as_built()),
    )

    def apply_batch(batch_df: DataFrame, batch_id: str) -> None:
        versions_table.append(batch_df, batch_id)
        history_table.merge(
            build_state_periods(read_rows_for_tickets(versions_table, batch_df)),
            batch=batch_id,
        )

    states = stage("tickets", feed.rows, *VERSION_COLUMNS).select(
        *versions_table.spec.columns
    )
    return build_table_writer(feed.first_arrivals(states), history_table, apply_batch)


def export_health_writer(
    feed: Feed, warehouse: Warehouse, late_after_hours: int
) -> DataStreamWriter:
    """Maintain per-export metrics on duplicates, late and invalid versions, and time since the previous export."""
    health_table = warehouse.table(layout.LIVE_EXPORT_HEALTH)
    delay_seconds = seconds_between(F.col("updated_at"), F.col("exported_at"))
    quality_checks = {
        "late_versions": delay_seconds > late_after_hours * SECONDS_PER_HOUR,
        "missing_address_versions": F.expr("coalesce(trim(requester_email), '') = ''"),
        "undated_versions": F.expr(f"{serial_date_sql('created_at')} IS NULL"),
    }
    # Union the deduplicated versions with all raw rows so that one aggregation yields both version and row counts.
    flagged_df = feed.rows.select(
        "update_id",
        "exported_at",
        *(check.alias(name) for name, check in quality_checks.items()),
    )
    totals = (
        feed.first_arrivals(flagged_df)
        .unionByName(feed.rows.select("exported_at"), allowMissingColumns=True)
        .groupBy("exported_at")
        .agg(
            F.expr("count_if(update_id IS NULL) AS row_count"),
            F.count("update_id").alias("version_count"),
            *(F.count_if(name).alias(name) for name in quality_checks),
        )
    )

    def apply_batch(batch_df: DataFrame, batch_id: str) -> None:
        lagged_df = with_lag_and_running_totals(
            batch_df, [], ["exported_at"], previous=["exported_at"]
        )
        gap_hours = whole_hours_between(
            F.col("previous_exported_at"), F.col("exported_at")
        )
        health_table.replace(lagged_df.withColumn("hours_since_previous", gap_hours))

    return build_table_writer(totals, health_table, apply_batch, mode="complete")
