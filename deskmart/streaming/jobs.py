"""Streaming jobs. Each processes any new files, publishes its table in ``live`` and stops.

Rerunning a job with the same ``warehouse_dir`` resumes from its checkpoint. It reads from ``inbox_dir`` if given,
and otherwise from the source's own files, in a flat or partitioned directory. New rows must arrive in new files.
To keep a stream running, start its writer with a different trigger.
"""

from pyspark.sql import DataFrame, SparkSession

from deskmart.models.desk import Desk
from deskmart.sources.raw import source_path
from deskmart.storage import layout
from deskmart.storage.warehouse import Warehouse
from deskmart.streaming import tickets, updates
from deskmart.streaming.feeds import Feed, read_feed, run_available_now


def _read_source_feed(
    warehouse: Warehouse, source: str, source_dir: str, inbox_dir: str | None
) -> Feed:
    return read_feed(
        warehouse.spark,
        source,
        inbox_dir or source_path(source_dir, source),
        warehouse.is_trial,
    )


def stream_fct_tickets(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Enrich tickets as their export files arrive and append each to the ticket fact table exactly once."""
    desk = Desk(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = _read_source_feed(warehouse, "tickets", source_dir, inbox_dir)
    run_available_now(
        feed,
        tickets.ticket_fact_writer(
            feed, desk.lookups.for_reuse(partitioned=True), warehouse
        ),
    )
    return warehouse.publish(layout.LIVE_TICKETS)


def stream_daily_partner_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update daily ticket counts per partner as tickets arrive."""
    desk = Desk(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = _read_source_feed(warehouse, "tickets", source_dir, inbox_dir)
    run_available_now(
        feed, tickets.daily_counts_writer(feed, desk.lookups.for_reuse(), warehouse)
    )
    return warehouse.publish(layout.LIVE_DAILY_COUNTS)


def stream_close_pressure(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update ticket counts for upcoming fund closes as tickets arrive."""
    desk = Desk(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = _read_source_feed(warehouse, "tickets", source_dir, inbox_dir)
    closes = desk.staged("fund_closes")
    lookups = desk.lookups.for_counting().for_reuse(partitioned=True)
    run_available_now(
        feed, tickets.close_pressure_writer(feed, lookups, closes, warehouse)
    )
    return warehouse.publish(layout.LIVE_CLOSE_PRESSURE)


def stream_requester_bursts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
    max_gap_days: int = 3,
    min_tickets: int = 3,
) -> DataFrame:
    """Detect bursts of closely spaced tickets from the same requester as tickets arrive."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed = _read_source_feed(warehouse, "tickets", source_dir, inbox_dir)
    run_available_now(
        feed, tickets.bursts_writer(feed, warehouse, max_gap_days, min_tickets)
    )
    return warehouse.publish(layout.LIVE_BURSTS)


def stream_open_queue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update the queue of unresolved tickets per partner and priority as tickets change."""
    desk = Desk(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = _read_source_feed(warehouse, "ticket_updates", source_dir, inbox_dir)
    staged_tickets = desk.staged("tickets")
    run_available_now(
        feed,
        updates.open_queue_writer(
            feed, staged_tickets, desk.lookups.for_reuse(), warehouse
        ),
    )
    return warehouse.publish(layout.LIVE_OPEN_QUEUE)


def stream_status_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Track each ticket's status changes, reopenings and waiting time from the ticket update stream."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed = _read_source_feed(warehouse, "ticket_updates", source_dir, inbox_dir)
    run_available_now(feed, updates.status_changes_writer(feed, warehouse))
    return warehouse.publish(layout.LIVE_STATUS_CHANGES)


def ticket_state_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain each ticket's state history with validity intervals, for point-in-time queries of the queue."""
    desk = Desk(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    feed = _read_source_feed(warehouse, "ticket_updates", source_dir, inbox_dir)
    run_available_now(
        feed, updates.state_history_writer(feed, desk.staged("tickets"), warehouse)
    )
    return warehouse.publish(layout.LIVE_STATE_HISTORY)


def stream_export_health(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    inbox_dir: str | None = None,
    late_after_hours: int = 48,
) -> DataFrame:
    """Monitor incoming daily exports for duplicates, late-arriving updates, invalid rows and schedule gaps."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed = _read_source_feed(warehouse, "ticket_updates", source_dir, inbox_dir)
    run_available_now(
        feed, updates.export_health_writer(feed, warehouse, late_after_hours)
    )
    return warehouse.publish(layout.LIVE_EXPORT_HEALTH)
