"""Streaming writers for new tickets. Once started, each writer updates a table incrementally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from deskmart.functions.dates import truncate_to_day
from deskmart.functions.measures import is_high_priority
from deskmart.models.closes import (
    COUNTED_COLUMNS,
    RUNUP_COUNTS,
    daily_load,
    get_runup_days,
    with_runup_counts,
)
from deskmart.models.staging import stage
from deskmart.models.tickets import OWN_COLUMNS, Lookups, attribute
from deskmart.operators.days import merge_spans
from deskmart.operators.joins import materialize_lookup
from deskmart.storage import layout
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.tables import Table
from deskmart.storage.warehouse import Warehouse
from deskmart.streaming.feeds import Feed, build_table_writer


def _stage_new_tickets(
    feed: Feed, columns: Sequence[str], days: DataFrame | None = None
) -> DataFrame:
    """Stage and deduplicate external tickets, optionally keeping only those created on the given ``days``.

    Spark cannot push filters or column pruning through ``foreachBatch``, so both are applied here, before the shuffle.
    """
    tickets = stage("tickets", feed.rows).filter("NOT is_internal").select(*columns)
    if days is not None:
        tickets = tickets.join(
            F.broadcast(days),
            truncate_to_day("created_at") == F.col("day"),
            "left_semi",
        )
    return feed.first_arrivals(tickets)


def increment_counts(
    table: Table, increments: DataFrame, count_columns: list[str], batch: str
) -> None:
    """Upsert ``increments``, adding their ``count_columns`` to the stored values for matching keys."""
    join_condition = " AND ".join(
        f"new.{column} <=> old.{column}" for column in table.spec.key
    )
    select_exprs = [
        (
            f"new.{column} + coalesce(old.{column}, 0) AS {column}"
            if column in count_columns
            else f"new.{column}"
        )
        for column in table.spec.columns
    ]
    joined_df = increments.alias("new").join(
        table.read().alias("old"), F.expr(join_condition), "left"
    )
    table.merge(joined_df.selectExpr(*select_exprs), batch=batch)


def ticket_fact_writer(
    feed: Feed, lookups: Lookups, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that attributes new tickets and appends them to the live fact table."""
    fact_table = warehouse.table(layout.LIVE_TICKETS)

    def apply_batch(tickets: DataFrame, batch: str) -> None:
        fact_table.append(attribute(tickets, lookups), batch)

    return build_table_writer(
        _stage_new_tickets(feed, OWN_COLUMNS), fact_table, apply_batch
    )


def daily_counts_writer(
    feed: Feed, lookups: Lookups, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that counts new tickets by partner and creation date, however late they arrive."""
    table = warehouse.table(layout.LIVE_DAILY_COUNTS)

    def apply_batch(tickets: DataFrame, batch: str) -> None:
        daily_counts = daily_load(attribute(tickets, lookups)).withColumnRenamed(
            "day", "ticket_date"
        )
        increment_counts(
            table, daily_counts, daily_counts.drop(*table.spec.key).columns, batch
        )

    return build_table_writer(
        _stage_new_tickets(feed, COUNTED_COLUMNS), table, apply_batch
    )


def close_pressure_writer(
    feed: Feed, lookups: Lookups, closes: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that updates the run-up ticket counts of the staged closes that were upcoming on the first run.

    That set of closes is fixed, so tickets outside every run-up window are neither shuffled nor kept in state.
    """
    upcoming_closes = closes.filter("close_status = 'upcoming'")
    zero_counts = dict.fromkeys(RUNUP_COUNTS, F.expr("0L"))
    table = warehouse.ensure(
        layout.LIVE_CLOSE_PRESSURE, lambda: upcoming_closes.withColumns(zero_counts)
    )
    tracked_closes = table.read_as_built().drop(*RUNUP_COUNTS)

    def apply_batch(tickets: DataFrame, batch: str) -> None:
        increments = with_runup_counts(
            tracked_closes, daily_load(attribute(tickets, lookups))
        )
        nonzero_increments = increments.filter(
            "tickets_30d_before_close_all_partners > 0"
        )
        increment_counts(table, nonzero_increments, list(RUNUP_COUNTS), batch)

    return build_table_writer(
        _stage_new_tickets(
            feed, COUNTED_COLUMNS, checkpoint_rows(get_runup_days(tracked_closes))
        ),
        table,
        apply_batch,
    )


def bursts_writer(
    feed: Feed, warehouse: Warehouse, max_gap_days: int, min_tickets: int
) -> DataStreamWriter:
    """Build a writer for bursts: per-requester sessions of at least ``min_tickets`` tickets, at most ``max_gap_days`` apart.

    Smaller sessions are stored too, because a late-arriving ticket can extend one or merge two. A session stores
    only its first day, last day and counts, so a high-volume requester costs no more than any other.
    """
    sessions_table = warehouse.table(layout.REQUESTER_RUNS)
    bursts_table = warehouse.table(layout.LIVE_BURSTS)
    tickets = _stage_new_tickets(feed, COUNTED_COLUMNS)
    single_ticket_sessions = tickets.filter(
        "requester_email != '' AND created_at IS NOT NULL"
    ).select(
        "requester_email",
        truncate_to_day("created_at").alias("first_day"),
        truncate_to_day("created_at").alias("last_day"),
        F.expr("1L AS ticket_count"),
        F.when(is_high_priority(), 1)
        .otherwise(0)
        .cast("bigint")
        .alias("high_priority_tickets"),
    )

    def apply_batch(new_sessions: DataFrame, batch: str) -> None:
        bounds = materialize_lookup(
            new_sessions.groupBy(F.col("requester_email").alias("sender")).agg(
                F.date_sub(F.min("first_day"), max_gap_days).alias("earliest"),
                F.date_add(F.max("last_day"), max_gap_days).alias("latest"),
            )
        )
        overlaps_bounds = F.expr(
            "requester_email = sender AND last_day >= earliest AND first_day <= latest"
        )
        old_sessions = sessions_table.read_for(
            bounds.selectExpr("sender AS requester_email")
        ).join(bounds, overlaps_bounds, "left_semi")
        count_columns = ["ticket_count", "high_priority_tickets"]
        merged_sessions = merge_spans(
            old_sessions.unionByName(new_sessions),
            ["requester_email"],
            max_gap_days,
            count_columns,
        )
        sessions_table.merge(merged_sessions, deletes=old_sessions, batch=batch)

        changes = sessions_table.read_batch(batch)
        bursts = changes.filter(f"NOT is_deleted AND ticket_count >= {min_tickets}")
        bursts_table.merge(bursts, deletes=changes.filter("is_deleted"), batch=batch)

    return build_table_writer(single_ticket_sessions, bursts_table, apply_batch)
