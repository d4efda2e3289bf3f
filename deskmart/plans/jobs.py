"""Jobs that build and incrementally refresh the warehouse.

Each refresh job first builds its table from the full export if the table does not exist, and otherwise resumes
from the stored state. Without a ``warehouse_dir`` it runs from scratch in a temporary warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskmart.models.closes import LOAD_COLUMNS, close_volume, daily_load
from deskmart.models.desk import Desk
from deskmart.models.requesters import get_confirmed_links, resolve_requesters
from deskmart.models.staging import STAGED_SOURCES, stage
from deskmart.models.tickets import ticket_fact
from deskmart.plans import consolidation, merges, refresh, reviews
from deskmart.plans.build import build_all, build_marts, load_csv_lines
from deskmart.plans.versions import split_into_batches, with_null_version
from deskmart.settings import REFRESH_DATE, RUN_DATE
from deskmart.sources.label_csv import read_label_csv
from deskmart.sources.literal import create_literal_df
from deskmart.storage import layout
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.warehouse import Warehouse

# Export days per batch during a backfill. A daily schedule passes 1.
BATCH_DAYS = 14


def build_support_marts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    label_csv: str | None = None,
) -> DataFrame:
    """Run the full build from raw exports to tested marts, and summarise each of the ten models.

    The label lookup is read from ``label_csv`` if provided, and from the sources otherwise.
    """
    desk = Desk(spark, source_dir)
    label_map = read_label_csv(spark, label_csv) if label_csv else desk.label_map
    return build_all(desk, Warehouse(spark, warehouse_dir), label_map, run_date)


def consolidate_ticket_feeds(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REFRESH_DATE,
) -> DataFrame:
    """Build tested marts from the full export, the daily exports and the CSV files, and reconcile row counts.

    Each input row is classified as malformed, empty, duplicate, superseded, internal or published.
    The current version of each ticket is stored in ``raw.consolidated_tickets``.
    """
    desk = Desk(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    csv_outcomes = load_csv_lines(desk.raw("ticket_csv_lines"), warehouse)
    versions = consolidation.union_ticket_feeds(
        desk.raw("tickets"), desk.raw("ticket_updates"), csv_outcomes
    )
    multi_row_tickets = checkpoint_rows(consolidation.find_multi_row_tickets(versions))
    current = warehouse.replace(
        layout.CONSOLIDATED_TICKETS,
        consolidation.select_current_versions(versions, multi_row_tickets),
    )
    staged = desk.staging_models(*STAGED_SOURCES) | {
        "stg_tickets": stage("tickets", current)
    }
    marts, _test_results = build_marts(
        staged, desk.addresses, warehouse, desk.label_map, run_date
    )
    fact = marts[layout.FCT_TICKETS]
    closes = staged["stg_fund_closes"]
    return consolidation.reconcile_row_counts(
        multi_row_tickets, csv_outcomes, current, fact, closes
    )


def tickets_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_days: int = BATCH_DAYS,
    start_over: bool = False,
) -> DataFrame:
    """Upsert the daily exports into the raw ticket table, keeping the latest version of each ticket.

    Set ``start_over`` to reinitialise the table from a new full export.
    """
    desk = Desk(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    tickets = warehouse.table(layout.CURRENT_TICKETS)
    if start_over or not tickets.exists():
        tickets.replace(with_null_version(desk.raw("tickets")))
    merges.merge_raw_tickets(
        tickets, split_into_batches(desk.raw("ticket_updates"), batch_days)
    )
    return warehouse.publish(tickets.spec)


def fct_tickets_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_days: int = BATCH_DAYS,
) -> DataFrame:
    """Merge changed, new and late-arriving tickets from the daily exports into the ticket fact."""
    desk = Desk(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    lookups = desk.lookups.for_reuse()
    fact = warehouse.ensure(
        layout.FCT_TICKETS, lambda: ticket_fact(desk.staged("tickets"), lookups)
    )
    batches = split_into_batches(desk.raw("ticket_updates"), batch_days)
    merges.merge_ticket_fact(
        fact, warehouse.table(layout.FACT_VERSIONS), batches, lookups
    )
    return warehouse.publish(fact.spec)


def dim_requesters_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_days: int = BATCH_DAYS,
) -> DataFrame:
    """Merge the daily exports into the requester dimension, and flag the rows changed since it was built."""
    desk = Desk(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    tickets = desk.staged("tickets")
    addresses = checkpoint_rows(desk.addresses)
    partners = desk.staged("partners")
    requesters = warehouse.ensure(
        layout.DIM_REQUESTERS, lambda: resolve_requesters(tickets, addresses, partners)
    )
    senders = warehouse.table(layout.TICKET_SENDERS)
    if not requesters.applied_batches():
        senders.replace(with_null_version(tickets))
    batches = split_into_batches(desk.raw("ticket_updates"), batch_days)
    merges.merge_requesters(requesters, senders, batches, addresses, partners)
    return merges.with_change_type(
        warehouse.publish(requesters.spec), requesters.read_as_built()
    )


def fct_tickets_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally load the ticket fact, using its latest creation date as the watermark."""
    desk = Desk(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    lookups = desk.lookups.for_reuse()
    fact = warehouse.ensure(
        layout.FCT_TICKETS, lambda: ticket_fact(desk.staged("tickets"), lookups)
    )
    refresh.load_since_watermark(
        fact, desk.raw("tickets"), desk.raw("ticket_updates"), lookups
    )
    return warehouse.publish(fact.spec)


def incremental_gap_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the tickets that an incremental load by creation date misses, leaves stale or fails to delete."""
    desk = Desk(spark, source_dir, warehouse_dir)
    updates = desk.raw("ticket_updates")
    lookups = desk.lookups.for_reuse()
    return refresh.find_watermark_load_misses(
        desk.fact_covering(updates, lookups), desk.external_tickets, updates, lookups
    )


def close_volume_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = REFRESH_DATE,
) -> DataFrame:
    """Refresh the stored close volume mart from the daily exports for a new run date."""
    desk = Desk(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fact = desk.fact
    mart = warehouse.table(layout.FCT_TICKET_VOLUME_BY_CLOSE)
    if not mart.exists():
        fact = checkpoint_rows(fact.select(*LOAD_COLUMNS))
        mart.replace(
            close_volume(
                desk.staged("fund_closes"),
                daily_load(fact),
                desk.staged("partners"),
                RUN_DATE,
            )
        )
    daily_counts = refresh.compute_daily_load_after_updates(
        fact, desk.raw("ticket_updates"), desk.lookups
    )
    refresh.refresh_close_volume(mart, daily_counts, run_date)
    return refresh.with_counts_changed(
        warehouse.publish(mart.spec), mart.read_as_built()
    )


def relink_after_signups(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Reattribute stored tickets whose requesters have since become investors, and return the corrections.

    The requester dimension, if it exists, is also updated to keep the two marts consistent.
    """
    desk = Desk(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    lookups = desk.lookups.for_reuse()
    fact = warehouse.ensure(
        layout.FCT_TICKETS, lambda: ticket_fact(desk.staged("tickets"), lookups)
    )
    corrections = refresh.relink_tickets(fact, lookups)
    warehouse.publish(fact.spec)
    requesters = warehouse.table(layout.DIM_REQUESTERS)
    if requesters.exists():
        refresh.relink_requesters(requesters, lookups)
        warehouse.publish(requesters.spec)
    return corrections


def apply_confirmed_links(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    batch_days: int = 366,
) -> DataFrame:
    """Attribute tickets from unknown addresses to agent-confirmed accounts, and revert withdrawn links.

    Returns every ticket's attribution with its supporting review. Later merges and streams into this
    warehouse preserve the links; rerun this job after a full build. Verdicts that reference a nonexistent
    account are stored in ``audit.unknown_accounts``.
    """
    desk = Desk(spark, source_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    lookups = desk.platform_lookups.for_reuse()
    people = checkpoint_rows(desk.people)
    fact = warehouse.ensure(
        layout.FCT_TICKETS, lambda: ticket_fact(desk.staged("tickets"), lookups)
    )
    verdicts = warehouse.table(layout.ADDRESS_VERDICTS)
    batches = split_into_batches(
        desk.raw("address_reviews"), batch_days, "reviewed_at", "review_id"
    )
    reviews.merge_reviews(fact, verdicts, batches, people, lookups)
    current_verdicts = warehouse.publish(verdicts.spec)
    warehouse.replace(
        layout.UNKNOWN_ACCOUNTS, reviews.unknown_accounts(current_verdicts, people)
    )
    return reviews.with_review_ids(
        warehouse.publish(fact.spec),
        get_confirmed_links(current_verdicts, people, lookups.addresses),
    )


def compact_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact pending commits, both those of state tables and those left by an interrupted job.

    Nothing is deleted. Each table's ``superseded_folders`` are listed for a retention policy to remove.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    summary = []
    for table in warehouse.stored_tables():
        num_compacted = table.compact()
        warehouse.publish(table.spec)
        summary.append(
            (
                f"{table.spec.namespace}.{table.spec.name}",
                num_compacted,
                table.superseded_folders(),
            )
        )
    return create_literal_df(
        spark,
        summary,
        "table_name string, commits_folded int, superseded_folders array<string>",
    )


def query_warehouse(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run an analyst's SQL over the stored tables, such as ``marts.fct_tickets``, without a metastore.

    Nothing is written, so the last few batches of a job that has not ended yet are not seen.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for table in warehouse.stored_tables():
        warehouse.register_table(table)
    return spark.sql(sql)
