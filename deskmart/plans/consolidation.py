"""Consolidate all feeds into one current version per ticket and reconcile input row counts.

Source precedence, highest first: daily exports, the full export, manually saved CSV files.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day
from deskmart.models.closes import attach_next_close
from deskmart.models.staging import stage
from deskmart.operators.ordering import best_row
from deskmart.operators.sieve import transform_duplicate_keys
from deskmart.storage.scratch import checkpoint_rows

FULL_EXPORT = "tickets"
DAILY_EXPORTS = "ticket_updates"
CSV_FILES = "ticket_csv_lines"


def union_ticket_feeds(
    tickets: DataFrame, updates: DataFrame, csv_outcomes: DataFrame
) -> DataFrame:
    """Union the raw ticket rows from all feeds, keeping duplicates and tagging each row with its ``feed``."""
    csv_tickets = csv_outcomes.filter("outcome = 'loaded'").select(*tickets.columns)
    feeds = {
        FULL_EXPORT: tickets,
        DAILY_EXPORTS: updates.drop("exported_at"),
        CSV_FILES: csv_tickets,
    }
    tagged_feeds = (df.withColumn("feed", F.lit(feed)) for feed, df in feeds.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_feeds
    )


def find_multi_row_tickets(versions: DataFrame) -> DataFrame:
    """Return tickets with more than one row. Only these can have duplicates or superseded versions.

    Includes each ticket's row ``count``, ``exported_rows``, ``csv_rows`` and number of distinct ``updates``.
    """
    feed = F.col("feed")
    update_counts = (
        versions.filter(feed == DAILY_EXPORTS)
        .groupBy("feed", "ticket_id", "update_id")
        .count()
    )
    other_counts = versions.filter(feed != DAILY_EXPORTS).selectExpr(
        "feed", "ticket_id", "update_id", "1L AS count"
    )
    return (
        update_counts.unionByName(other_counts)
        .groupBy("ticket_id")
        .agg(
            F.sum("count").alias("count"),
            F.count_if(feed == FULL_EXPORT).alias("exported_rows"),
            F.count_if(feed == CSV_FILES).alias("csv_rows"),
            F.count_if(feed == DAILY_EXPORTS).alias("updates"),
        )
        .filter("count > 1")
    )


def select_current_versions(
    versions: DataFrame, multi_row_tickets: DataFrame | None = None
) -> DataFrame:
    """Return the current version of each ticket. Most tickets have only one version and skip the shuffle.

    Pass the result of ``find_multi_row_tickets``, if available, to avoid a scan.
    """
    precedence = F.expr(
        f"CASE feed WHEN '{DAILY_EXPORTS}' THEN 1 WHEN '{FULL_EXPORT}' THEN 2 ELSE 3 END"
    )
    order = [F.desc_nulls_last("updated_at"), F.desc("update_id"), precedence]
    return transform_duplicate_keys(
        versions,
        ["ticket_id"],
        lambda df: best_row(df, ["ticket_id"], order),
        multi_row_tickets,
    )


def reconcile_row_counts(
    multi_row_tickets: DataFrame,
    csv_outcomes: DataFrame,
    current: DataFrame,
    fact: DataFrame,
    closes: DataFrame,
) -> DataFrame:
    """Count input rows by ``feed`` and ``outcome``, with published rows also grouped by requester type and partner.

    ``multi_row_tickets`` comes from ``find_multi_row_tickets``, and ``current`` holds the current versions that
    ``fact`` was built from. ``close_window_hits`` counts each row once for every run-up window it falls in among
    its own partner's staged ``closes``.
    """
    daily_counts = checkpoint_rows(_count_current_per_day(current, fact))
    published = (
        attach_next_close(
            daily_counts.filter("is_published"), closes, spread_by=["day"]
        )
        .groupBy(
            "feed", F.lit("published").alias("outcome"), "requester_type", "partner_id"
        )
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count * closes_in_runup) AS close_window_hits"),
        )
    )
    unpublished = _count_unpublished_rows(
        multi_row_tickets,
        csv_outcomes,
        internal=daily_counts.filter("NOT is_published"),
    )
    return published.unionByName(
        unpublished.withColumn("close_window_hits", F.expr("0L")),
        allowMissingColumns=True,
    )


def _count_current_per_day(current: DataFrame, fact: DataFrame) -> DataFrame:
    """Count current tickets by feed, requester type, partner and day. Unpublished tickets are internal."""
    # Exclude external tickets with a null ID: they cannot join to the fact and would be miscounted as internal.
    traceable = stage("tickets", current, "feed").filter(
        "ticket_id IS NOT NULL OR is_internal"
    )
    ticket_feeds = traceable.selectExpr("ticket_id AS current_id", "feed")
    is_published = F.expr("ticket_id IS NOT NULL AS is_published")
    return (
        ticket_feeds.join(fact, F.expr("current_id = ticket_id"), "left")
        .groupBy(
            "feed",
            is_published,
            "requester_type",
            "partner_id",
            truncate_to_day("created_at").alias("day"),
        )
        .count()
    )


def _count_unpublished_rows(
    multi_row_tickets: DataFrame, csv_outcomes: DataFrame, internal: DataFrame
) -> DataFrame:
    """Count the rows excluded from the fact table, by ``feed`` and ``outcome``."""
    count_exprs = {
        (DAILY_EXPORTS, "repeat"): "count - exported_rows - csv_rows - updates",
        (DAILY_EXPORTS, "superseded"): "greatest(updates - 1, 0)",
        (FULL_EXPORT, "repeat"): "greatest(exported_rows - 1, 0)",
        (FULL_EXPORT, "superseded"): "bigint(exported_rows > 0 AND updates > 0)",
        (CSV_FILES, "repeat"): "greatest(csv_rows - 1, 0)",
        (
            CSV_FILES,
            "superseded",
        ): "bigint(csv_rows > 0 AND exported_rows + updates > 0)",
    }
    stack_args = ", ".join(
        f"'{feed}', '{outcome}', {expr}"
        for (feed, outcome), expr in count_exprs.items()
    )
    counts = [
        multi_row_tickets.selectExpr(
            f"stack({len(count_exprs)}, {stack_args}) AS (feed, outcome, amount)"
        ),
        internal.selectExpr("feed", "'internal' AS outcome", "count AS amount"),
        csv_outcomes.filter("outcome != 'loaded'").selectExpr(
            f"'{CSV_FILES}' AS feed", "outcome", "1L AS amount"
        ),
    ]
    totals = (
        reduce(DataFrame.unionByName, counts)
        .groupBy("feed", "outcome")
        .agg(F.expr("sum(amount) AS row_count"))
    )
    return totals.filter("row_count > 0")
