"""Refresh stored marts incrementally, and audit the changes that an incremental load misses."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day, timestamp_ntz_literal
from deskmart.models.closes import (
    COUNTED_COLUMNS,
    LOAD_COLUMNS,
    RUNUP_COUNTS,
    daily_load,
    with_days_until_close,
    with_runup_counts,
)
from deskmart.models.requesters import resolve_identities
from deskmart.models.staging import stage
from deskmart.models.tickets import Lookups, attribute, external_tickets
from deskmart.operators.joins import lookup_join
from deskmart.plans.versions import get_latest_versions
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.tables import Table


def _is_since_watermark(fact: DataFrame) -> Column:
    """Build a predicate for tickets created on or after the fact's latest creation date; always true if it has none."""
    watermark = fact.agg(F.max(truncate_to_day("created_at"))).first()[0]
    return (
        F.lit(True)
        if watermark is None
        else F.col("created_at") >= timestamp_ntz_literal(watermark)
    )


def load_since_watermark(
    fact: Table, tickets: DataFrame, updates: DataFrame, lookups: Lookups
) -> None:
    """Upsert the current tickets created on or after the latest stored creation date.

    This is cheap but ignores changes to older tickets; ``find_watermark_load_misses`` reports them.
    """
    is_recent = _is_since_watermark(fact.read())
    changed = stage("tickets", get_latest_versions(updates))
    # Filter the large export before any shuffle.
    unchanged = external_tickets(stage("tickets", tickets).filter(is_recent))
    unchanged = unchanged.join(changed.select("ticket_id"), "ticket_id", "left_anti")
    recent = unchanged.unionByName(changed.filter(is_recent).filter("NOT is_internal"))
    fact.merge(attribute(checkpoint_rows(recent), lookups))


def find_watermark_load_misses(
    fact: DataFrame, tickets: DataFrame, updates: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return the tickets for which ``load_since_watermark`` differs from merging all ``updates`` into the fact.

    Neither strategy changes a ticket without updates, so ``fact`` only needs the updated ones; the watermark comes
    from all ``tickets``. Both strategies produce the same row for a recent ticket, so only the rest are compared.
    """
    is_loaded = F.coalesce(
        _is_since_watermark(tickets) & ~F.col("is_internal"), F.lit(False)
    )
    skipped_updates = checkpoint_rows(
        stage("tickets", get_latest_versions(updates)).filter(~is_loaded)
    )
    expected = attribute(skipped_updates.filter("NOT is_internal"), lookups)
    return compare_facts(fact.join(skipped_updates, "ticket_id", "left_semi"), expected)


def compute_daily_load_after_updates(
    fact: DataFrame, updates: DataFrame, lookups: Lookups
) -> DataFrame:
    """Compute the fact's ``daily_load`` using the latest version of each updated ticket.

    Counts are recomputed rather than incremented, so it does not matter which updates the fact already contains.
    """
    latest_versions = checkpoint_rows(
        stage("tickets", get_latest_versions(updates)).select(
            *COUNTED_COLUMNS, "is_internal"
        )
    )
    updated = attribute(latest_versions.filter("NOT is_internal"), lookups).select(
        *LOAD_COLUMNS
    )
    return daily_load(
        fact.select(*LOAD_COLUMNS)
        .join(latest_versions, "ticket_id", "left_anti")
        .unionByName(updated)
    )


def refresh_close_volume(mart: Table, daily_counts: DataFrame, run_date: date) -> None:
    """Upsert the closes whose run-up counts changed, then recompute the days until each close as of ``run_date``."""
    stored = mart.read()
    recomputed = with_runup_counts(stored.drop(*RUNUP_COUNTS), daily_counts)
    mart.merge(recomputed.join(stored, ["close_id", *RUNUP_COUNTS], "left_anti"))
    mart.rewrite(with_days_until_close(mart.read(), run_date))


def with_counts_changed(close_volume: DataFrame, baseline: DataFrame) -> DataFrame:
    """Flag the closes whose run-up counts differ from a baseline snapshot of the mart."""
    counts_sql = f"struct({', '.join(RUNUP_COUNTS)})"
    joined = close_volume.join(
        baseline.selectExpr("close_id", f"{counts_sql} AS old_counts"),
        "close_id",
        "left",
    )
    return joined.selectExpr(
        *close_volume.columns, f"NOT {counts_sql} <=> old_counts AS counts_changed"
    )


def _find_reassigned_addresses(stored: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the stored addresses that now map to a different investor, or to an investor for the first time."""
    return (
        stored.selectExpr("requester_email", "investor_id AS stored_investor_id")
        .distinct()
        .join(lookups.addresses.filter("investor_id IS NOT NULL"), "requester_email")
        .filter("NOT stored_investor_id <=> investor_id")
        .select("requester_email")
        .distinct()
    )


def relink_requesters(requesters: Table, lookups: Lookups) -> None:
    """Re-resolve the stored requesters whose address has been reassigned to an investor."""
    stored = requesters.read()
    stale = stored.join(
        _find_reassigned_addresses(stored, lookups), "requester_email", "left_semi"
    )
    requesters.merge(
        resolve_identities(
            stale.select("requester_email", "requester_name"),
            lookups.addresses,
            lookups.partners,
        )
    )


def relink_tickets(fact: Table, lookups: Lookups) -> DataFrame:
    """Reattribute the stored tickets whose address has been reassigned to an investor.

    Returns the corrections, with each ticket's old and new requester type, investor, partner and source.
    """
    stored = fact.read()
    reassigned = checkpoint_rows(_find_reassigned_addresses(stored, lookups))
    stale = checkpoint_rows(
        lookup_join(stored, reassigned, ["requester_email"], ["ticket_id"], "left_semi")
    )
    relinked = checkpoint_rows(attribute(stale, lookups))
    fact.merge(relinked)

    report_columns = {
        "requester_type": "requester_type",
        "investor_id": "investor_id",
        "partner_id": "partner_id",
        "source": "partner_resolution_source",
    }
    select_exprs = (
        f"{side}.{column} AS {side}_{name}"
        for name, column in report_columns.items()
        for side in ("old", "new")
    )
    corrections = (
        stale.alias("old")
        .join(relinked.alias("new"), "ticket_id")
        .selectExpr("ticket_id", *select_exprs)
    )
    return corrections.filter("NOT old_investor_id <=> new_investor_id")


def compare_facts(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the tickets that are 'missing', 'extra' or 'stale' in ``actual``, listing any stale columns."""
    value_columns = sorted(set(expected.columns) - {"ticket_id"})
    diff_sql = ", ".join(
        f"if(loaded.{column} <=> truth.{column}, NULL, '{column}')"
        for column in value_columns
    )
    gap_sql = """CASE
        WHEN loaded.ticket_id IS NULL THEN 'missing'
        WHEN truth.ticket_id IS NULL THEN 'extra'
        ELSE 'stale'
    END"""
    return (
        actual.alias("loaded")
        .join(
            expected.alias("truth"),
            F.expr("loaded.ticket_id = truth.ticket_id"),
            "full",
        )
        .selectExpr(
            "coalesce(loaded.ticket_id, truth.ticket_id) AS ticket_id",
            f"{gap_sql} AS gap",
            f"if(loaded.ticket_id = truth.ticket_id, concat_ws(',', {diff_sql}), NULL) AS changed_columns",
        )
        .filter("gap != 'stale' OR changed_columns != ''")
    )
