"""Merge the daily exports into stored tables, one batch at a time.

Each step is idempotent and batches may arrive in any order. When a step writes two tables, the batch counts
as applied only after the second write.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.models.requesters import resolve_identities, get_latest_requester_names
from deskmart.models.staging import stage
from deskmart.models.tickets import Lookups, attribute
from deskmart.operators.joins import materialize_lookup
from deskmart.operators.sieve import transform_matching_keys, bloom_filter_by_keys
from deskmart.plans.versions import VERSION_COLUMNS, get_versions_to_apply
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.tables import Table

Batches = Mapping[str, DataFrame]


def pending_batches(
    batches: Batches, *tables: Table
) -> Iterator[tuple[str, DataFrame]]:
    """Return the batches that have not yet been applied to all of the tables."""
    applied = set.intersection(*(table.applied_batches() for table in tables))
    return (
        (batch_name, updates)
        for batch_name, updates in batches.items()
        if batch_name not in applied
    )


def read_rows_for_tickets(table: Table, tickets: DataFrame) -> DataFrame:
    """Read the rows of ``table`` whose ``ticket_id`` appears in ``tickets``."""
    return table.read_for(materialize_lookup(tickets.select("ticket_id").distinct()))


def merge_raw_tickets(tickets: Table, batches: Batches) -> None:
    """Upsert the latest version of each ticket into the raw table."""
    for batch_name, updates in pending_batches(batches, tickets):
        tickets.merge(
            get_versions_to_apply(updates, read_rows_for_tickets(tickets, updates)),
            batch=batch_name,
        )


def merge_ticket_fact(
    fact: Table, versions: Table, batches: Batches, lookups: Lookups
) -> None:
    """Reattribute and upsert changed tickets, and delete those that have become internal.

    ``versions`` tracks the last version applied to each ticket, including deleted ones, so a late-arriving
    older version cannot overwrite or reinsert a ticket. It is reset when the fact has been rebuilt.
    """
    if (tracked_batches := versions.applied_batches()) and tracked_batches.isdisjoint(
        fact.applied_batches()
    ):
        versions.replace(versions.read().limit(0))
    for batch_name, updates in pending_batches(batches, fact, versions):
        latest_versions = get_versions_to_apply(
            updates, read_rows_for_tickets(versions, updates)
        )
        changes = checkpoint_rows(stage("tickets", latest_versions, *VERSION_COLUMNS))
        versions.merge(changes, batch=batch_name)
        external = attribute(changes.filter("NOT is_internal"), lookups)
        fact.merge(external, deletes=changes.filter("is_internal"), batch=batch_name)


def merge_requesters(
    requesters: Table,
    senders: Table,
    batches: Batches,
    addresses: DataFrame,
    partners: DataFrame,
) -> None:
    """Re-resolve the identities for the current and previous addresses of each changed ticket.

    ``senders`` holds every current ticket's address, name and date. If an address's latest ticket is reassigned,
    its name comes from its remaining tickets in ``senders``; if there are none, the requester is deleted.
    """
    for batch_name, updates in pending_batches(batches, requesters, senders):
        staged = stage("tickets", updates, *VERSION_COLUMNS).selectExpr(
            *senders.spec.columns
        )
        previous = checkpoint_rows(read_rows_for_tickets(senders, staged))
        changes = checkpoint_rows(get_versions_to_apply(staged, previous))
        # Include superseded versions: an interrupted run may have stored their addresses while they were the latest.
        affected_emails = checkpoint_rows(
            previous.unionByName(staged).select("requester_email").distinct()
        )
        current_senders = _get_senders_after_merge(
            senders.read(), changes, affected_emails
        )
        # Write the dimension first: updating ``senders`` overwrites the previous addresses.
        requesters.merge(
            resolve_identities(
                current_senders,
                bloom_filter_by_keys(addresses, affected_emails),
                partners,
            ),
            deletes=affected_emails,
            batch=batch_name,
        )
        senders.merge(changes, batch=batch_name)


def _get_senders_after_merge(
    tickets: DataFrame, changes: DataFrame, affected_emails: DataFrame
) -> DataFrame:
    """Return the latest requester name for each of ``affected_emails``, including null, after applying ``changes``.

    High-volume addresses appear in every batch, so their tickets are aggregated to one name before the join.
    """
    unchanged = transform_matching_keys(
        bloom_filter_by_keys(tickets, affected_emails),
        changes.select("ticket_id"),
        lambda candidates: candidates.join(changes, "ticket_id", "left_anti"),
    )
    names = get_latest_requester_names(unchanged.unionByName(changes))
    return names.join(
        affected_emails.toDF("touched_email"),
        F.expr("requester_email <=> touched_email"),
        "left_semi",
    )


def with_change_type(requesters: DataFrame, baseline: DataFrame) -> DataFrame:
    """Label each requester 'new', 'renamed' or 'same' relative to a baseline snapshot of the dimension."""
    previous = baseline.selectExpr(
        "requester_email AS old_email", "requester_name AS old_name", "true AS existed"
    )
    change_kind = """CASE
        WHEN existed IS NULL THEN 'new'
        WHEN requester_name <=> old_name THEN 'same'
        ELSE 'renamed'
    END AS change_kind"""
    joined = requesters.join(previous, F.expr("requester_email <=> old_email"), "left")
    return joined.selectExpr(*requesters.columns, change_kind)
