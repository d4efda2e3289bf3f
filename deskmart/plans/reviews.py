"""Apply agents' reviews of unknown requesters to the stored ticket fact.

An address's verdict is its latest review. It is retained even if it links to no account, so that a late-arriving
older review has no effect.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.text import folded, is_non_empty
from deskmart.models.requesters import get_confirmed_links, select_review_accounts
from deskmart.models.tickets import Lookups, attribute
from deskmart.operators.joins import lookup_join, materialize_lookup
from deskmart.operators.ordering import best_row
from deskmart.plans.merges import Batches, pending_batches
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.tables import Table

ATTRIBUTION_COLUMNS = (
    "requester_type",
    "investor_id",
    "investor_name",
    "rm_id",
    "rm_name",
    "entity_id",
    "entity_type",
    "investor_kyc_status",
    "investor_rm_id",
    "partner_id",
    "partner_name",
    "partner_type",
    "partner_resolution_source",
)


def merge_reviews(
    fact: Table, verdicts: Table, batches: Batches, people: DataFrame, lookups: Lookups
) -> None:
    """Reattribute the tickets of each reviewed address, excluding the platform addresses in ``lookups``.

    Attribution depends only on the verdict, not on a ticket's previous state, so one idempotent step creates,
    corrects and removes links.
    """
    newest_first = [F.desc("reviewed_at"), F.desc("review_id")]
    for batch_name, reviews in pending_batches(batches, fact, verdicts):
        reviews = reviews.withColumn(
            "requester_email", folded("requester_email")
        ).filter(is_non_empty("requester_email"))
        reviewed_emails = checkpoint_rows(reviews.select("requester_email").distinct())
        candidates = reviews.unionByName(verdicts.read_for(reviewed_emails))
        current_verdicts = checkpoint_rows(
            best_row(candidates, ["requester_email"], newest_first)
        )
        verdicts.merge(current_verdicts, batch=batch_name)

        unmatched_emails = materialize_lookup(
            reviewed_emails.join(lookups.addresses, "requester_email", "left_anti")
        )
        tickets = checkpoint_rows(
            lookup_join(
                fact.read(),
                unmatched_emails,
                ["requester_email"],
                ["ticket_id"],
                "left_semi",
            )
        )
        links = materialize_lookup(
            get_confirmed_links(current_verdicts, people, lookups.addresses)
        )
        fact.merge(
            attribute(tickets, replace(lookups, addresses=links)), batch=batch_name
        )


def unknown_accounts(verdicts: DataFrame, people: DataFrame) -> DataFrame:
    """Return the verdicts that specify a role or an id but match no existing account."""
    account_verdicts = verdicts.filter(
        "platform_role IS NOT NULL OR platform_id IS NOT NULL"
    )
    return lookup_join(
        account_verdicts,
        select_review_accounts(people),
        ["platform_role", "platform_id"],
        ["review_id"],
        "left_anti",
    )


def with_review_ids(fact: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ticket's attribution, with the ``review_id`` if its address is in the confirmed ``links``."""
    reviews = materialize_lookup(links.select("requester_email", "review_id"))
    joined = lookup_join(fact, reviews, ["requester_email"], spread_by=["ticket_id"])
    return joined.select(
        "ticket_id", "requester_email", *ATTRIBUTION_COLUMNS, "review_id"
    )
