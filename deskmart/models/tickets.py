"""The ticket fact table and other models at ticket grain or slightly finer."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions import dates
from deskmart.functions.serials import serial_timestamp_sql
from deskmart.functions.text import parse_tags
from deskmart.models.requesters import requester_type
from deskmart.models.staging import stage
from deskmart.operators.joins import distinct_lookup_join, lookup_join
from deskmart.operators.ordering import best_row
from deskmart.storage.layout import FCT_TICKET_TAGS, FCT_TICKETS
from deskmart.storage.scratch import checkpoint_rows, checkpoint_by_keys
from deskmart.storage.sizes import can_broadcast

# Staged ticket columns that are passed through to the fact table.
OWN_COLUMNS = (
    "ticket_id",
    "requester_email",
    "subject",
    "status",
    "priority",
    "created_at",
    "resolved_at",
    "resolution_time_hours",
    "is_resolved",
    "tags",
    "partner_label_raw",
)


@dataclass(frozen=True)
class Lookups:
    """Lookup tables used to attribute tickets to requesters and partners.

    ``addresses`` is the address book or a requester dimension, ``label_map`` is unique by label, and
    ``partners`` is staged. ``is_partitioned`` indicates that ``addresses`` is partitioned by email address.
    """

    addresses: DataFrame
    label_map: DataFrame
    partners: DataFrame
    is_partitioned: bool = False

    def for_counting(self) -> "Lookups":
        """Return a copy with ``addresses`` pruned to email, type and partner, for jobs that only count tickets."""
        return replace(
            self,
            addresses=self.addresses.select(
                "requester_email", "requester_type", "partner_id"
            ),
        )

    def for_reuse(self, partitioned: bool = False) -> "Lookups":
        """Return a copy with ``addresses`` checkpointed, for jobs that attribute many batches.

        If ``partitioned``, addresses too large to broadcast are partitioned by email to avoid a shuffle per batch.
        """
        if partitioned and not can_broadcast(self.addresses):
            return replace(
                self,
                addresses=checkpoint_by_keys(self.addresses, ["requester_email"]),
                is_partitioned=True,
            )
        return Lookups(checkpoint_rows(self.addresses), self.label_map, self.partners)


def deduplicate_label_map(label_map: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained label map for joining, keeping the lowest partner ID per label."""
    return best_row(
        label_map,
        ["partner_label_normalised"],
        [F.asc_nulls_last("partner_id"), "canonical_partner_name"],
    )


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """Deduplicate tickets by ID. Export pages overlap, so rows with the same ID are exact duplicates."""
    return tickets.dropDuplicates(["ticket_id"])


def external_tickets(tickets: DataFrame) -> DataFrame:
    """Return deduplicated staged tickets, excluding internal test tickets sent by staff."""
    return distinct_tickets(tickets.filter("NOT is_internal"))


def ticket_fact(tickets: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the ticket fact: one row per external staged ticket, with requester, partner and calendar columns."""
    external = tickets.filter("NOT is_internal").selectExpr(*OWN_COLUMNS)
    with_requesters = distinct_lookup_join(
        external, _select_identity_columns(lookups), ["requester_email"], "ticket_id"
    )
    return _enrich_tickets(with_requesters, lookups, tickets)


def attribute(
    tickets: DataFrame, lookups: Lookups, keys_like: DataFrame | None = None
) -> DataFrame:
    """Build one fact row per staged ticket. The tickets must already be external and deduplicated.

    Only the ID, email, creation date and label are required; other ``OWN_COLUMNS`` are kept if present.
    ``keys_like`` is a cheaper DataFrame to sample when detecting skewed emails and labels.
    """
    keys_like = tickets if keys_like is None else keys_like
    projected = _select_existing_columns(tickets, OWN_COLUMNS)
    with_requesters = lookup_join(
        projected,
        _select_identity_columns(lookups),
        ["requester_email"],
        ["ticket_id"],
        keys_like=keys_like,
        is_partitioned=lookups.is_partitioned,
    )
    return _enrich_tickets(with_requesters, lookups, keys_like)


def _select_identity_columns(lookups: Lookups) -> DataFrame:
    """Select the available requester columns from ``addresses``, renamed to match the fact schema."""
    passthrough = (
        "requester_type",
        "investor_id",
        "investor_name",
        "rm_id",
        "rm_name",
        "entity_id",
        "entity_type",
    )
    renames = {
        "kyc_status": "investor_kyc_status",
        "relationship_manager_id": "investor_rm_id",
        "partner_id": "email_partner_id",
    }
    return _select_existing_columns(
        lookups.addresses, ["requester_email", *passthrough, *renames]
    ).withColumnsRenamed(renames)


def _enrich_tickets(
    tickets: DataFrame, lookups: Lookups, keys_like: DataFrame
) -> DataFrame:
    """Add the derived fact columns. The partner is resolved by email, falling back to the manually entered label."""
    labels = lookups.label_map.selectExpr(
        "partner_label_normalised AS partner_label_raw",
        "partner_id AS label_partner_id",
        "canonical_partner_name",
    )
    df = lookup_join(
        tickets, labels, ["partner_label_raw"], ["ticket_id"], keys_like=keys_like
    )
    df = df.withColumn(
        "partner_id", F.expr("coalesce(email_partner_id, label_partner_id)")
    )
    df = lookup_join(df, lookups.partners, ["partner_id"], spread_by=["ticket_id"])
    derived_columns = {
        "requester_type": F.when(
            F.expr("requester_email IS NOT NULL"), requester_type(df.sparkSession)
        ),
        "partner_name": F.expr(
            "if(email_partner_id IS NULL, canonical_partner_name, partner_name)"
        ),
        "partner_resolution_source": F.expr("""CASE
                WHEN email_partner_id IS NOT NULL THEN 'email_match'
                WHEN label_partner_id IS NOT NULL THEN 'label_fallback'
                ELSE 'unresolved'
            END"""),
        "ticket_month": dates.truncate_to_month("created_at").cast("timestamp_ntz"),
        "ticket_week": dates.truncate_to_week("created_at").cast("timestamp_ntz"),
        "ticket_day_of_week": dates.day_of_week("created_at"),
        "ticket_hour_of_day": F.hour("created_at"),
    }
    return _select_existing_columns(
        df.withColumns(derived_columns), FCT_TICKETS.columns
    )


def _select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(*(column for column in columns if column in df.columns))


def build_ticket_tags(fact: DataFrame) -> DataFrame:
    """Return one row per ticket and distinct tag. Kept separate from the fact table to avoid inflating its counts."""
    return fact.withColumn("tag", F.explode(parse_tags())).selectExpr(
        *FCT_TICKET_TAGS.columns
    )


def explode_tags_with_total_row(tickets: DataFrame) -> DataFrame:
    """Explode each ticket into one row per ``tag``, plus a null-tag row representing the ticket itself.

    A single aggregation can then compute both the per-tag counts and the ticket totals used as denominators.
    """
    return tickets.withColumn(
        "tag", F.explode(F.array_append(parse_tags(), F.lit(None).cast("string")))
    )


def timed_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Stage tickets, preserving the time of day in ``created_ts``, ``resolved_ts`` and ``elapsed_seconds``."""
    staged = stage(
        "tickets",
        raw_tickets,
        f"{serial_timestamp_sql('created_at')} AS created_ts",
        f"{serial_timestamp_sql('resolved_at')} AS resolved_ts",
    )
    elapsed = dates.seconds_between(F.col("created_ts"), F.col("resolved_ts"))
    return staged.withColumn("elapsed_seconds", elapsed.cast("bigint"))


def build_ticket_timestamps(timestamped_tickets: DataFrame) -> DataFrame:
    """Return each ticket's exact timestamps and whether rounding to whole days moved it to the next date."""
    return distinct_tickets(timestamped_tickets).select(
        "ticket_id",
        "created_ts",
        "resolved_ts",
        "elapsed_seconds",
        dates.hour_boundaries_between("created_ts", "resolved_ts").alias(
            "resolution_time_hours"
        ),
        F.hour("created_ts").alias("ticket_hour_of_day"),
        (
            dates.truncate_to_day("created_at") > dates.truncate_to_day("created_ts")
        ).alias("day_shifted"),
    )
