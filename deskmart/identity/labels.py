"""Lookup coverage and suggested mappings for free-text partner labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day
from deskmart.functions.measures import most_common
from deskmart.functions.text import normalise_text_sql
from deskmart.models.tickets import distinct_tickets
from deskmart.operators.joins import lookup_join
from deskmart.operators.spelling import find_pairs_within_distance
from deskmart.settings import PARTNER_SOURCES
from deskmart.storage.scratch import checkpoint_rows


def _select_lookup_entries(
    label_map: DataFrame, partner_column: str = "partner_id"
) -> DataFrame:
    return label_map.selectExpr(
        "partner_label_normalised AS partner_label_raw",
        f"partner_id AS {partner_column}",
    )


def _count_tickets_per_label(tickets: DataFrame) -> DataFrame:
    labelled = distinct_tickets(tickets.filter("partner_label_raw IS NOT NULL"))
    return labelled.groupBy("partner_label_raw").agg(F.count("*").alias("ticket_count"))


def profile_label_variants(raw_tickets: DataFrame, label_map: DataFrame) -> DataFrame:
    """Summarise each normalised label's ticket count, spelling variants and mapped partner, if any."""
    return (
        distinct_tickets(raw_tickets)
        .groupBy("partner_label")
        .agg(F.count("*").alias("tickets"))
        .groupBy(
            F.expr(
                f"nullif({normalise_text_sql('partner_label')}, '') AS partner_label_raw"
            )
        )
        .agg(
            F.sum("tickets").alias("ticket_count"),
            F.count("partner_label").alias("spellings"),
            most_common("partner_label", "tickets").alias("commonest_spelling"),
        )
        .join(_select_lookup_entries(label_map), "partner_label_raw", "left")
    )


def detect_lookup_drift(
    label_map: DataFrame, partners: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return one row per failed check on a lookup entry, and one per staged partner missing from the lookup."""
    checks_sql = f"""array(
        if(label IS NULL, 'no_label', NULL),
        if(is_partner IS NULL, 'unknown_partner', NULL),
        if(is_partner AND label IS NOT NULL AND NOT partner_name <=> canonical_partner_name, 'name_differs', NULL),
        if(label != {normalise_text_sql("label")}, 'not_normalised', NULL),
        if(label IS NOT NULL AND ticket_count = 0, 'unused', NULL))"""
    label_counts = _count_tickets_per_label(tickets).withColumnRenamed(
        "partner_label_raw", "label"
    )
    return (
        label_map.withColumnRenamed("partner_label_normalised", "label")
        .join(label_counts, "label", "left")
        .join(
            partners.selectExpr("partner_id", "partner_name", "true AS is_partner"),
            "partner_id",
            "full",
        )
        .fillna(0, ["ticket_count"])
        .selectExpr(
            f"explode({checks_sql}) AS problem", "partner_id", "label", "ticket_count"
        )
        .filter("problem IS NOT NULL")
    )


def suggest_partners_by_spelling(
    tickets: DataFrame, label_map: DataFrame, max_distance: int
) -> DataFrame:
    """Return each unmapped label with its nearest lookup entry within ``max_distance`` edits, if any.

    ``ambiguous`` is true when entries tied for the smallest distance map to different partners.
    """
    unmapped = _count_tickets_per_label(tickets).join(
        _select_lookup_entries(label_map), "partner_label_raw", "left_anti"
    )
    unmapped = checkpoint_rows(unmapped)
    entries = label_map.selectExpr(
        "partner_label_normalised AS nearest_label", "partner_id"
    )
    fuzzy_matches = find_pairs_within_distance(
        unmapped.select("partner_label_raw"),
        entries.select("nearest_label"),
        max_distance,
    )
    best_matches = (
        fuzzy_matches.join(entries, "nearest_label")
        .withColumn(
            "rank",
            F.rank().over(Window.partitionBy("partner_label_raw").orderBy("distance")),
        )
        .filter("rank = 1")
        .groupBy("partner_label_raw")
        .agg(
            F.min("nearest_label").alias("nearest_label"),
            F.min("distance").alias("distance"),
            F.min_by("partner_id", "nearest_label").alias("partner_id"),
            F.expr("min(partner_id) != max(partner_id) AS ambiguous"),
        )
    )
    return unmapped.join(best_matches, "partner_label_raw", "left")


def suggest_partners_by_vote(
    fact: DataFrame, label_map: DataFrame, min_votes: int, min_percent: int
) -> DataFrame:
    """Return each unmapped label with the most common partner among its email-matched tickets."""
    vote_sql = (
        "if(partner_resolution_source = 'email_match', partner_id, NULL) AS voted_for"
    )
    return (
        fact.filter("partner_label_raw IS NOT NULL")
        .selectExpr(
            "partner_label_raw",
            vote_sql,
            "partner_resolution_source = 'unresolved' AS unresolved",
        )
        .groupBy("partner_label_raw", "voted_for")
        .agg(
            F.count("voted_for").alias("votes"),
            F.count_if("unresolved").alias("unresolved"),
        )
        .groupBy("partner_label_raw")
        .agg(
            most_common("voted_for", "votes").alias("partner_id"),
            F.max("votes").alias("top_votes"),
            F.sum("votes").alias("total_votes"),
            F.expr(
                f"max(votes) >= {min_votes} AND 100 * max(votes) >= {min_percent} * sum(votes) AS proposed"
            ),
            F.sum("unresolved").alias("unresolved_tickets"),
        )
        .join(_select_lookup_entries(label_map), "partner_label_raw", "left_anti")
    )


def compute_label_agreement(fact: DataFrame, label_map: DataFrame) -> DataFrame:
    """Count tickets with both an email match and a mapped label, grouped by the partner each resolves to."""
    matched = fact.filter("partner_resolution_source = 'email_match'")
    labels = _select_lookup_entries(label_map, "label_partner_id")
    label_total = F.sum("ticket_count").over(Window.partitionBy("label_partner_id"))
    return (
        lookup_join(
            matched, labels, ["partner_label_raw"], spread_by=["ticket_id"], how="inner"
        )
        .groupBy(F.col("partner_id").alias("email_partner_id"), "label_partner_id")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_distinct("requester_email").alias("requester_count"),
        )
        .withColumn("agrees", F.expr("email_partner_id = label_partner_id"))
        .withColumn("share_of_label", F.col("ticket_count") / label_total)
    )


def summarise_attribution_by_month(fact: DataFrame) -> DataFrame:
    """Count tickets per month and requester type by partner resolution source: email, label or unresolved."""
    return (
        fact.groupBy(
            truncate_to_day("ticket_month").alias("ticket_month"), "requester_type"
        )
        .agg(
            F.count("*").alias("ticket_count"),
            *(
                F.expr(f"count_if(partner_resolution_source = '{source}') AS {source}")
                for source in PARTNER_SOURCES
            ),
            F.expr(
                "count_if(partner_id IS NULL AND partner_label_raw IS NOT NULL) AS unresolved_with_label"
            ),
        )
        .withColumn(
            "attributed_share", F.expr("(email_match + label_fallback) / ticket_count")
        )
    )
