"""Jobs that report attribution failures and suggest fixes for manual review."""

from pyspark.sql import DataFrame, SparkSession

from deskmart.identity import addresses, candidates, labels
from deskmart.models.desk import Desk

_IS_LABELLED = "partner_label_raw IS NOT NULL"


def _load_accounts(desk: Desk) -> DataFrame:
    return addresses.get_platform_accounts(
        desk.staged("investors"), desk.staged("relationship_managers")
    )


def partner_label_variants(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile all free-text partner labels and show which of them the lookup covers."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return labels.profile_label_variants(desk.raw("tickets"), desk.label_map)


def label_map_drift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect drift between the manually maintained label lookup and the partner or ticket data."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return labels.detect_lookup_drift(
        desk.label_map, desk.staged("partners"), desk.staged("tickets")
    )


def suggest_label_matches(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_distance: int = 2,
) -> DataFrame:
    """Suggest lookup entries for new label variants by edit distance."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return labels.suggest_partners_by_spelling(
        desk.staged("tickets"), desk.label_map, max_distance
    )


def vote_label_partners(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    min_votes: int = 3,
    min_percent: int = 80,
) -> DataFrame:
    """Suggest lookup entries for unmapped labels by a vote of their email-matched tickets."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return labels.suggest_partners_by_vote(
        desk.fact_where(_IS_LABELLED), desk.label_map, min_votes, min_percent
    )


def label_email_disagreement(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the reliability of free-text labels by comparing them with the email-matched partner."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return labels.compute_label_agreement(desk.fact_where(_IS_LABELLED), desk.label_map)


def partner_attribution_by_month(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count monthly tickets by partner resolution source: email match, label fallback or unresolved."""
    return labels.summarise_attribution_by_month(
        Desk(spark, source_dir, warehouse_dir).fact
    )


def unknown_business_domains(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group unmatched business emails by domain, so that support can investigate them."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return addresses.summarise_unmatched_domains(desk.fact, _load_accounts(desk))


def contested_addresses(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List emails shared by multiple accounts, where a tie-break determines ticket attribution."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return addresses.find_shared_addresses(_load_accounts(desk), desk.external_tickets)


def near_miss_emails(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find unknown requesters whose email is at an edit distance of 1 from a platform email."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return addresses.find_near_miss_addresses(desk.requesters, _load_accounts(desk))


def requester_alias_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group emails that likely belong to the same person, linked transitively by aliases and typos."""
    desk = Desk(spark, source_dir)
    return addresses.group_address_aliases(
        desk.staged("tickets"), desk.staged("investors")
    )


def score_identity_candidates(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    places: int = 3,
) -> DataFrame:
    """Rank candidate platform accounts for each unknown requester by email, name, label and timing."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return candidates.rank_candidates(desk.requesters, desk.fact, desk.people, places)


def tickets_before_signup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find investors who raised tickets before their account existed and could be matched."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return addresses.find_pre_signup_contacts(desk.fact, desk.staged("investors"))
