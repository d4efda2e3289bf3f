"""Requester identity resolution. The desk and the platform share no ids, so email address is the only join key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.functions.text import has_email_domain_sql
from deskmart.operators.joins import lookup_join
from deskmart.operators.ordering import best_row
from deskmart.settings import PERSONAL_DOMAINS, STAFF_DOMAINS
from deskmart.storage.layout import DIM_REQUESTERS


def build_platform_people(
    investors: DataFrame, entities: DataFrame, managers: DataFrame
) -> DataFrame:
    """Return one row per staged investor and manager. Investors inherit the partner of their entity."""
    entity_lookup = entities.select(
        "entity_id", "entity_type", "kyc_status", "partner_id"
    )
    investor_accounts = lookup_join(
        investors, entity_lookup, ["entity_id"], spread_by=["investor_id"]
    ).selectExpr(
        "email AS requester_email",
        "'investor' AS requester_type",
        "investor_id",
        "full_name AS investor_name",
        "created_at AS signed_up_at",
        "entity_id",
        "entity_type",
        "kyc_status",
        "relationship_manager_id",
        "partner_id",
    )
    manager_accounts = managers.selectExpr(
        "email AS requester_email",
        "'relationship_manager' AS requester_type",
        "rm_id",
        "rm_name",
        "partner_id",
    )
    return investor_accounts.unionByName(manager_accounts, allowMissingColumns=True)


def build_address_lookup(people: DataFrame) -> DataFrame:
    """Select one owner per platform email address, preferring investors over managers, then the lowest id.

    Deduplicating on the platform side lets tickets be matched in a single join with no fan-out.
    """
    with_address = people.filter("requester_email IS NOT NULL").drop("signed_up_at")
    return best_row(
        with_address, ["requester_email"], [F.asc_nulls_last("investor_id"), "rm_id"]
    )


def select_review_accounts(people: DataFrame) -> DataFrame:
    """Return platform accounts without their email, adding the review keys ``platform_role`` and ``platform_id``."""
    key_columns = {
        "platform_role": F.col("requester_type"),
        "platform_id": F.coalesce("investor_id", "rm_id"),
    }
    return people.drop("requester_email", "signed_up_at").withColumns(key_columns)


def get_confirmed_links(
    verdicts: DataFrame, people: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return extra address lookup rows, with ``review_id``, from verdicts that reference an existing account.

    Verdicts for emails already in the platform's ``addresses`` are ignored.
    """
    candidates = verdicts.dropna(subset=["platform_role", "platform_id"]).join(
        addresses, "requester_email", "left_anti"
    )
    links = lookup_join(
        candidates,
        select_review_accounts(people),
        ["platform_role", "platform_id"],
        ["review_id"],
        "inner",
    )
    return links.select(*addresses.columns, "review_id")


def requester_type(spark: SparkSession) -> Column:
    """Return the requester type from the address lookup, falling back to one inferred from the email domain."""
    return F.expr(f"""CASE
            WHEN requester_type IS NOT NULL THEN requester_type
            WHEN {has_email_domain_sql("requester_email", STAFF_DOMAINS.of(spark))} THEN 'internal'
            WHEN {has_email_domain_sql("requester_email", PERSONAL_DOMAINS.of(spark))} THEN 'unknown_personal'
            ELSE 'unknown_business'
        END""")


def resolve_requesters(
    tickets: DataFrame, addresses: DataFrame, partners: DataFrame
) -> DataFrame:
    """Build the requester dimension: one row per email in the staged ``tickets``, including staff and null."""
    return resolve_identities(get_latest_requester_names(tickets), addresses, partners)


def get_latest_requester_names(tickets: DataFrame) -> DataFrame:
    """Return the requester name on the latest ticket for each email. A null ``created_at`` counts as latest."""
    latest_name_sql = (
        "max_by(requester_name, struct(created_at IS NULL, created_at, ticket_id))"
    )
    return tickets.groupBy("requester_email").agg(
        F.expr(latest_name_sql).alias("requester_name")
    )


def resolve_identities(
    requesters: DataFrame, addresses: DataFrame, partners: DataFrame
) -> DataFrame:
    """Build dimension rows from input containing only a unique ``requester_email`` and its ``requester_name``."""
    with_account = requesters.join(addresses, "requester_email", "left")
    with_partner = lookup_join(
        with_account, partners, ["partner_id"], spread_by=["requester_email"]
    )
    return with_partner.withColumn(
        "requester_type", requester_type(with_partner.sparkSession)
    ).selectExpr(*DIM_REQUESTERS.columns)
