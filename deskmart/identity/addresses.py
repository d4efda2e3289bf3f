"""Diagnostics for email match failures: unknown domains, shared addresses, typos, aliases and late sign-ups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day
from deskmart.functions.text import extract_email_domain, is_non_empty, mailbox
from deskmart.operators.components import connected_components
from deskmart.operators.joins import lookup_join
from deskmart.operators.spelling import build_one_edit_edges, find_one_edit_pairs
from deskmart.settings import UNKNOWN_REQUESTER_TYPES
from deskmart.storage.scratch import checkpoint_rows


def get_platform_accounts(investors: DataFrame, managers: DataFrame) -> DataFrame:
    """Return the role, id and email of every staged investor and manager."""
    return investors.selectExpr(
        "'investor' AS platform_role",
        "investor_id AS platform_id",
        "email AS platform_email",
    ).union(managers.selectExpr("'relationship_manager'", "rm_id", "email"))


def filter_unknown_requesters(df: DataFrame) -> DataFrame:
    """Keep requester or fact rows with a non-empty email that matches neither a platform account nor staff."""
    return df.filter(
        F.col("requester_type").isin(*UNKNOWN_REQUESTER_TYPES)
        & is_non_empty("requester_email")
    )


def summarise_unmatched_domains(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate unmatched business tickets by email domain, with the number of platform emails at each domain."""
    accounts_by_domain = accounts.groupBy(
        extract_email_domain("platform_email").alias("email_domain")
    )
    return (
        fact.filter("requester_type = 'unknown_business'")
        .groupBy(extract_email_domain("requester_email").alias("email_domain"))
        .agg(
            F.count_distinct("requester_email").alias("requester_count"),
            F.count("*").alias("ticket_count"),
            F.expr(
                "count_if(partner_resolution_source = 'unresolved') AS unresolved_tickets"
            ),
            F.max("created_at").alias("last_ticket_at"),
        )
        .join(
            accounts_by_domain.agg(
                F.count_distinct("platform_email").alias("known_addresses")
            ),
            "email_domain",
            "left",
        )
        .fillna(0, ["known_addresses"])
    )


def find_shared_addresses(accounts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Find emails shared by multiple accounts, with their staged ticket count and the account attributed to them."""
    # 'investor' sorts before 'relationship_manager', which is also the order of precedence.
    owner = F.min(F.struct("platform_role", "platform_id"))
    shared_emails = (
        accounts.filter("platform_email IS NOT NULL")
        .groupBy("platform_email")
        .agg(
            F.expr("count_if(platform_role = 'investor') AS investor_accounts"),
            F.expr("count_if(platform_role != 'investor') AS manager_accounts"),
            owner["platform_role"].alias("owner_role"),
            owner["platform_id"].alias("owner_id"),
        )
        .filter("investor_accounts + manager_accounts > 1")
    )
    ticket_counts = tickets.groupBy(
        F.col("requester_email").alias("platform_email")
    ).agg(F.count("*").alias("ticket_count"))
    return shared_emails.join(ticket_counts, "platform_email", "left").fillna(
        0, ["ticket_count"]
    )


def find_near_miss_addresses(requesters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pair each unknown email with every platform account whose email is at an edit distance of exactly 1."""
    unknown_emails = filter_unknown_requesters(requesters).select("requester_email")
    pairs = find_one_edit_pairs(unknown_emails, accounts.select("platform_email"))
    matched = lookup_join(
        accounts,
        checkpoint_rows(pairs),
        ["platform_email"],
        spread_by=["platform_id"],
        how="inner",
    )
    return matched.select("requester_email", *accounts.columns)


def group_address_aliases(tickets: DataFrame, investors: DataFrame) -> DataFrame:
    """Group external emails into connected components, linked by a shared local part or an edit distance of 1.

    Emails with the same local part are linked to the smallest of them rather than pairwise, so a common local
    part such as 'info' adds only one edge per email.
    """
    senders = tickets.filter("NOT is_internal AND contains(requester_email, '@')")
    senders = checkpoint_rows(senders.selectExpr("requester_email AS node").distinct())
    with_mailbox = senders.withColumn("mailbox", mailbox("node")).filter(
        is_non_empty("mailbox")
    )
    hubs = with_mailbox.groupBy("mailbox").agg(
        F.min("node").alias("other"), F.count("*").alias("users")
    )
    mailbox_edges = lookup_join(
        with_mailbox, hubs.filter("users > 1"), ["mailbox"], ["node"], "inner"
    )

    components = connected_components(
        mailbox_edges.select("node", "other").union(build_one_edit_edges(senders))
    )
    investor_emails = investors.selectExpr(
        "email AS node", "true AS is_investor"
    ).distinct()
    members = checkpoint_rows(
        senders.join(components, "node", "left")
        .join(investor_emails, "node", "left")
        .selectExpr(
            "node AS requester_email",
            "coalesce(component, node) AS component",
            "is_investor",
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("requester_email").alias("group_email"),
        F.count("*").alias("group_size"),
        F.count("is_investor").alias("investor_addresses"),
    )
    alias_groups = lookup_join(
        members, component_stats, ["component"], spread_by=["requester_email"]
    )
    return alias_groups.drop("component", "is_investor")


def find_pre_signup_contacts(fact: DataFrame, investors: DataFrame) -> DataFrame:
    """Find investors with tickets created before their sign-up date."""
    signups = investors.select(
        "investor_id", truncate_to_day("created_at").alias("signup_date")
    )
    return (
        fact.groupBy("investor_id", truncate_to_day("created_at").alias("day"))
        .agg(F.count("*").alias("tickets"))
        .join(signups, "investor_id")
        .groupBy("investor_id", "signup_date")
        .agg(
            F.expr("sum(tickets) FILTER (WHERE day < signup_date) AS early_tickets"),
            F.min("day").alias("first_ticket_date"),
            F.expr("datediff(signup_date, min(day)) AS days_ahead"),
            F.sum("tickets").alias("total_tickets"),
        )
        .filter("early_tickets > 0")
    )
