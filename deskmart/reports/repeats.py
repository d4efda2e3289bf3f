"""Reports on repeat tickets: duplicate submissions, follow-ups and recurring issues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day, seconds_between
from deskmart.functions.text import is_non_empty, parse_tags
from deskmart.models.tickets import external_tickets
from deskmart.operators.components import connected_components
from deskmart.operators.days import assign_run_ids
from deskmart.operators.joins import lookup_join
from deskmart.operators.ordering import with_lag_and_running_totals
from deskmart.storage.scratch import checkpoint_rows


def _filter_dated_investor_tickets(fact: DataFrame) -> DataFrame:
    """Return dated investor tickets. Managers are excluded because their tickets may concern different clients."""
    return fact.filter("investor_id IS NOT NULL AND created_at IS NOT NULL").select(
        "ticket_id",
        "investor_id",
        truncate_to_day("created_at").alias("day"),
        parse_tags().alias("tags"),
    )


def find_resubmissions(
    timestamped_tickets: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return external tickets created within ``max_gap_seconds`` after one with the same email address and subject."""
    tickets = external_tickets(
        timestamped_tickets.filter(
            is_non_empty("requester_email") & is_non_empty("subject")
        )
    )
    tickets = tickets.filter("created_ts IS NOT NULL")
    tickets = tickets.selectExpr(
        "ticket_id", "requester_email", "lower(subject) AS subject", "created_ts"
    )
    sort_keys = ["created_ts", "ticket_id"]
    gap_seconds = seconds_between(
        F.col("previous_created_ts"), F.col("created_ts")
    ).cast("bigint")
    return (
        with_lag_and_running_totals(
            tickets, ["requester_email", "subject"], sort_keys, previous=sort_keys
        )
        .select(
            "ticket_id",
            "requester_email",
            "previous_ticket_id",
            gap_seconds.alias("gap_seconds"),
        )
        .filter(f"gap_seconds <= {max_gap_seconds}")
    )


def compute_repeat_rates(fact: DataFrame, max_gap_days: int) -> DataFrame:
    """Compute, per tag, the share of tickets raised within ``max_gap_days`` of the investor's last with that tag.

    Tickets are aggregated by day first. Every ticket after the first of a day is a repeat with a gap of 0, so
    only the daily rows need sorting.
    """
    previous_day = F.lag("day").over(
        Window.partitionBy("investor_id", "tag").orderBy("day")
    )
    is_repeat = f"gap <= {max_gap_days}"
    investor_tag_counts = (
        _filter_dated_investor_tickets(fact)
        .selectExpr("investor_id", "explode(tags) AS tag", "day")
        .groupBy("investor_id", "tag", "day")
        .agg(F.count("*").alias("tickets"))
        .withColumn("gap", F.datediff("day", previous_day))
        .groupBy("investor_id", "tag")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.expr(f"sum(tickets - if({is_repeat}, 0, 1)) AS repeats"),
            F.expr(f"sum(if({is_repeat}, gap, 0)) AS gap_days"),
        )
    )
    return investor_tag_counts.groupBy("tag").agg(
        F.expr("sum(tickets) AS ticket_count"),
        F.expr("sum(repeats) AS repeat_tickets"),
        F.expr("count_if(repeats > 0) AS repeat_investors"),
        F.expr("sum(repeats) / sum(tickets) AS repeat_rate"),
        F.expr("try_divide(sum(gap_days), sum(repeats)) AS avg_gap_days"),
    )


def build_issue_chains(fact: DataFrame, max_gap_days: int) -> DataFrame:
    """Group each investor's tickets into issues, linking those that share a tag within ``max_gap_days``.

    To avoid pairwise ticket comparisons, the days on which an investor used a tag are sessionised into threads.
    Issues are the connected components of a graph whose only edges link the threads of a multi-tag ticket.
    """
    tag_day_keys = ["investor_id", "tag", "day"]
    ticket_tags = (
        _filter_dated_investor_tickets(fact)
        .withColumn("tag", F.explode_outer("tags"))
        .drop("tags")
    )
    ticket_tags = checkpoint_rows(ticket_tags)
    tag_days = (
        ticket_tags.filter("tag IS NOT NULL")
        .groupBy(*tag_day_keys)
        .agg(F.min("ticket_id").alias("first_id"))
    )
    threads = assign_run_ids(tag_days, ["investor_id", "tag"], max_gap_days).select(
        *tag_day_keys,
        F.min("first_id")
        .over(Window.partitionBy("investor_id", "tag", "run"))
        .alias("thread"),
    )
    ticket_threads = checkpoint_rows(
        lookup_join(ticket_tags, threads, tag_day_keys, spread_by=["ticket_id"])
        .selectExpr(
            "ticket_id", "investor_id", "day", "coalesce(thread, ticket_id) AS thread"
        )
        .groupBy("ticket_id", "investor_id", "day")
        .agg(
            F.min("thread").alias("node"),
            F.collect_set("thread").alias("threads_of_own_tags"),
        )
    )
    components = connected_components(
        ticket_threads.selectExpr("node", "explode(threads_of_own_tags) AS other")
    )
    tickets = lookup_join(ticket_threads, components, ["node"], spread_by=["ticket_id"])
    tickets = checkpoint_rows(
        tickets.selectExpr(
            "ticket_id", "investor_id", "day", "nvl(component, node) AS issue"
        )
    )
    issue_summaries = tickets.groupBy("issue").agg(
        F.min("ticket_id").alias("issue_id"),
        F.count("*").alias("issue_tickets"),
        F.datediff(F.max("day"), F.min("day")).alias("issue_days"),
    )
    return lookup_join(
        tickets, issue_summaries, ["issue"], spread_by=["ticket_id"]
    ).drop("issue", "day")
