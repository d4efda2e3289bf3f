"""Support history summary, with one row per investor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day
from deskmart.functions.measures import most_common, resolved_hours
from deskmart.models.tickets import explode_tags_with_total_row


def aggregate_with_top_tag(
    tickets: DataFrame, by: list[str], tag_alias: str, **measures: Column
) -> DataFrame:
    """Aggregate ``measures`` over each group's tickets and add its most frequent tag as ``tag_alias``."""
    per_tag = explode_tags_with_total_row(tickets).groupBy(*by, "tag")
    per_tag = per_tag.agg(
        F.count("*").alias("tagged"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return per_tag.groupBy(*by).agg(
        *(
            F.expr(f"max({name}) FILTER (WHERE tag IS NULL) AS {name}")
            for name in measures
        ),
        most_common("tag", "tagged").alias(tag_alias),
    )


def build_support_summary(investors: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each staged investor's ticket count, most common tag, average resolution time and last ticket date."""
    ticket_stats = aggregate_with_top_tag(
        fact.filter("investor_id IS NOT NULL"),
        ["investor_id"],
        "most_common_tag",
        total_tickets=F.count("*"),
        avg_resolution_hours=F.avg(resolved_hours()),
        last_ticket_date=F.max(truncate_to_day("created_at")),
    )
    return investors.join(ticket_stats, "investor_id", "left").selectExpr(
        "investor_id",
        "full_name AS investor_name",
        "coalesce(total_tickets, 0) AS total_tickets",
        "most_common_tag",
        "avg_resolution_hours",
        "last_ticket_date",
    )
