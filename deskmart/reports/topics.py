"""Ticket topic reports based on tags."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.functions.dates import month_number, truncate_to_month
from deskmart.functions.measures import investor_tickets
from deskmart.functions.text import parse_tags
from deskmart.models.tickets import explode_tags_with_total_row
from deskmart.operators.joins import lookup_join
from deskmart.storage.scratch import checkpoint_rows


def find_top_tags(fact: DataFrame, max_rank: int) -> DataFrame:
    """Find the most frequent tags on each partner's investor tickets. Ties share a rank and are all kept."""
    tag_counts = checkpoint_rows(
        explode_tags_with_total_row(investor_tickets(fact))
        .groupBy("partner_id", "tag")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_distinct("investor_id").alias("investor_count"),
        )
    )
    partner_totals = tag_counts.filter("tag IS NULL").selectExpr(
        "partner_id AS partner", "ticket_count AS all_tickets"
    )
    tag_rank = F.rank().over(
        Window.partitionBy("partner_id").orderBy(F.desc("ticket_count"))
    )
    return (
        tag_counts.filter("tag IS NOT NULL")
        .withColumn("tag_rank", tag_rank)
        .filter(f"tag_rank <= {max_rank}")
        .join(partner_totals, F.expr("partner_id <=> partner"))
        .withColumn("ticket_share", F.expr("ticket_count / all_tickets"))
        .select(
            "partner_id",
            "tag",
            "tag_rank",
            "ticket_count",
            "investor_count",
            "ticket_share",
        )
    )


def compute_monthly_trends(tickets: DataFrame) -> DataFrame:
    """Compute each tag's monthly ticket count and share, with month-over-month and year-over-year comparisons."""
    tag_counts = checkpoint_rows(
        explode_tags_with_total_row(tickets.filter("created_at IS NOT NULL"))
        .groupBy("tag", truncate_to_month("created_at").alias("ticket_month"))
        .agg(F.count("*").alias("ticket_count"))
    )
    monthly_totals = tag_counts.filter("tag IS NULL").selectExpr(
        "ticket_month", "ticket_count AS all_tickets"
    )
    tag_window = Window.partitionBy("tag").orderBy("month_number")

    def lagged_count(months: int):
        return F.coalesce(
            F.sum("ticket_count").over(tag_window.rangeBetween(-months, -months)),
            F.lit(0),
        )

    return (
        lookup_join(
            tag_counts.filter("tag IS NOT NULL"),
            monthly_totals,
            ["ticket_month"],
            spread_by=["tag"],
        )
        .withColumn("month_number", month_number("ticket_month"))
        .select(
            "tag",
            "ticket_month",
            "ticket_count",
            F.expr("ticket_count / all_tickets AS month_share"),
            lagged_count(1).alias("previous_month_count"),
            lagged_count(12).alias("previous_year_count"),
        )
        .withColumn(
            "growth", F.expr("try_divide(ticket_count, previous_month_count) - 1")
        )
    )


def find_frequent_tag_sets(
    tickets: DataFrame, min_tickets: int, one_in: int
) -> DataFrame:
    """Find tag sets of any size that occur on at least ``min_tickets`` and at least ``1 / one_in`` of tagged tickets.

    Parallel FP-growth merges identical tag lists into trees before the shuffle and avoids enumerating the subsets
    of a long tag list. ``lift`` is a set's support divided by its expected support if the tags were independent.
    """
    baskets = checkpoint_rows(
        tickets.select(parse_tags().alias("items")).filter("size(items) > 0")
    )
    basket_count = baskets.count()
    min_count = max(min_tickets, math.ceil(basket_count / one_in))
    # FPGrowth rounds its count threshold up, so subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        itemsCol="items", minSupport=(min_count - 0.5) / max(basket_count, min_count)
    )
    itemsets = checkpoint_rows(
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"freq >= {min_count}")
        .selectExpr(
            "sort_array(items) AS tags",
            "freq AS ticket_count",
            f"freq / {basket_count} AS support",
        )
    )
    tag_support = itemsets.filter("size(tags) = 1").selectExpr(
        "tags[0] AS tag", "support AS tag_support"
    )
    return (
        lookup_join(
            itemsets.withColumn("tag", F.explode("tags")),
            tag_support,
            ["tag"],
            spread_by=["tags"],
        )
        .groupBy("tags", "ticket_count", "support")
        .agg(F.product("tag_support").alias("if_independent"))
        .selectExpr(
            "array_join(tags, ',') AS tag_set",
            "size(tags) AS set_size",
            "ticket_count",
            "support",
            "support / if_independent AS lift",
        )
    )
