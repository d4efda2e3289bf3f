"""Reports on ticket requesters: investors, their segments and cohorts, and their relationship managers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import month_number, truncate_to_month
from deskmart.functions.measures import grand_total, investor_tickets, is_high_priority
from deskmart.models.investors import aggregate_with_top_tag
from deskmart.operators.joins import lookup_join
from deskmart.operators.ordering import top_rows


def count_investor_tickets_by(fact: DataFrame, *group_columns: str) -> DataFrame:
    """Count investor tickets by ``group_columns``, in descending order of count."""
    counts = (
        investor_tickets(fact)
        .groupBy(*group_columns)
        .agg(F.count("*").alias("ticket_count"))
    )
    return counts.orderBy(F.desc("ticket_count"), *group_columns)


def compute_requester_type_mix(requesters: DataFrame) -> DataFrame:
    """Count email addresses per requester type, with each type's share rounded to a whole percentage."""
    counts = requesters.groupBy("requester_type").agg(
        F.count("*").alias("requester_count")
    )
    share_pct = F.col("requester_count") * 100 / grand_total(counts, "requester_count")
    return counts.withColumn("share_pct", F.round(share_pct).cast("int"))


def rank_investors_by_tickets(fact: DataFrame, top_n: int) -> DataFrame:
    """Return each partner's ``top_n`` investors in ``fact``, ranked by ticket count and then by open tickets."""
    attributed_tickets = fact.filter(
        "investor_id IS NOT NULL AND partner_id IS NOT NULL"
    )
    measures = {
        "investor_name": F.max("investor_name"),
        "ticket_count": F.count("*"),
        "open_tickets": F.count_if(~F.col("is_resolved")),
        "high_priority_tickets": F.count_if(is_high_priority()),
    }
    investor_stats = aggregate_with_top_tag(
        attributed_tickets, ["partner_id", "investor_id"], "top_tag", **measures
    )
    sort_keys = [F.desc("ticket_count"), F.desc("open_tickets"), "investor_id"]
    ranked = top_rows(investor_stats, ["partner_id"], sort_keys, top_n)
    return ranked.select("partner_id", "place", "investor_id", *measures, "top_tag")


def compute_contact_rates(
    investors: DataFrame, entities: DataFrame, fact: DataFrame
) -> DataFrame:
    """Compute contact rate and tickets per investor by KYC status, entity type and whether they have a manager."""
    ticket_counts = fact.groupBy("investor_id").agg(F.count("*").alias("tickets"))
    investors_with_entity = lookup_join(
        investors, entities, ["entity_id"], spread_by=["investor_id"]
    )
    return (
        investors_with_entity.join(ticket_counts, "investor_id", "left")
        .groupBy(
            "kyc_status",
            "entity_type",
            F.expr("relationship_manager_id IS NULL AS self_directed"),
        )
        .agg(
            F.count("*").alias("investor_count"),
            F.count("tickets").alias("investors_with_tickets"),
            F.expr("sum(coalesce(tickets, 0)) AS ticket_count"),
        )
        .selectExpr(
            "*",
            "investors_with_tickets / investor_count AS contact_rate",
            "ticket_count / investor_count AS tickets_per_investor",
        )
    )


def compute_manager_workload(
    managers: DataFrame, investors: DataFrame, fact: DataFrame
) -> DataFrame:
    """Compare the tickets raised by each manager with those raised by their clients."""
    # A ticket is raised by either a manager or a client, never both, so a single aggregation counts both types.
    ticket_counts = (
        fact.selectExpr("coalesce(rm_id, investor_rm_id) AS rm_id", "investor_id")
        .groupBy("rm_id")
        .agg(
            F.expr("count_if(investor_id IS NULL) AS own_tickets"),
            F.count("investor_id").alias("client_tickets"),
            F.count_distinct("investor_id").alias("clients_with_tickets"),
        )
    )
    clients_by_manager = investors.groupBy(
        F.col("relationship_manager_id").alias("rm_id")
    )
    count_columns = [
        "own_tickets",
        "client_count",
        "client_tickets",
        "clients_with_tickets",
    ]
    return (
        managers.join(ticket_counts, "rm_id", "left")
        .join(
            clients_by_manager.agg(F.count("*").alias("client_count")), "rm_id", "left"
        )
        .select("rm_id", "rm_name", "partner_id", *count_columns)
        .fillna(0, count_columns)
        .withColumn(
            "own_share", F.expr("try_divide(own_tickets, own_tickets + client_tickets)")
        )
    )


def count_cohort_contacts(investors: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the investors who raised tickets, by monthly sign-up cohort and months since sign-up."""
    investor_cohorts = investors.filter("created_at IS NOT NULL")
    investor_cohorts = investor_cohorts.select(
        "investor_id", truncate_to_month("created_at").alias("cohort_month")
    )
    cohort_sizes = investor_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    month_offset = month_number("ticket_month") - month_number("cohort_month")
    return (
        fact.filter("ticket_month IS NOT NULL")
        .groupBy("investor_id", "ticket_month")
        .agg(F.count("*").alias("tickets"))
        .join(investor_cohorts, "investor_id")
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            F.count("*").alias("active_investors"),
            F.sum("tickets").alias("ticket_count"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_investors",
            "ticket_count",
        )
        .withColumn("contact_rate", F.expr("active_investors / cohort_size"))
    )
