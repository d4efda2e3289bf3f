"""Sketch-based distinct requester counts, resolution quantiles and heavy hitters.

Each task aggregates its rows into fixed-size sketches, which avoids shuffling raw email addresses or durations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmart.functions.dates import truncate_to_day, truncate_to_month
from deskmart.functions.measures import grand_total
from deskmart.functions.text import is_non_empty
from deskmart.models.closes import active_closes
from deskmart.models.tickets import external_tickets
from deskmart.operators.joins import lookup_join
from deskmart.settings import RUNUP_DAYS
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.sizes import get_shuffle_partitions

# 2^13 HyperLogLog registers give a standard error of about 1.2 percent; small sets are counted exactly.
LOG2_REGISTERS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# This many counters per possible heavy hitter keeps the count error below half the threshold.
COUNTERS_PER_SHARE = 6


def _requester_sketch() -> Column:
    return F.hll_sketch_agg(
        F.expr("nullif(requester_email, '')"), LOG2_REGISTERS
    ).alias("requesters")


def _estimate_merged_requesters() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("requesters"))


def estimate_requesters_by_period(fact: DataFrame) -> DataFrame:
    """Estimate distinct requester emails per partner by month, year and all time by merging monthly sketches."""
    periods_expr = """inline(array(
        struct('month' AS period_kind, month AS period_start),
        struct('year' AS period_kind, trunc(month, 'year') AS period_start),
        struct('all' AS period_kind, date(NULL) AS period_start)))"""
    return (
        fact.filter("created_at IS NOT NULL")
        .groupBy("partner_id", truncate_to_month("created_at").alias("month"))
        .agg(F.count("*").alias("tickets"), _requester_sketch())
        .selectExpr("*", periods_expr)
        .groupBy("partner_id", "period_kind", "period_start")
        .agg(
            F.sum("tickets").alias("ticket_count"),
            _estimate_merged_requesters().alias("approx_requesters"),
        )
    )


def estimate_requesters_in_runups(fact: DataFrame, closes: DataFrame) -> DataFrame:
    """Estimate distinct requester emails in each active close's run-up window, for its partner and overall.

    One sketch is built per partner and day; closes on the same date reuse the merged 30-day sketch.
    """
    partner_sketches = checkpoint_rows(
        fact.filter(is_non_empty("requester_email"))
        .groupBy("partner_id", truncate_to_day("created_at").alias("ticket_day"))
        .agg(_requester_sketch())
    )
    overall_sketches = partner_sketches.groupBy("ticket_day").agg(
        F.hll_union_agg("requesters").alias("requesters")
    )
    closes = active_closes(closes).select(
        "close_id", "scheduled_close_date", "partner_id"
    )
    runup_dates_expr = (
        f"sequence(scheduled_close_date - {RUNUP_DAYS}, scheduled_close_date - 1)"
    )

    with_estimates = closes
    scopes = {
        "approx_same_partner": (partner_sketches, ["partner_id"]),
        "approx_all_partners": (overall_sketches, []),
    }
    for column_name, (daily_sketches, group_keys) in scopes.items():
        join_keys = [*group_keys, "scheduled_close_date"]
        scope_estimates = (
            closes.select(*join_keys)
            .distinct()
            .withColumn("ticket_day", F.explode(F.expr(runup_dates_expr)))
            .join(daily_sketches, [*group_keys, "ticket_day"])
            .groupBy(*join_keys)
            .agg(_estimate_merged_requesters().alias(column_name))
        )
        with_estimates = lookup_join(
            with_estimates,
            scope_estimates,
            join_keys,
            spread_by=["close_id"],
            keys_like=closes,
        )
    return with_estimates.select("close_id", "scheduled_close_date", *scopes).fillna(
        0, list(scopes)
    )


def estimate_resolution_quantiles(timed_tickets: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 resolution time in seconds, per month and priority."""
    quantiles = F.percentile_approx(
        "elapsed_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        external_tickets(timed_tickets.filter("is_resolved"))
        .filter("elapsed_seconds >= 0")
        .groupBy(truncate_to_month("created_ts").alias("ticket_month"), "priority")
        .agg(F.count("*").alias("ticket_count"), quantiles.alias("seconds"))
        .selectExpr(
            "*",
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p90_seconds",
            "seconds[2] AS p99_seconds",
        )
        .drop("seconds")
    )


def find_heavy_hitters(tickets: DataFrame, one_in: int) -> DataFrame:
    """Find requester emails that account for at least ``1 / one_in`` of external staged rows, including duplicates.

    However the rows are grouped, a heavy hitter reaches that share in at least one group, where a frequent-items
    sketch is guaranteed to find it. There is one group per shuffle partition, and the sketch sizes bound the
    broadcast candidate list. A second pass computes exact counts for the candidates to remove false positives.
    """
    requester_emails = (
        tickets.filter("NOT is_internal")
        .filter(is_non_empty("requester_email"))
        .select("requester_email")
    )
    top_k = F.expr(
        f"approx_top_k(requester_email, {2 * one_in}, {COUNTERS_PER_SHARE * one_in}) AS commonest"
    )
    candidates = (
        requester_emails.withColumn(
            "sketch",
            F.spark_partition_id() % get_shuffle_partitions(tickets.sparkSession),
        )
        .groupBy("sketch")
        .agg(top_k, F.count("*").alias("group_rows"))
        .selectExpr("inline(commonest)", "group_rows")
        .filter(f"2 * count * {one_in} >= group_rows")
        .selectExpr("item AS candidate")
        .distinct()
    )
    candidate_counts = checkpoint_rows(
        requester_emails.join(
            F.broadcast(candidates), F.expr("requester_email = candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("requester_email"))
        .agg(F.count("*").alias("approx_rows"))
    )
    with_total = candidate_counts.withColumn(
        "total_rows", grand_total(candidate_counts, "approx_rows")
    )
    return with_total.filter(
        f"requester_email IS NOT NULL AND approx_rows * {one_in} >= total_rows"
    )
