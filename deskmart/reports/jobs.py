"""Report jobs. Marts are read from ``warehouse_dir`` if it is given, and otherwise derived from the sources."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from deskmart.models.desk import Desk
from deskmart.models.effort import (
    sum_minutes_per_ticket,
    get_rostered_hours,
    compute_worked_hours,
)
from deskmart.models.tickets import timed_tickets
from deskmart.reports import (
    closes,
    repeats,
    requesters,
    resolution,
    rota,
    topics,
    workload,
)
from deskmart.settings import RUN_DATE

# Requesters


def top_investors_by_tickets(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show which investors raise the most tickets, by investor and partner name."""
    fact = Desk(spark, source_dir, warehouse_dir).fact
    return requesters.count_investor_tickets_by(fact, "investor_name", "partner_name")


def requester_type_mix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the distinct email addresses that resolve to each requester type."""
    return requesters.compute_requester_type_mix(
        Desk(spark, source_dir, warehouse_dir).requesters
    )


def struggling_investors(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    days: int = 90,
    places: int = 10,
) -> DataFrame:
    """List each partner's top investors by recent ticket count, with their most frequent tag."""
    recent_tickets = Desk(spark, source_dir, warehouse_dir).fact_between(
        run_date - timedelta(days=days), run_date
    )
    return requesters.rank_investors_by_tickets(recent_tickets, places)


def contact_rate_by_segment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare investor contact rates by KYC status, entity type and whether the investor has a manager."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return requesters.compute_contact_rates(
        desk.staged("investors"), desk.staged("entities"), desk.fact
    )


def rm_workload(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the tickets raised by each relationship manager with those raised by their clients."""
    desk = Desk(spark, source_dir, warehouse_dir)
    managers = desk.staged("relationship_managers")
    return requesters.compute_manager_workload(
        managers, desk.staged("investors"), desk.fact
    )


def signup_cohort_contacts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report investor contact rates by sign-up cohort and months since sign-up."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return requesters.count_cohort_contacts(desk.staged("investors"), desk.fact)


# Ticket topics


def investor_tag_combinations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count investor tickets by their full tag string."""
    return requesters.count_investor_tickets_by(
        Desk(spark, source_dir, warehouse_dir).fact, "tags"
    )


def top_tags_per_partner(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    ranks: int = 5,
) -> DataFrame:
    """List the most frequent tags on each partner's investor tickets."""
    return topics.find_top_tags(Desk(spark, source_dir, warehouse_dir).fact, ranks)


def tag_trends(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each tag's monthly ticket volume with its month-over-month and year-over-year change."""
    return topics.compute_monthly_trends(
        Desk(spark, source_dir, warehouse_dir).external_tickets
    )


def frequent_tag_sets(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    min_tickets: int = 5,
    one_in: int = 200,
) -> DataFrame:
    """Find sets of tags that frequently co-occur on a ticket."""
    return topics.find_frequent_tag_sets(
        Desk(spark, source_dir, warehouse_dir).external_tickets, min_tickets, one_in
    )


# Repeat tickets


def double_submissions(
    spark: SparkSession, source_dir: str, max_gap_seconds: int = 3600
) -> DataFrame:
    """Flag duplicate submissions with different ticket IDs, which inflate ticket counts."""
    return repeats.find_resubmissions(
        timed_tickets(Desk(spark, source_dir).raw("tickets")), max_gap_seconds
    )


def repeat_contacts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_gap_days: int = 14,
) -> DataFrame:
    """Measure each tag's rate of repeat investor contacts within ``max_gap_days``."""
    return repeats.compute_repeat_rates(
        Desk(spark, source_dir, warehouse_dir).fact, max_gap_days
    )


def recurring_issue_chains(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    max_gap_days: int = 14,
) -> DataFrame:
    """Group each investor's related tickets into issues, to distinguish a recurring problem from separate ones."""
    return repeats.build_issue_chains(
        Desk(spark, source_dir, warehouse_dir).fact, max_gap_days
    )


# Workload


def weekday_hour_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count ticket arrivals by hour of the week, for shift planning."""
    return workload.count_by_hour_of_week(
        timed_tickets(Desk(spark, source_dir).raw("tickets"))
    )


def weekly_partner_volume(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each partner's gap-filled weekly ticket volume with its change and moving average."""
    return workload.compute_weekly_volume(
        Desk(spark, source_dir, warehouse_dir).daily_load
    )


def daily_backlog(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Reconstruct how many tickets were open for each partner at the end of every day."""
    return workload.backlog(Desk(spark, source_dir, warehouse_dir).fact, run_date)


def open_ticket_ageing(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report the age of unresolved tickets by partner and priority."""
    return workload.compute_backlog_ageing(
        Desk(spark, source_dir, warehouse_dir).fact_where("NOT is_resolved"), run_date
    )


def support_kpi_cube(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Precompute support KPIs by month, partner type, requester type and priority, with all subtotals."""
    return workload.build_kpi_cube(Desk(spark, source_dir, warehouse_dir).fact)


def daily_volume_spikes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect spikes in each partner's daily ticket volume and report whether a close explains them."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return workload.detect_volume_spikes(desk.daily_load, desk.staged("fund_closes"))


def agent_utilisation(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each agent's weekly time on tickets with their rostered hours, counting overlapping time once."""
    desk = Desk(spark, source_dir)
    return rota.utilisation(
        compute_worked_hours(desk.raw("time_entries")),
        get_rostered_hours(desk.raw("agent_rota")),
        run_date,
    )


# Resolution times


def resolution_hours_by_partner(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the mean resolution time for each partner."""
    return resolution.compute_mean_hours_by_partner(
        Desk(spark, source_dir, warehouse_dir).fact_where("is_resolved")
    )


def resolution_percentiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the exact median and tail percentiles of resolution time, which a mean hides, by partner and priority."""
    return resolution.compute_exact_percentiles(
        Desk(spark, source_dir, warehouse_dir).fact_where("is_resolved")
    )


def resolution_survival(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Estimate the survival curve (share of tickets still open by age in days), including unresolved tickets."""
    return resolution.compute_survival_curve(
        Desk(spark, source_dir, warehouse_dir).external_tickets, run_date
    )


# Fund closes


def upcoming_closes_to_staff(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    horizon_days: int = 60,
) -> DataFrame:
    """List the upcoming closes within ``horizon_days``, for support staffing."""
    return closes.get_upcoming_closes(
        Desk(spark, source_dir, warehouse_dir).close_volume_ahead(
            run_date, horizon_days
        )
    )


def kyc_blockers_before_close(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """List investors to prioritise: those with unresolved tickets, no KYC approval and an upcoming close."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return closes.find_unapproved_investors(
        desk.fact_where("NOT is_resolved"), desk.staged("fund_closes"), run_date
    )


def close_volume_by_window(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window_days: Sequence[int] = (7, 14, 30, 60, 90),
) -> DataFrame:
    """Count the tickets before each close for several window lengths."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return closes.compute_volume_by_window(
        desk.staged("fund_closes"), desk.daily_load, window_days
    )


def close_uplift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the uplift in a partner's ticket rate in the 30 days before each completed close."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return closes.compute_uplift(desk.staged("fund_closes"), desk.daily_load)


def close_lead_curve(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days_before: int = 60,
    days_after: int = 14,
) -> DataFrame:
    """Report average ticket volume by day offset from a completed close."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return closes.compute_lead_curve(
        desk.staged("fund_closes"), desk.daily_load, days_before, days_after
    )


def ticket_next_close(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each ticket to its partner's next fund close, keeping one row per ticket."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return closes.find_next_close_per_ticket(desk.fact, desk.staged("fund_closes"))


def close_support_hours(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Allocate agents' logged time to fund closes without double counting, to show each close's support cost."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return closes.charged_hours(
        desk.fact,
        sum_minutes_per_ticket(desk.raw("time_entries")),
        desk.staged("fund_closes"),
    )


def close_pressure_calendar(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a daily calendar of how many upcoming closes are in their run-up window."""
    return closes.build_pressure_calendar(
        Desk(spark, source_dir).staged("fund_closes"), run_date
    )


def partner_busy_periods(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge each partner's overlapping run-up windows into busy periods, counting each ticket once."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return closes.find_busy_periods(desk.staged("fund_closes"), desk.daily_load)


def close_topic_lift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Show which tags become more frequent before a close, so support can staff the right skills."""
    desk = Desk(spark, source_dir, warehouse_dir)
    return closes.compute_topic_lift(desk.fact, desk.staged("fund_closes"))


def fund_close_sequence(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each fund's sequence of closes with the days between them, cumulative AUM and ticket volume."""
    return closes.build_fund_close_sequence(
        Desk(spark, source_dir, warehouse_dir).close_volume()
    )
