"""Jobs that learn from past tickets. How well each did on what it was not shown goes to ``audit.model_scores``."""

import logging
from collections.abc import Iterable
from dataclasses import asdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.learning import partner_staffing, scores, tagging, topics, triage
from deskmart.learning.close_forecast import forecast_runups
from deskmart.learning.daily_forecast import forecast_days, count_tickets_per_day
from deskmart.learning.segments import segment_investors
from deskmart.learning.staffing import PLAN_WEEKS, Capacity, build_staffing_plan
from deskmart.models.desk import Desk
from deskmart.models.effort import get_rostered_hours
from deskmart.reports import rota
from deskmart.settings import DAILY_BACKTEST_START, RUN_DATE, TRAINING_CUTOFF
from deskmart.sources.literal import create_literal_df
from deskmart.storage import layout
from deskmart.storage.scratch import checkpoint_rows
from deskmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _write_model_scores(
    warehouse: Warehouse,
    job: str,
    metrics: scores.ErrorMetrics | scores.AccuracyMetrics | scores.ClassifierMetrics,
) -> None:
    logger.info("%s, held out: %s", job, metrics)
    score_rows = [(job, metric, value) for metric, value in asdict(metrics).items()]
    model_scores = create_literal_df(
        warehouse.spark, score_rows, layout.MODEL_SCORES.ddl
    )
    warehouse.replace_where(layout.MODEL_SCORES, F.col("job") == job, model_scores)


def _record_error_metrics(
    predictions: DataFrame, warehouse_dir: str | None, job: str, unit: str
) -> DataFrame:
    predictions = checkpoint_rows(predictions)
    metrics = scores.compute_error_metrics(
        predictions, f"actual_{unit}", f"predicted_{unit}", f"baseline_{unit}"
    )
    _write_model_scores(
        Warehouse(predictions.sparkSession, warehouse_dir), job, metrics
    )
    return predictions


def _build_partner_plans(
    desk: Desk,
    plan_dates: Iterable[date],
    run_date: date,
    weeks: int,
    capacity: Capacity,
) -> DataFrame:
    fact = desk.fact_for_reuse(*partner_staffing.FACT_COLUMNS)
    partners = desk.staged("partners")
    closes = desk.staged("fund_closes")

    def build_plan_as_of(plan_date: date) -> DataFrame:
        plan = partner_staffing.build_partner_plan(
            fact, partners, closes, plan_date, weeks, known_until=run_date
        )
        minutes_per_ticket = (
            partner_staffing.compute_mean_ticket_minutes(
                fact, desk.raw("time_entries"), plan_date
            )
            or capacity.routine_minutes
        )
        return partner_staffing.with_required_agents(
            plan,
            minutes_per_ticket,
            capacity.weeks_to_clear_backlog,
            capacity.agent_hours_per_week,
        )

    return reduce(DataFrame.unionByName, map(build_plan_as_of, plan_dates))


def forecast_close_tickets(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Forecast ticket volume for each close before its run-up starts, and backtest on past closes."""
    desk = Desk(spark, source_dir, warehouse_dir)
    forecast = forecast_runups(desk.staged("fund_closes"), desk.daily_load, cutoff)
    final_count = F.when(
        F.col("scheduled_close_date") < F.lit(run_date), F.col("actual_tickets")
    )
    backtested = forecast.withColumn("actual_tickets", final_count)
    return _record_error_metrics(
        backtested, warehouse_dir, "forecast_close_tickets", "tickets"
    )


def forecast_daily_tickets(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = DAILY_BACKTEST_START,
    days: int = 91,
) -> DataFrame:
    """Forecast desk-wide daily ticket volume a quarter ahead from ticket history and the close calendar."""
    desk = Desk(spark, source_dir, warehouse_dir)
    forecast = forecast_days(
        count_tickets_per_day(desk.external_tickets),
        desk.staged("fund_closes"),
        first_day,
        days,
    )
    return _record_error_metrics(
        forecast, warehouse_dir, "forecast_daily_tickets", "tickets"
    )


def weekly_staffing_plan(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    weeks: int = PLAN_WEEKS,
    routine_minutes: float = Capacity.routine_minutes,
    high_priority_minutes: float = Capacity.high_priority_minutes,
    agent_hours_per_week: float = Capacity.agent_hours_per_week,
    weeks_to_clear_backlog: int = Capacity.weeks_to_clear_backlog,
) -> DataFrame:
    """Estimate the agents needed in each upcoming week from the ticket forecast, backlog and close calendar."""
    desk = Desk(spark, source_dir, warehouse_dir)
    capacity = Capacity(
        routine_minutes,
        high_priority_minutes,
        agent_hours_per_week,
        weeks_to_clear_backlog,
    )
    return build_staffing_plan(
        desk.external_tickets, desk.staged("fund_closes"), run_date, weeks, capacity
    )


def partner_staffing_plan(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    backtest_date: date = DAILY_BACKTEST_START,
    weeks: int = PLAN_WEEKS,
    agent_hours_per_week: float = Capacity.agent_hours_per_week,
    weeks_to_clear_backlog: int = Capacity.weeks_to_clear_backlog,
) -> DataFrame:
    """Estimate the agents needed per partner and upcoming week, accounting for scheduled closes.

    The plan is also built as of ``backtest_date`` and evaluated on completed weeks. Each week's partner forecasts
    sum to the ``weekly_staffing_plan`` forecast for the same date. Handling time is the mean logged by agents.
    """
    desk = Desk(spark, source_dir, warehouse_dir)
    capacity = Capacity(
        agent_hours_per_week=agent_hours_per_week,
        weeks_to_clear_backlog=weeks_to_clear_backlog,
    )
    plans = checkpoint_rows(
        _build_partner_plans(
            desk, sorted({backtest_date, run_date}), run_date, weeks, capacity
        )
    )
    metrics = scores.compute_error_metrics(
        plans, "actual_tickets", "forecast_tickets", "baseline_tickets"
    )
    _write_model_scores(
        Warehouse(spark, warehouse_dir), "partner_staffing_plan", metrics
    )
    return plans.orderBy("plan_date", "week_start", "partner_id")


def rota_shortfall(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
    weeks: int = PLAN_WEEKS,
    agent_hours_per_week: float = Capacity.agent_hours_per_week,
    weeks_to_clear_backlog: int = Capacity.weeks_to_clear_backlog,
) -> DataFrame:
    """Report which upcoming weeks have fewer rostered hours than required, and the shortfall in agents.

    Required hours are those of ``partner_staffing_plan``, summed across partners.
    """
    desk = Desk(spark, source_dir, warehouse_dir)
    capacity = Capacity(
        agent_hours_per_week=agent_hours_per_week,
        weeks_to_clear_backlog=weeks_to_clear_backlog,
    )
    plan = _build_partner_plans(desk, [run_date], run_date, weeks, capacity)
    return rota.compute_staffing_shortfall(
        plan, get_rostered_hours(desk.raw("agent_rota")), agent_hours_per_week
    )


def predict_resolution_hours(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict how long each new ticket will take to resolve."""
    predictions = triage.predict_hours(
        Desk(spark, source_dir, warehouse_dir).fact, cutoff
    )
    return _record_error_metrics(
        predictions, warehouse_dir, "predict_resolution_hours", "hours"
    ).drop("baseline_hours")


def predict_high_priority(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the probability that each new ticket has high or urgent priority, for triage."""
    desk = Desk(spark, source_dir, warehouse_dir)
    predictions = checkpoint_rows(
        triage.predict_urgency(desk.fact, desk.staged("fund_closes"), cutoff)
    )
    metrics = scores.compute_classifier_metrics(
        predictions, "is_high_priority", "probability"
    )
    _write_model_scores(
        Warehouse(spark, warehouse_dir), "predict_high_priority", metrics
    )
    return predictions


def suggest_tags(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Suggest a topic tag from the subject line, so that topic reports can include untagged tickets."""
    suggestions = checkpoint_rows(
        tagging.suggest(Desk(spark, source_dir, warehouse_dir).external_tickets, cutoff)
    )
    _write_model_scores(
        Warehouse(spark, warehouse_dir),
        "suggest_tags",
        scores.hit_rate(suggestions, "hit"),
    )
    return suggestions


def investor_segments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    segments: int = 6,
    top_tags: int = 10,
    min_tickets: int = 3,
) -> DataFrame:
    """Cluster investors by ticket topic, so that support can be targeted by segment.

    Each segment's size and mean profile are stored in ``audit.segment_profiles``.
    """
    assignments, segment_summaries = segment_investors(
        Desk(spark, source_dir, warehouse_dir).fact, segments, top_tags, min_tickets
    )
    profile_rows = [
        (segment.number, segment.investors, tag, share)
        for segment in segment_summaries
        for tag, share in segment.profile.items() or [(None, None)]
    ]
    profiles = create_literal_df(spark, profile_rows, layout.SEGMENT_PROFILES.ddl)
    Warehouse(spark, warehouse_dir).replace(layout.SEGMENT_PROFILES, profiles)
    return assignments


def discover_subject_topics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    min_tickets: int = 5,
    one_in: int = 1000,
) -> DataFrame:
    """Discover recurring subject themes that match no existing tag, and list the tickets for each.

    Returns one row per theme and ticket, with the largest theme first and boilerplate last. Theme summaries are
    stored in ``marts.subject_themes``, and the ticket-to-theme mapping in ``marts.fct_ticket_themes``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    preprocessed = topics.preprocess_tickets(
        Desk(spark, source_dir, warehouse_dir).external_tickets
    )
    ticket_themes = warehouse.replace(
        layout.FCT_TICKET_THEMES,
        topics.extract_ticket_themes(preprocessed, min_tickets, one_in),
    )
    themes = warehouse.replace(
        layout.SUBJECT_THEMES, topics.summarise_themes(ticket_themes, preprocessed)
    )
    return topics.join_themes_to_tickets(themes, ticket_themes)
