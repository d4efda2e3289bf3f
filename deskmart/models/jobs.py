"""Jobs that publish one model each. Without a ``warehouse_dir`` they publish to a scratch warehouse."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.models.closes import close_volume
from deskmart.models.desk import Desk
from deskmart.models.investors import build_support_summary
from deskmart.models.tickets import (
    build_ticket_timestamps,
    ticket_fact,
    build_ticket_tags,
    timed_tickets,
)
from deskmart.plans.build import publish_staging_views, publish_and_test
from deskmart.quality.column_tests import DECLARED_TESTS, find_duplicate_values
from deskmart.settings import RUN_DATE
from deskmart.storage import layout
from deskmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _get_staging_view(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, source: str
) -> DataFrame:
    views = publish_staging_views(
        Desk(spark, source_dir), Warehouse(spark, warehouse_dir), source
    )
    return views[f"stg_{source}"]


def stg_tickets(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned tickets: normalised text, parsed serial dates, resolution time and resolved/internal flags."""
    return _get_staging_view(spark, source_dir, warehouse_dir, "tickets")


def stg_partners(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned partner list, the source of canonical partner names."""
    return _get_staging_view(spark, source_dir, warehouse_dir, "partners")


def stg_relationship_managers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned relationship managers, with email addresses normalised for joining to tickets."""
    return _get_staging_view(spark, source_dir, warehouse_dir, "relationship_managers")


def stg_investors(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned investors: normalised email address, trimmed names and sign-up date."""
    return _get_staging_view(spark, source_dir, warehouse_dir, "investors")


def stg_entities(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned investing entities, which link investors to partners."""
    return _get_staging_view(spark, source_dir, warehouse_dir, "entities")


def stg_fund_closes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the cleaned fund close schedule, including cancelled closes."""
    return _get_staging_view(spark, source_dir, warehouse_dir, "fund_closes")


def dim_requesters(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the requester dimension, resolving each email address to an investor, manager, staff or unknown.

    Addresses shared by multiple investors or multiple managers are written to ``audit.shared_addresses``.
    """
    desk = Desk(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    account_models = desk.staging_models("investors", "relationship_managers")
    duplicates = find_duplicate_values(
        account_models, [test for test in DECLARED_TESTS if test.column == "email"]
    )
    shared_addresses = warehouse.replace(
        layout.SHARED_ADDRESSES,
        duplicates.selectExpr("model", "key_value AS email", "row_count AS accounts"),
    )
    for model, count in shared_addresses.groupBy("model").count().collect():
        logger.warning(
            "%d addresses are shared within %s; their tickets go to the smallest id",
            count,
            model,
        )
    return publish_and_test(warehouse, layout.DIM_REQUESTERS, desk.requesters)


def fct_tickets(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the ticket fact: each external ticket with its requester, partner and calendar fields."""
    desk = Desk(spark, source_dir, warehouse_dir)
    fact = ticket_fact(desk.staged("tickets"), desk.lookups)
    return publish_and_test(Warehouse(spark, warehouse_dir), layout.FCT_TICKETS, fact)


def fct_ticket_volume_by_close(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish ticket counts for the 30 days before each fund close and return them ordered by close date."""
    desk = Desk(spark, source_dir, warehouse_dir)
    volume = close_volume(
        desk.staged("fund_closes"), desk.daily_load, desk.staged("partners"), run_date
    )
    published = publish_and_test(
        Warehouse(spark, warehouse_dir), layout.FCT_TICKET_VOLUME_BY_CLOSE, volume
    )
    return published.orderBy(F.asc_nulls_last("scheduled_close_date"), "close_id")


def fct_ticket_tags(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the ticket-tag fact, so that topics can be analysed without breaking the ticket grain."""
    ticket_tags = build_ticket_tags(Desk(spark, source_dir, warehouse_dir).fact)
    return Warehouse(spark, warehouse_dir).replace(layout.FCT_TICKET_TAGS, ticket_tags)


def fct_investor_support_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise each investor's support history, including investors with no tickets."""
    desk = Desk(spark, source_dir, warehouse_dir)
    summary = build_support_summary(desk.staged("investors"), desk.fact)
    return Warehouse(spark, warehouse_dir).replace(
        layout.FCT_INVESTOR_SUPPORT_SUMMARY, summary
    )


def ticket_clock_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return full ticket timestamps, which staging truncates to the day, and the elapsed resolution time."""
    return build_ticket_timestamps(
        timed_tickets(Desk(spark, source_dir).raw("tickets"))
    )
