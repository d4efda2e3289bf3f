"""Data quality and audit jobs. Jobs that accept ``strict`` can fail a scheduled run by raising ``CheckFailed``."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from deskmart.models.desk import Desk
from deskmart.models.staging import STAGED_SOURCES
from deskmart.quality import audits, column_tests, gates, source_checks
from deskmart.settings import FRESHNESS_CHECK_TIME, RUN_DATE
from deskmart.storage.warehouse import Warehouse


def run_declared_tests(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all declared column tests on the staging models, the label lookup and the marts."""
    return gates.check_declared_tests(Desk(spark, source_dir, warehouse_dir)).report(
        strict
    )


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    check_time: datetime = FRESHNESS_CHECK_TIME,
    warn_after_hours: int = 24,
    error_after_hours: int = 72,
    strict: bool = False,
) -> DataFrame:
    """Alert when the ticket exports or the investor extract are stale."""
    return gates.freshness(
        Desk(spark, source_dir), check_time, warn_after_hours, error_after_hours
    ).report(strict)


def bad_serial_dates(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine spreadsheet serial dates that cannot be parsed and would silently become null."""
    return gates.check_serial_dates(
        Desk(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).report(strict)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate keys in the staging models, which would cause join fan-out."""
    return column_tests.find_duplicate_values(
        Desk(spark, source_dir).staging_models(*STAGED_SOURCES)
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """List platform rows whose foreign key references a missing partner, entity or manager."""
    platform_sources = (
        "partners",
        "relationship_managers",
        "investors",
        "entities",
        "fund_closes",
    )
    tests = (*column_tests.DECLARED_TESTS, column_tests.INVESTOR_MANAGER_LINK)
    return column_tests.find_orphan_rows(
        Desk(spark, source_dir).staging_models(*platform_sources), tests
    )


def unaccepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find statuses, priorities and types in the staging models that are not among the accepted values."""
    models = Desk(spark, source_dir).staging_models(
        "tickets", "partners", "entities", "fund_closes"
    )
    return column_tests.find_unaccepted_values(models)


def join_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each lookup join for fan-out and unmatched rows before the marts are built."""
    desk = Desk(spark, source_dir)
    tickets = desk.staged("tickets")
    investors = desk.staged("investors")
    join_specs = {
        "investor_entity": (
            investors,
            "entity_id",
            desk.staged("entities"),
            "entity_id",
        ),
        "ticket_investor": (tickets, "requester_email", investors, "email"),
        "ticket_manager": (
            tickets,
            "requester_email",
            desk.staged("relationship_managers"),
            "email",
        ),
        "ticket_label": (
            tickets,
            "partner_label_raw",
            desk.label_map,
            "partner_label_normalised",
        ),
        "close_partner": (
            desk.staged("fund_closes"),
            "partner_id",
            desk.staged("partners"),
            "partner_id",
        ),
    }
    cardinality_audits = [
        audits.audit_join_cardinality(
            name, left.select(left_key), right.select(right_key)
        )
        for name, (left, left_key, right, right_key) in join_specs.items()
    ]
    return reduce(DataFrame.unionByName, cardinality_audits)


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every raw source column for nulls, blanks, distinct values and spelling variants."""
    desk = Desk(spark, source_dir)
    return source_checks.profile_columns(
        {source: desk.raw(source) for source in STAGED_SOURCES}
    )


def ticket_state_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List tickets whose status and dates are inconsistent, which distorts resolution times."""
    return audits.find_state_conflicts(Desk(spark, source_dir).staged("tickets"))


def close_schedule_conflicts(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List closes whose date, status and close number are inconsistent, which distorts staffing plans."""
    return audits.find_schedule_conflicts(
        Desk(spark, source_dir).staged("fund_closes"), run_date
    )


def internal_ticket_distortion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much internal test tickets would bias monthly volume and resolution time."""
    return audits.measure_internal_ticket_bias(
        Desk(spark, source_dir).staged("tickets")
    )
