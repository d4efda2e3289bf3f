"""Staging models: one cleaning projection per source, with no filters or joins.

The projections are SQL strings, so batch DataFrames, streams and catalog views share one definition.
"""

from pyspark.sql import DataFrame, SparkSession

from deskmart.functions.serials import serial_date_sql, serial_midnight_sql
from deskmart.functions.text import (
    has_email_domain_sql,
    normalise_text_sql,
    literals_sql,
)
from deskmart.settings import RESOLVED_STATUSES, STAFF_DOMAINS


def _trim_expr(column: str) -> str:
    return f"trim({column}) AS {column}"


def _normalise_expr(column: str) -> str:
    return f"{normalise_text_sql(column)} AS {column}"


def _midnight_expr(column: str) -> str:
    return f"{serial_midnight_sql(column)} AS {column}"


_DAYS_TO_RESOLVE = (
    f"datediff({serial_date_sql('resolved_at')}, {serial_date_sql('created_at')})"
)

_CLEANED_COLUMNS = {
    "tickets": (
        "ticket_id",
        _normalise_expr("requester_email"),
        _trim_expr("requester_name"),
        _trim_expr("subject"),
        _normalise_expr("status"),
        _normalise_expr("priority"),
        _midnight_expr("created_at"),
        _midnight_expr("resolved_at"),
        _trim_expr("tags"),
        f"nullif({normalise_text_sql('partner_label')}, '') AS partner_label_raw",
        f"24L * {_DAYS_TO_RESOLVE} AS resolution_time_hours",
        f"coalesce({normalise_text_sql('status')} IN ({literals_sql(RESOLVED_STATUSES)}), false) AS is_resolved",
    ),
    "partners": (
        "partner_id",
        _trim_expr("partner_name"),
        f"{normalise_text_sql('partner_name')} AS partner_name_normalised",
        _normalise_expr("partner_type"),
    ),
    "relationship_managers": (
        "rm_id",
        "partner_id",
        "trim(name) AS rm_name",
        _normalise_expr("email"),
    ),
    "investors": (
        "investor_id",
        "user_id",
        _normalise_expr("email"),
        _trim_expr("full_name"),
        "entity_id",
        _trim_expr("country"),
        _midnight_expr("created_at"),
        "relationship_manager_id",
    ),
    "entities": (
        "entity_id",
        _trim_expr("entity_name"),
        "partner_id",
        _normalise_expr("entity_type"),
        _normalise_expr("kyc_status"),
    ),
    "fund_closes": (
        "close_id",
        "fund_id",
        _trim_expr("fund_name"),
        "partner_id",
        "close_number",
        f"{serial_date_sql('scheduled_close_date')} AS scheduled_close_date",
        _normalise_expr("close_status"),
        "total_committed_aum AS total_committed_aum_gbp",
    ),
}
STAGED_SOURCES = tuple(_CLEANED_COLUMNS)


def _build_staging_exprs(spark: SparkSession, source: str) -> tuple[str, ...]:
    if source != "tickets":
        return _CLEANED_COLUMNS[source]
    is_internal = has_email_domain_sql(
        normalise_text_sql("requester_email"), STAFF_DOMAINS.of(spark)
    )
    return (*_CLEANED_COLUMNS[source], f"{is_internal} AS is_internal")


def stage(source: str, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply a source's staging projection. ``extra_columns`` are additional SQL expressions over the raw columns."""
    return raw_df.selectExpr(
        *_build_staging_exprs(raw_df.sparkSession, source), *extra_columns
    )


def build_staging_query(spark: SparkSession, source: str, raw_table: str) -> str:
    """Build a SQL query that applies a source's staging projection to a catalog table."""
    return f"SELECT {', '.join(_build_staging_exprs(spark, source))} FROM {raw_table}"
