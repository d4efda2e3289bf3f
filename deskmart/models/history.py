"""Ticket state history with validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.operators.ordering import with_lag_and_running_totals
from deskmart.storage.scratch import checkpoint_rows

STATE_COLUMNS = ("requester_email", "status", "priority", "partner_label_raw")


def build_initial_periods(tickets: DataFrame) -> DataFrame:
    """Build periods like ``build_state_periods`` for distinct staged full-export tickets, which need no sorting."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    return tickets.withColumns(
        {
            "period_number": F.lit(1),
            "valid_from": null_timestamp,
            "valid_to": null_timestamp,
            "is_current": F.lit(True),
        }
    )


def build_state_periods(versions: DataFrame) -> DataFrame:
    """Collapse distinct staged ``versions`` into one row per ticket and consecutive run of the same state.

    The full-export row has a null ``updated_at`` and sorts first. Each period ends when the next one starts, so
    zero-length periods are possible.
    """
    order_by = ["updated_at", "update_id"]
    states = versions.select(
        "ticket_id", *order_by, F.struct(*STATE_COLUMNS).alias("state")
    )
    changes = with_lag_and_running_totals(
        states, ["ticket_id"], order_by, previous=["state"]
    ).filter("NOT state <=> previous_state")
    numbered = with_lag_and_running_totals(
        changes.selectExpr(*states.columns, "1L AS runs"),
        ["ticket_id"],
        order_by,
        running=["runs"],
    )
    period_starts = checkpoint_rows(
        numbered.selectExpr(
            "ticket_id",
            "int(running_runs) AS period_number",
            "state.*",
            "updated_at AS valid_from",
        )
    )
    period_ends = period_starts.selectExpr(
        "ticket_id", "period_number - 1 AS period_number", "valid_from AS valid_to"
    )
    periods = period_starts.join(period_ends, ["ticket_id", "period_number"], "left")
    return periods.withColumn("is_current", F.col("valid_to").isNull())
