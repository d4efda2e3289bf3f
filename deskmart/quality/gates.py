"""Quality gates for scheduled runs. Each returns a ``CheckResult`` with detail rows and an overall pass or fail."""

from datetime import datetime

from deskmart.models.closes import LOAD_COLUMNS
from deskmart.models.desk import Desk
from deskmart.models.staging import STAGED_SOURCES
from deskmart.quality.column_tests import run_tests
from deskmart.quality.source_checks import (
    SERIAL_COLUMNS,
    check_freshness,
    check_serials,
    find_unparseable_serials,
)
from deskmart.quality.verdict import CheckResult
from deskmart.storage import layout
from deskmart.storage.warehouse import Warehouse


def check_declared_tests(desk: Desk) -> CheckResult:
    """Run all declared column tests on the staging models, the label lookup and the marts."""
    fact = desk.fact_for_reuse(*LOAD_COLUMNS, "partner_resolution_source")
    models = {
        **desk.staging_models(*STAGED_SOURCES),
        "partner_label_map": desk.label_map,
        "dim_requesters": desk.requesters,
        "fct_tickets": fact,
        "fct_ticket_volume_by_close": desk.close_volume(fact=fact),
    }
    return run_tests(models)


def freshness(
    desk: Desk, check_time: datetime, warn_after_hours: int, error_after_hours: int
) -> CheckResult:
    """Check the freshness of the full export, the daily exports and the investor extract."""
    load_times = {
        "tickets": desk.staged("tickets").select("created_at"),
        "ticket_updates": desk.raw("ticket_updates").select("exported_at"),
        "investors": desk.staged("investors").select("created_at"),
    }
    return check_freshness(load_times, check_time, warn_after_hours, error_after_hours)


def check_serial_dates(desk: Desk, warehouse: Warehouse) -> CheckResult:
    """Check that every spreadsheet serial date can be parsed, and quarantine the failures in the warehouse."""
    unparseable = find_unparseable_serials(
        {source: desk.raw(source) for source in SERIAL_COLUMNS}
    )
    return check_serials(warehouse.replace(layout.BAD_SERIALS, unparseable))
