"""Check physical plans for redundant ticket scans, attribution and shuffles."""

import re

import pytest

from deskmart.models.desk import Desk
from deskmart.models.jobs import fct_tickets
from deskmart.registry import get_all_jobs
from deskmart.session import session_settings
from deskmart.storage.sizes import SMALL_INPUT_BYTES_KEY, can_broadcast
from tests.helpers import get_physical_plan, recorded_plans
from tests.made_up import serial, write_source_dir

JOBS = get_all_jobs()
BROADCAST_THRESHOLD = "64k"


def count_scans(table_dir: str, plans: list[str]) -> int:
    return len(re.findall(rf"Location: .*{table_dir}", "\n".join(plans)))


@pytest.fixture(scope="module")
def large_fact(spark, tmp_path_factory):
    """Source and warehouse paths where the fact table exceeds the broadcast threshold but the close calendar does not."""
    base_dir = tmp_path_factory.mktemp("large")
    tickets = [
        {"ticket_id": i**3, "created_at": serial("2025-08-01")} for i in range(30_000)
    ]
    close = {
        "close_id": "c",
        "partner_id": "p",
        "scheduled_close_date": "45900",
        "close_status": "upcoming",
    }
    dirs = write_source_dir(
        base_dir / "desk", tickets=tickets, fund_closes=[close]
    ), str(base_dir / "warehouse")
    fct_tickets(spark, *dirs)
    return dirs


@pytest.mark.parametrize("name", ["ticket_next_close", "predict_high_priority"])
def test_close_calendar_is_broadcast_when_joined_to_large_fact(spark, large_fact, name):
    conf = {
        SMALL_INPUT_BYTES_KEY: BROADCAST_THRESHOLD,
        "spark.sql.autoBroadcastJoinThreshold": BROADCAST_THRESHOLD,
    }
    with session_settings(spark, conf), recorded_plans() as plans:
        assert not can_broadcast(Desk(spark, *large_fact).fact)
        plans[spark].append(get_physical_plan(JOBS[name](spark, *large_fact)))
    (fact_scan_plan,) = (
        plan for plan in plans[spark] if count_scans("fct_tickets", [plan])
    )
    assert "BroadcastHashJoin" in fact_scan_plan
    assert not re.search(r"\bExchange", fact_scan_plan)


def test_declared_tests_compute_ticket_attribution_once(spark, messy_desk):
    with recorded_plans() as plans:
        JOBS["run_declared_tests"](spark, messy_desk)
    assert (
        len(re.findall(r"ReadSchema: .*partner_label:", "\n".join(plans[spark]))) == 1
    )


def test_requester_merge_computes_email_lookup_once(spark, messy_desk):
    with recorded_plans() as plans:
        JOBS["dim_requesters_merge"](spark, messy_desk)
    assert len(re.findall(r"ReadSchema: .*full_name:", "\n".join(plans[spark]))) == 1


@pytest.mark.parametrize(
    "name", ["resolution_hours_by_partner", "resolution_percentiles"]
)
def test_unresolved_tickets_are_filtered_at_scan(spark, messy_desk, name):
    assert re.search(
        r"Condition : .*\(resolved,closed\)",
        get_physical_plan(JOBS[name](spark, messy_desk)),
    )


def test_investor_report_uses_inner_join(spark, messy_desk):
    assert "Join Inner" in get_physical_plan(
        JOBS["top_investors_by_tickets"](spark, messy_desk)
    )
