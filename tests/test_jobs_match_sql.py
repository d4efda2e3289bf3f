"""Verify that each job with a SQL spec returns exactly the same columns, types and rows as the spec."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from deskmart.registry import get_all_jobs
from deskmart.sql_specs import list_spec_names
from tests.compare import assert_matches_spec
from tests.helpers import LARGE_INPUT_CONF, get_physical_plan, recorded_plans

JOBS = get_all_jobs()
UNSCALABLE_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
)

# Jobs to test in each scenario.
JOBS_BY_SCENARIO = {
    "messy": [job_name for job_name in JOBS if job_name in list_spec_names()],
    "supplied": [
        "ingest_ticket_csv",
        "stg_tickets",
        "dim_requesters",
        "fct_tickets",
        "fct_ticket_volume_by_close",
        "ticket_clock_times",
        "run_declared_tests",
        "frequent_tag_sets",
        "suggest_label_matches",
    ],
    "empty": [
        "build_support_marts",
        "fct_tickets_incremental",
        "source_freshness",
        "source_column_profile",
        "join_grain_check",
        "weekday_hour_load",
        "agent_utilisation",
        "close_lead_curve",
        "consolidate_ticket_feeds",
        "apply_confirmed_links",
        "frequent_tag_sets",
        "stream_fct_tickets",
    ],
    "as_if_large": [
        "fct_tickets",
        "fund_close_sequence",
        "double_submissions",
        "requester_alias_groups",
        "orphan_references",
        "ticket_next_close",
        "close_schedule_conflicts",
        "close_support_hours",
        "ticket_state_history",
    ],
    "clocks_jump_at_midnight": [
        "fct_tickets_incremental",
        "ticket_clock_times",
        "source_freshness",
    ],
}
SPARK_CONF_BY_SCENARIO = {
    "as_if_large": LARGE_INPUT_CONF,
    "clocks_jump_at_midnight": {"spark.sql.session.timeZone": "America/Santiago"},
}
CASES = [
    (scenario, job_name)
    for scenario, job_names in JOBS_BY_SCENARIO.items()
    for job_name in job_names
]


@pytest.fixture(scope="module")
def intermediate_plans():
    with recorded_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def started(request, intermediate_plans, spark, messy_desk, empty_desk, supplied):
    """Yield a future per selected case. Jobs run concurrently because stage scheduling dominates on small inputs."""
    source_dirs = {"supplied": str(supplied / "sf0.001"), "empty": empty_desk}

    def run_case(scenario: str, job_name: str):
        session = spark.newSession()
        source_dir = source_dirs.get(scenario, messy_desk)
        for key, value in SPARK_CONF_BY_SCENARIO.get(scenario, {}).items():
            session.conf.set(key, value)
        return JOBS[job_name](session, source_dir), source_dir

    items = (
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    )
    selected_cases = [item.callspec.params["case"] for item in items]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_case, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_its_sql(started, case):
    result_df, source_dir = started[case].result()
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_PLAN_OPERATORS if operator in plan]
    assert_matches_spec(result_df, case[1], source_dir)


def test_intermediate_writes_and_checkpoints_avoid_unscalable_operators(
    started, intermediate_plans
):
    wait(started.values())
    plans = [
        plan for session_plans in intermediate_plans.values() for plan in session_plans
    ]
    assert not [
        plan
        for plan in plans
        if any(operator in plan for operator in UNSCALABLE_PLAN_OPERATORS)
    ]
