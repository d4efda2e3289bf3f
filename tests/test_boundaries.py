"""Boundary tests for reports and audits, using small synthetic datasets and hand-computed results."""

from datetime import date, timedelta

import pytest

from deskmart.identity import jobs as identity
from deskmart.models import jobs as models
from deskmart.quality import jobs as quality
from deskmart.reports import jobs as reports
from tests.helpers import collect_sorted_tuples
from tests.made_up import serial, write_source_dir

RUN_DATE = date(2026, 1, 1)
ANN = {
    "investor_id": "ann",
    "email": "ann@x.example",
    "full_name": "Ann",
    "entity_id": "e",
}


def day(offset: int | None) -> str | None:
    return None if offset is None else serial(RUN_DATE + timedelta(offset))


def ticket(created: int | None, resolved: int | None = None, **more: str) -> dict:
    dates = {"created_at": day(created), "resolved_at": day(resolved)}
    return {
        "requester_email": ANN["email"],
        "status": "open" if resolved is None else "closed",
        **dates,
        **more,
    }


def make_close(close_id: str, due: int | None, **more: object) -> dict:
    defaults = {
        "close_id": close_id,
        "fund_name": close_id,
        "partner_id": "p",
        "close_status": "upcoming",
    }
    return {**defaults, "scheduled_close_date": day(due), **more}


@pytest.fixture
def desk(tmp_path):
    """Return a source directory factory. By default, Ann (KYC pending) invests via partner p. Ticket IDs start at 0."""

    def write_sources(*tickets: dict, **tables: list[dict]) -> str:
        platform_tables = {
            "investors": [ANN],
            "entities": [
                {"entity_id": "e", "partner_id": "p", "kyc_status": "pending"}
            ],
        }
        tickets_with_ids = [{"ticket_id": i, **row} for i, row in enumerate(tickets)]
        return write_source_dir(
            tmp_path / "desk",
            **{**platform_tables, "tickets": tickets_with_ids, **tables},
        )

    return write_sources


@pytest.mark.parametrize(
    ("due", "is_listed"), [(-1, False), (0, True), (30, True), (31, False)]
)
def test_kyc_blockers_include_closes_due_within_thirty_days(
    spark, desk, due, is_listed
):
    blockers_df = reports.kyc_blockers_before_close(
        spark, desk(ticket(-3), ticket(-9, -8), fund_closes=[make_close("c", due)])
    )
    expected = [("ann", 1, date(2025, 12, 29), RUN_DATE + timedelta(due))] * is_listed
    assert (
        collect_sorted_tuples(
            blockers_df,
            "investor_id",
            "open_tickets",
            "waiting_since",
            "next_close_date",
        )
        == expected
    )


def test_schedule_conflicts_compare_all_closes_within_fund(spark, desk):
    fund_schedules = {
        "f": [(1, 340), (2, 70), (3, 100), (4, 340)],
        "g": [(1, 10), (1, None), (2, 10)],
    }
    closes = [
        make_close(f"{fund_id}{i}", due, fund_id=fund_id, close_number=close_number)
        for fund_id, schedule in fund_schedules.items()
        for i, (close_number, due) in enumerate(schedule)
    ]
    closes.append(
        make_close(
            "cancelled", 400, fund_id="f", close_number=1, close_status="cancelled"
        )
    )
    assert collect_sorted_tuples(
        quality.close_schedule_conflicts(spark, desk(fund_closes=closes)),
        "close_id",
        "conflict",
    ) == [
        ("f1", "before_lower_number"),
        ("f2", "before_lower_number"),
        ("g0", "repeated_number"),
        ("g1", "repeated_number"),
        ("g1", "undated"),
    ]


def test_shared_addresses_are_audited_and_resolved_to_one_owner(
    spark, desk, warehouse_dir
):
    other_investors = [
        {"investor_id": "abe", "email": " ANN@x.example"},
        {"investor_id": "cy", "email": "c@x.example"},
    ]
    source_dir = desk(
        ticket(-1),
        investors=[ANN, *other_investors],
        relationship_managers=[
            {"rm_id": "a", "email": "c@x.example"},
            {"rm_id": "b"},
            {"rm_id": "c"},
        ],
    )
    assert collect_sorted_tuples(identity.contested_addresses(spark, source_dir)) == [
        ("ann@x.example", 2, 0, "investor", "abe", 1),
        ("c@x.example", 1, 1, "investor", "cy", 0),
    ]
    models.dim_requesters(spark, source_dir, warehouse_dir)
    assert collect_sorted_tuples(spark.table("audit.shared_addresses")) == [
        ("stg_investors", "ann@x.example", 2)
    ]


def test_each_staging_job_audits_its_own_invalid_dates(spark, desk, warehouse_dir):
    source_dir = desk(
        ticket(-1),
        ticket(-1, resolved_at="#VALUE!"),
        investors=[{**ANN, "created_at": "0"}],
    )
    for job in (models.stg_tickets, models.stg_investors, models.stg_tickets):
        job(spark, source_dir, warehouse_dir)
    assert collect_sorted_tuples(spark.table("audit.bad_serials").drop("problem")) == [
        ("investors", "created_at", "ann", "0"),
        ("tickets", "resolved_at", "1", "#VALUE!"),
    ]


def test_investor_summary_breaks_tag_ties_by_name_and_averages_only_resolved_tickets(
    spark, desk
):
    tickets = (
        ticket(-9, -8, tags="tax, KYC,tax"),
        ticket(-7, -5, tags="kyc,tax"),
        ticket(-4, -1, status="open"),
    )
    summary_df = models.fct_investor_support_summary(
        spark, desk(*tickets, investors=[ANN, {"investor_id": "quiet"}])
    )
    assert collect_sorted_tuples(summary_df) == [
        ("ann", "Ann", 3, "kyc", 36.0, date(2025, 12, 28)),
        ("quiet", None, 0, None, None, None),
    ]


def test_staffing_report_includes_closes_due_within_sixty_days(spark, desk):
    closes = [make_close(str(due), due) for due in (-1, 0, 60, 61)] + [
        make_close("done", 5, close_status="completed")
    ]
    tickets = ticket(-31), ticket(-30, priority="urgent"), ticket(-1), ticket(0)
    staffing_df = reports.upcoming_closes_to_staff(
        spark, desk(*tickets, fund_closes=closes)
    )
    assert [row[3:] for row in staffing_df.collect()] == [(0, 2, 1), (60, 0, 0)]


def test_survival_curve_censors_open_tickets_at_run_date(spark, desk):
    tickets = (
        ticket(-9, -8),
        ticket(-1),
        ticket(-9, -7),
        ticket(-5),
        ticket(-2, -3),
        ticket(1),
        ticket(None),
    )
    survival_df = reports.resolution_survival(spark, desk(*tickets)).drop("priority")
    assert collect_sorted_tuples(survival_df) == [
        (1, 4, 1, 1, 0.75),
        (2, 2, 1, 0, 0.375),
        (5, 1, 0, 1, 0.375),
    ]


@pytest.mark.parametrize(("count", "spikes"), [(4, []), (5, [(5, 1.0, 1.0, True)])])
def test_spike_must_exceed_three_standard_deviations(spark, desk, count, spikes):
    tickets = [ticket(offset) for offset in range(-28, 0, 2)] * 2 + [ticket(0)] * count
    spikes_df = reports.daily_volume_spikes(
        spark, desk(*tickets, fund_closes=[make_close("c", 30)])
    )
    assert collect_sorted_tuples(spikes_df.drop("partner_id", "ticket_date")) == spikes


def test_issue_chains_link_tickets_sharing_a_tag_within_two_weeks(spark, desk):
    offsets_and_tags = [(-60, "a"), (-46, "a,b"), (-32, "b"), (-17, "b"), (-46, "c")]
    chains_df = reports.recurring_issue_chains(
        spark, desk(*(ticket(offset, tags=tags) for offset, tags in offsets_and_tags))
    )
    expected = [(0, 0, 3, 28), (1, 0, 3, 28), (2, 0, 3, 28), (3, 3, 1, 0), (4, 4, 1, 0)]
    assert (
        collect_sorted_tuples(
            chains_df, "ticket_id", "issue_id", "issue_tickets", "issue_days"
        )
        == expected
    )


def test_next_close_lookahead_is_unbounded(spark, desk):
    tickets = map(ticket, [-900, -31, -30, -1, 0, 10, None])
    next_close_df = reports.ticket_next_close(
        spark, desk(*tickets, fund_closes=[make_close("a", 0), make_close("b", 10)])
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(next_close_df.drop("scheduled_close_date"))
    ] == [
        ("a", 900, 0),
        ("a", 31, 0),
        ("a", 30, 1),
        ("a", 1, 2),
        ("b", 10, 1),
        (None, None, 0),
        (None, None, 0),
    ]


def test_logged_time_is_split_across_overlapping_close_windows(spark, desk):
    entries = [
        (0, 0, 60),
        (0, 0, 60),
        (1, 1, 480),
        (2, 1, 481),
        (3, 2, 0),
        (4, 3, 30),
        (5, None, 30),
    ]
    dated_closes = [
        make_close("a", 0, total_committed_aum=2_000_000),
        make_close("b", 10, total_committed_aum=0),
    ]
    source_dir = desk(
        *map(ticket, [-30, -1, -1, 10]),
        fund_closes=[*dated_closes, make_close("c", None)],
        time_entries=[
            dict(zip(("entry_id", "ticket_id", "minutes"), entry)) for entry in entries
        ],
    )
    hours_df = reports.close_support_hours(spark, source_dir).drop(
        "partner_id", "scheduled_close_date"
    )
    assert collect_sorted_tuples(hours_df) == [
        ("a", 2, 1, 5.0, 2.5),
        ("b", 1, 1, 4.0, None),
        ("c", 0, 0, 0.0, None),
    ]
