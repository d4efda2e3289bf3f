"""Sketch estimates are within tolerance of exact values computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from deskmart.sketches import jobs
from tests.compare import run_spec


@pytest.fixture(params=["messy", "supplied"])
def source_dir(request, messy_desk, supplied):
    return messy_desk if request.param == "messy" else str(supplied / "sf0.01")


def assert_estimates_within_tolerance(
    estimates_and_counts: list[tuple[int, int]],
) -> None:
    errors = [
        (abs(estimate - count), count) for estimate, count in estimates_and_counts
    ]
    assert all(
        error <= max(0.15 * count, 2) and (count > 0 or error == 0)
        for error, count in errors
    )
    assert sum(error <= max(0.05 * count, 1) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_estimates_distinct_requesters_per_period(spark, source_dir):
    emails_by_group = defaultdict(list)
    for ticket in run_spec("fct_tickets", source_dir):
        if ticket.created_at:
            month = ticket.ticket_month.date()
            for period in (
                ("month", month),
                ("year", month.replace(month=1)),
                ("all", None),
            ):
                emails_by_group[ticket.partner_id, *period].append(
                    ticket.requester_email
                )
    rows = jobs.approx_requesters_by_partner(spark, source_dir).collect()
    assert {row[:3]: row.ticket_count for row in rows} == {
        key: len(emails) for key, emails in emails_by_group.items()
    }
    assert_estimates_within_tolerance(
        [
            (row.approx_requesters, len(set(filter(None, emails_by_group[row[:3]]))))
            for row in rows
        ]
    )


def test_estimates_distinct_requesters_per_pre_close_window(spark, source_dir):
    tickets_by_day = defaultdict(list)
    for ticket in run_spec("fct_tickets", source_dir):
        if ticket.created_at and ticket.requester_email:
            tickets_by_day[ticket.created_at.date()].append(ticket)
    partner_by_close = {
        close.close_id: close.partner_id
        for close in run_spec("active_closes", source_dir)
    }
    rows = jobs.approx_requesters_before_close(spark, source_dir).collect()
    assert sorted(row.close_id for row in rows) == sorted(partner_by_close)

    same_partner_counts, all_partner_counts = [], []
    for row in rows:
        days = [
            row.scheduled_close_date - timedelta(days_before)
            for days_before in range(1, 31)
            if row.scheduled_close_date
        ]
        window_tickets = [ticket for day in days for ticket in tickets_by_day[day]]
        partner_tickets = [
            ticket
            for ticket in window_tickets
            if None is not ticket.partner_id == partner_by_close[row.close_id]
        ]
        same_partner_counts.append(
            (
                row.approx_same_partner,
                len({ticket.requester_email for ticket in partner_tickets}),
            )
        )
        all_partner_counts.append(
            (
                row.approx_all_partners,
                len({ticket.requester_email for ticket in window_tickets}),
            )
        )
    assert_estimates_within_tolerance(same_partner_counts)
    assert_estimates_within_tolerance(all_partner_counts)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, source_dir):
    resolved_priorities = {
        row.ticket_id: row.priority
        for row in run_spec("external_tickets", source_dir)
        if row.is_resolved
    }
    durations_by_group = defaultdict(list)
    for row in run_spec("ticket_clock_times", source_dir):
        if (
            row.ticket_id in resolved_priorities
            and row.elapsed_seconds is not None
            and row.elapsed_seconds >= 0
        ):
            durations_by_group[
                row.created_ts.date().replace(day=1), resolved_priorities[row.ticket_id]
            ].append(row.elapsed_seconds)
    rows = jobs.approx_resolution_quantiles(spark, source_dir).collect()
    assert {row[:2]: row.ticket_count for row in rows} == {
        key: len(values) for key, values in durations_by_group.items()
    }
    for row in rows:
        values = sorted(durations_by_group[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


@pytest.mark.parametrize("one_in", [10, 1000])
def test_finds_heavy_hitters_with_exact_counts(spark, source_dir, one_in):
    staged_tickets = run_spec("stg_tickets", source_dir)
    counts = Counter(
        row.requester_email
        for row in staged_tickets
        if row.requester_email and not row.is_internal
    )
    expected = [
        (email, count, counts.total())
        for email, count in counts.items()
        if count * one_in >= counts.total()
    ]
    assert sorted(jobs.heavy_requesters(spark, source_dir, one_in).collect()) == sorted(
        expected
    )
