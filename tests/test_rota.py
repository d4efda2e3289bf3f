"""Test rota capacity against logged and forecast workload, using synthetic data and hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from deskmart.learning.jobs import rota_shortfall
from deskmart.reports.jobs import agent_utilisation
from tests.helpers import collect_sorted_tuples
from tests.made_up import serial, write_source_dir


def make_rows_with_ids(
    id_column: str, columns: tuple[str, ...], *rows: tuple
) -> list[dict]:
    return [
        {id_column: row_id, **dict(zip(columns, row))}
        for row_id, row in enumerate(rows)
    ]


def make_rota_rows(*rows: tuple) -> list[dict]:
    return make_rows_with_ids(
        "rota_id", ("agent_id", "week_start", "ticket_hours"), *rows
    )


def test_utilisation_merges_overlaps_and_splits_entries_at_week_boundary(
    spark, tmp_path
):
    first_week = date(2025, 12, 15)
    second_week = date(2025, 12, 22)
    partial_week = date(2025, 12, 29)
    entries = make_rows_with_ids(
        "entry_id",
        ("agent_id", "started_at", "minutes"),
        (1, datetime(2025, 12, 15, 9, 30), 60),
        (1, datetime(2025, 12, 15, 10), 60),
        (1, datetime(2025, 12, 21, 23, 30), 90),
        (1, datetime(2025, 12, 22, 0, 30), 60),
        (1, datetime(2025, 12, 23), 481),
        (1, datetime(2025, 12, 29), 60),
        (1, None, 60),
        (None, datetime(2025, 12, 16), 60),
        (2, datetime(2025, 12, 16), 480),
    )
    rota_rows = make_rota_rows(
        (1, first_week, 30.0),
        (1, first_week, 4.0),
        (1, second_week, -1.0),
        (1, partial_week, 30.0),
        (3, first_week, 10.0),
    )
    source_dir = write_source_dir(
        tmp_path, time_entries=entries + entries[:1], agent_rota=rota_rows
    )
    assert collect_sorted_tuples(agent_utilisation(spark, source_dir)) == [
        (1, first_week, 4.0, True, 2.5, 2.0, 0.5),
        (1, second_week, None, True, 2.0, 1.5, None),
        (2, first_week, None, False, 8.0, 8.0, None),
        (3, first_week, 10.0, True, 0.0, 0.0, 0.0),
    ]


def test_shortfall_reports_uncovered_hours_for_constant_demand(spark, tmp_path):
    days = [
        serial(date(2026, 1, 1) - timedelta(days=days_ago)) for days_ago in range(1, 92)
    ] * 10
    columns = "requester_email", "status", "created_at", "resolved_at"
    tickets = make_rows_with_ids(
        "ticket_id", columns, *(("ann@x.example", "closed", day, day) for day in days)
    )
    one_hour_entries = (
        (ticket["ticket_id"], datetime(2025, 12, 31), 60) for ticket in tickets
    )
    entries = make_rows_with_ids(
        "entry_id", ("ticket_id", "started_at", "minutes"), *one_hour_entries
    )
    staffed_week = date(2026, 1, 5)
    understaffed_week = date(2026, 1, 12)
    unstaffed_week = date(2026, 1, 19)
    rota_rows = make_rota_rows(
        (1, staffed_week, 40.0),
        (2, staffed_week, 40.0),
        (1, understaffed_week, 30.0),
        (2, understaffed_week, None),
    )
    source_dir = write_source_dir(
        tmp_path, tickets=tickets, time_entries=entries, agent_rota=rota_rows
    )

    rows = rota_shortfall(spark, source_dir, weeks=3).collect()
    agent_counts = [
        (row.week_start, row.agents_on_rota, row.agents_without_hours, row.agents_short)
        for row in rows
    ]
    assert agent_counts == [
        (staffed_week, 2, 0, 0),
        (understaffed_week, 2, 1, 2),
        (unstaffed_week, 0, 0, 3),
    ]
    assert [row.hours_needed for row in rows] == pytest.approx([70] * 3, abs=0.5)
    assert [row.hours_short for row in rows] == pytest.approx([0, 40, 70], abs=0.5)
