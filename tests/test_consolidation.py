"""Tests that ticket feed reconciliation avoids redundant scans and classifies edge-case rows correctly."""

from datetime import datetime

import pytest

from deskmart.operators import joins
from deskmart.plans.jobs import consolidate_ticket_feeds
from tests.compare import assert_matches_spec
from tests.helpers import get_physical_plan, collect_sorted_tuples
from tests.made_up import write_source_dir


def test_reconciliation_does_not_rescan_feeds_or_stored_tickets(
    spark, messy_desk, as_if_large
):
    sampled_plans = []
    find_hot_keys = joins.find_hot_keys

    def spy_find_hot_keys(df, keys, **kwargs):
        if "feed" in df.columns:
            sampled_plans.append(get_physical_plan(df))
        return find_hot_keys(df, keys, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "find_hot_keys", spy_find_hot_keys)
        reconciliation_df = consolidate_ticket_feeds(spark, messy_desk)
    assert sampled_plans
    assert not [
        plan
        for plan in (*sampled_plans, get_physical_plan(reconciliation_df))
        if "Scan parquet" in plan
    ]
    assert_matches_spec(reconciliation_df, "consolidate_ticket_feeds", messy_desk)


def test_duplicate_null_id_and_internal_rows_are_counted_under_their_source_feed(
    spark, tmp_path
):
    # Synthetic rows: ticket 1 is in all feeds, an update makes ticket 2 internal, and line 1 is duplicated.
    internal_requester = {"requester_email": "qa@corp.example"}
    first_update, second_update = (
        {"update_id": day, "ticket_id": 1, "updated_at": datetime(2026, 1, day)}
        for day in (1, 2)
    )
    lines = [
        (1, "1,,,,,,,,,"),
        (1, "1,,,,,,,,,"),
        (2, "4,qa@corp.example,,,,,,,,"),
        (3, "5,,,,,,,,,"),
        (4, None),
    ]
    source_dir = write_source_dir(
        tmp_path,
        tickets=[
            {"ticket_id": ticket_id} for ticket_id in (1, 1, 2, 3, 3, 3, None, None)
        ]
        + [{"ticket_id": 6, **internal_requester}],
        ticket_updates=[
            first_update,
            first_update,
            second_update,
            second_update,
            {"update_id": 3, "ticket_id": 2, **internal_requester},
        ],
        ticket_csv_lines=[
            {"line_id": line_id, "file_name": "f", "line": line}
            for line_id, line in lines
        ],
    )
    actual = collect_sorted_tuples(
        consolidate_ticket_feeds(spark, source_dir), "feed", "outcome", "row_count"
    )
    expected = {
        "ticket_csv_lines": {
            "empty": 1,
            "internal": 1,
            "published": 1,
            "repeat": 1,
            "superseded": 1,
        },
        "ticket_updates": {"internal": 1, "published": 1, "repeat": 2, "superseded": 1},
        "tickets": {"internal": 1, "published": 1, "repeat": 4, "superseded": 2},
    }
    assert actual == [
        (feed, *outcome_count)
        for feed, counts in expected.items()
        for outcome_count in counts.items()
    ]
