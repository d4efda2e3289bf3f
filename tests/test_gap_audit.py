"""Tests that the gap audit attributes only updated tickets but computes its watermark from all tickets."""

from datetime import datetime

from deskmart.models import desk as models
from deskmart.plans.jobs import incremental_gap_audit
from tests.compare import assert_matches_spec
from tests.helpers import rows_reaching, collect_sorted_tuples
from tests.made_up import write_source_dir


def test_tickets_without_updates_skip_attribution_but_set_watermark(
    spark, tmp_path, as_if_large
):
    tickets = [
        {"ticket_id": i, "status": "open", "created_at": str(45_000 + i)}
        for i in range(500)
    ]
    changes = [
        {**tickets[1], "status": "closed"},
        {**tickets[2], "requester_email": "test@corp.example", "created_at": "46000"},
        {**tickets[3], "created_at": "46000"},
        tickets[4],
        {"ticket_id": 600, "created_at": "45498"},
        {"ticket_id": 601, "created_at": "45499"},
        {"ticket_id": 602, "created_at": None},
    ]
    timestamps = dict.fromkeys(["updated_at", "exported_at"], datetime(2026, 1, 5))
    updates = [
        {**change, **timestamps, "update_id": i} for i, change in enumerate(changes)
    ]
    source_dir = write_source_dir(tmp_path, tickets=tickets, ticket_updates=updates)
    with rows_reaching(models, "ticket_fact") as row_counts:
        gaps_df = incremental_gap_audit(spark, source_dir)
    assert row_counts == [4]
    assert collect_sorted_tuples(gaps_df) == [
        (1, "stale", "is_resolved,status"),
        (2, "extra", None),
        (600, "missing", None),
        (602, "missing", None),
    ]
    assert_matches_spec(gaps_df, "incremental_gap_audit", source_dir)
