"""An upsert shuffles only duplicate or changed tickets."""

from datetime import datetime

from deskmart.plans import versions
from deskmart.plans.jobs import tickets_upsert
from deskmart.storage.tables import Table
from tests.compare import assert_matches_spec
from tests.helpers import rows_reaching
from tests.made_up import write_source_dir


def test_unique_unchanged_tickets_skip_deduplication_and_join(
    spark, tmp_path, as_if_large
):
    tickets = [
        {"ticket_id": ticket_id, "status": "open"} for ticket_id in [*range(1_000), 3]
    ]
    timestamps = dict.fromkeys(["updated_at", "exported_at"], datetime(2026, 1, 5))
    updates = [
        {
            "update_id": ticket_id,
            "ticket_id": ticket_id,
            "status": "closed",
            **timestamps,
        }
        for ticket_id in (5, 2_000)
    ]
    source_dir = write_source_dir(tmp_path, tickets=tickets, ticket_updates=updates)
    with rows_reaching(
        versions, "distinct_tickets"
    ) as dedup_input_counts, rows_reaching(Table, "_by_key") as join_input_counts:
        current_df = tickets_upsert(spark, source_dir)
    assert (dedup_input_counts, max(join_input_counts)) == ([2], 1)
    assert_matches_spec(current_df, "tickets_upsert", source_dir)
