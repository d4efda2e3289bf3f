"""Incremental refreshes produce the same tables regardless of batching or where a run is interrupted."""

import random
from datetime import datetime

import pytest

from deskmart.models.desk import Desk
from deskmart.plans import jobs
from deskmart.plans.versions import split_into_batches
from deskmart.sql_specs import load_spec_sql
from deskmart.storage import layout
from deskmart.storage.warehouse import Warehouse
from tests.compare import assert_matches_spec, assert_same_table, run_sql
from tests.helpers import (
    collect_by_key,
    get_physical_plan,
    stopped_at_write,
    collect_sorted_tuples,
)
from tests.made_up import generate_messy_tables, write_source_dir


@pytest.mark.parametrize(
    "name",
    [
        "tickets_upsert",
        "fct_tickets_merge",
        "dim_requesters_merge",
        "close_volume_refresh",
    ],
)
def test_handles_out_of_order_and_duplicate_versions(
    spark, messy_desk, tmp_path, warehouse_dir, name
):
    tables = generate_messy_tables(seed=1)
    sampled_versions = random.Random(0).sample(tables["ticket_updates"], 200)
    partial_dir = write_source_dir(
        tmp_path / "partial", **{**tables, "ticket_updates": sampled_versions}
    )
    job = getattr(jobs, name)
    options = {} if name == "close_volume_refresh" else {"batch_days": 365}
    job(spark, partial_dir, warehouse_dir, **options)
    assert_matches_spec(
        job(spark, messy_desk, warehouse_dir, **options), name, messy_desk
    )


@pytest.mark.parametrize(
    ("name", "table", "write"),
    [
        ("tickets_upsert", "current_tickets", 3),
        ("fct_tickets_merge", "fct_tickets", 3),
        ("dim_requesters_merge", "ticket_senders", 3),
        ("fct_tickets_incremental", "fct_tickets", 2),
        ("fct_tickets_incremental", "fct_tickets", 3),
        ("close_volume_refresh", "fct_ticket_volume_by_close", 3),
        ("apply_confirmed_links", "fct_tickets", 3),
    ],
)
def test_interrupted_run_resumes(spark, messy_desk, warehouse_dir, name, table, write):
    job = getattr(jobs, name)
    with stopped_at_write(table, write):
        job(spark, messy_desk, warehouse_dir)
    assert_matches_spec(job(spark, messy_desk, warehouse_dir), name, messy_desk)


def test_newer_version_removes_email_from_partially_applied_batch(
    spark, tmp_path, warehouse_dir
):
    tickets = [{"ticket_id": 1, "requester_email": "first@x.example"}]
    timestamps = dict.fromkeys(["updated_at", "exported_at"], datetime(2026, 1, 5))
    versions = [
        {"update_id": update_id, "ticket_id": 1, "requester_email": email, **timestamps}
        for update_id, email in enumerate(["second@x.example", "third@x.example"])
    ]
    old_dir, new_dir = (
        write_source_dir(
            tmp_path / str(n), tickets=tickets, ticket_updates=versions[:n]
        )
        for n in (1, 2)
    )
    with stopped_at_write("ticket_senders", 2):
        jobs.dim_requesters_merge(spark, old_dir, warehouse_dir)
    assert collect_sorted_tuples(
        jobs.dim_requesters_merge(spark, new_dir, warehouse_dir), "requester_email"
    ) == [("third@x.example",)]


def make_ticket_update_rows(update_id: int, year: int) -> list[dict]:
    timestamps = {
        "updated_at": datetime(year, 1, 4),
        "exported_at": datetime(2026, 1, 5),
    }
    return [
        {
            "update_id": update_id,
            "ticket_id": 1,
            "subject": f"version {update_id}",
            **timestamps,
        }
    ]


def test_applies_replaced_export_of_same_size(spark, tmp_path, warehouse_dir):
    first_dir, second_dir = (
        write_source_dir(
            tmp_path / str(n), ticket_updates=make_ticket_update_rows(n, 2026)
        )
        for n in (1, 2)
    )
    jobs.tickets_upsert(spark, first_dir, warehouse_dir)
    assert collect_sorted_tuples(
        jobs.tickets_upsert(spark, second_dir, warehouse_dir), "subject"
    ) == [("version 2",)]


def test_rejects_negative_batch_days(spark, messy_desk):
    with pytest.raises(ValueError, match="at least one day"):
        split_into_batches(Desk(spark, messy_desk).raw("ticket_updates"), -7)


def test_rebuilding_fact_table_discards_retracted_version(
    spark, tmp_path, warehouse_dir
):
    jobs.fct_tickets_merge(
        spark,
        write_source_dir(
            tmp_path / "mistyped", ticket_updates=make_ticket_update_rows(1, 2062)
        ),
        warehouse_dir,
    )
    corrected_dir = write_source_dir(
        tmp_path / "corrected", ticket_updates=make_ticket_update_rows(2, 2026)
    )
    Warehouse(spark, warehouse_dir).replace(
        layout.FCT_TICKETS, Desk(spark, corrected_dir).fact
    )
    assert collect_sorted_tuples(
        jobs.fct_tickets_merge(spark, corrected_dir, warehouse_dir), "subject"
    ) == [("version 2",)]


def test_incremental_rerun_and_compaction_leave_data_unchanged(
    spark, messy_desk, warehouse_dir
):
    for _ in range(2):
        jobs.fct_tickets_incremental(spark, messy_desk, warehouse_dir)
    first_compaction_path = (
        f"file:{warehouse_dir}/marts/fct_tickets/commit=00000003-rewrite"
    )
    assert collect_sorted_tuples(jobs.compact_warehouse(spark, warehouse_dir)) == [
        ("marts.fct_tickets", 0, [first_compaction_path])
    ]
    assert_matches_spec(
        spark.table("marts.fct_tickets"), "fct_tickets_incremental", messy_desk
    )


def test_merge_writes_only_changed_tickets_and_is_idempotent(
    spark, messy_desk, warehouse_dir
):
    for _ in range(2):
        jobs.tickets_upsert(spark, messy_desk, warehouse_dir, batch_days=365)
    table = Warehouse(spark, warehouse_dir).table(layout.CURRENT_TICKETS)
    (batch,) = table.applied_batches()
    updated_ids_df = (
        Desk(spark, messy_desk).raw("ticket_updates").select("ticket_id").distinct()
    )
    assert collect_sorted_tuples(
        table.read_batch(batch), "ticket_id"
    ) == collect_sorted_tuples(updated_ids_df)


def test_full_refresh_loads_new_export(spark, tmp_path, warehouse_dir):
    first_dir, second_dir = (
        write_source_dir(tmp_path / str(n), tickets=[{"ticket_id": n}]) for n in (1, 2)
    )
    jobs.tickets_upsert(spark, first_dir, warehouse_dir)
    assert collect_sorted_tuples(
        jobs.tickets_upsert(spark, second_dir, warehouse_dir), "ticket_id"
    ) == [(1,)]
    assert collect_sorted_tuples(
        jobs.tickets_upsert(spark, second_dir, warehouse_dir, start_over=True),
        "ticket_id",
    ) == [(2,)]


def test_relinking_corrects_marts_and_is_idempotent(
    spark, messy_desk, tmp_path, warehouse_dir
):
    tables = generate_messy_tables(seed=1)
    earlier_dir = write_source_dir(
        tmp_path / "earlier", **{**tables, "investors": tables["investors"][1::2]}
    )
    stale_fact_df = Warehouse(spark, warehouse_dir).replace(
        layout.FCT_TICKETS, Desk(spark, earlier_dir).fact
    )
    Warehouse(spark, warehouse_dir).replace(
        layout.DIM_REQUESTERS, Desk(spark, earlier_dir).requesters
    )
    jobs.close_volume_refresh(spark, earlier_dir, warehouse_dir)
    before = collect_by_key(stale_fact_df, "ticket_id")
    after = collect_by_key(Desk(spark, messy_desk).fact, "ticket_id")
    investor_links = [
        (ticket_id, row.investor_id, after[ticket_id].investor_id)
        for ticket_id, row in before.items()
    ]

    corrections_df = jobs.relink_after_signups(spark, messy_desk, warehouse_dir)
    expected = sorted((row for row in investor_links if row[1] != row[2]), key=repr)
    assert (
        collect_sorted_tuples(
            corrections_df, "ticket_id", "old_investor_id", "new_investor_id"
        )
        == expected
    )
    assert_matches_spec(spark.table("marts.fct_tickets"), "fct_tickets", messy_desk)
    assert_matches_spec(
        spark.table("marts.dim_requesters"), "dim_requesters", messy_desk
    )
    refreshed_df = jobs.close_volume_refresh(spark, messy_desk, warehouse_dir).drop(
        "counts_changed"
    )
    expected_table = run_sql(
        load_spec_sql("close_volume_refresh"), messy_desk
    ).drop_columns("counts_changed")
    assert_same_table(refreshed_df.toArrow(), expected_table)
    assert jobs.relink_after_signups(spark, messy_desk, warehouse_dir).isEmpty()


@pytest.mark.parametrize(
    ("name", "spec", "options"),
    [
        ("tickets_upsert", layout.CURRENT_TICKETS, {"batch_days": 28}),
        ("fct_tickets_merge", layout.FCT_TICKETS, {"batch_days": 365}),
        ("dim_requesters_merge", layout.DIM_REQUESTERS, {"batch_days": 365}),
        ("fct_tickets_incremental", layout.FCT_TICKETS, {}),
        ("relink_after_signups", layout.FCT_TICKETS, {}),
    ],
)
def test_large_table_is_read_without_shuffle_after_refresh(
    spark, messy_desk, warehouse_dir, as_if_large, name, spec, options
):
    result_df = getattr(jobs, name)(spark, messy_desk, warehouse_dir, **options)
    table = Warehouse(spark, warehouse_dir).table(spec)
    qualified_name = f"{spec.namespace}.{spec.name}"
    assert table.snapshot().partitions
    assert spark.catalog.getTable(qualified_name).tableType == "EXTERNAL"
    assert "Exchange" not in get_physical_plan(table.read()) + get_physical_plan(
        spark.table(qualified_name)
    )
    assert collect_sorted_tuples(
        spark.table(qualified_name), *spec.columns
    ) == collect_sorted_tuples(table.read())
    if name == "relink_after_signups":
        assert_matches_spec(table.read(), "fct_tickets", messy_desk)
    else:
        assert_matches_spec(result_df, name, messy_desk)


def test_marts_are_external_tables_regardless_of_size(
    spark, messy_desk, warehouse_dir, at_both_sizes
):
    summary_df = jobs.build_support_marts(spark, messy_desk, warehouse_dir)
    assert_matches_spec(summary_df, "build_support_marts", messy_desk)
    for (mart,) in collect_sorted_tuples(summary_df.filter("layer = 'marts'"), "model"):
        assert spark.catalog.getTable(f"marts.{mart}").tableType == "EXTERNAL"


def test_merge_preserves_confirmed_link_until_newer_review_revokes_it(
    spark, tmp_path, warehouse_dir
):
    ticket = {"ticket_id": 1, "requester_email": "second@x.example"}

    def write_source_with_review(year: int, platform_id: str) -> str:
        review = {
            "review_id": year,
            "reviewed_at": datetime(year, 1, 1),
            "requester_email": " Second@x.example",
        }
        return write_source_dir(
            tmp_path / str(year),
            tickets=[ticket],
            ticket_updates=[{**make_ticket_update_rows(1, 2026)[0], **ticket}],
            investors=[{"investor_id": "ann", "email": "first@x.example"}],
            address_reviews=[
                {**review, "platform_role": "investor", "platform_id": platform_id}
            ],
        )

    def apply_links_and_collect(source_dir: str) -> list[tuple]:
        linked_df = jobs.apply_confirmed_links(spark, source_dir, warehouse_dir)
        return collect_sorted_tuples(
            linked_df, "requester_type", "investor_id", "review_id"
        )

    confirmed_dir = write_source_with_review(2024, "ann")
    assert apply_links_and_collect(confirmed_dir) == [("investor", "ann", 2024)]
    merged_df = jobs.fct_tickets_merge(spark, confirmed_dir, warehouse_dir)
    assert collect_sorted_tuples(merged_df, "subject", "investor_id") == [
        ("version 1", "ann")
    ]
    assert apply_links_and_collect(write_source_with_review(2025, "nobody")) == [
        ("unknown_business", None, None)
    ]
    assert apply_links_and_collect(write_source_with_review(2023, "ann")) == [
        ("unknown_business", None, None)
    ]
    assert collect_sorted_tuples(
        spark.table("audit.unknown_accounts"), "review_id", "platform_id"
    ) == [(2025, "nobody")]


def test_resumed_consolidation_reconciles_all_rows(spark, tmp_path, warehouse_dir):
    lines = ["2,,,from csv,,,,,,", "4,,,from csv,,,,,,", "4,,,again,,,,,,", "5,cut off"]
    tickets = [
        {"ticket_id": ticket_id, "subject": "exported"} for ticket_id in (1, 2, 2)
    ]
    source_dir = write_source_dir(
        tmp_path / "desk",
        tickets=[*tickets, {"ticket_id": 3, "requester_email": "qa@corp.example"}],
        ticket_updates=make_ticket_update_rows(1, 2026)
        + make_ticket_update_rows(2, 2025),
        ticket_csv_lines=[
            {"line_id": line_id, "file_name": "f", "line": line}
            for line_id, line in enumerate(lines)
        ],
    )
    with stopped_at_write("dim_requesters", 1):
        jobs.consolidate_ticket_feeds(spark, source_dir, warehouse_dir)
    assert collect_sorted_tuples(
        jobs.consolidate_ticket_feeds(spark, source_dir, warehouse_dir),
        "feed",
        "outcome",
        "row_count",
    ) == [
        *(
            ("ticket_csv_lines", outcome, 1)
            for outcome in ("malformed", "published", "repeat", "superseded")
        ),
        *(("ticket_updates", outcome, 1) for outcome in ("published", "superseded")),
        *(
            ("tickets", outcome, 1)
            for outcome in ("internal", "published", "repeat", "superseded")
        ),
    ]
    subjects = collect_sorted_tuples(
        spark.table("marts.fct_tickets"), "ticket_id", "subject"
    )
    assert subjects == [(1, "version 1"), (2, "exported"), (4, "from csv")]
    assert collect_sorted_tuples(
        spark.table("audit.rejected_csv_lines"), "line", "reason"
    ) == [("5,cut off", "malformed")]
    assert spark.table("audit.test_results").count() == 45
