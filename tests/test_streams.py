"""Streaming jobs match the batch results regardless of file arrival order or where they are interrupted."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameReader

from deskmart.sources.raw import read_source, source_path
from deskmart.storage import layout, tables
from deskmart.storage.warehouse import Warehouse
from deskmart.streaming import jobs
from deskmart.streaming.feeds import read_feed
from tests.compare import assert_matches_spec
from tests.helpers import get_physical_plan, stopped_at_write, collect_sorted_tuples
from tests.made_up import (
    generate_messy_tables,
    serial,
    write_source_dir,
    write_source_table,
)


@pytest.mark.parametrize(
    ("table", "source"),
    [
        ("fct_tickets", "tickets"),
        ("daily_partner_counts", "tickets"),
        ("close_pressure", "tickets"),
        ("requester_bursts", "tickets"),
        ("open_queue", "ticket_updates"),
        ("status_changes", "ticket_updates"),
        ("export_health", "ticket_updates"),
        ("ticket_state_history", "ticket_updates"),
    ],
)
def test_stream_resumes_after_mid_batch_interruption(
    spark, messy_desk, tmp_path, warehouse_dir, table, source
):
    job_name = table if hasattr(jobs, table) else f"stream_{table}"
    inbox = tmp_path / "inbox"
    rows = generate_messy_tables(seed=1)[source]
    random.Random(0).shuffle(rows)

    def run_stream():
        return getattr(jobs, job_name)(spark, messy_desk, warehouse_dir, str(inbox))

    write_source_table(inbox / "export_page=1" / "part-0.parquet", source, rows[::2])
    run_stream()
    write_source_table(inbox / "export_page=2" / "part-0.parquet", source, rows[1::2])
    with stopped_at_write(table, 1):
        run_stream()
    assert_matches_spec(run_stream(), job_name, messy_desk)
    assert_matches_spec(spark.table(f"live.{table}"), job_name, messy_desk)


def test_replaying_written_but_unacknowledged_batch_is_idempotent(
    spark, messy_desk, tmp_path, warehouse_dir
):
    inbox = tmp_path / "inbox"
    tickets = generate_messy_tables(seed=1)["tickets"]
    for i in range(3):
        write_source_table(inbox / f"{i}.parquet", "tickets", tickets[i::3])
    with stopped_at_write("daily_partner_counts", 2, after=True):
        jobs.stream_daily_partner_counts(spark, messy_desk, warehouse_dir, str(inbox))
    counts_df = jobs.stream_daily_partner_counts(
        spark, messy_desk, warehouse_dir, str(inbox)
    )
    assert_matches_spec(counts_df, "stream_daily_partner_counts", messy_desk)


def test_stream_switches_from_source_to_inbox_with_old_file_timestamps(
    spark, messy_desk, tmp_path, warehouse_dir
):
    versions = generate_messy_tables(seed=1)["ticket_updates"]
    late_file = tmp_path / "inbox" / "late.parquet"
    jobs.stream_export_health(
        spark,
        write_source_dir(tmp_path / "desk", ticket_updates=versions[:100]),
        warehouse_dir,
    )
    write_source_table(late_file, "ticket_updates", versions[100:])
    os.utime(late_file, (1e9, 1e9))
    health_df = jobs.stream_export_health(
        spark, messy_desk, warehouse_dir, str(late_file.parent)
    )
    assert_matches_spec(health_df, "stream_export_health", messy_desk)


def test_heavily_duplicated_row_is_detected_and_counted_once(
    spark, tmp_path, warehouse_dir, as_if_large
):
    versions = generate_messy_tables(seed=1)["ticket_updates"]
    source_dir = write_source_dir(
        tmp_path / "desk", ticket_updates=versions + versions[:1] * 5000
    )
    assert read_feed(
        spark, "ticket_updates", source_path(source_dir, "ticket_updates")
    ).has_much_copied_rows
    assert_matches_spec(
        jobs.stream_export_health(spark, source_dir, warehouse_dir),
        "stream_export_health",
        source_dir,
    )


def test_late_ticket_merges_two_bursts(spark, empty_desk, tmp_path, warehouse_dir):
    inbox = tmp_path / "inbox"

    def ingest_and_collect_bursts(*days: int) -> list[tuple]:
        # Synthetic tickets from one requester, created on the given days in March.
        tickets = [
            {
                "ticket_id": day,
                "requester_email": "a@x.example",
                "created_at": serial(date(2025, 3, day)),
            }
            for day in days
        ]
        write_source_table(inbox / f"from_{days[0]}.parquet", "tickets", tickets)
        bursts_df = jobs.stream_requester_bursts(
            spark, empty_desk, warehouse_dir, str(inbox)
        )
        return collect_sorted_tuples(
            bursts_df.selectExpr("day(first_day)", "day(last_day)", "ticket_count")
        )

    assert ingest_and_collect_bursts(1, 2, 3, 9, 10, 11, 20, 21) == [
        (1, 3, 3),
        (9, 11, 3),
    ]
    assert ingest_and_collect_bursts(6, 24) == [(1, 11, 7), (20, 24, 3)]


def test_reads_partition_column_from_directory_names(spark, messy_desk, tmp_path):
    inbox = str(tmp_path / "inbox")
    read_source(spark, messy_desk, "ticket_updates").write.partitionBy(
        "exported_at"
    ).parquet(inbox)
    health_df = jobs.stream_export_health(spark, messy_desk, inbox_dir=inbox)
    assert_matches_spec(health_df, "stream_export_health", messy_desk)


def test_paths_per_read_stay_bounded_as_batches_accumulate(
    spark, messy_desk, tmp_path, warehouse_dir, monkeypatch
):
    inbox = tmp_path / "inbox"
    versions = generate_messy_tables(seed=1)["ticket_updates"]
    num_batches = 7
    for i in range(num_batches):
        write_source_table(
            inbox / f"{i}.parquet", "ticket_updates", versions[i::num_batches]
        )
    original_read = DataFrameReader.parquet
    path_counts = []

    def read_and_count_paths(reader: DataFrameReader, *paths: str, **options: object):
        path_counts.append(len(paths))
        return original_read(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count_paths)
    monkeypatch.setattr("deskmart.streaming.feeds.MAX_BATCH_BYTES", 1)
    monkeypatch.setattr(tables, "MAX_PENDING_CHANGES", 3)
    result_df = jobs.stream_status_changes(spark, messy_desk, warehouse_dir, str(inbox))
    assert_matches_spec(result_df, "stream_status_changes", messy_desk)
    assert (
        len(
            Warehouse(spark, warehouse_dir)
            .table(layout.STATUS_VERSIONS)
            .applied_batches()
        )
        == num_batches
    )
    assert max(path_counts) == 3


def test_large_streaming_fact_table_supports_partition_pruning_by_month(
    spark, messy_desk, warehouse_dir, as_if_large
):
    assert_matches_spec(
        jobs.stream_fct_tickets(spark, messy_desk, warehouse_dir),
        "fct_tickets",
        messy_desk,
    )
    december_df = spark.table("live.fct_tickets").filter(
        "ticket_month = TIMESTAMP_NTZ '2025-12-01'"
    )
    assert "PartitionFilters: [isnotnull(ticket_month" in get_physical_plan(december_df)
    assert len(december_df.inputFiles()) == 1


def test_late_version_splits_existing_validity_period(spark, tmp_path, warehouse_dir):
    source_dir = write_source_dir(
        tmp_path / "desk", tickets=[{"ticket_id": 1, "status": "open"}]
    )
    inbox = tmp_path / "inbox"

    def ingest_and_collect_periods(day: int, status: str) -> list[tuple]:
        version = {
            "update_id": day,
            "ticket_id": 1,
            "status": status,
            "updated_at": datetime(2026, 1, day),
        }
        write_source_table(inbox / f"{day}.parquet", "ticket_updates", [version])
        history_df = jobs.ticket_state_history(
            spark, source_dir, warehouse_dir, str(inbox)
        )
        return collect_sorted_tuples(
            history_df.selectExpr(
                "period_number",
                "status",
                "day(valid_from)",
                "day(valid_to)",
                "is_current",
            )
        )

    assert ingest_and_collect_periods(9, " Open") == [(1, "open", None, None, True)]
    expected_periods = [
        (1, "open", None, 5, False),
        (2, "closed", 5, 9, False),
        (3, "open", 9, None, True),
    ]
    assert ingest_and_collect_periods(5, "closed") == expected_periods
