"""Ticket stream micro-batches avoid unnecessary shuffles and handle edge cases the same way as the batch jobs."""

import re

import pytest
from pyspark.sql import functions as F

from deskmart.operators.joins import lookup_join
from deskmart.session import AQE_ENABLED_KEY, session_settings
from deskmart.storage.scratch import checkpoint_by_keys
from deskmart.streaming import jobs, tickets
from tests.compare import assert_matches_spec
from tests.helpers import (
    recorded_plans,
    rows_reaching,
    create_file_backed_df,
    collect_sorted_tuples,
)
from tests.made_up import serial, write_source_dir, write_source_table


def get_shuffled_columns(plans: list[str]) -> list[set[str]]:
    """Return the input column names of each shuffle (Exchange node) in the physical plans."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_micro_batches_do_not_shuffle_email_lookup(spark, messy_desk, as_if_large):
    with recorded_plans() as plans:
        fact_df = jobs.stream_fct_tickets(spark, messy_desk)
    assert_matches_spec(fact_df, "stream_fct_tickets", messy_desk)
    shuffles = get_shuffled_columns(
        [plan for session in plans if session is not spark for plan in plans[session]]
    )
    assert any("subject" in columns for columns in shuffles)
    assert not any(
        "investor_id" in columns and "ticket_id" not in columns for columns in shuffles
    )
    assert spark.conf.get(AQE_ENABLED_KEY) == "true"


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_partitioned_lookup_join_handles_skew_nulls_and_duplicates(
    spark, as_if_large, how
):
    keys = (
        ["hot"] * 60 + [None] * 60 + ["hot and unknown"] * 60 + ["rare", "", "unknown"]
    )
    df = create_file_backed_df(
        spark,
        [*enumerate(keys), (0, "hot"), (None, "rare"), (None, "rare")],
        "id bigint, key string",
    )
    lookup_df = create_file_backed_df(
        spark,
        [("hot", 1), ("rare", 2), ("", None), (None, 4), ("unused", 5)],
        "key string, value int",
    )
    joined_df = lookup_join(
        df,
        checkpoint_by_keys(lookup_df, ["key"]),
        ["key"],
        ["id"],
        how,
        is_partitioned=True,
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        df.join(lookup_df, ["key"], how)
    )


def test_hot_key_in_small_batch_stays_distributed_across_partitions(spark):
    df = spark.range(10_000, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 0L, id) AS key"
    )
    lookup_df = checkpoint_by_keys(
        spark.range(10_000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(df, lookup_df, ["key"], ["id"], is_partitioned=True)
        partition_ids = [
            partition_id
            for key, partition_id in collect_sorted_tuples(
                joined_df.select("key", F.spark_partition_id())
            )
            if key == 0
        ]
    assert (len(partition_ids), len(set(partition_ids))) == (5_000, 4)


def test_empty_source_produces_empty_streaming_fact_table(
    spark, empty_desk, as_if_large
):
    assert_matches_spec(
        jobs.stream_fct_tickets(spark, empty_desk), "stream_fct_tickets", empty_desk
    )


def test_close_pressure_shuffles_pruned_email_lookup_only_during_setup(
    spark, messy_desk, as_if_large
):
    with recorded_plans() as plans:
        pressure_df = jobs.stream_close_pressure(spark, messy_desk)
    assert_matches_spec(pressure_df, "stream_close_pressure", messy_desk)
    setup_shuffle_columns = set().union(*get_shuffled_columns(plans.pop(spark)))
    assert "requester_email" in setup_shuffle_columns
    assert setup_shuffle_columns.isdisjoint(
        {"full_name", "investor_name", "kyc_status", "relationship_manager_id"}
    )
    batch_shuffles = get_shuffled_columns(
        [plan for session_plans in plans.values() for plan in session_plans]
    )
    assert not any(
        "email_partner_id" in columns and "created_at" not in columns
        for columns in batch_shuffles
    )


def test_close_pressure_attributes_only_tickets_in_pre_close_window(
    spark, tmp_path, warehouse_dir
):
    schedule = [
        ("due", serial("2025-03-31"), "upcoming"),
        ("undated", None, "upcoming"),
        ("old", "45000", "completed"),
    ]
    closes = [
        {"close_id": close_id, "scheduled_close_date": day, "close_status": status}
        for close_id, day, status in schedule
    ]
    source_dir = write_source_dir(tmp_path / "desk", fund_closes=closes)
    inbox = tmp_path / "inbox"
    in_window_dates = [
        serial("2025-02-28", ".5"),
        serial("2025-03-01"),
        serial("2025-03-30", ".49"),
    ]
    # The unparseable date is synthetic test data.
    excluded_dates = [
        serial("2025-02-28"),
        serial("2025-03-30", ".5"),
        "44999",
        None,
        "",
        "#VALUE!",
    ]
    rows = [
        {"ticket_id": ticket_id, "created_at": created_at}
        for ticket_id, created_at in enumerate(in_window_dates + excluded_dates)
    ]

    def ingest_and_collect_counts(file_stem: str, new_rows: list[dict]) -> list[tuple]:
        write_source_table(inbox / f"{file_stem}.parquet", "tickets", new_rows)
        pressure_df = jobs.stream_close_pressure(
            spark, source_dir, warehouse_dir, str(inbox)
        )
        return collect_sorted_tuples(
            pressure_df, "close_id", "tickets_30d_before_close_all_partners"
        )

    with rows_reaching(tickets, "attribute") as attribution_input_counts:
        assert ingest_and_collect_counts(
            "none_inside", rows[len(in_window_dates) :]
        ) == [("due", 0), ("undated", 0)]
        assert ingest_and_collect_counts("copies", rows[:1] * 2) == [
            ("due", 1),
            ("undated", 0),
        ]
        assert ingest_and_collect_counts("all", rows) == [("due", 3), ("undated", 0)]
    assert attribution_input_counts == [0, 1, 2]


def test_close_pressure_is_empty_without_upcoming_close(spark, tmp_path):
    source_dir = write_source_dir(
        tmp_path, tickets=[{"ticket_id": 1, "created_at": serial("2025-03-01")}]
    )
    assert_matches_spec(
        jobs.stream_close_pressure(spark, source_dir),
        "stream_close_pressure",
        source_dir,
    )
