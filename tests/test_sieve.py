"""Bloom filtering has no false negatives, and feed consolidation avoids shuffling rows with unique keys."""

from pathlib import Path

from deskmart.operators.sieve import (
    transform_matching_keys,
    transform_duplicate_keys,
    bloom_filter_by_keys,
)
from deskmart.plans import consolidation
from deskmart.storage.partitions import BY_MONTH
from deskmart.storage.tables import TableSpec
from deskmart.storage.warehouse import Warehouse
from tests.helpers import (
    recorded_plans,
    rows_reaching,
    create_file_backed_df,
    collect_sorted_tuples,
)


def test_bloom_filter_matches_null_duplicate_and_narrower_type_keys(
    spark, at_both_sizes
):
    all_rows = [(None, 0), (None, 0), (7, 7), *((i, i) for i in range(2_000))]
    df = create_file_backed_df(spark, all_rows, "key bigint, value int")
    keys_df = create_file_backed_df(
        spark, [(None,), (7,), (7,), (8,), (-1,)], "key int"
    )
    key_predicate = "key IS NULL OR key IN (7, 8)"
    assert collect_sorted_tuples(
        bloom_filter_by_keys(df, keys_df).filter(key_predicate)
    ) == collect_sorted_tuples(df.filter(key_predicate))
    unmatched_df = transform_matching_keys(
        df,
        keys_df,
        lambda candidates_df: candidates_df.filter(f"NOT ({key_predicate})"),
    )
    assert collect_sorted_tuples(unmatched_df) == collect_sorted_tuples(
        df.filter(f"NOT ({key_predicate})")
    )
    assert collect_sorted_tuples(
        transform_duplicate_keys(
            df, ["key"], lambda candidates_df: candidates_df.distinct()
        )
    ) == sorted(set(all_rows), key=repr)


def test_ranks_only_tickets_with_multiple_versions(spark, as_if_large):
    exported_rows = [(ticket_id, None, "tickets") for ticket_id in range(1_000)]
    versions_df = create_file_backed_df(
        spark,
        [*exported_rows, (5, 1, "ticket_updates")],
        "ticket_id bigint, update_id bigint, feed string",
    )
    with rows_reaching(consolidation, "best_row") as ranking_input_counts:
        current_df = consolidation.select_current_versions(
            versions_df.selectExpr("*", "timestamp_seconds(update_id) AS updated_at")
        )
    assert ranking_input_counts == [2]
    expected = [*exported_rows[:5], (5, 1, "ticket_updates"), *exported_rows[6:]]
    assert collect_sorted_tuples(current_df, *versions_df.columns) == sorted(
        expected, key=repr
    )


def test_month_partitioned_write_uses_zstd_and_avoids_shuffle(
    spark, warehouse_dir, as_if_large
):
    spec = TableSpec(
        "tests", "monthly", "ticket_month timestamp_ntz, id bigint", ("id",), BY_MONTH
    )
    df = spark.range(24).selectExpr(
        "make_timestamp_ntz(2025, int(id % 12) + 1, 1, 0, 0, 0) AS ticket_month", "id"
    )
    with recorded_plans() as plans:
        table = Warehouse(spark, warehouse_dir).ensure(spec, lambda: df)
    assert "Exchange" not in "".join(plans[spark])
    assert len(table.snapshot().partitions) == 12
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)
    assert {path.suffixes[-2] for path in Path(warehouse_dir).rglob("*.parquet")} == {
        ".zstd"
    }
