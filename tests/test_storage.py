"""Table writes are atomic, and applying a batch is idempotent."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from deskmart.storage import layout, scratch
from deskmart.storage.partitions import BY_MONTH, BY_TICKET
from deskmart.storage.tables import MAX_PENDING_CHANGES, TableSpec
from deskmart.storage.warehouse import Warehouse
from tests.helpers import create_file_backed_df, collect_sorted_tuples

SPEC = TableSpec("tests", "pairs", "key string, value bigint", key=("key",))


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_file_backed_df(spark, pairs, SPEC.ddl)


def test_replace_can_overwrite_the_table_it_reads_from(warehouse, rows):
    original_df = warehouse.replace(SPEC, rows(("a", 1), ("b", 2)))
    warehouse.replace(SPEC, original_df.filter("value > 1"))
    assert collect_sorted_tuples(warehouse.spark.table("tests.pairs")) == [("b", 2)]


def test_failed_write_is_not_visible_to_readers(warehouse, rows):
    table = warehouse.table(SPEC)
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            rows(("b", 2), ("c", 3)).withColumn(
                "key", F.expr("if(value = 3, raise_error('bad row'), key)")
            )
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.merge(rows(("d", 4)))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("d", 4)]


def test_merge_upserts_and_deletes_with_null_safe_keys(warehouse, rows):
    table = warehouse.ensure(
        SPEC, lambda: rows(("a", 1), ("b", 2), ("c", 3), (None, 4))
    )
    table.merge(rows(("a", 10), (None, 40), ("d", 5)), deletes=rows(("a", 0), ("b", 0)))
    table.merge(rows(("b", 20)), deletes=rows(("d", 0)))
    expected = [("a", 10), ("b", 20), ("c", 3), (None, 40)]
    assert collect_sorted_tuples(warehouse.publish(SPEC)) == expected
    assert collect_sorted_tuples(warehouse.spark.table("tests.pairs")) == expected


def test_named_batch_is_applied_once_even_after_compaction(warehouse, rows):
    table = warehouse.table(SPEC)
    table.append(rows(("a", 1)), batch="first")
    table.merge(rows(("a", 2)), batch="second")
    assert (table.compact(), table.compact()) == (2, 0)
    table.append(rows(("a", 1)), batch="first")
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def test_superseded_directories_are_listed_but_not_deleted(warehouse, rows):
    table = warehouse.table(SPEC)
    table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)))
    (superseded_dir,) = table.superseded_folders()
    assert collect_sorted_tuples(warehouse.spark.read.parquet(superseded_dir)) == [
        ("a", 1)
    ]


def test_all_tables_are_registered_for_compaction_and_queries():
    assert set(layout.ALL_TABLES) == {
        spec for spec in vars(layout).values() if isinstance(spec, TableSpec)
    }


def test_rejects_warehouse_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        Warehouse(spark, str(tmp_path / "warehouse[prod]"))


def test_rejects_column_type_mismatch(warehouse, rows):
    with pytest.raises(TypeError, match="pairs.value must be bigint"):
        warehouse.replace(SPEC, rows(("a", 1)).withColumn("value", F.lit("one")))


@pytest.mark.parametrize("kind", ["table", "view"])
def test_does_not_overwrite_catalog_object_created_outside_library(
    spark, warehouse, rows, kind
):
    spark.sql(f"CREATE {kind} default.their_{kind} AS SELECT 'theirs' AS key")
    with pytest.raises(RuntimeError, match="not published by this library"):
        warehouse.replace(
            TableSpec("default", f"their_{kind}", SPEC.ddl, SPEC.key), rows(("ours", 2))
        )
    assert collect_sorted_tuples(spark.table(f"default.their_{kind}")) == [("theirs",)]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    files_before = set(checkpoint_dir.rglob("part-*"))
    checkpointed_df = scratch.checkpoint_rows(spark.range(5))
    assert set(checkpoint_dir.rglob("part-*")) - files_before
    assert checkpointed_df.count() == 5
    assert Path(scratch.new_scratch_folder(spark)).parent == checkpoint_dir


def test_compaction_rewrites_only_affected_partitions(spark, warehouse, as_if_large):
    spec = TableSpec(
        "tests", "monthly", "ticket_month timestamp_ntz, id bigint", ("id",), BY_MONTH
    )
    january, february, march, april = (
        datetime(2025, month, 1) for month in range(1, 5)
    )
    table = warehouse.table(spec)
    table.replace(
        create_file_backed_df(
            spark,
            [(january, 1), (february, 2), (march, 3), (None, 4), (None, 5)],
            spec.ddl,
        )
    )
    partitions_before = table.snapshot().partitions
    table.merge(
        create_file_backed_df(spark, [(april, 2)], spec.ddl),
        deletes=create_file_backed_df(spark, [(4,)], "id bigint"),
    )

    expected = [(None, 5), (january, 1), (march, 3), (april, 2)]
    assert collect_sorted_tuples(warehouse.publish(spec)) == expected
    assert (
        collect_sorted_tuples(spark.table("tests.monthly"), *spec.columns) == expected
    )
    assert collect_sorted_tuples(
        spark.table("tests.monthly").filter(
            "ticket_month IS NULL OR month(ticket_month) = 4"
        ),
        "id",
    ) == [
        (2,),
        (5,),
    ]
    unchanged_months = [
        BY_MONTH.value_of(name)
        for name, _ in partitions_before.items() & table.snapshot().partitions.items()
    ]
    assert sorted(unchanged_months) == [str(january), str(march)]
    assert table.superseded_folders() == []


def test_key_lookup_reads_only_matching_buckets(spark, warehouse, as_if_large):
    spec = TableSpec(
        "tests", "bucketed", "ticket_id bigint, value bigint", ("ticket_id",), BY_TICKET
    )
    table = warehouse.ensure(
        spec,
        lambda: create_file_backed_df(
            spark, [(i * 10**6, 0) for i in range(12)], spec.ddl
        ),
    )
    table.merge(create_file_backed_df(spark, [(0, 1), (10**6, 1)], spec.ddl))
    matched_df = table.read_for(
        create_file_backed_df(spark, [(0,), (2 * 10**6,), (-1,)], "ticket_id bigint")
    )
    assert collect_sorted_tuples(matched_df) == [(0, 1), (2 * 10**6, 0)]
    assert (
        sum("key_bucket=" in path for path in matched_df.inputFiles())
        <= 3
        < len(table.snapshot().partitions)
    )


def test_auto_compaction_limits_pending_changes(warehouse, rows):
    table = warehouse.table(SPEC)
    for batch_id in range(MAX_PENDING_CHANGES + 1):
        table.merge(rows(("a", batch_id)), batch=str(batch_id))
    assert len(table.snapshot().pending) == 1
    assert collect_sorted_tuples(table.read()) == [("a", MAX_PENDING_CHANGES)]
