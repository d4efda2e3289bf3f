"""Tests that bucketed writes and compaction avoid shuffling unchanged rows and limit the sort size per task."""

from pathlib import Path

import pytest

from deskmart.session import session_settings
from deskmart.storage import sizes
from deskmart.storage.partitions import BY_TICKET
from deskmart.storage.tables import Table, TableSpec
from deskmart.storage.warehouse import Warehouse
from tests.helpers import recorded_plans, create_file_backed_df, collect_sorted_tuples

SPEC = TableSpec(
    "tests", "bucketed", "ticket_id bigint, value bigint", ("ticket_id",), BY_TICKET
)


@pytest.fixture
def table(spark, warehouse_dir, as_if_large):
    return Warehouse(spark, warehouse_dir).table(SPEC)


@pytest.fixture
def scattered(spark):
    """Return a DataFrame with 12 partitions, each containing tickets from the same three buckets."""
    return spark.range(0, 120, numPartitions=12).selectExpr(
        "id % 3 * 1000000 + id AS ticket_id", "id AS value"
    )


def count_files_per_bucket(table: Table) -> list[int]:
    partition_dirs = table.snapshot().partitions.values()
    return [
        len(list(Path(partition_dir.removeprefix("file:")).glob("*.parquet")))
        for partition_dir in partition_dirs
    ]


def test_full_overwrite_does_not_shuffle(spark, table, scattered):
    with recorded_plans() as plans:
        table.replace(scattered)
    assert "Exchange" not in "".join(plans[spark])
    assert len(table.snapshot().partitions) == 3
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(scattered)


def test_compaction_leaves_one_file_each_for_unchanged_and_changed_rows(
    spark, table, scattered
):
    table.replace(scattered)
    for batch in range(2):
        table.merge(
            scattered.filter(f"value div 3 = {batch}").selectExpr(
                "ticket_id", "-1L AS value"
            )
        )
        table.compact()
        assert count_files_per_bucket(table) == [2, 2, 2]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        scattered.selectExpr("ticket_id", "if(value < 6, -1L, value)")
    )


def test_compaction_handles_changes_only_in_new_buckets(spark, table):
    table.replace(create_file_backed_df(spark, [(0, 0)], SPEC.ddl))
    table.merge(create_file_backed_df(spark, [(10**6, 1), (None, 2)], SPEC.ddl))
    table.compact()
    assert collect_sorted_tuples(table.read()) == [(0, 0), (10**6, 1), (None, 2)]


def test_sort_size_per_write_task_is_bounded(spark, table, tmp_path, monkeypatch):
    export_dir = tmp_path / "export"
    spark.range(0, 8_000, numPartitions=8).selectExpr(
        "id AS ticket_id", "id AS value"
    ).write.parquet(str(export_dir))
    monkeypatch.setattr(
        sizes,
        "SORTED_BYTES",
        max(path.stat().st_size for path in export_dir.glob("*.parquet")),
    )
    single_task_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, single_task_conf):
        original_conf = spark.conf.getAll
        table.replace(spark.read.parquet(str(export_dir)))
        assert spark.conf.getAll == original_conf
    assert count_files_per_bucket(table) == [8]
    assert table.read().count() == 8_000
