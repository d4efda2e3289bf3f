"""Tests that the KPI cube's partition count scales with the size of the fact table."""

import re

from deskmart.reports.jobs import support_kpi_cube
from deskmart.session import session_settings
from deskmart.storage.sizes import get_shuffle_partitions, estimate_task_count
from tests.compare import assert_matches_spec
from tests.helpers import get_physical_plan
from tests.made_up import write_source_dir


def test_partition_count_scales_with_requester_count(spark, tmp_path_factory):
    partition_counts = []
    for num_rows in (5_000, 20_000):
        # The email addresses are synthetic.
        tickets = [
            {"ticket_id": i, "requester_email": f"{i}@x.example"}
            for i in range(num_rows)
        ]
        source_dir = write_source_dir(tmp_path_factory.mktemp("desk"), tickets=tickets)
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "512k"}):
            cube_df = support_kpi_cube(spark, source_dir)
        partition_counts += map(
            int,
            re.findall(
                r"hashpartitioning\(requester_email#\d+, (\d+)\), REPARTITION",
                get_physical_plan(cube_df),
            ),
        )
    assert partition_counts[1] > 2 * partition_counts[0]
    assert_matches_spec(cube_df, "support_kpi_cube", source_dir)


def test_task_count_defaults_to_shuffle_partitions_when_size_is_unknown(spark):
    assert estimate_task_count(
        spark.createDataFrame([(1,)], "id int"), growth=100
    ) == get_shuffle_partitions(spark)
