"""Tests that column profiling scales its partition count with input size and returns exact results."""

import re

from deskmart.quality.source_checks import profile_columns
from deskmart.session import session_settings
from deskmart.storage.scratch import checkpoint_rows
from tests.helpers import get_physical_plan, collect_sorted_tuples


def test_partition_count_scales_with_input_size(spark, at_both_sizes):
    status_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN ' ' WHEN 2 THEN ' ÉCHU ' ELSE 'échu' END AS status"
    partition_counts = []
    for num_rows in (20_000, 80_000):
        source_df = checkpoint_rows(spark.range(num_rows).selectExpr("id", status_expr))
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
            profile_df = profile_columns({"made_up": source_df})
        partition_counts += map(
            int,
            re.findall(r", (\d+)\), REPARTITION_BY_NUM", get_physical_plan(profile_df)),
        )
        assert collect_sorted_tuples(profile_df) == [
            ("made_up", "id", num_rows, 0, 0, num_rows, num_rows, 5),
            ("made_up", "status", num_rows, 1, 1, 3, 2, 6),
        ]
    assert partition_counts[1] > 2 * partition_counts[0]
