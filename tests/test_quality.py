"""Data quality checks return an overall pass/fail status with their result rows. The invalid rows are synthetic."""

from datetime import datetime

import pytest

from deskmart.quality import column_tests, jobs
from deskmart.quality.source_checks import check_freshness
from deskmart.quality.verdict import CheckFailed
from tests.helpers import create_file_backed_df, collect_sorted_tuples

COLUMN_TESTS = (
    *column_tests.key("child", "id"),
    *column_tests.accepted_values("child", "colour", "red", "it's blue"),
    *column_tests.foreign_key("child", "parent_id", "parent"),
)


def run_column_tests(spark, *child_rows: tuple):
    models = {
        "parent": create_file_backed_df(spark, [("p",), ("p",)], "parent_id string"),
        "child": create_file_backed_df(
            spark, child_rows, "id bigint, colour string, parent_id string"
        ),
    }
    return column_tests.run_tests(models, COLUMN_TESTS)


def test_valid_rows_pass_all_column_tests(spark):
    result = run_column_tests(
        spark, (1, "red", "p"), (2, "it's blue", "p"), (3, None, "p")
    )
    assert result.passed
    assert collect_sorted_tuples(result.report(strict=True), "failures", "passed") == [
        (0, True)
    ] * len(COLUMN_TESTS)


def test_column_tests_count_all_violations(spark):
    child_rows = [
        (1, "", "x"),
        (1, "", "x"),
        (1, "green", ""),
        (None, "red", None),
        (None, "red", "p"),
    ]
    result = run_column_tests(spark, *child_rows)
    assert collect_sorted_tuples(
        result.rows, "column_name", "test_kind", "failures"
    ) == [
        ("colour", "accepted_values", 2),
        ("id", "not_null", 2),
        ("id", "unique", 1),
        ("parent_id", "not_null", 1),
        ("parent_id", "relationships", 3),
    ]
    with pytest.raises(CheckFailed, match=r"child.id unique \(1\)"):
        result.report(strict=True)


def test_freshness_uses_whole_hours_and_ignores_future_timestamps(spark):
    timestamps_by_source = {
        "just fresh": [datetime(2026, 1, 9, 23, 0, 1)],
        "just late": [datetime(2026, 1, 9, 23)],
        "stale": [datetime(2026, 1, 7, 23), datetime(2030, 1, 1)],
        "never": [None],
    }
    load_times = {
        source: create_file_backed_df(spark, list(zip(timestamps)), "at timestamp_ntz")
        for source, timestamps in timestamps_by_source.items()
    }
    result = check_freshness(
        load_times, datetime(2026, 1, 11), warn_after_hours=24, error_after_hours=72
    )
    assert collect_sorted_tuples(
        result.rows, "source_table", "age_hours", "freshness"
    ) == [
        ("just fresh", 24, "pass"),
        ("just late", 25, "warn"),
        ("never", None, "error"),
        ("stale", 73, "error"),
    ]
    assert len(result.problems) == 2


def test_invalid_serial_dates_are_quarantined_before_strict_run_fails(
    spark, messy_desk, warehouse_dir
):
    with pytest.raises(CheckFailed, match="tickets.created_at is unreadable"):
        jobs.bad_serial_dates(spark, messy_desk, warehouse_dir, strict=True)
    assert (
        not spark.table("audit.bad_serials").filter("raw_value = '#VALUE!'").isEmpty()
    )
