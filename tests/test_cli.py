"""Tests for the command-line interface."""

import csv
import re
from datetime import date
from pathlib import Path

import pytest

from deskmart.cli import build_parser, main
from deskmart.registry import get_all_jobs


def test_docs_list_all_registered_jobs():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(get_all_jobs())


def test_options_are_parsed_using_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(
        "close_volume_by_window --source-dir in --window-days 5 10".split()
    ).window_days == [5, 10]
    assert parse(
        "daily_backlog --source-dir in --run-date 2025-03-04".split()
    ).run_date == date(2025, 3, 4)
    with pytest.raises(SystemExit):
        parse(["daily_backlog"])


def test_writes_full_result_and_does_not_overwrite_output(
    spark, messy_desk, tmp_path, caplog
):
    command = [
        "stg_partners",
        "--source-dir",
        messy_desk,
        "--output",
        str(tmp_path / "out"),
        "--format",
        "csv",
    ]
    assert main(command) == 0
    assert main(command) == 2
    assert "already exists" in caplog.text
    rows = [
        row
        for path in (tmp_path / "out").glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert [row["partner_name"] for row in rows] == ["Alder Wealth", "Birch", "", ""]


def test_failed_check_exits_nonzero_only_in_strict_mode(spark, empty_desk, capsys):
    assert main(["source_freshness", "--source-dir", empty_desk]) == 0
    assert "ticket_updates" in capsys.readouterr().out
    assert main(["source_freshness", "--source-dir", empty_desk, "--strict"]) == 1
