"""Test ingestion of the manually maintained partner label and ticket CSV files. All test data is synthetic."""

from itertools import product

import pytest

from deskmart.sources.jobs import ingest_ticket_csv, load_partner_label_map
from deskmart.sources.label_csv import read_label_csv, write_label_csv
from deskmart.sources.raw import SCHEMAS, TICKET_COLUMNS
from deskmart.sources.ticket_csv import parse_ticket_lines
from tests.helpers import collect_by_key, create_file_backed_df, collect_sorted_tuples

HEADER = "partner_label_normalised,partner_id,canonical_partner_name\n"


def test_label_csv_round_trip_is_lossless(spark, tmp_path):
    values = [
        " padded ",
        "",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "Ünï😀",
        "007",
        "null",
        "#x",
    ]
    values += ["".join(characters) for characters in product(' ",\\\r\n\t#a', repeat=3)]
    label_map_df = create_file_backed_df(
        spark, [(value, value, value) for value in values], SCHEMAS["partner_label_map"]
    )
    write_label_csv(label_map_df, str(tmp_path / "labels"))
    assert collect_sorted_tuples(
        read_label_csv(spark, str(tmp_path / "labels"))
    ) == collect_sorted_tuples(label_map_df)


def test_reloading_lookup_overwrites_table_and_logs_duplicates(
    spark, tmp_path, warehouse_dir, caplog
):
    path = tmp_path / "labels.csv"
    for lines in ("old,p0,Old\n", "alder,p1,Alder\nalder,p2,Birch\n"):
        path.write_text(HEADER + lines)
        load_partner_label_map(spark, str(path), warehouse_dir)
    assert collect_sorted_tuples(spark.table("seeds.partner_label_map")) == [
        ("alder", "p1", "Alder"),
        ("alder", "p2", "Birch"),
    ]
    assert "partner_label_map.partner_label_normalised unique (1)" in caplog.text


def test_rejects_lookup_with_swapped_columns(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_text(
        "partner_id,partner_label_normalised,canonical_partner_name\np1,alder,Alder\n"
    )
    with pytest.raises(Exception, match="labels.csv"):
        read_label_csv(spark, str(path)).collect()


def test_assigns_first_matching_outcome_to_each_ticket_line(spark):
    long_subject = 'a ""quoted"", pasted mail ' * 20_000
    cases = [
        (None, "empty"),
        (",".join(TICKET_COLUMNS), "header"),
        ("1,too,few", "malformed"),
        ('1,,,"unclosed,,,,,,', "malformed"),
        ('1,,,stray "quote",,,,,,', "malformed"),
        (" 1,,,,,,,,,", "bad_id"),
        (f'"1", A@x.example ,"","{long_subject}",,,45941.0,,"a,b",""""', "loaded"),
        ("001,,,,,,,,,", "repeat"),
    ]
    lines = [(line_id, "queue.csv", line) for line_id, (line, _) in enumerate(cases)]
    parsed = collect_by_key(
        parse_ticket_lines(
            create_file_backed_df(spark, lines, SCHEMAS["ticket_csv_lines"])
        ),
        "line_id",
    )
    assert [parsed[line_id].outcome for line_id in range(len(lines))] == [
        outcome for _, outcome in cases
    ]
    subject = long_subject.replace('""', '"')
    assert parsed[6][3:] == (
        1,
        " A@x.example ",
        None,
        subject,
        None,
        None,
        "45941.0",
        None,
        "a,b",
        '"',
    )
    assert set(parsed[7][3:]) == {None}


def test_ingestion_is_idempotent_for_tickets_and_rejected_lines(
    spark, messy_desk, warehouse_dir
):
    ingest_ticket_csv(spark, messy_desk, warehouse_dir)
    outcomes_df = ingest_ticket_csv(spark, messy_desk, warehouse_dir)
    assert collect_sorted_tuples(
        spark.table("raw.csv_tickets")
    ) == collect_sorted_tuples(
        outcomes_df.filter("outcome = 'loaded'"), *TICKET_COLUMNS
    )
    rejected_df = spark.table("audit.rejected_csv_lines").filter("line IS NOT NULL")
    invalid_df = outcomes_df.filter("outcome IN ('malformed', 'bad_id')")
    assert collect_sorted_tuples(
        rejected_df, "line_id", "reason"
    ) == collect_sorted_tuples(invalid_df, "line_id", "outcome")
