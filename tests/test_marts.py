"""Test the attribution rules on a synthetic dataset in which each ticket exercises one rule."""

from datetime import date, datetime

import pytest

from deskmart.models import jobs
from deskmart.models.desk import Desk
from deskmart.plans.jobs import build_support_marts, query_warehouse
from deskmart.reports.jobs import (
    close_volume_by_window,
    resolution_hours_by_partner,
    struggling_investors,
    top_investors_by_tickets,
)
from deskmart.session import session_settings
from deskmart.settings import PERSONAL_DOMAINS, STAFF_DOMAINS
from tests.compare import assert_matches_spec
from tests.helpers import (
    collect_by_key,
    get_physical_plan,
    stopped_at_write,
    collect_sorted_tuples,
)
from tests.made_up import serial, write_source_dir


def make_ticket(
    ticket_id: int,
    email: str | None,
    created_date: str = "2025-10-12",
    **overrides: str | None
) -> dict:
    return {
        "ticket_id": ticket_id,
        "requester_email": email,
        "created_at": serial(created_date),
        **overrides,
    }


def make_close(
    close_id: str,
    partner_id: str | None,
    close_date: str | None,
    status: str | None = "completed",
) -> dict:
    serial_date = close_date and serial(close_date)
    return {
        "close_id": close_id,
        "partner_id": partner_id,
        "scheduled_close_date": serial_date,
        "close_status": status,
    }


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_source_dir(
        tmp_path_factory.mktemp("rules"),
        partners=[
            {
                "partner_id": "alder",
                "partner_name": " Alder ",
                "partner_type": "Fund_Manager",
            },
            {
                "partner_id": "birch",
                "partner_name": "Birch",
                "partner_type": "family_office",
            },
        ],
        partner_label_map=[
            {
                "partner_label_normalised": "birch",
                "partner_id": "birch",
                "canonical_partner_name": "Birch & Co",
            },
            {
                "partner_label_normalised": "cedar",
                "partner_id": "cedar",
                "canonical_partner_name": "Cedar",
            },
        ],
        entities=[
            {"entity_id": "trust", "partner_id": "alder", "kyc_status": "Approved"}
        ],
        investors=[
            {"investor_id": "i2", "email": "ann@X.example", "entity_id": "missing"},
            {
                "investor_id": "i10",
                "email": " ANN@x.example",
                "entity_id": "trust",
                "full_name": "Ann",
            },
            {
                "investor_id": "i3",
                "email": "lost@x.example",
                "entity_id": "missing",
                "full_name": "Lost",
            },
            {"investor_id": "i4", "email": "boss@corp.example", "entity_id": "trust"},
        ],
        relationship_managers=[
            {"rm_id": "m1", "email": "rm@x.example", "partner_id": "alder"},
            {"rm_id": "m2", "email": "lost@x.example", "partner_id": "alder"},
        ],
        tickets=[
            make_ticket(
                1,
                " Ann@x.example ",
                "2025-10-02",
                requester_name="First",
                priority="URGENT",
            ),
            make_ticket(
                1,
                " Ann@x.example ",
                "2025-10-02",
                requester_name="First",
                priority="URGENT",
            ),
            make_ticket(2, "ann@x.example", "2025-11-01", requester_name="Same day"),
            make_ticket(
                3,
                "ann@x.example",
                "2025-11-01",
                requester_name="Same day, later number",
            ),
            make_ticket(
                4,
                "ann@x.example",
                "2025-10-01",
                status=" Closed ",
                resolved_at=serial("2025-10-03"),
            ),
            make_ticket(5, "rm@x.example", partner_label="birch"),
            make_ticket(6, "lost@x.example", partner_label="  BIRCH "),
            make_ticket(
                7,
                "new@postal.example",
                partner_label="cedar",
                status="resolved",
                resolved_at="  ",
            ),
            make_ticket(8, "\tann@x.example", partner_label="who knows"),
            make_ticket(9, None),
            make_ticket(10, "boss@corp.example"),
            make_ticket(11, "qa@corp-uk.example", requester_name="Dated"),
            make_ticket(
                0, "qa@corp-uk.example", requester_name="Undated", created_at=None
            ),
        ],
        fund_closes=[
            make_close("undated", "alder", None),
            make_close("november", "alder", "2025-11-01"),
            make_close("ownerless", None, "2025-10-13"),
            make_close("cancelled", "alder", "2025-11-01", "Cancelled"),
            make_close("no status", "alder", "2025-11-01", None),
        ],
    )


@pytest.fixture(scope="module")
def requesters(spark, source_dir):
    return collect_by_key(Desk(spark, source_dir).requesters, "requester_email")


@pytest.fixture(scope="module")
def fact(spark, source_dir):
    return collect_by_key(Desk(spark, source_dir).fact, "ticket_id")


@pytest.fixture(scope="module")
def pressure(spark, source_dir):
    return collect_by_key(
        jobs.fct_ticket_volume_by_close(spark, source_dir, run_date=date(2025, 10, 20)),
        "close_id",
    )


def get_partner_fields(row) -> tuple:
    return (
        row.partner_id,
        row.partner_name,
        row.partner_type,
        row.partner_resolution_source,
    )


def test_shared_email_resolves_to_smallest_investor_id(requesters):
    assert requesters["ann@x.example"].investor_id == "i10"


def test_investor_takes_precedence_over_manager_even_without_partner(requesters):
    requester = requesters["lost@x.example"]
    assert (requester.requester_type, requester.rm_id, requester.partner_id) == (
        "investor",
        None,
        None,
    )


def test_requester_name_uses_latest_ticket_treating_null_date_as_latest(requesters):
    assert requesters["ann@x.example"].requester_name == "Same day, later number"
    assert requesters["qa@corp-uk.example"].requester_name == "Undated"


def test_unmatched_emails_are_classified_by_domain(requesters):
    emails = ("qa@corp-uk.example", "new@postal.example", "\tann@x.example", None)
    types = [requesters[email].requester_type for email in emails]
    assert types == [
        "internal",
        "unknown_personal",
        "unknown_business",
        "unknown_business",
    ]


def test_fact_deduplicates_external_tickets_and_excludes_staff_investors(
    requesters, fact
):
    assert requesters["boss@corp.example"].requester_type == "investor"
    assert sorted(fact) == list(range(1, 10))


def test_email_match_takes_precedence_over_label(fact):
    assert get_partner_fields(fact[5]) == (
        "alder",
        "Alder",
        "fund_manager",
        "email_match",
    )


def test_label_fallback_takes_name_from_label_map_and_type_from_partners(fact):
    assert get_partner_fields(fact[6]) == (
        "birch",
        "Birch & Co",
        "family_office",
        "label_fallback",
    )
    assert get_partner_fields(fact[7]) == ("cedar", "Cedar", None, "label_fallback")
    assert get_partner_fields(fact[8]) == (None, None, None, "unresolved")


def test_ticket_without_email_is_kept_with_null_requester_type(fact):
    assert fact[9].requester_type is None


def test_is_resolved_depends_only_on_status(fact):
    states = [
        (fact[ticket_id].is_resolved, fact[ticket_id].resolution_time_hours)
        for ticket_id in (4, 7, 9)
    ]
    assert states == [(True, 48), (True, None), (False, None)]


def test_sunday_belongs_to_week_starting_previous_monday(fact):
    assert fact[5][-4:] == (datetime(2025, 10, 1), datetime(2025, 10, 6), 0, 0)


def test_pre_close_window_includes_start_date_and_excludes_close_date(pressure):
    assert pressure["november"][-6:] == (12, 2, 6, 1, 1, 1)


def test_null_close_partner_or_date_matches_no_tickets(pressure):
    assert pressure["ownerless"][-6:] == (-7, 0, 7, 0, 0, 0)
    assert pressure["undated"][-6:] == (None, 0, 0, 0, 0, 0)


def test_active_closes_are_sorted_by_date_nulls_last(pressure):
    assert list(pressure) == ["ownerless", "november", "undated"]


def test_analyst_reports_are_sorted_descending(spark, source_dir):
    assert top_investors_by_tickets(spark, source_dir).collect() == [
        ("Ann", "Alder", 4),
        ("Lost", "Birch & Co", 1),
    ]
    assert resolution_hours_by_partner(spark, source_dir).collect() == [
        ("Cedar", None),
        ("Alder", 48.0),
    ]


def test_window_lengths_are_configurable(spark, source_dir):
    windows_df = close_volume_by_window(
        spark, source_dir, window_days=[31, 19, 20]
    ).filter("close_id = 'november'")
    assert collect_sorted_tuples(windows_df, "window_days", "same_partner_tickets") == [
        (19, 0),
        (20, 1),
        (31, 3),
    ]
    with pytest.raises(ValueError):
        close_volume_by_window(spark, source_dir, window_days=[0])


def test_email_domains_are_configurable(spark, source_dir):
    domain_conf = {
        STAFF_DOMAINS.setting: "Postal.example, other.example",
        PERSONAL_DOMAINS.setting: "corp-uk.example",
    }
    with session_settings(spark, domain_conf):
        fact = collect_by_key(Desk(spark, source_dir).fact, "ticket_id")
    assert 7 not in fact
    assert fact[11].requester_type == "unknown_personal"


def test_report_prunes_unused_ticket_columns(spark, source_dir):
    plan = get_physical_plan(top_investors_by_tickets(spark, source_dir))
    assert (
        "struct<ticket_id:bigint,requester_email:string,partner_label:string>" in plan
    )


def test_duplicate_csv_label_is_reported_without_duplicating_tickets(
    spark, source_dir, tmp_path, warehouse_dir
):
    labels_path = tmp_path / "labels.csv"
    labels_path.write_text(
        "partner_label_normalised,partner_id,canonical_partner_name\nbirch,birch,B\nbirch,alder,A\n"
    )
    summary = collect_by_key(
        build_support_marts(
            spark, source_dir, warehouse_dir, label_csv=str(labels_path)
        ),
        "model",
    )
    assert (
        summary["partner_label_map"].tests_failed,
        summary["fct_tickets"].row_count,
    ) == (1, 9)
    assert (
        collect_by_key(jobs.fct_tickets(spark, source_dir, warehouse_dir), "ticket_id")[
            6
        ].partner_id
        == "alder"
    )


def test_large_fact_is_partitioned_by_month_and_pruned_on_read(
    spark, messy_desk, warehouse_dir, as_if_large
):
    fact_df = jobs.fct_tickets(spark, messy_desk, warehouse_dir)
    assert_matches_spec(fact_df, "fct_tickets", messy_desk)
    assert_matches_spec(
        spark.table("marts.fct_tickets").select(*fact_df.columns),
        "fct_tickets",
        messy_desk,
    )
    report_df = struggling_investors(spark, messy_desk, warehouse_dir)
    assert "PartitionFilters: [isnotnull(ticket_month" in get_physical_plan(report_df)
    assert_matches_spec(report_df, "struggling_investors", messy_desk)


def test_interrupted_build_recovers_on_rerun_and_serves_reports(
    spark, messy_desk, warehouse_dir
):
    with stopped_at_write("fct_ticket_volume_by_close", 1):
        build_support_marts(spark, messy_desk, warehouse_dir)
    assert_matches_spec(
        build_support_marts(spark, messy_desk, warehouse_dir),
        "build_support_marts",
        messy_desk,
    )
    for table_name in (
        "staging.stg_tickets",
        "marts.dim_requesters",
        "marts.fct_ticket_volume_by_close",
    ):
        assert_matches_spec(
            spark.table(table_name), table_name.split(".")[1], messy_desk
        )

    report_df = top_investors_by_tickets(spark, messy_desk, warehouse_dir)
    assert all("/marts/fct_tickets/" in path for path in report_df.inputFiles())
    assert_matches_spec(report_df, "top_investors_by_tickets", messy_desk)
    fact_df = query_warehouse(spark, warehouse_dir, "SELECT * FROM marts.fct_tickets")
    assert_matches_spec(fact_df, "fct_tickets", messy_desk)
