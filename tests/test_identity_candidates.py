"""Tests that identity candidate ranking matches brute-force scoring of every requester-account pair."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from deskmart.identity.jobs import score_identity_candidates
from tests.brute_force import edit_distance
from tests.compare import run_spec
from tests.helpers import collect_sorted_tuples
from tests.made_up import serial, write_source_dir

MATCH_KEY_GROUPS = (
    ("near_address", "mailbox"),
    ("name", "initial_and_surname"),
    ("partner",),
)


def build_match_keys(
    email: str | None, raw_name: str | None, partner_id: str | None
) -> dict[str, object]:
    name_parts = (
        " ".join(reversed((raw_name or "").lower().split(",")))
        .replace(".", " ")
        .split()
    )
    match_keys = {
        "near_address": email,
        "mailbox": re.split("[+@]", email)[0] if "@" in (email or "") else None,
        "name": name_parts and (name_parts[0], name_parts[-1]),
        "initial_and_surname": name_parts
        and (name_parts[0][0], name_parts[-1], len(name_parts[0]) == 1),
        "partner": partner_id,
    }
    return {key_type: value for key_type, value in match_keys.items() if value}


def load_all_accounts(source_dir: str) -> list[tuple]:
    partner_by_entity = {
        row.entity_id: row.partner_id for row in run_spec("stg_entities", source_dir)
    }
    investors = [
        (row.created_at or datetime.min, "investor", row.investor_id)
        + (
            build_match_keys(
                row.email, row.full_name, partner_by_entity.get(row.entity_id)
            ),
        )
        for row in run_spec("stg_investors", source_dir)
    ]
    return investors + [
        (
            datetime.min,
            "relationship_manager",
            row.rm_id,
            build_match_keys(row.email, row.rm_name, row.partner_id),
        )
        for row in run_spec("stg_relationship_managers", source_dir)
    ]


def rank_accounts_brute_force(
    requester, tickets: list, accounts: list[tuple]
) -> list[tuple[str, float]]:
    partner_counts = Counter(
        ticket.partner_id for ticket in tickets if ticket.partner_id is not None
    )
    partner_id = min(
        partner_counts,
        key=lambda partner: (-partner_counts[partner], partner),
        default=None,
    )
    first_ticket_at = min(
        (ticket.created_at for ticket in tickets if ticket.created_at),
        default=datetime.max,
    )
    requester_keys = build_match_keys(
        requester.requester_email, requester.requester_name, partner_id
    )
    if "initial_and_surname" in requester_keys:
        initial, surname, is_abbreviated = requester_keys["initial_and_surname"]
        requester_keys["initial_and_surname"] = (initial, surname, not is_abbreviated)
    key_counts = Counter(
        match_key for *_, account_keys in accounts for match_key in account_keys.items()
    )

    ranking = []
    for signed_up_at, role, account_id, account_keys in accounts:
        matched_types = {
            key_type
            for key_type, value in account_keys.items()
            if requester_keys.get(key_type) == value
        }
        if (
            "near_address" in account_keys
            and edit_distance(account_keys["near_address"], requester.requester_email)
            == 1
        ):
            matched_types.add("near_address")
        if matched_types - {"partner"}:
            weights = {
                key_type: math.log2(
                    len(accounts) / key_counts[key_type, account_keys[key_type]]
                )
                for key_type in matched_types
            }
            score = sum(
                max(weights.get(key_type, 0) for key_type in group)
                for group in MATCH_KEY_GROUPS
            ) + (signed_up_at <= first_ticket_at)
            ranking.append((-round(score, 3), signed_up_at, role, account_id))
    return [
        (account_id, -negated_score)
        for negated_score, _, _, account_id in sorted(ranking)
    ]


@pytest.mark.parametrize("places", [1, 3])
def test_top_candidates_match_brute_force_with_many_duplicate_names(
    spark, messy_desk, places
):
    accounts = load_all_accounts(messy_desk)
    tickets_by_email = defaultdict(list)
    for ticket in run_spec("fct_tickets", messy_desk):
        tickets_by_email[ticket.requester_email].append(ticket)
    expected = [
        (requester.requester_email, rank, *candidate)
        for requester in run_spec("dim_requesters", messy_desk)
        if requester.requester_email and requester.requester_type.startswith("unknown")
        for rank, candidate in enumerate(
            rank_accounts_brute_force(
                requester, tickets_by_email[requester.requester_email], accounts
            ),
            1,
        )
        if rank <= places
    ]
    ranked_df = score_identity_candidates(spark, messy_desk, places=places)
    assert collect_sorted_tuples(
        ranked_df, "requester_email", "place", "platform_id", "score"
    ) == sorted(expected, key=repr)


def test_middle_names_and_initials_match_but_other_first_names_do_not(spark, tmp_path):
    # Synthetic identities with no email overlap.
    investors = [
        {"investor_id": name, "full_name": name} for name in ("Ann Marie Lee", "B. Ek")
    ]
    tickets = [
        {
            "ticket_id": i,
            "requester_email": f"{i}@postal.example",
            "requester_name": name,
        }
        for i, name in enumerate(["Ann Lee", "A. Lee", "Bo Ek", "Alan Lee"])
    ]
    ranked_df = score_identity_candidates(
        spark, write_source_dir(tmp_path, investors=investors, tickets=tickets)
    )
    expected = [
        ("A. Lee", "Ann Marie Lee"),
        ("Ann Lee", "Ann Marie Lee"),
        ("Bo Ek", "B. Ek"),
    ]
    assert (
        collect_sorted_tuples(ranked_df, "requester_name", "platform_name") == expected
    )


def test_candidates_report_match_evidence(spark, tmp_path):
    # Synthetic identities: Ann Lee uses a second email address, and another Ann Lee signed up after the ticket.
    investors = [
        {"investor_id": "ann", "email": "ann.lee@a.example", "full_name": "Ann Lee"},
        {
            "investor_id": "late",
            "email": "al@b.example",
            "full_name": "Ann Lee",
            "created_at": serial("2025-12-01"),
        },
        {"investor_id": "other", "email": "bo@b.example", "full_name": "Bo Ek"},
    ]
    ticket = {
        "requester_email": "ann.lee+x@postal.example",
        "requester_name": "Lee, Ann",
        "created_at": "45900",
    }
    source_dir = write_source_dir(
        tmp_path, investors=investors, tickets=[{"ticket_id": 1, **ticket}]
    )
    actual = collect_sorted_tuples(
        score_identity_candidates(spark, source_dir), "place", "platform_id", "evidence"
    )
    assert actual == [(1, "ann", "mailbox,name,timing"), (2, "late", "name")]
