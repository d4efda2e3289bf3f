"""Tests that strong patterns always match and weak ones require a related match nearby. All credentials are fake."""

import random
import re

import pytest
from deskmart.llm.credentials import find_secrets, mask_secrets
from tests.helpers import collect_by_key, get_physical_plan, collect_sorted_tuples
from tests.llm.samples import documents

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
OPAQUE = "madeUp0/" * 5
STANDALONE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
LINKED_CREDENTIAL_CASES = {
    f"id {ACCESS} with {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"only {OPAQUE} here": [],
    "DB_USER=ann\nDB_PASS=s3!x": [("account", "ann"), ("password", "s3!x")],
    "user=ann host=db.example": [],
    "pwd=abc pin=1234": [],
    "user=ann\n\npwd=abc": [],
    "user=ann\n[other]\npwd=abc host: db.example:5432": [
        ("password", "abc"),
        ("endpoint", "db.example:5432"),
    ],
    "postgres://ann:abc@db.example/x": [
        ("account", "ann"),
        ("password", "abc"),
        ("endpoint", "db.example"),
    ],
    "token=madeup1 login: ann": [("assign", "madeup1"), ("account", "ann")],
    "user=ann" + " " * 196 + "pwd=abc": [("account", "ann"), ("password", "abc")],
    "user=ann" + " " * 197 + "pwd=abc": [],
    "pwd=abc" + " " * 196 + "user=ann" + " " * 197 + "pwd=abc": [],
}


def find_standalone_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in STANDALONE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def linked(spark):
    return collect_by_key(
        find_secrets(documents(spark, enumerate(LINKED_CREDENTIAL_CASES))), "text"
    )


@pytest.mark.parametrize(
    "text", LINKED_CREDENTIAL_CASES, ids=range(len(LINKED_CREDENTIAL_CASES))
)
def test_weak_patterns_require_nearby_complementary_match_in_same_scope(linked, text):
    assert [
        (kind, text[start:end]) for kind, start, end in linked[text].secrets
    ] == LINKED_CREDENTIAL_CASES[text]


def test_masks_edge_case_rows_without_python_udfs(spark):
    cases = [
        (1, None, None),
        (2, "", ""),
        *[(3, f"\ufeff😀 token={HEX}.x 😀", "\ufeff😀 token=# 😀")] * 2,
        (3, ACCESS + HEX[10:] * 2, "#"),
        (None, f"{HEX} {HEX}", "# #"),
        (None, "clean", "clean"),
        (4, f"é {HEX} " * 20_000, "é # " * 20_000),
    ]
    docs = documents(
        spark, [case[:2] for case in cases], "secrets", "_secrets_found", "doc", "a.b"
    )
    masked = mask_secrets(docs, mask="#")
    assert masked.columns == docs.columns
    assert collect_sorted_tuples(masked, "doc_id", "text") == sorted(
        (case[::2] for case in cases), key=repr
    )
    assert not re.search("EvalPython|InArrow|InPandas", get_physical_plan(masked))


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
