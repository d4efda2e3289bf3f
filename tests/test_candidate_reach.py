"""Tests that candidate search prunes accounts not similar to any unknown requester. All identities are synthetic."""

import random
from itertools import product

from deskmart.identity import candidates
from deskmart.identity.jobs import score_identity_candidates
from deskmart.operators import spelling
from deskmart.session import session_settings
from tests.brute_force import edit_distance
from tests.helpers import (
    LARGE_INPUT_CONF,
    rows_reaching,
    create_file_backed_df,
    collect_sorted_tuples,
)
from tests.made_up import write_source_dir


def test_dissimilar_strings_skip_variant_generation_without_losing_pairs(
    spark, as_if_large
):
    rng = random.Random(0)
    queries = ["".join(rng.choices("abcdé😀", k=length)) for length in range(14)]
    edits = product(queries, range(14), ("", "x"), (0, 1))
    near_matches = {
        text[:pos] + inserted + text[pos + num_deleted :]
        for text, pos, inserted, num_deleted in edits
    }
    known_texts = [*near_matches, *(f"unrelated {i}" for i in range(1_000))]
    left_df = create_file_backed_df(
        spark, [(text,) for text in queries], "typed string"
    )
    right_df = create_file_backed_df(
        spark, [(text,) for text in known_texts], "known string"
    )
    with rows_reaching(spelling, "_shared_variants") as row_counts:
        pairs = collect_sorted_tuples(spelling.find_one_edit_pairs(left_df, right_df))
    assert pairs == sorted(
        (pair for pair in product(queries, known_texts) if edit_distance(*pair) == 1),
        key=repr,
    )
    assert row_counts == [len(queries) + len(near_matches)]


def test_only_queried_match_key_combinations_are_ranked(spark, tmp_path):
    investors = [
        {"investor_id": f"i{i}", "email": f"box{i}@x.example"} for i in range(500)
    ]
    tickets = [{"ticket_id": 1, "requester_email": "box7@inbox.example"}]
    source_dir = write_source_dir(tmp_path, investors=investors, tickets=tickets)
    with session_settings(spark, LARGE_INPUT_CONF), rows_reaching(
        candidates, "top_rows"
    ) as row_counts:
        matches = score_identity_candidates(spark, source_dir).collect()
    assert row_counts == [1, 1]
    assert [row.platform_id for row in matches] == ["i7"]
    assert matches == score_identity_candidates(spark, source_dir).collect()
