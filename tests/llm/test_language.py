"""Tests for error-correcting output codes and language identification on held-out documents."""

import zlib
from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from deskmart.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tests.helpers import (
    get_physical_plan,
    create_file_backed_df,
    collect_sorted_tuples,
)
from tests.llm.samples import documents, prose

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with disjoint alphabets.
LANGUAGES = {
    name: tuple(name)
    for name in ("abc", "def", "ghi", "jkl", "mno", "αβγ", "где", "日本語")
}


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 4), (30, 16), (200, 7)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codewords = build_codewords(languages)
    assert (
        min((left != right).sum() for left, right in combinations(codewords, 2))
        >= distance
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    uniform_weights = np.full((4, 7), 1 / 7)
    one_bit_flipped = 5.0 * codewords[2] * (1 - 2 * np.eye(7))
    predictions, _, bit_errors = LanguageModel(
        [], codewords, None, None, None, uniform_weights
    ).decode(one_bit_flipped)
    assert predictions.tolist() == [2] * 7 and bit_errors.tolist() == [1] * 7

    unreliable_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    bit_scores = 5.0 * codewords[:1]
    masked_weights = uniform_weights.copy()
    bit_scores[0, unreliable_bits] *= -1
    masked_weights[0, unreliable_bits] = 0
    assert [
        LanguageModel([], codewords, None, None, None, weights).decode(bit_scores)[0][0]
        for weights in (uniform_weights, masked_weights)
    ] == [1, 0]


def test_handles_edge_case_and_mixed_language_texts(spark):
    rows = [
        (n, prose(n // 8, 40, LANGUAGES[name]), name)
        for n, name in enumerate([*LANGUAGES] * 40)
    ]
    rows += [(-1, "zzz", None), (-2, None, "none"), (None, "q", "q")]
    model = fit_language_model(create_file_backed_df(spark, rows, LABELLED_DOCS_SCHEMA))
    assert model.languages == sorted(LANGUAGES)

    long_text = f"{prose(1, 2000, LANGUAGES['abc'])} {prose(2, 100_000, LANGUAGES['где']).upper()}"
    identifiable_rows = [(0, long_text), (None, "日本" * 50), (None, "日本" * 50)]
    ambiguous_rows = [(1, None), (2, ""), (3, "12 ?! 😀"), (4, "xyz")]
    result = identify_languages(
        documents(spark, identifiable_rows + ambiguous_rows, "outcome", "score"), model
    )
    assert result.columns == [
        "doc_id",
        "text",
        "outcome",
        "score",
        "lang_pred",
        "bit_errors",
        "ambiguous",
    ]
    predictions = collect_sorted_tuples(result, "doc_id", "lang_pred", "ambiguous")
    assert predictions[:4] == [
        (0, "где", False),
        (1, "und", True),
        (2, "und", True),
        (3, "und", True),
    ]
    assert predictions[4][1] in LANGUAGES and predictions[4][2]
    assert predictions[5:] == [(None, "日本語", False)] * 2
    assert "Exchange" not in get_physical_plan(result)
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0)),
        ([(1, "a", "only")], ("only", 1.0)),
        ([(1, "a", "y"), (2, "a", "x")], ("x", 0.5)),
    ],
)
def test_handles_empty_single_language_and_tied_training_data(spark, rows, expected):
    model = fit_language_model(create_file_backed_df(spark, rows, LABELLED_DOCS_SCHEMA))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, "a")]), model), "lang_pred", "score"
    ) == [expected]
