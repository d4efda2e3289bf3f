"""Tests that word-by-word tokenization produces the same token IDs as the library does on the full text."""

from pathlib import Path

import pyarrow as pa
import pytest
from deskmart.llm.text_tokenizer import pre_tokenize

EDGE_CASE_FRAGMENTS = [
    *"aJsİΣé1.,!#-'< \n\x01\x1c\xa0",
    "\N{COMBINING CARON}",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def test_pre_tokenize_lowercases_and_splits_punctuation():
    assert pre_tokenize(pa.array(["so So so,", "so."])).to_pylist() == [
        ["so", "so", "so", ","],
        ["so", "."],
    ]
