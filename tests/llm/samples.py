"""Synthetic texts and vectors, and a reference implementation of connected components."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_file_backed_df

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [float("nan")] * 8,
    [float("-inf")] + [1.0] * 7,
]
SYLLABLES = (
    "ba",
    "den",
    "fo",
    "gri",
    "ha",
    "ju",
    "kel",
    "lo",
    "mé",
    "nu",
    "pra",
    "ri",
    "sto",
    "tü",
    "vo",
    "wen",
)


def prose(seed: int, words: int, syllables: tuple[str, ...] = SYLLABLES) -> str:
    """Generate text from random pseudo-words. Texts with different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame, filling each extra column with its own name."""
    return create_file_backed_df(spark, list(rows), DOCS_SCHEMA).withColumns(
        {name: F.lit(name) for name in extra_columns}
    )


def label_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
