"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from collections.abc import Hashable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmart.operators.ordering import top_rows

MAX_LABELS = 1024
HASH_RANGE = 2**40


@dataclass(frozen=True)
class Sample:
    """Distinct full texts per label in deterministic pseudo-random order, with label counts before sampling."""

    texts: dict[Hashable, list[str]]
    label_counts: dict[Hashable, int]


def compute_hash_threshold(sample_size: int, total_rows: int) -> int:
    """Return a cutoff for hashes modulo ``HASH_RANGE`` that selects ``sample_size`` of ``total_rows``, plus a safety margin."""
    return min(
        HASH_RANGE,
        HASH_RANGE * (sample_size + sample_size // 4 + 64) // max(total_rows, 1),
    )


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Collect a stratified sample of at most ``max_rows`` texts and ``max_bytes`` bytes, split evenly across labels.

    ``labels`` has the columns ``doc_id`` and ``label``. Ids are sampled first and broadcast, so only sampled texts
    are shuffled. Sampling is hash-based and independent of partitioning. Nulls and empty texts are excluded.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")
    if not counts:
        return Sample({}, {})
    rows_per_label = max(1, max_rows // len(counts))
    bytes_per_label = max_bytes // len(counts)

    thresholds = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([compute_hash_threshold(rows_per_label, n) for n in counts.values()]),
    )
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE))
    sampled_ids = top_rows(
        labels.filter(id_hash < thresholds[F.col("label")]).distinct(),
        ["label"],
        [id_hash, "doc_id"],
        rows_per_label,
    )
    label_window = Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    sampled_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .filter(F.octet_length("text").between(1, bytes_per_label))
        .select("label", "text")
        .distinct()
        .withColumn("bytes_so_far", F.sum(F.octet_length("text")).over(label_window))
        .filter(F.col("bytes_so_far") <= bytes_per_label)
    )
    texts: dict[Hashable, list[str]] = {}
    for row in sorted(
        sampled_docs.collect(), key=lambda row: (row.label, row.bytes_so_far)
    ):
        texts.setdefault(row.label, []).append(row.text)
    return Sample(texts, counts)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_calibration(
    features: np.ndarray, is_positive: np.ndarray, l2_penalty: float = 0.01
) -> tuple[np.ndarray, float]:
    """Fit Platt scaling and return the slopes and intercept that map ``features`` to positive-class log-odds.

    Targets are Laplace-smoothed away from 0 and 1, so the odds stay finite for small or perfectly separable samples.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-6
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = sigmoid(design @ weights)
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + l2_penalty * weights
        )
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    slopes = weights[:-1] / scale
    return slopes, float(weights[-1] - slopes @ mean)
