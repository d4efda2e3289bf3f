"""Evaluation metrics for predictions on holdout data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Probabilities are rounded to this many decimals, which also bounds the number of points on the ROC curve.
PROBABILITY_DECIMALS = 4


@dataclass(frozen=True)
class ErrorMetrics:
    """Mean absolute errors of a model and its baseline; None if no rows were evaluated."""

    rows: int
    model_error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class AccuracyMetrics:
    """Fraction of suggestions that were correct; None if no rows were evaluated."""

    rows: int
    hit_rate: float | None


@dataclass(frozen=True)
class ClassifierMetrics:
    """ROC AUC and overall calibration (mean probability versus observed positive rate) of a binary classifier."""

    rows: int
    area_under_roc: float | None
    mean_probability: float | None
    true_share: float | None


def compute_error_metrics(
    predictions: DataFrame, actual_col: str, prediction_col: str, baseline_col: str
) -> ErrorMetrics:
    """Compute the model and baseline mean absolute errors over rows where ``actual_col`` is not null."""
    mae_exprs = (
        F.avg(F.abs(F.col(estimate_col) - F.col(actual_col)))
        for estimate_col in (prediction_col, baseline_col)
    )
    return ErrorMetrics(*predictions.agg(F.count(actual_col), *mae_exprs).first())


def hit_rate(predictions: DataFrame, hit_col: str) -> AccuracyMetrics:
    """Compute the hit rate over rows where ``hit_col`` is not null."""
    return AccuracyMetrics(
        *predictions.agg(F.count(hit_col), F.avg(F.col(hit_col).cast("int"))).first()
    )


def compute_classifier_metrics(
    predictions: DataFrame, label_col: str, probability_col: str
) -> ClassifierMetrics:
    """Compute ROC AUC and calibration from counts of non-null boolean labels per probability. Ties get half credit."""
    label_counts = predictions.groupBy(
        F.round(probability_col, PROBABILITY_DECIMALS)
    ).agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
    positives = negatives = 0
    concordant_pairs = probability_sum = 0.0
    for probability, bin_positives, bin_negatives in sorted(label_counts.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        probability_sum += probability * (bin_positives + bin_negatives)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    if not (labelled_count := positives + negatives):
        return ClassifierMetrics(0, None, None, None)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return ClassifierMetrics(
        labelled_count,
        auc,
        probability_sum / labelled_count,
        positives / labelled_count,
    )
