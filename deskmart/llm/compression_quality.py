"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good texts and one on bad. Texts are compressed in independent blocks, because a long
text would otherwise match against its own history and only its beginning would affect the score. The size
difference, normalized by text length, is then calibrated into a probability. Highly repetitive text compresses
well under both dictionaries, so the calibration also uses the compression ratio as a feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.llm.batches import sliced_udf, encode_utf8
from deskmart.llm.fitting import fit_calibration, sample_texts, sigmoid

BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 3
FOLDS = 3
# Header overhead of a single-block zstandard frame, which is independent of the content.
FRAME_BYTES = 9
# Added to lengths so that a one-byte difference has little effect on the score of a very short text.
SMOOTHING_BYTES = 32
MIN_DICTIONARY_BYTES = 256
# Short dictionary segments leave room for words from less common languages.
SEGMENT_BYTES = 32


@dataclass(frozen=True)
class Dictionaries:
    """Serialized zstandard dictionaries for good and bad texts."""

    good: bytes
    bad: bytes

    def features(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return two length-normalized features: the good dictionary's savings over the bad, and its output size."""
        good_sizes = _compressed_sizes(texts, self.good)
        bad_sizes = _compressed_sizes(texts, self.bad)
        lengths = np.array([len(text) for text in texts]) + SMOOTHING_BYTES
        return np.column_stack(
            [
                (bad_sizes - good_sizes) / lengths,
                (good_sizes + SMOOTHING_BYTES) / lengths,
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and calibration coefficients. ``prior`` is the fraction of labelled texts that are good."""

    dictionaries: Dictionaries
    slopes: np.ndarray
    intercept: float
    prior: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        log_odds = (self.dictionaries.features(texts) * self.slopes).sum(
            axis=1
        ) + self.intercept
        return np.where([bool(text) for text in texts], sigmoid(log_odds), self.prior)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 16 * 1024**2,
    dictionary_bytes: int = 110 * 1024,
) -> QualityModel:
    """Fit a model on the documents that ``labels_df`` (``doc_id``, ``quality``) labels 1 (good) or 0 (bad).

    Collects at most ``sample_rows`` full texts and ``sample_bytes`` in total, half for each label. The calibration
    is fitted on out-of-fold features, so each text is compressed with dictionaries trained without it.

    Null or invalid labels, null ids and empty texts are ignored, and texts are deduplicated. If either class is
    missing, the model always predicts the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    valid_labels_df = labels_df.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").alias("label")
    )
    sample = sample_texts(docs_df, valid_labels_df, sample_rows, sample_bytes)
    good_texts, bad_texts = (
        [text.encode() for text in sample.texts.get(label, [])] for label in (1, 0)
    )
    prior_odds = (sample.label_counts.get(1, 0) + 1) / (
        sample.label_counts.get(0, 0) + 1
    )
    prior = prior_odds / (1 + prior_odds)
    if not (good_texts and bad_texts):
        return QualityModel(
            Dictionaries(b"", b""), np.zeros(2), float(np.log(prior_odds)), prior
        )

    features, is_good = [], []
    for fold in range(FOLDS):
        train_sets = (
            [text for i, text in enumerate(texts) if i % FOLDS != fold]
            for texts in (good_texts, bad_texts)
        )
        holdout_good = good_texts[fold::FOLDS]
        holdout_bad = bad_texts[fold::FOLDS]
        features.append(
            _build_dictionaries(*train_sets, dictionary_bytes).features(
                holdout_good + holdout_bad
            )
        )
        is_good += [True] * len(holdout_good) + [False] * len(holdout_bad)
    slopes, intercept = fit_calibration(np.vstack(features), np.array(is_good))
    sample_odds = (len(good_texts) + 1) / (len(bad_texts) + 1)
    intercept += float(np.log(prior_odds / sample_odds))
    return QualityModel(
        _build_dictionaries(good_texts, bad_texts, dictionary_bytes),
        slopes,
        intercept,
        prior,
    )


def score_quality(
    docs_df: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each row's full ``text`` is good as ``output_col``, without a shuffle.

    Rows are scored independently, regardless of id, and identical texts get the same score. Null and empty texts
    get the model's prior. An existing ``output_col`` column is replaced and other columns are preserved.
    Empty input returns an empty DataFrame.
    """
    score_udf = sliced_udf(
        lambda texts: pa.array(model.scores(encode_utf8(texts).to_pylist())), "double"
    )
    return docs_df.withColumn(output_col, score_udf("text"))


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(
                len(compress(block)) - FRAME_BYTES for block in _split_into_blocks(text)
            )
            for text in texts
        ]
    )


def _build_dictionaries(
    good_texts: Sequence[bytes], bad_texts: Sequence[bytes], max_bytes: int
) -> Dictionaries:
    """Train both dictionaries with a target size based on the smaller class, so size does not bias the comparison."""
    min_class_bytes = min(sum(map(len, good_texts)), sum(map(len, bad_texts)))
    size = max(MIN_DICTIONARY_BYTES, min(max_bytes, min_class_bytes // 4))
    return Dictionaries(
        _build_dictionary(good_texts, size), _build_dictionary(bad_texts, size)
    )


def _build_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    try:
        return zstandard.train_dictionary(
            size, blocks, k=SEGMENT_BYTES, d=8, level=COMPRESSION_LEVEL, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks, so fall back to using the text as a raw content dictionary.
        return b"\n".join(texts)[-size:]
