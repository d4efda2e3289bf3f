"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit of the code splits the languages into two classes. One naive Bayes
classifier over hashed byte n-grams predicts each bit. Decoding is loss-weighted, following Escalera, Pujol and
Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes" (2010): each bit's loss is weighted by
its classifier's reliability for the language, and the codeword with the lowest total loss is selected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmart.llm.batches import (
    get_byte_buffers,
    get_lengths,
    lengths_to_offsets,
    sliced_udf,
    slice_by_size,
    unique_column_name,
)
from deskmart.llm.fitting import fit_calibration, sample_texts

UNDETERMINED = "und"
MAX_GRAM_BYTES = 5
BUCKET_BITS = 18
# Zero-weight sentinel bucket for positions with no valid n-gram.
NO_GRAM = 2**BUCKET_BITS
# Smoothing probability added to the observed frequency of every bucket in every language.
PROBABILITY_FLOOR = 0.5 / 2**BUCKET_BITS
# Pseudocount added to a text's n-gram count to reduce confidence on very short texts.
SMOOTHING_GRAMS = 20
MAX_CODE_BITS = 31
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
OUTPUT_COLUMN_TYPES = {
    "lang_pred": "string",
    "score": "double",
    "bit_errors": "int",
    "ambiguous": "boolean",
}


class HashedNgrams:
    """Hashed n-grams for a batch of texts, taken from lowercased runs of letters. Each distinct word is hashed once."""

    def __init__(self, texts: pa.Array) -> None:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        encoded = words.flatten().dictionary_encode()
        normalized_vocab = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\p{L}\p{M}]+", " "
        )
        data, offsets = get_byte_buffers(
            pc.binary_join_element_wise(
                " ", pc.ascii_trim(normalized_vocab, " "), " ", ""
            )
        )
        self._words = encoded.indices.to_numpy().astype(np.intp)
        self._text_starts = lengths_to_offsets(get_lengths(words))[:-1]
        self._word_starts = offsets[:-1]
        self._word_sizes = np.diff(offsets)

        remaining_bytes = np.repeat(offsets[1:], self._word_sizes) - np.arange(
            len(data)
        )
        padded = np.pad(data, (0, MAX_GRAM_BYTES))
        ngrams = np.zeros(len(data), np.uint64)
        has_letter = np.zeros(len(data), bool)
        self._buckets = np.empty((MAX_GRAM_BYTES, len(data)), np.intp)
        for shift in range(MAX_GRAM_BYTES):
            next_bytes = padded[shift : shift + len(data)]
            ngrams = ngrams << np.uint64(8) | next_bytes
            has_letter = has_letter | (next_bytes != ord(" "))
            hashed = ngrams * HASH_MULTIPLIER >> np.uint64(64 - BUCKET_BITS)
            self._buckets[shift] = np.where(
                has_letter & (remaining_bytes > shift), hashed, NO_GRAM
            )

    def counts(self) -> np.ndarray:
        """Return the n-gram count per bucket across all texts."""
        word_counts = np.repeat(np.bincount(self._words), self._word_sizes)
        return sum(
            np.bincount(buckets, word_counts, NO_GRAM + 1) for buckets in self._buckets
        )[:NO_GRAM]

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Return the smoothed mean n-gram weight for each text and each row of ``weights``."""
        sums = np.empty((len(self._text_starts), len(weights)))
        for bit, bit_weights in enumerate(weights):
            sums[:, bit] = self._per_text(bit_weights[self._buckets].sum(axis=0))
        return (
            sums
            / (
                self._per_text((self._buckets != NO_GRAM).sum(axis=0)) + SMOOTHING_GRAMS
            )[:, None]
        )

    def _per_text(self, byte_values: np.ndarray) -> np.ndarray:
        word_sums = np.add.reduceat(byte_values.astype(np.float64), self._word_starts)
        return np.add.reduceat(word_sums[self._words], self._text_starts)


@dataclass(frozen=True)
class LanguageModel:
    """Language codewords and one binary classifier per bit.

    Attributes:
        code: one row of +1 and -1 per language.
        weights: one row of log-likelihood ratios per bit, with a column per bucket.
        slopes, intercepts: calibration parameters that map each bit's mean weight to log-odds.
        reliability: the decoding weight of each bit for each language, with the same shape as ``code``.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    slopes: np.ndarray
    intercepts: np.ndarray
    reliability: np.ndarray

    def decode(self, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest codeword's index, probability and bit error count for each row of ``log_odds``."""
        pos_weights = self.reliability * (self.code > 0)
        neg_weights = self.reliability * (self.code < 0)
        losses = np.round(
            np.logaddexp(0, -log_odds) @ pos_weights.T
            + np.logaddexp(0, log_odds) @ neg_weights.T,
            12,
        )
        nearest = losses.argmin(axis=1)
        # Two codewords differ in about half their bits, so their log-odds is twice the difference in mean loss.
        scores = 1 / np.exp(2 * (losses.min(axis=1, keepdims=True) - losses)).sum(
            axis=1
        )
        return nearest, scores, (log_odds * self.code[nearest] <= 0).sum(axis=1)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language, using an exhaustive code if it fits and Hadamard matrix columns otherwise."""
    rows = np.arange(n_languages)[:, None]
    n_splits = 2 ** max(n_languages - 1, 0) - 1
    if n_splits <= MAX_CODE_BITS:
        return 2 * (np.arange(1, n_splits + 1) >> rows & 1) - 1
    shuffled = np.random.default_rng(0).permutation(
        np.arange(1, 1 << (n_languages - 1).bit_length())
    )
    # Put the power-of-two columns first, because they are enough to make every codeword unique.
    columns = shuffled[np.argsort(np.bitwise_count(shuffled) > 1, kind="stable")][
        :MAX_CODE_BITS
    ]
    return 2 * (np.bitwise_count(rows & columns) % 2).astype(np.int64) - 1


def fit_language_model(
    docs: DataFrame, sample_rows: int = 6000, sample_bytes: int = 24 * 1024**2
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    Collects at most ``sample_rows`` full texts and ``sample_bytes`` bytes, split evenly across languages; increase
    both when there are many languages. Rows with a null id, a null language or no text are ignored, and duplicate
    texts count once.
    """
    sample = sample_texts(
        docs,
        docs.select("doc_id", F.col("lang").alias("label")),
        sample_rows,
        sample_bytes,
    )
    languages = list(sample.texts)
    code = build_codewords(len(sample.texts))
    texts_by_lang = [pa.array(sample.texts[language]) for language in languages]
    n_bits = code.shape[1]
    weights, (slopes, intercepts) = np.zeros(
        (n_bits, NO_GRAM + 1), np.float32
    ), np.zeros((2, n_bits))
    if not n_bits:
        return LanguageModel(
            languages, code, weights, slopes, intercepts, np.zeros(code.shape)
        )

    likelihoods = np.full((2, n_bits, NO_GRAM), PROBABILITY_FLOOR, np.float32)
    for codeword, texts in zip(code, texts_by_lang):
        counts = sum(
            HashedNgrams(texts[rows]).counts() for rows in slice_by_size(texts)
        )
        frequencies = counts / max(counts.sum(), 1)
        class_sizes = (code == codeword).sum(axis=0)
        likelihoods[(codeword > 0).astype(int), np.arange(n_bits)] += (
            frequencies / class_sizes[:, None]
        )
    weights[:, :NO_GRAM] = np.log(likelihoods[1] / likelihoods[0])

    means = [
        np.vstack(
            [HashedNgrams(texts[rows]).means(weights) for rows in slice_by_size(texts)]
        )
        for texts in texts_by_lang
    ]
    all_means = np.vstack(means)
    true_bits = np.repeat(code, [len(texts) for texts in texts_by_lang], axis=0) > 0
    for bit in range(n_bits):
        (slopes[bit],), intercepts[bit] = fit_calibration(
            all_means[:, [bit]], true_bits[:, bit]
        )
    correct_masks = [
        (lang_means * slopes + intercepts) * codeword > 0
        for codeword, lang_means in zip(code, means)
    ]
    n_correct = np.array([is_correct.sum(axis=0) + 1 for is_correct in correct_masks])
    return LanguageModel(
        languages,
        code,
        weights,
        slopes,
        intercepts,
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Predict the language of each full ``text`` without a shuffle.

    Adds ``lang_pred``; ``score``, its probability; ``bit_errors``, the number of predicted bits corrected during
    decoding; and ``ambiguous``, whether the score is below ``min_score``. Existing columns with these names are
    overwritten, and all others are preserved.

    Texts that are null or contain no letters get ``und`` with score 0 and are marked ambiguous, as are all texts
    if the model has no languages. Ties are broken alphabetically. Rows are scored independently, regardless of
    their ids or duplicates. Empty input produces empty output.
    """
    labels = np.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        nearest = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        bit_errors = np.zeros(len(texts), np.int32)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        if model.languages and has_letter.any():
            log_odds = (
                HashedNgrams(texts.filter(has_letter)).means(model.weights)
                * model.slopes
                + model.intercepts
            )
            nearest[has_letter], scores[has_letter], bit_errors[has_letter] = (
                model.decode(log_odds)
            )
        return pa.StructArray.from_arrays(
            [labels[nearest], scores, bit_errors, scores < min_score],
            list(OUTPUT_COLUMN_TYPES),
        )

    prediction_col = unique_column_name(docs, "outcome")
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in OUTPUT_COLUMN_TYPES.items()
    )
    predictions = docs.withColumn(
        prediction_col,
        sliced_udf(predict_batch, f"struct<{fields}>")(F.make_valid_utf8("text")),
    )
    return predictions.withColumns(
        {name: F.col(prediction_col)[name] for name in OUTPUT_COLUMN_TYPES}
    ).drop(prediction_col)
