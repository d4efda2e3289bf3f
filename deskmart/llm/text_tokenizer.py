"""Apply a Hugging Face tokenizer to Arrow string arrays."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deskmart.llm.batches import get_byte_buffers
from deskmart.llm.token_cache import ID_TYPE, TokenCache, pack_token_ids

# Used to check whether encoding each word from ``pre_tokenize`` gives the same ids as encoding the full text.
PROBE_TEXT = (
    "It's  a test,\tin The\n\nend: 12 of 34 . Is it? Yes; it is!\r\nSo (it. is).. "
)
# Punctuation that does not start a contraction and rarely appears in special tokens.
PUNCTUATION = b'.,;:!?"#$%&()*+-/=@'
WORDS_PER_CALL = 64


class TextTokenizer:
    """Encode text with a Hugging Face tokenizer, without adding special tokens.

    If the tokenizer ignores case and whitespace and splits on punctuation, token ids are cached per distinct
    word. Otherwise, each text is encoded in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ends_word = _build_end_of_word_mask(self._tokenizer)
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = f"{PROBE_TEXT} {added_tokens} {added_tokens.title()}"
        ids_per_word = self._encode_each(
            pre_tokenize(pa.array([probe])).flatten()
        ).to_pylist()
        self._cache = (
            TokenCache()
            if b"".join(ids_per_word) == self._encode(probe).tobytes()
            else None
        )

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. ``texts`` must not contain nulls."""
        if self._cache:
            return self._cache.ids(pre_tokenize(texts), self._encode_words)
        return pa.array(
            [self._encode(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self._encode(word).tobytes() for word in words.to_pylist()], pa.binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word.

        Per-call overhead is comparable to encoding a word, so alphabetic words are batched when end-of-word
        tokens can recover their boundaries.
        """
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        if self._ends_word.any() and is_alpha.any():
            alpha_words = words.filter(is_alpha)
            batches = pa.ListArray.from_arrays(
                [*range(0, len(alpha_words), WORDS_PER_CALL), len(alpha_words)],
                alpha_words,
            )
            ids = np.concatenate(
                [
                    self._encode(text)
                    for text in pc.binary_join(batches, " ").to_pylist()
                ]
            )
            lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
            if len(lengths) == len(alpha_words):
                packed_ids = pa.concat_arrays(
                    [
                        self._encode_each(words.filter(~is_alpha)),
                        pack_token_ids(ids, lengths),
                    ]
                )
                return packed_ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))
        return self._encode_each(words)


def pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, lowercasing initial ASCII capitals and splitting off punctuation after ASCII letters."""
    data, offsets = get_byte_buffers(texts)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_initial = np.zeros(len(data), bool)
    # Require a following letter: a combining accent may compose with a lowercase letter but not its uppercase form.
    is_initial[1:-1] = (data[:-2] <= ord(" ")) & is_letter[1:-1] & is_letter[2:]
    after_letter_idx = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    punctuation_idx = after_letter_idx[
        np.isin(data[after_letter_idx], list(PUNCTUATION))
    ]
    normalized = np.insert(
        np.where(is_initial, lowercased, data), punctuation_idx, ord(" ")
    )
    offsets = (offsets + np.searchsorted(punctuation_idx, offsets)).astype(np.int32)
    return pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(
            len(texts), *map(pa.py_buffer, (offsets, normalized))
        )
    )


def _build_end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask of the token ids that end a word. All false unless the model marks every word ending."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix and tokenizer.model.unk_token is None:
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return ends_word
