"""Encode batches of texts as token ids, packed as little-endian 32-bit integers."""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterledger.llm.arrays import (
    build_binary_column,
    flatten_bytes,
    lengths_to_offsets,
)

# Latin and Cyrillic letters whose normalization does not depend on adjacent characters.
_LETTER_RANGES = ["AZ", "az", "ÀÖ", "Øö", "øÿ", "Ѐџ"]
_LETTERS = "".join(
    chr(code) for a, b in _LETTER_RANGES for code in range(ord(a), ord(b) + 1)
)

# Punctuation that cannot start a contraction or a special token.
_PUNCTUATION = '!"#$%&()*+,./:;=?@_~-'

_PROBE_TEXT = f"{_LETTERS}, It's\n  42!! Two words."
_WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL, _TEXTS_PER_CALL = 256, 32


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> list[bytes]:
    """Return the token ids of each text, without adding special tokens."""
    return [
        np.array(encoding.ids, "<u4").tobytes()
        for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


class WordEncoder:
    """Equivalent to :func:`encode_texts`, but caches the token ids of each distinct word.

    Requires a tokenizer that lowercases, discards whitespace and splits punctuation from words.
    Alphabetic words need no further pre-tokenization and go directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        """Check that cached and direct encoding agree on a probe text covering the requirements."""
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return False
        expected = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        return cls(tokenizer).encode(pa.array([_PROBE_TEXT])) == [
            np.array(expected, "<u4").tobytes()
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._with_marks(words.dictionary).take(words.indices)
        )
        text_offsets = word_offsets[word_lists.offsets.to_numpy()].tolist()
        return [
            ids[start:end].tobytes()
            for start, end in zip(text_offsets, text_offsets[1:])
        ]

    def _as_the_model_sees(self, letter: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(letter)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    def _with_marks(self, words: pa.Array) -> pa.Array:
        has_alpha_stem = pc.match_substring_regex(
            words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            has_alpha_stem, pc.ascii_rtrim(pc.utf8_lower(words), _PUNCTUATION), words
        )
        punctuation = pc.if_else(has_alpha_stem, pc.utf8_ltrim(words, _LETTERS), "")
        ids = self._looked_up(stems, punctuation)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _looked_up(self, *words: pa.Array) -> pa.Array:
        n_cached = min(len(self._words), _WORD_CACHE_SIZE)
        # Dictionary encoding preserves first-occurrence order, so cached words come first.
        dict_array = pa.concat_arrays(
            [self._words[:n_cached], *words]
        ).dictionary_encode()
        self._words, new_words = dict_array.dictionary, dict_array.dictionary[n_cached:]
        is_alpha = pc.match_substring_regex(new_words, f"^[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        alpha_ids = self._plain(new_words.filter(is_alpha))
        other_ids = self._others(new_words.filter(~is_alpha))
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )
        new_ids = pa.concat_arrays([alpha_ids, other_ids]).take(indices)
        self._ids = pa.concat_arrays([self._ids[:n_cached], new_ids])
        return self._ids.take(dict_array.indices[n_cached:])

    def _plain(self, words: pa.Array) -> pa.Array:
        normalized_words = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spelling)
            .split()
        )
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, normalized_words):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return build_binary_column(np.array(ids, "<u4"), np.array(offsets))

    def _others(self, words: pa.Array) -> pa.Array:
        ids, counts = [], []
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return build_binary_column(
            np.array(ids, "<u4"), lengths_to_offsets(np.array(counts, int))
        )
