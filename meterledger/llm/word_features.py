"""Hashed word and character n-gram features for text classification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from meterledger.llm import arrays

NGRAM_LENGTHS = (4, 5, 6, 7)

# Cap on a feature's count per text when measuring its association with the label.
_MAX_COUNT = 3
_MIN_DOC_FREQUENCY = 3
_FILTER_BITS = 20


class Words:
    """Tokenized texts with hashed features for each distinct word.

    ``tokens`` holds the word id of every token, and text ``t`` spans ``offsets[t]`` to
    ``offsets[t + 1]``. ``whole`` holds one hash per distinct word. ``grams`` holds the hashes of
    the character n-grams, which include word boundaries, and ``gram_words`` their word ids.
    """

    def __init__(self, texts: pa.Array) -> None:
        code_points, text_offsets = arrays.to_word_code_points(texts, "LMN")
        starts, lengths = arrays.find_true_runs(code_points != 0)
        hashes = arrays.hash_spans(code_points.view(np.uint8), 4 * starts, 4 * lengths)
        encoded = pa.array(hashes).dictionary_encode()
        self.whole = encoded.dictionary.to_numpy()
        self.tokens = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(starts, text_offsets)

        token_by_word = np.empty(len(self.whole), np.int64)
        token_by_word[self.tokens] = np.arange(len(self.tokens))
        padded_lengths = lengths[token_by_word] + 2
        chars = code_points[
            arrays.concat_ranges(starts[token_by_word] - 1, padded_lengths)
        ]
        word_ids = arrays.segment_ids(padded_lengths)
        ngram_starts = [
            np.flatnonzero(word_ids[: 1 - n] == word_ids[n - 1 :])
            for n in NGRAM_LENGTHS
        ]
        ngram_hashes = [
            arrays.rolling_hashes(chars, n)[idx]
            for n, idx in zip(NGRAM_LENGTHS, ngram_starts)
        ]
        self.grams = np.concatenate(ngram_hashes)
        self.gram_words = word_ids[np.concatenate(ngram_starts)]

    def by_text(
        self, features: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return distinct features, their counts (capped per text) and document frequencies."""
        unique_features, feature_ids = np.unique(features, return_inverse=True)
        feature_ids = feature_ids[np.argsort(word_ids)]
        word_counts = np.bincount(word_ids, minlength=len(self.whole))
        token_counts = word_counts[self.tokens]
        occurrences = feature_ids[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(word_counts)[self.tokens], token_counts
            )
        ]
        pairs = np.sort(
            occurrences << 32
            | np.repeat(arrays.segment_ids(np.diff(self.offsets)), token_counts)
        )
        run_starts, run_lengths = arrays.runs(pairs)
        run_feature_ids = pairs[run_starts] >> 32
        capped_counts = np.bincount(
            run_feature_ids, np.minimum(run_lengths, _MAX_COUNT), len(unique_features)
        )
        return (
            unique_features,
            capped_counts,
            np.bincount(run_feature_ids, minlength=len(unique_features)),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The sorted ``hashes`` of the features that have an embedding, and their ``leanings``.

    ``leanings`` holds the log ratio of each feature's frequency under label 1 versus label 0.
    """

    hashes: np.ndarray
    leanings: np.ndarray

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the in-vocabulary ``features`` and their vocabulary ids."""
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[self.hashes >> 64 - _FILTER_BITS] = True
        positions = np.flatnonzero(
            prefix_filter[(features >> 64 - _FILTER_BITS).view(np.int64)]
        )
        vocab_ids = np.searchsorted(self.hashes, features[positions]) % max(
            len(self.hashes), 1
        )
        is_known = self.hashes[vocab_ids] == features[positions]
        return positions[is_known], vocab_ids[is_known]


class FeatureCounts:
    """Accumulator for per-label feature counts and document frequencies."""

    def __init__(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._counts = np.empty((3, 0))

    def add(
        self, label: int, hashes: np.ndarray, counts: np.ndarray, doc_freqs: np.ndarray
    ) -> None:
        """Merge in the output of :meth:`Words.by_text` for texts with the given label."""
        self._hashes, feature_ids = np.unique(
            np.append(self._hashes, hashes), return_inverse=True
        )
        combined = np.hstack(
            [self._counts, [counts * (1 - label), counts * label, doc_freqs]]
        )
        self._counts = np.array(
            [np.bincount(feature_ids, row, len(self._hashes)) for row in combined]
        )

    def vocabulary(
        self, n_predictive: int, n_frequent: int, min_g_stat: float
    ) -> Vocabulary:
        """Select the most predictive features by G-test, plus the most frequent ones for context.

        Giving every feature an embedding would let the network overfit a small sample.
        """
        counts = self._counts[:2]
        doc_freqs = self._counts[2]
        class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        expected = class_priors * counts.sum(axis=0)
        g_stats = 2 * (counts * np.log(np.maximum(counts, 1e-9) / expected)).sum(axis=0)
        rates = (counts + 2 * class_priors) / class_priors
        log_ratios = np.log(rates[1] / rates[0])
        g_stats[(doc_freqs < _MIN_DOC_FREQUENCY) | (log_ratios < 0)] = 0
        most_predictive = np.argsort(-g_stats, kind="stable")[:n_predictive]
        most_frequent = np.argsort(-doc_freqs, kind="stable")[:n_frequent]
        selected = np.union1d(
            most_predictive[g_stats[most_predictive] >= min_g_stat], most_frequent
        )
        return Vocabulary(
            self._hashes[selected], log_ratios[selected].astype(np.float32)
        )
