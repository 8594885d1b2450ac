"""Language identification using hyperdimensional profiles of character trigrams.

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product
of its letter vectors, each rotated by its position, so distinct trigrams are nearly orthogonal. A
text vector is the sum of its trigram vectors, and a language profile is the sum of its text
vectors. The predicted language is the one with the highest cosine similarity (Joshi, Halseth and
Kanerva, "Language geometry using random indexing", 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm import arrays
from meterledger.llm.corpus import ROW_KEY, text_hash, select_id_and_text, text_or_empty
from meterledger.sources.scratch import materialize

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000

# Unrelated vectors have a cosine similarity of about 1 / sqrt(DIMENSIONS), or 0.022.
MIN_SCORE = 0.05

_NGRAM_SIZE = 3
_NGRAMS_PER_MATMUL = 256
_CHUNK_BYTES = 512 << 10


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained ``languages`` in ascending order, with one row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_profiles(examples: DataFrame) -> LanguageProfiles:
    """Train one profile per ``lang`` by summing its ``text`` vectors, skipping null labels.

    Each task emits one partial sum per language, regardless of label skew. The sums are integers,
    so aggregation order does not matter. More than :data:`MAX_LANGUAGES` languages is an error.
    """
    labelled = examples.select("lang", text_or_empty().alias("text")).filter(
        "lang IS NOT NULL"
    )
    partial_sums = labelled.mapInArrow(
        _sum_vectors_by_language, "lang string, vector array<long>"
    )
    dimension_sums = (
        partial_sums.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    sorted_sums = F.sort_array(
        F.collect_list(F.struct("pos", F.col("sum(col)").alias("total")))
    )
    vectors = dimension_sums.groupBy("lang").agg(sorted_sums["total"])
    language_vectors = sorted(
        row for row in vectors.limit(MAX_LANGUAGES + 1).collect() if any(row[1])
    )
    _check_language_count(language_vectors)
    prototypes = np.array([vector for _, vector in language_vectors], float).reshape(
        -1, DIMENSIONS
    )
    return LanguageProfiles(
        [language for language, _ in language_vectors], _normalize_rows(prototypes)
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``text_hash``, ``lang_pred`` and ``score``.

    ``score`` is the cosine similarity, floored at 0. The prediction depends only on the text, which
    is not truncated. Null texts and texts without letters get ``und`` with a score of 0, as do all
    texts if ``profiles`` is empty. Ties go to the first language. Null and duplicate ids pass
    through, and empty input produces an empty result.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*profiles.languages, UNDETERMINED])
        for chunk in arrays.iter_chunks(batches, _CHUNK_BYTES):
            vectors = sum_text_vectors(chunk["text"], np.arange(len(chunk)))
            similarities = _normalize_rows(vectors) @ profiles.prototypes.T
            has_letter = [
                any(map(str.isalpha, text)) for text in chunk["text"].to_pylist()
            ]
            best_indices = np.column_stack(
                [similarities, np.where(has_letter, -np.inf, np.inf)]
            ).argmax(axis=1)
            score = np.round(similarities.max(axis=1, initial=0.0), 9) * has_letter
            keys = {name: chunk[name] for name in ROW_KEY}
            yield pa.record_batch(
                {**keys, "lang_pred": labels.take(best_indices), "score": score}
            )

    schema = "doc_id long, text_hash long, lang_pred string, score double"
    return (
        select_id_and_text(documents)
        .select("*", text_hash())
        .mapInArrow(predict_batches, schema)
    )


def drop_unidentified(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop rows whose text matches none of the trained languages, preserving the schema.

    Null texts and texts without letters are always dropped. If ``profiles`` is empty, there is
    nothing to score against, so all other rows are kept.
    """
    if not profiles.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(documents, profiles)
    unidentified = predictions.filter(
        (F.col("score") < min_score) | (F.col("lang_pred") == UNDETERMINED)
    )
    # The prediction depends only on the text, so its hash is a sufficient join key.
    rejected_hashes = materialize(unidentified.select("text_hash").distinct())
    return documents.join(
        rejected_hashes,
        F.xxhash64(text_or_empty()) == rejected_hashes["text_hash"],
        "left_anti",
    )


def sum_text_vectors(texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``g`` is the sum of the vectors of the texts with group id ``g``.

    Term frequency is log-scaled: a trigram's weight grows by one each time its count in a text
    doubles, so that common words and repeated phrases do not dominate.
    """
    code_points, offsets = arrays.to_word_code_points(texts, "LM")
    is_used = np.zeros(code_points.max() + 1, bool)
    is_used[code_points] = True
    alphabet = np.flatnonzero(is_used)
    symbols = np.cumsum(is_used, dtype=np.uint32).take(code_points) - 1
    trigrams, text_ids, counts = _count_trigrams(symbols, offsets, len(alphabet))
    starts, doc_frequencies = arrays.runs(trigrams)
    n_groups = group_ids.max() + 1
    n_trigrams = len(starts)
    flat_indices = arrays.segment_ids(doc_frequencies) * n_groups + group_ids[text_ids]
    weights = np.bincount(
        flat_indices, np.frexp(counts)[1], n_groups * n_trigrams
    ).reshape(n_trigrams, n_groups)
    letter_ids = np.unravel_index(
        trigrams[starts].astype(np.int64), [len(alphabet)] * _NGRAM_SIZE
    )[::-1]
    rotated = [
        np.roll(letter_bit_vectors(alphabet), position, axis=1)
        for position in range(_NGRAM_SIZE)
    ]
    set_bits = np.zeros((n_groups, DIMENSIONS), np.float32)
    for batch_start in range(0, n_trigrams, _NGRAMS_PER_MATMUL):
        batch_slice = slice(batch_start, batch_start + _NGRAMS_PER_MATMUL)
        # A set bit encodes -1, so the element-wise product of vectors is the XOR of their bits.
        packed_bits = np.bitwise_xor.reduce(
            [bits[ids[batch_slice]] for bits, ids in zip(rotated, letter_ids)]
        )
        bits = np.unpackbits(packed_bits.view(np.uint8), axis=1)
        set_bits += weights[batch_slice].astype(np.float32).T @ bits.astype(np.float32)
    return weights.sum(axis=0)[:, None] - 2.0 * set_bits


def letter_bit_vectors(code_points: np.ndarray) -> np.ndarray:
    """Hash each code point to a bit vector, avoiding a shared lookup table or fixed alphabet."""
    n_words = DIMENSIONS // 64
    counters = code_points[:, None] * n_words + np.arange(1, n_words + 1)
    return arrays.mix64(counters.astype(np.uint64) * arrays.GOLDEN_RATIO_64)


def _count_trigrams(
    symbols: np.ndarray, offsets: np.ndarray, base: int
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of trigrams (encoded in ``base``), text indices and counts."""
    text_bits = len(offsets).bit_length()
    key_dtype = np.promote_types(
        np.min_scalar_type(base**_NGRAM_SIZE << text_bits), np.uint32
    )
    text_ids = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint32), np.diff(offsets))
    keys = (symbols[:-2].astype(key_dtype) * base + symbols[1:-1]) * base + symbols[2:]
    keys = np.sort((keys << text_bits | text_ids[:-2])[text_ids[:-2] == text_ids[2:]])
    starts, counts = arrays.runs(keys)
    return keys[starts] >> text_bits, keys[starts] & ((1 << text_bits) - 1), counts


def _sum_vectors_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for chunk in arrays.iter_chunks(batches, 2 * _CHUNK_BYTES):
        labels = chunk["lang"].dictionary_encode()
        vectors = sum_text_vectors(chunk["text"], labels.indices.to_numpy()).astype(
            np.int64
        )
        for language, vector in zip(labels.dictionary.to_pylist(), vectors):
            sums[language] = sums.get(language, 0) + vector
        _check_language_count(sums)
    if sums:
        yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})


def _check_language_count(languages: list | dict) -> None:
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)
