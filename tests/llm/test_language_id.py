"""Test language identification on synthetic languages."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from meterledger.llm import language_id
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    corpus,
    generate_text,
    table,
)
from tests.samples import collect_sorted_tuples


def train_profiles(spark, examples):
    return language_id.train_language_profiles(
        table(spark, examples, lang=pa.string(), text=pa.string())
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(12)
    examples = [
        (language, generate_text(rng, 80, language))
        for language in [*SYLLABLES] * 5 + ["south"] * 60
    ]
    return train_profiles(
        spark, [*examples, (None, "unlabelled"), ("north", None), ("digits", "123")]
    )


def test_text_vector_is_weighted_sum_of_trigram_vectors():
    def encode_letter(letter: str, position: int) -> np.ndarray:
        bits = np.unpackbits(
            language_id.letter_bit_vectors(np.array([ord(letter)])).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * position)

    normalized = "\0banana\0ёж\0ana\0"
    expected = sum(
        count.bit_length()
        * encode_letter(a, 2)
        * encode_letter(b, 1)
        * encode_letter(c, 0)
        for (a, b, c), count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items()
    )
    vectors = language_id.sum_text_vectors(
        pa.array(["other", "Banana, 1 Ёж: ana", ""]), np.arange(3)
    )
    assert vectors[1].tolist() == expected.tolist() and not vectors[2].any()


def test_identifies_unseen_documents_using_full_text(spark, profiles):
    rng = Random(13)
    labels = [*SYLLABLES] * 30
    texts = [generate_text(rng, rng.randint(3, 40), language) for language in labels]
    texts.append(
        f"{generate_text(rng, 300, 'south')} {generate_text(rng, 200_000, 'north')}"
    )
    predictions_df = language_id.identify_languages(
        corpus(spark, enumerate(texts)), profiles
    )
    _, predictions, scores = zip(
        *collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert profiles.languages == sorted(SYLLABLES)
    assert list(predictions) == [*labels, "north"]
    assert language_id.MIN_SCORE < min(scores) <= max(scores) <= 1


def test_drops_documents_with_unidentified_language(spark, profiles):
    expected_rows = [(None, "lamita corezi"), (1, "skald fjord"), (1, "skald fjord")]
    documents_df = corpus(
        spark,
        [*expected_rows, (1, "12 + 3"), (2, None), (3, ""), (4, "καλή σας μέρα φίλε")],
    )
    predictions = collect_sorted_tuples(
        language_id.identify_languages(documents_df, profiles), "lang_pred", "score"
    )
    assert [row for row in predictions if row[0] == "und"] == [("und", 0.0)] * 3
    result_df = language_id.drop_unidentified(documents_df, profiles)
    assert collect_sorted_tuples(result_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    ]


@pytest.mark.parametrize(
    ("examples", "name"), [([], "und"), ([("b", "ab"), ("a", "ab")], "a")]
)
def test_handles_empty_profiles_and_tied_scores(spark, examples, name):
    documents_df = corpus(spark, [(1, "ab"), (2, "?")])
    trained_profiles = train_profiles(spark, examples)
    predictions_df = language_id.identify_languages(documents_df, trained_profiles)
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == [
        (1, name),
        (2, "und"),
    ]
    assert collect_sorted_tuples(
        language_id.drop_unidentified(documents_df, trained_profiles), "doc_id"
    ) == [(1,)]
