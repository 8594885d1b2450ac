"""Tests for the recurrent toxicity classifier and its training. All insults are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from meterledger.llm import recurrent, toxicity
from tests.llm.samples import corpus, generate_text, table, words
from tests.samples import collect_sorted_tuples


def generate_comment(rng: Random, is_toxic: bool) -> str:
    """Generate a comment. Insults get random suffixes, so only character features detect them."""
    tokens = words(rng, rng.randint(10, 150))
    for suffix in words(rng, 3 * is_toxic):
        tokens.insert(rng.randrange(len(tokens)), f"grumb{suffix}!")
    return " ".join(tokens)


def train_model(spark, rows, labels, **limits):
    labels_df = table(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    return toxicity.train_toxicity(corpus(spark, rows), labels_df, steps=60, **limits)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(14)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [(doc_id, generate_comment(rng, label)) for doc_id, label in labels]
    rows += [
        rows[0],
        (400, None),
        (401, "unlabelled"),
        (None, "no id"),
        (402, "long " * 50_000),
    ]
    labels += [(0, 0), (400, 1), (401, None), (None, 1), (402, 1), (999, 1)]
    return train_model(spark, rows, labels, max_documents=300, max_bytes=200_000)


@pytest.fixture
def network():
    rng = np.random.default_rng(15)
    weights = {k: v.astype(float) for k, v in recurrent.init_weights(3, 4, rng).items()}
    return weights, rng.normal(size=(6, 3, 3)), np.array([6, 4, 1])


def test_gradients_match_finite_differences(network):
    weights, inputs, _ = network
    d_logits = np.array([1.0, -2.0, 0.5])
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(*network, True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[k], gradients[k]) for k in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = recurrent.forward(*network).logits @ d_logits
            values[index] += 1e-7
            after = recurrent.forward(*network).logits @ d_logits
            assert gradient[index] == pytest.approx((after - before) / 1e-7, abs=1e-4)


def test_forward_ignores_padding(network):
    weights, inputs, lengths = network
    unpadded = recurrent.forward(weights, inputs[:4, 1:2], lengths[1:2])
    assert unpadded.logits[0] == pytest.approx(recurrent.forward(*network).logits[1])


def test_generalizes_to_unseen_insults(model):
    rng, labels = Random(16), np.arange(200) % 2 == 0
    scores, _ = model.scores(
        pa.array([generate_comment(rng, label) for label in labels.tolist()])
    )
    assert ((scores >= 0.5) == labels).mean() >= 0.97


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_text():
    rng = Random(22)
    benign_text = generate_text(rng, 200, "north")
    labels = np.array([0, 0, 1] * 80 + [1] * 120)
    texts = [generate_comment(rng, label) for label in labels[:240].tolist()]
    texts += [f"{benign_text} grumbla {i}" for i in range(120)]
    model = toxicity.fit(pa.array(texts), labels, toxic_share=0.3, steps=60)
    scores, _ = model.scores(pa.array([benign_text, generate_comment(rng, True)]))
    assert scores[0] < 0.5 <= scores[1]


def test_scores_every_window_of_every_row(spark, model):
    benign_text = generate_text(Random(17), 100_000)
    rows = [
        (None, "grumbzi grumbla"),
        (1, None),
        (2, "?!"),
        (3, benign_text),
        (3, benign_text),
    ]
    rows.append((4, f"{benign_text} grumbzi lami GRUMBLA"))
    actual = collect_sorted_tuples(toxicity.score_toxicity(corpus(spark, rows), model))
    assert [score >= 0.5 for _, score, _ in actual] == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert actual[1:3] == [(1, 0.0, 0), (2, 0.0, 0)]
    assert actual[-1][2] == 100_003 - toxicity.WINDOW


def test_predicts_non_toxic_when_trained_without_positive_examples(spark):
    model = train_model(spark, [(1, "lami"), (2, "core")], [(1, 0), (2, 0)])
    assert model.scores(pa.array(["anything", ""]))[0].tolist() == [0.125, 0.0]
