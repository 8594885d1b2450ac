"""Tests for closed syncmers and syncmer-based document fingerprints."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterledger.llm import arrays, syncmers
from meterledger.llm.syncmers import Anchors, K, S
from tests.llm.samples import corpus, generate_text
from tests.samples import collect_sorted_tuples

TEXT = generate_text(Random(10), 400, "east") + "🙂"
OTHER = generate_text(Random(11), 400, "east")


@pytest.mark.parametrize("text", [TEXT, "ab" * 50], ids=["prose", "periodic"])
def test_anchors_are_kmers_with_minimum_smer_at_either_end(text):
    smer_hashes = arrays.rolling_hashes(
        np.array([ord(char) + 1 for char in text], np.uint32), S
    ).tolist()
    windows = [smer_hashes[pos : pos + K - S + 1] for pos in range(len(text) - K + 1)]
    expected = [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    assert Anchors.of(text).positions.tolist() == expected
    assert np.diff(expected).max() <= K - S


def test_anchors_are_context_independent():
    standalone = Anchors.of(TEXT)
    embedded = Anchors.of(OTHER + TEXT + OTHER)
    assert set(zip(standalone.hashes, standalone.positions + len(OTHER))) <= set(
        zip(*embedded)
    )


def test_similarity_is_fraction_of_shared_passages():
    half = len(TEXT) // 2
    texts = [
        TEXT,
        TEXT[half:] + TEXT[:half],
        TEXT[:half] + OTHER[:half],
        OTHER,
        "short",
        "",
    ]
    similarities = [Anchors.of(TEXT).likeness(Anchors.of(text)) for text in texts]
    assert similarities == [
        1,
        pytest.approx(1, abs=0.05),
        pytest.approx(0.5, abs=0.05),
        0,
        0,
        0,
    ]
    assert Anchors.of("short").likeness(Anchors.of("shore")) == 0


def test_edge_case_fingerprints_decode_to_anchors(spark):
    rows = [(None, "x"), (1, None), (2, ""), (3, TEXT), (3, TEXT), (4, OTHER * 200)]
    documents_df = corpus(spark, rows).withColumn(
        "twin", F.when(F.col("doc_id") > 2, TEXT)
    )
    actual = collect_sorted_tuples(
        syncmers.fingerprint_documents(documents_df, ["twin"])
    )
    assert [row[-1] for row in actual] == [0, 1, 1, 1, 1, 0]
    assert [row[:2] for row in actual] == [
        (i, Anchors.of(text or "").encode()) for i, text in rows
    ]
    decoded = {
        (doc_id, position, anchor)
        for doc_id, fingerprint, *_ in actual
        for anchor, position in zip(*Anchors.decode(fingerprint))
    }
    assert (
        set(collect_sorted_tuples(syncmers.build_anchor_table(documents_df))) == decoded
    )
