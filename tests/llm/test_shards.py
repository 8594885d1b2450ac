"""Tests for cross-shard key frequencies, checked against an in-memory count."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from meterledger.llm import arrays, prefixes
from meterledger.llm.shards import SHARDS_PER_BAND, ShardedCorpus
from tests.llm.samples import corpus, generate_text
from tests.samples import collect_sorted_tuples


@pytest.mark.parametrize("shards_per_band", [3, 8, SHARDS_PER_BAND])
def test_each_shard_receives_global_document_frequencies(spark, shards_per_band):
    def get_word_hashes(shard):
        return prefixes.build_shingle_sets(shard, 1)[0]

    def lookup_frequencies(shard, frequencies):
        hashes, offsets = prefixes.build_shingle_sets(shard, 1)
        doc_ids = shard["doc_id"].take(arrays.segment_ids(offsets[1:] - offsets[:-1]))
        return pa.table({"doc_id": doc_ids, "holders": frequencies(hashes)})

    rng = Random(30)
    texts = {
        doc_id: f"everywhere {generate_text(rng, 12)}" for doc_id in range(150)
    } | {-1: None}
    word_sets = {doc_id: set((text or "").split()) for doc_id, text in texts.items()}
    counts = Counter(word for words in word_sets.values() for word in words)

    shards = ShardedCorpus(corpus(spark, texts.items()), 1_000, shards_per_band)
    result_df = shards.map_with_frequencies(
        get_word_hashes, 6, lookup_frequencies, "doc_id long, holders long"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (doc_id, counts[word]) for doc_id in word_sets for word in word_sets[doc_id]
    )


def test_rejects_single_shard_band(spark):
    with pytest.raises(ValueError, match="two shards"):
        ShardedCorpus(corpus(spark, []), 1_000, shards_per_band=1)
