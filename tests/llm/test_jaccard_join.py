"""Test the Jaccard similarity join and connected components against brute-force implementations."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from meterledger.llm import jaccard_join, prefixes
from meterledger.llm.components import connected_components
from tests.llm.samples import CONFLICTING_COLUMNS, corpus, table, words
from tests.samples import collect_sorted_tuples


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force_similar_pairs(
    shingle_sets: dict[int, set], percent: int
) -> dict[tuple[int, int], float]:
    sizes = {
        (a, b): (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    }
    return {
        pair: overlap / union
        for pair, (overlap, union) in sizes.items()
        if union and 100 * overlap >= percent * union
    }


def generate_near_duplicates(rng: Random, count: int) -> dict[int, str]:
    """Repeatedly mutate earlier texts, so many pairs are near any threshold and form chains."""
    documents = [words(rng, length) for length in (3, 7, 12, 40, 70, 120)]
    while len(documents) < count:
        variant = list(rng.choice(documents))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(variant) + 1)
            variant[position : position + rng.randrange(3)] = words(
                rng, rng.randrange(3)
            )
        documents.append(variant)
    return dict(zip(rng.sample(range(-count, count), count), map(" ".join, documents)))


@pytest.mark.parametrize(
    ("size", "percent"), [(1, 90), (2, 30), (3, 60), (5, 75), (5, 100)]
)
def test_adaptive_prefix_filter_preserves_components(size, percent):
    texts = generate_near_duplicates(Random(percent), 150)
    shard = pa.table({"doc_id": list(texts), "text": list(texts.values())})
    shingle_counts = Counter(prefixes.build_shingle_sets(shard, size)[0])
    profiles = prefixes.profiles(shard, np.vectorize(shingle_counts.get), size, percent)
    profiles = profiles.filter(profiles["reach"].to_numpy() > 0)
    profiles = profiles.append_column("component", profiles["doc_id"])
    for role in ("probes", "indexed"):
        profiles = profiles.append_column(role, pa.repeat(True, len(profiles)))
    links = prefixes.join_tile(profiles, percent).to_pydict()
    pairs = brute_force_similar_pairs(
        {doc_id: shingles(text, size) for doc_id, text in texts.items()}, percent
    )
    assert find_connected_components(
        texts, zip(links["left_id"], links["right_id"])
    ) == find_connected_components(texts, pairs)


def test_prefix_extends_only_over_low_frequency_shingles():
    assert prefixes.choose_prefix_level(np.array([9] * 60), reach=10) > 3
    assert (
        prefixes.choose_prefix_level(np.array([9] * 12 + [5_000] * 48), reach=10) == 3
    )
    assert (
        prefixes.choose_prefix_level(np.array([2] * 10 + [5_000] * 50), reach=10) == 1
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 5_000, "block_size": 4}])
def test_components_match_brute_force(spark, sizes):
    rng = Random(6)
    long_document = words(rng, 30_000)
    texts = generate_near_duplicates(rng, 200) | {
        1000: " ".join(long_document),
        1001: " ".join(long_document[:24_000]),
    }
    edge_cases = [
        None,
        "",
        " \t",
        "One  TWO",
        "one\vtwo",
        "É",
        "é",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts |= dict(enumerate(edge_cases, start=2000))
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    pairs = brute_force_similar_pairs(shingle_sets, 75)
    roots = find_connected_components(shingle_sets, pairs)
    exact_roots = find_connected_components(
        shingle_sets, (pair for pair in pairs if pairs[pair] == 1)
    )

    result = jaccard_join.similarity_join(corpus(spark, texts.items()), **sizes)
    assert collect_sorted_tuples(result.members) == [
        (k, len(shingle_sets[k]), roots[k], exact_roots[k])
        for k in sorted(shingle_sets)
    ]
    links = {
        (left, right): similarity for left, right, similarity in result.links.collect()
    }
    assert links.items() <= pairs.items() and len(links) < len(pairs) / 2


def test_every_link_option_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicates(Random(21), 90)
    min_id_by_set = {
        frozenset(shingles(texts[doc_id], 5)): doc_id
        for doc_id in sorted(texts, reverse=True)
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, 75
    )
    result = jaccard_join.similarity_join(
        corpus(spark, texts.items()), block_size=3, every_link=True
    )
    assert collect_sorted_tuples(result.links) == [
        (*pair, expected[pair]) for pair in sorted(expected)
    ]


def test_drops_near_duplicates_but_keeps_nulls_and_repeated_ids(spark):
    expected_rows = [
        (None, "same text"),
        (1, "same text"),
        (1, "same text"),
        (1, "z"),
        (2, None),
        (3, None),
    ]
    result_df = jaccard_join.drop_near_duplicates(
        corpus(spark, [*expected_rows, (4, "Same text")])
    )
    assert collect_sorted_tuples(result_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    ]


def test_components_span_many_tasks(spark):
    chain = Random(7).sample(range(60), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (70, 71),
        (71, 70),
    ]
    components_df = connected_components(
        table(spark, edges, a=pa.int64(), b=pa.int64()), edges_per_task=20
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
