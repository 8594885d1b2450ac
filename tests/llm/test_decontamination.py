"""Test decontamination against a synthetic benchmark."""

from random import Random

import pyarrow as pa
import pytest

from meterledger.llm import decontamination
from meterledger.session import using
from tests.llm.samples import CONFLICTING_COLUMNS, corpus, generate_text, table, words
from tests.samples import collect_sorted_tuples

QUESTION_TEMPLATE = "{} walks {} to school and {} walks {} to the pool. How much further than {} does {} walk?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alma", "3 miles", "Boris", "5 miles", "Alma", "Boris"
)
PLAIN_TEXT = "The große Fluss carries more water in spring than all of its tributaries do together"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PLAIN_TEXT),
    (3, "which planet has most moons"),
    (4, "Yes or no?"),
    (5, "sum 12 7 30 5 21 9 44 8"),
    (6, None),
    (None, ""),
]

# Each case is a document text and its expected (item_id, reparameterised) matches.
CASES = [
    (
        f"{generate_text(Random(3), 60_000)} Exercise {ORIGINAL_QUESTION} Answer",
        [(1, False)],
    ),
    (ORIGINAL_QUESTION.upper().replace(" ", "!! "), [(1, False)]),
    (ORIGINAL_QUESTION.lower(), [(1, False)]),
    (
        QUESTION_TEMPLATE.format(
            "Kim Lee", "2.5 km", "Noor", "ten km", "Kim Lee", "Noor"
        ),
        [(1, True)],
    ),
    (QUESTION_TEMPLATE.format("Kim", "2 km", "Noor", "9 hours", "Pat", "Sam"), []),
    (QUESTION_TEMPLATE.format("Kim", "2 km", "Kim", "9 km", "Kim", "Kim"), []),
    (
        f"{PLAIN_TEXT.upper()}\nSo which planet has most moons?",
        [(2, False), (3, False)],
    ),
    ("It carries more water in spring than we need. Yes or no?", []),
    ("sum 1 2 3 4 5 6 7 8", []),
    ("sum 12 7 30 5 21 9 44 8", [(5, False)]),
    ("", []),
    (None, []),
]

# A broadcast limit large enough for the items' window hashes, but too small for their words.
HASH_ONLY_LIMIT = 4_000


@pytest.fixture(scope="module")
def items(spark):
    return table(spark, BENCHMARK_ITEMS, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("limit", [0, HASH_ONLY_LIMIT, decontamination.BROADCAST_BYTES])
def test_detects_copies_and_consistently_reparameterised_variants(spark, items, limit):
    documents_df = corpus(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)]
    )
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = decontamination.find_contamination(
            documents_df, items, broadcast_bytes=limit
        )
        assert collect_sorted_tuples(
            matches_df, "doc_id", "item_id", "reparameterised"
        ) == [
            (doc_id, *match)
            for doc_id, (_, matches) in enumerate(CASES)
            for match in matches
        ]


def test_handles_null_and_duplicate_ids_without_broadcast(spark, items):
    rows = [
        (None, PLAIN_TEXT),
        (None, None),
        (1, PLAIN_TEXT),
        (1, PLAIN_TEXT),
        (1, ORIGINAL_QUESTION),
        (2, "fine"),
    ]
    matches_df = decontamination.find_contamination(
        corpus(spark, rows), items, broadcast_bytes=0
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id", "coverage") == [
        (None, 2, 1),
        (1, 1, 1),
        (1, 2, 1),
    ]


@pytest.mark.parametrize(
    "options", [{"stock_uses": 2}, {}, {"stock_uses": 10_000}, {"broadcast_bytes": 0}]
)
def test_shared_prefix_counts_only_with_item_specific_words(spark, options):
    rng = Random(31)
    shared_prefix = "choose the best of the answers that are listed below"
    bodies = [words(rng, 30) for _ in range(40)]
    rows = [
        (item_id, " ".join([shared_prefix, *body]))
        for item_id, body in enumerate(bodies)
    ]
    benchmark_df = table(
        spark, [*rows, (40, shared_prefix[7:])], item_id=pa.int64(), text=pa.string()
    )
    texts = {
        None: " ".join([shared_prefix, *bodies[5][:3]]),
        1: " ".join([shared_prefix, *bodies[6][:2]]),
        2: " ".join([*bodies[7][-8:], "and", shared_prefix]),
        3: " ".join(bodies[8][:12]),
    }
    documents_df = corpus(spark, texts.items())
    matches_df = decontamination.find_contamination(
        documents_df, benchmark_df, **options
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id", "matched_words") == [
        (None, 5, 13),
        (None, 40, 9),
        (1, 40, 9),
        (2, 7, 18),
        (2, 40, 9),
    ]


def test_drops_only_contaminated_documents(spark, items):
    clean_rows = [(1, None), (2, "fine"), (2, "fine")]
    documents_df = corpus(
        spark, [*clean_rows, (3, PLAIN_TEXT), (3, "same id"), (None, PLAIN_TEXT)]
    )
    result_df = decontamination.drop_contaminated(documents_df, items)
    assert collect_sorted_tuples(result_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    ]
