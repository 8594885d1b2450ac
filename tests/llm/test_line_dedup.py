"""Test line deduplication against a brute-force implementation."""

from random import Random
from string import whitespace

from meterledger.llm import line_dedup
from tests.llm.samples import CONFLICTING_COLUMNS, corpus
from tests.plans import get_physical_plan
from tests.samples import collect_sorted_tuples

MENU = "Home | About | Contact"


def brute_force_dedup_lines(texts: dict[int, str]) -> dict[int, str]:
    first_doc_by_line, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines = [
            (line, line.strip(whitespace).encode().lower()) for line in text.split("\n")
        ]
        deduplicated[doc_id] = "\n".join(
            line
            for line, key in lines
            if len(key.decode()) < 10
            or first_doc_by_line.setdefault(key, doc_id) == doc_id
        )
    return deduplicated


def test_keeps_duplicate_line_only_in_first_document(spark):
    rng = Random(1)
    lines = [
        MENU,
        f" {MENU.upper()}\r",
        f" {MENU}",
        "Éléphant rose",
        "éléphant rose",
        "",
        " ",
    ]
    lines += ["ééééééééé", "🙂" * 10, *(f"line number {n}" for n in range(150))]
    texts = {
        doc_id: "\n".join(rng.choices(lines, [30] * 9 + [1] * 150, k=rng.randrange(12)))
        for doc_id in rng.sample(range(-500, 500), 200)
    }
    texts[1000] = "\n".join(f"{MENU}\nonly here {n}" for n in range(20_000))
    deduplicated_df = line_dedup.drop_duplicate_lines(corpus(spark, texts.items()))
    assert dict(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text")
    ) == brute_force_dedup_lines(texts)
    assert "Python" not in get_physical_plan(deduplicated_df)


def test_keep_bitmap_run_length_encodes_retained_lines(spark):
    documents_df = corpus(
        spark, [(1, f"{MENU}\n{MENU}"), (2, f"a\nb\n{MENU}\n{MENU}\nc"), (3, MENU)]
    )
    bitmaps = line_dedup.build_keep_bitmaps(documents_df).orderBy("doc_id").collect()
    assert [row.keep for row in bitmaps] == [[(0, 2)], [(0, 2), (4, 1)], []]


def test_preserves_nulls_repeated_ids_and_extra_columns(spark):
    rows = [(None, MENU), (1, None), (2, ""), (3, MENU), (3, MENU), (3, f"x\n{MENU}")]
    documents_df = corpus(spark, [*rows, (4, f"{MENU}\nx"), (4, f"y\n{MENU}")])
    expected = [(*row, *CONFLICTING_COLUMNS) for row in [*rows, (4, "x"), (4, "y")]]
    assert (
        collect_sorted_tuples(line_dedup.drop_duplicate_lines(documents_df)) == expected
    )
