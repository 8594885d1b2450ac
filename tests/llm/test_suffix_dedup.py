"""Tests for duplicate span removal, checked against a brute-force implementation."""

import re
from random import Random

import pytest

from meterledger.llm import suffix_dedup
from meterledger.llm.suffix_array import MAX_BYTES
from tests.llm.samples import corpus, generate_text


def brute_force_remove_repeats(texts: dict[int, str | None], width: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduplicated = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )
        result.append((doc_id, len(data), spans, deduplicated))
    return result


def run_suffix_dedup(spark, rows, *sizes: int) -> list[tuple]:
    return sorted(
        suffix_dedup.remove_duplicate_spans(corpus(spark, rows), *sizes).collect()
    )


@pytest.mark.parametrize(
    "sizes", [(100,), (100, 3_000), (100, 3_000, 2), (9, 500, 3), (1, 9_000)]
)
def test_matches_brute_force_regardless_of_sharding(spark, sizes):
    rng = Random(8)
    passages = [generate_text(rng, count, "east") for count in (5, 8, 9, 30, 90)]
    passages += [
        "x" * 99,
        "ab" * 300,
        "\0" * 101,
        "".join(f"{n:04}{'=' * 40}" for n in range(20)),
    ]
    texts = {
        doc_id: "".join(
            rng.choice([*passages, generate_text(rng, 9)])[rng.randrange(9) :]
            for _ in range(rng.randrange(4))
        )
        for doc_id in rng.sample(range(-99, 99), 90)
    }
    boundary_text = generate_text(rng, 40)[:198]
    texts |= {
        200: boundary_text[:99],
        201: boundary_text[99:],
        202: boundary_text,
        203: boundary_text[:100],
        204: None,
    }
    assert run_suffix_dedup(spark, texts.items(), *sizes) == brute_force_remove_repeats(
        texts, sizes[0]
    )


def test_handles_text_exceeding_suffix_array_limit(spark):
    long_text = Random(9).randbytes(MAX_BYTES // 2 + 5_000).hex()
    boundary_text = long_text[MAX_BYTES - 300 : MAX_BYTES + 300]
    actual = run_suffix_dedup(
        spark, [(1, f"{long_text} {long_text[:500]}"), (2, f"<{boundary_text}>")]
    )
    assert [row[2:] for row in actual] == [
        ([(len(long_text) + 1, len(long_text) + 501)], f"{long_text} ".encode()),
        ([(1, 601)], b"<>"),
    ]


def test_drops_null_ids_and_keeps_one_row_per_id(spark):
    rows = [(None, "abcd"), (1, "abcd"), (1, "abcd"), (1, "wxyz"), (2, "wxyz abcd")]
    assert run_suffix_dedup(spark, rows, 4) == [
        (1, 4, [], b"abcd"),
        (2, 9, [(5, 9)], b"wxyz "),
    ]


def test_handles_shard_shorter_than_window(spark):
    assert run_suffix_dedup(spark, [(1, None), (2, "ab")]) == [
        (1, 0, [], b""),
        (2, 2, [], b"ab"),
    ]
