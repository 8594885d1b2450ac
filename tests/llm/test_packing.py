"""Test sequence packing with an exact token round trip and a list-based best-fit reference."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterledger.llm import packing, tokenizing
from meterledger.llm.corpus import get_tokenizer_path
from tests.llm.samples import corpus, generate_text
from tests.samples import collect_sorted_tuples

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ΟΔΟΣ é ́x\x1c<|endoftext|>!! 42\v🙂",
    "a\0b",
]


def reference_best_fit(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    open_loads, closed_loads = [], []
    for length in lengths:
        load = max(
            (load for load in open_loads if load + length <= capacity), default=0
        )
        if load:
            open_loads.remove(load)
        open_loads = sorted([*open_loads, load + length])
        if open_loads[-1] == capacity or len(open_loads) > max_open_bins:
            closed_loads.append(open_loads.pop())
    return closed_loads + open_loads[::-1]


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_best_fit_selects_tightest_bin_and_closes_fullest(open_bins):
    lengths = Random(4).choices(range(1, 101), k=2_000)
    pieces = [packing.Piece(0, 0, 0, 0, length, b"") for length in lengths]
    loads = [
        sum(p.length for p in closed_bin)
        for closed_bin in packing.pack_best_fit(pieces, 100, open_bins)
    ]
    assert loads == reference_best_fit(lengths, 100, open_bins)


def test_word_by_word_encoding_matches_full_text_encoding():
    rng = Random(20)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    fragments = [
        *"abZÉßÿЖёΣİ.,!?#-_'s7  \n\x85\xa0\u0301\u2000中🙂",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    encoder = tokenizing.WordEncoder(tokenizer)
    for _ in range(3):
        texts = pa.array(
            "".join(rng.choices(fragments, k=length)) for length in range(300)
        )
        assert encoder.encode(texts) == tokenizing.encode_texts(tokenizer, texts)


def test_word_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
        packing.pack_documents(corpus(spark, []), tokenizer_path, word_by_word=True)


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_packs_every_token_exactly_once_with_high_utilization(
    spark, name, word_by_word
):
    rng = Random(5)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [*EDGE_CASE_TEXTS, "a " * 127, "a " * 128, generate_text(rng, 20_000)]
    rows = list(
        enumerate(texts + [generate_text(rng, rng.randrange(60)) for _ in range(300)])
    )
    rows += [rows[-1], (None, "no id")]
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, i // 128, i, token_ids[i : i + 128])
            for i in range(0, len(token_ids), 128)
        ]

    documents_df = corpus(spark, rows).coalesce(2)
    packed_df = packing.pack_documents(
        documents_df, get_tokenizer_path(name), 128, word_by_word=word_by_word
    )
    sequences, actual = packed_df.collect(), []
    for sequence in sequences:
        token_ids, end = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for doc_id, piece_index, start, length, offset in sequence.pieces:
            assert offset == end
            end += length
            actual.append((doc_id, piece_index, start, token_ids[offset:end]))
        assert end == len(token_ids) <= 128
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert len(sequences) <= 1.01 * sum(len(piece[-1]) for piece in expected) / 128
    checksums = sorted((zlib.crc32(np.array(piece[-1], "<u4")),) for piece in expected)
    assert (
        collect_sorted_tuples(packing.explode_pieces(packed_df), "ids_crc32")
        == checksums
    )
