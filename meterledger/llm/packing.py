"""Pack tokenized documents into fixed-capacity sequences using bounded-space best-fit bin packing.

Each task packs its own partition as a stream, so there is no shuffle and memory use is bounded.
Each output row is a complete sequence, so a task retry cannot leave a sequence partially written.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from meterledger.llm.arrays import iter_chunks
from meterledger.llm.corpus import select_id_and_text
from meterledger.llm.tokenizing import WordEncoder, encode_texts

TOKEN_ID_BYTES = 4

_POSITION_FIELDS = [
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("offset", pa.int64()),
]
_PIECE_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("piece", pa.int32()), *_POSITION_FIELDS]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)

_CHUNK_BYTES = 6 << 20
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, tagged with its source partition."""

    partition: int
    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 0,
    open_bins: int = 2048,
    look_ahead: int = 4096,
    word_by_word: bool = False,
) -> DataFrame:
    """Pack documents into one row per sequence, with ``sequence_id``, ``token_ids`` and ``pieces``.

    Each document is tokenized and terminated with ``eos_id``. It is split only if it exceeds
    ``capacity``, into full-length pieces and a remainder. ``token_ids`` holds unpadded
    little-endian 32-bit integers. Each piece has ``doc_id``, a zero-based ``piece`` index, its
    ``start`` in the document, its ``length`` and its ``offset`` in the sequence. Pieces are
    buffered in groups of ``look_ahead`` and packed longest first into at most ``open_bins`` bins.

    ``word_by_word`` encodes each distinct word once, which is several times faster. It raises
    ``ValueError`` if :class:`WordEncoder` would produce different ids than the tokenizer.

    Null text is treated as empty and encodes to just ``eos_id``. Every row is packed, including
    those with a null or duplicate ``doc_id``. Empty input produces no sequences.
    """
    if min(capacity, open_bins, look_ahead) < 1:
        raise ValueError("capacity, open_bins and look_ahead must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if word_by_word and not WordEncoder.suits(tokenizer):
        raise ValueError(f"{tokenizer_path} cannot be applied word by word")
    # Broadcast the tokenizer so executors don't need the file. It doesn't grow with the corpus.
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_tokenizer = broadcast_tokenizer.value
        encode = (
            WordEncoder(local_tokenizer).encode
            if word_by_word
            else partial(encode_texts, local_tokenizer)
        )
        pieces = _tokenize_into_pieces(batches, encode, capacity, eos_id)
        sorted_pieces = (
            piece
            for buffer in batched(pieces, look_ahead)
            for piece in sorted(buffer, key=lambda piece: -piece.length)
        )
        indexed_bins = enumerate(pack_best_fit(sorted_pieces, capacity, open_bins))
        for batch in batched(indexed_bins, _SEQUENCES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence(*item) for item in batch], _SEQUENCE_SCHEMA
            )

    input_df = select_id_and_text(documents).withColumn(
        "partition", F.spark_partition_id()
    )
    return input_df.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its position, its slice of ``token_ids`` and their CRC-32."""
    byte_start = F.col("offset") * TOKEN_ID_BYTES + 1
    byte_length = F.col("length") * TOKEN_ID_BYTES
    piece_ids = F.col("token_ids").substr(
        byte_start.cast("int"), byte_length.cast("int")
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32(piece_ids).alias("ids_crc32"),
        "sequence_id",
        "offset",
        piece_ids.alias("token_ids"),
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[list[Piece]]:
    """Assign each piece to the best-fitting open bin and yield bins as they close.

    A bin closes when it is full, or when it is the fullest and ``open_bins`` is exceeded. Bit ``f``
    of ``free_mask`` is set if an open bin has ``f`` free slots, so finding the best-fitting or the
    fullest bin takes a single bit scan. Ties go to the most recently used bin.
    """
    bins_by_free: dict[int, list[list[Piece]]] = defaultdict(list)
    free_mask = n_open = 0

    def pop_bin(min_free: int) -> tuple[list[Piece], int]:
        nonlocal free_mask, n_open
        fit_mask = free_mask >> min_free
        n_free = min_free + (fit_mask & -fit_mask).bit_length() - 1
        best_bin = bins_by_free[n_free].pop()
        if not bins_by_free[n_free]:
            free_mask ^= 1 << n_free
        n_open -= 1
        return best_bin, n_free

    for piece in pieces:
        target_bin, n_free = (
            pop_bin(piece.length) if free_mask >> piece.length else ([], capacity)
        )
        target_bin.append(piece)
        n_free -= piece.length
        bins_by_free[n_free].append(target_bin)
        free_mask |= 1 << n_free
        n_open += 1
        if n_free == 0 or n_open > open_bins:
            yield pop_bin(0)[0]
    while free_mask:
        yield pop_bin(0)[0]


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], list[bytes]],
    capacity: int,
    eos_id: int,
) -> Iterator[Piece]:
    eos_bytes = eos_id.to_bytes(TOKEN_ID_BYTES, "little")
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        partition_id = chunk["partition"][0].as_py()
        for doc_id, encoded_text in zip(
            chunk["doc_id"].to_pylist(), encode(chunk["text"])
        ):
            token_ids = encoded_text + eos_bytes
            for index, start in enumerate(
                range(0, len(token_ids) // TOKEN_ID_BYTES, capacity)
            ):
                piece_ids = token_ids[
                    TOKEN_ID_BYTES * start : TOKEN_ID_BYTES * (start + capacity)
                ]
                yield Piece(
                    partition_id,
                    doc_id,
                    index,
                    start,
                    len(piece_ids) // TOKEN_ID_BYTES,
                    piece_ids,
                )


def _build_sequence(sequence_index: int, pieces: list[Piece]) -> dict[str, object]:
    offsets = accumulate((piece.length for piece in pieces), initial=0)
    return {
        "sequence_id": pieces[0].partition << 32 | sequence_index,
        "token_ids": b"".join(piece.ids for piece in pieces),
        "pieces": [
            (piece.doc_id, piece.number, piece.start, piece.length, offset)
            for piece, offset in zip(pieces, offsets)
        ],
    }
