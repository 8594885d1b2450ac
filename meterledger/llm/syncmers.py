"""Fingerprint texts using closed syncmers.

A k-mer (a string of ``k`` characters) is a closed syncmer if its s-mer with the minimum hash is its
first or last (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only
on the k-mer itself, so a passage has the same anchors regardless of the surrounding text.
Consecutive anchors are at most ``k - s`` characters apart.
"""

import base64
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm import arrays
from meterledger.llm.corpus import select_id_and_text

K, S = 24, 4

_RECORD_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
_CHUNK_BYTES = 1 << 20


class Anchors(NamedTuple):
    """The 32-bit ``hashes`` of a text's syncmers and their ``positions`` in code points."""

    hashes: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, text: str, k: int = K, s: int = S) -> "Anchors":
        """Compute the anchors of ``text``.

        A text too short to contain a syncmer is hashed as a single anchor. Empty text has none.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        smer_hashes = arrays.rolling_hashes(code_points, s)
        min_hashes = arrays.rolling_min(smer_hashes, k - s + 1)
        positions = np.flatnonzero(
            (smer_hashes[: len(min_hashes)] == min_hashes)
            | (smer_hashes[k - s :] == min_hashes)
        )
        if text and not len(positions):
            positions, k = np.zeros(1, np.int64), len(text)
        hashes = arrays.rolling_hashes(code_points, k)[positions] >> 32
        return cls(hashes.astype(np.uint32), positions)

    @classmethod
    def decode(cls, fingerprint: str) -> "Anchors":
        """Deserialize a fingerprint produced by :meth:`encode`."""
        records = np.frombuffer(base64.b64decode(fingerprint), _RECORD_DTYPE)
        return cls(records["hash"], np.cumsum(records["gap"], dtype=np.int64))

    def encode(self) -> str:
        """Serialize to a Base64 fingerprint, five bytes per anchor: hash and position delta."""
        records = np.empty(len(self.hashes), _RECORD_DTYPE)
        records["hash"], records["gap"] = self.hashes, self.positions
        records["gap"][1:] = self.positions[1:] - self.positions[:-1]
        return base64.b64encode(records.tobytes()).decode()

    def likeness(self, other: "Anchors") -> float:
        """Return the fraction of both texts' anchors that align, from 0 to 1 (identical texts).

        The n-th occurrence of a hash is paired with its n-th occurrence in the other text. A pair
        counts if the previous or next pair has the same position shift, as in a shared passage.
        """
        if all(map(np.array_equal, self, other)):
            return 1.0
        _, self_indices, other_indices = np.intersect1d(
            self._numbered(), other._numbered(), assume_unique=True, return_indices=True
        )
        if len(self_indices) < 2:
            return 0.0
        shifts = (other.positions[other_indices] - self.positions[self_indices])[
            np.argsort(self_indices)
        ]
        run_lengths = arrays.runs(shifts)[1]
        return (
            2
            * int(run_lengths[run_lengths > 1].sum())
            / (len(self.hashes) + len(other.hashes))
        )

    def _numbered(self) -> np.ndarray:
        """Return a unique key per anchor that packs its hash with its occurrence index."""
        indices = np.arange(len(self.hashes))
        sorted_keys = np.sort(self.hashes.astype(np.int64) << 31 | indices)
        hashes = sorted_keys >> 31 << 31
        occurrence_keys = np.empty_like(sorted_keys)
        occurrence_keys[sorted_keys - hashes] = (
            hashes + indices - np.searchsorted(hashes, hashes)
        )
        return occurrence_keys


def fingerprint_documents(
    documents: DataFrame,
    compare_cols: Sequence[str] = (),
    passthrough_cols: Sequence[str] = ("doc_id",),
    k: int = K,
    s: int = S,
) -> DataFrame:
    """Return each row's ``passthrough_cols`` and the ``fingerprint`` of its full ``text``.

    Each text column ``x`` in ``compare_cols`` adds ``x_fingerprint`` and ``x_likeness``, its
    similarity to ``text`` (see :meth:`Anchors.likeness`). No shuffle is required.

    Null text is treated as empty and gets an empty fingerprint, which has zero similarity to any
    non-empty one. Null and duplicate ids pass through, and empty input produces an empty result.
    """
    _validate_sizes(k, s)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, _CHUNK_BYTES):
            text_anchors = _compute_anchors(chunk["text"], k, s)
            columns = {name: chunk[name] for name in passthrough_cols}
            columns["fingerprint"] = [anchors.encode() for anchors in text_anchors]
            for name in compare_cols:
                other_anchors = _compute_anchors(chunk[name], k, s)
                columns[f"{name}_fingerprint"] = [
                    anchors.encode() for anchors in other_anchors
                ]
                columns[f"{name}_likeness"] = list(
                    map(Anchors.likeness, text_anchors, other_anchors)
                )
            yield pa.record_batch(columns)

    passthrough_fields = [
        f"`{name}` {dtype}"
        for name, dtype in documents.select(*passthrough_cols).dtypes
    ]
    compare_fields = [
        f"`{name}_fingerprint` string, `{name}_likeness` double"
        for name in compare_cols
    ]
    text_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("text", *compare_cols)
    ]
    schema = ", ".join([*passthrough_fields, "fingerprint string", *compare_fields])
    return documents.select(*passthrough_cols, *text_cols).mapInArrow(
        fingerprint_batches, schema
    )


def build_anchor_table(documents: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Return one row per anchor (``doc_id``, ``position``, ``anchor``) for locating passages."""
    _validate_sizes(k, s)

    def explode_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_chunks(batches, _CHUNK_BYTES):
            hashes, positions = zip(*_compute_anchors(chunk["text"], k, s))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(
                        arrays.segment_ids([len(doc_hashes) for doc_hashes in hashes])
                    ),
                    "position": np.concatenate(positions),
                    "anchor": np.concatenate(hashes, dtype=np.int64),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        explode_anchors, "doc_id long, position long, anchor long"
    )


def _compute_anchors(texts: pa.Array, k: int, s: int) -> list[Anchors]:
    return [Anchors.of(text, k, s) for text in texts.to_pylist()]


def _validate_sizes(k: int, s: int) -> None:
    if not 1 <= s < k <= s + 255:
        raise ValueError("s must be positive, and k greater than s by 1 to 255")
