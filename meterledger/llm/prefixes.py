"""Shingle sets, adaptive prefix filtering and the task-local similarity join of one tile.

All sets use the same global ordering, rarest shingle first. If a set of ``n`` shingles needs an
overlap of ``a`` to match, the first ``level`` shared shingles must fall within its first
``n - a + level``, which form its prefix. Two sets are compared only if their prefix overlap is at
least the lower of their levels. A longer prefix means more postings to scan but fewer candidates
to verify (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterledger.llm import arrays
from meterledger.llm.shards import FrequencyLookup

MAX_LEVEL = 12

PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shared array<long>, "
    "reach long, level long, commonness double"
)
LINK_SCHEMA = "left_id long, right_id long, similarity double"


def build_shingle_sets(shard: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus the offsets of the sets."""
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(
            pc.ascii_lower(shard["text"]).cast(pa.string()), "", " "
        )
    )
    starts, lengths = arrays.find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    n_words = np.diff(np.searchsorted(starts, offsets))
    # Pad non-empty texts that are shorter than a shingle so they produce exactly one.
    padded_lengths = np.where(n_words > 0, np.maximum(n_words, words), 0)
    doc_starts = arrays.lengths_to_offsets(padded_lengths)[:-1]
    word_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    word_hashes[arrays.concat_ranges(doc_starts, n_words)] = arrays.hash_spans(
        data, starts, lengths
    )
    n_shingles = np.maximum(padded_lengths - words + 1, 0)
    hashes = arrays.rolling_hashes(word_hashes, words)[
        arrays.concat_ranges(doc_starts, n_shingles)
    ]
    shingle_offsets = arrays.lengths_to_offsets(n_shingles)
    for start, end in zip(shingle_offsets.tolist(), shingle_offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_idx = arrays.runs(hashes, arrays.segment_ids(n_shingles))[0]
    return hashes[distinct_idx], np.searchsorted(distinct_idx, shingle_offsets)


def profiles(
    shard: pa.Table, frequency_lookup: FrequencyLookup, words: int, percent: int
) -> pa.Table:
    """Build each document's profile for the similarity join, matching :data:`PROFILE_SCHEMA`.

    ``shared`` holds the shingles that also occur in other documents, rarest first; the rest cannot
    match and only count towards ``n_shingles``. ``reach`` is the number of shared shingles in the
    level-1 prefix. If it is zero, the document can have no match and ``shared`` is left empty.
    ``commonness`` is the mean log frequency of that prefix. Identical sets get the same ``digest``.
    """
    hashes, offsets = build_shingle_sets(shard, words)
    doc_freqs = frequency_lookup(hashes)
    sizes = np.diff(offsets)
    shared_idx = np.flatnonzero(doc_freqs > 1)
    shared_offsets = np.searchsorted(shared_idx, offsets)
    min_overlap = -(-sizes * percent // 100)
    reach = np.where(
        sizes > 0, np.maximum(np.diff(shared_offsets) - min_overlap + 1, 0), 0
    )
    shared = [np.empty(0, np.int64)] * len(sizes)
    digests = np.zeros((len(sizes), 2), np.uint64)
    levels = np.ones(len(sizes), np.int64)
    commonness = np.zeros(len(sizes))
    for row in np.flatnonzero(reach):
        indices = shared_idx[shared_offsets[row] : shared_offsets[row + 1]]
        indices = indices[np.argsort(doc_freqs[indices], kind="stable")]
        doc_hashes = hashes[offsets[row] : offsets[row + 1]]
        shared[row], digests[row] = hashes[indices].view(np.int64), _set_digest(
            doc_hashes
        )
        levels[row] = choose_prefix_level(doc_freqs[indices], reach[row])
        commonness[row] = np.log(doc_freqs[indices[: reach[row]]]).sum() / (
            sizes[row] - min_overlap[row] + 1
        )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_shingles": sizes,
            "digest": arrays.build_binary_column(
                digests.ravel(), 2 * np.arange(len(offsets))
            ),
            "shared": pa.array(shared, pa.list_(pa.int64())),
            "reach": reach,
            "level": levels,
            "commonness": commonness,
        }
    )


def choose_prefix_level(frequencies: np.ndarray, reach: int) -> int:
    """Return the level that minimizes the total cost of scanning postings and verifying candidates.

    Each candidate accounts for ``level`` postings, and verifying it reads all shared shingles.
    """
    n_postings = np.cumsum(frequencies[: reach + MAX_LEVEL - 1] - 1)[reach - 1 :]
    n_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    return int(np.argmin(n_postings + n_candidates * len(frequencies))) + 1


def join_tile(rows: pa.Table, percent: int, every_link: bool = False) -> pa.RecordBatch:
    """Return :data:`LINK_SCHEMA` edges connecting all similar ``probes`` and ``indexed`` row pairs.

    Unless ``every_link`` is set, pairs already connected through their ``component`` or through
    edges found here are skipped, so each near-duplicate costs about one verification.
    """
    links = list(_TileIndex(rows, percent, every_link).links())
    field_types = {
        "left_id": pa.int64(),
        "right_id": pa.int64(),
        "similarity": pa.float64(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(links, pa.struct(field_types)))


def _set_digest(hashes: np.ndarray) -> tuple[int, int]:
    return hashes.sum(), arrays.mix64(hashes).sum()


class _TileIndex:
    """The shared shingles of a tile's documents, with an inverted index of their prefixes."""

    def __init__(self, rows: pa.Table, percent: int, every_link: bool) -> None:
        doc_ids = rows["doc_id"].to_numpy()
        self._ids, first_idx = np.unique(doc_ids, return_index=True)
        self._probes = np.isin(self._ids, doc_ids[rows["probes"].to_numpy()])
        self._indexed = np.isin(self._ids, doc_ids[rows["indexed"].to_numpy()])
        rows = rows.take(first_idx)
        self._percent = percent
        self._every_link = every_link
        self._sizes = rows["n_shingles"].to_numpy()
        self._levels = rows["level"].to_numpy()
        self._prefixes = rows["reach"].to_numpy() + self._levels - 1
        self._commonness = rows["commonness"].to_numpy()
        self._component = rows["component"].to_numpy().copy()
        self._lengths = pc.list_value_length(rows["shared"]).to_numpy()
        self._starts = arrays.lengths_to_offsets(self._lengths)[:-1]
        encoded = pc.list_flatten(rows["shared"]).combine_chunks().dictionary_encode()
        self._shingles = encoded.indices.to_numpy()
        self._marked = np.zeros(len(encoded.dictionary), bool)

        indexed_lengths = np.where(self._indexed, self._prefixes, 0)
        prefix_shingles = self._shingles[
            arrays.concat_ranges(self._starts, indexed_lengths)
        ]
        self._postings = arrays.segment_ids(indexed_lengths)[
            np.argsort(prefix_shingles)
        ]
        self._list_lengths = np.bincount(prefix_shingles, minlength=len(self._marked))
        self._list_starts = arrays.lengths_to_offsets(self._list_lengths)

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield edges, probing high-commonness documents first since they link the most."""
        probed = np.zeros(len(self._ids), bool)
        by_commonness = np.argsort(-self._commonness, kind="stable")
        for probe in by_commonness[self._probes[by_commonness]]:
            is_eligible = (self._component != self._component[probe]) & ~(
                probed & self._indexed[probe]
            )
            yield from self._connect(probe, self._candidates(probe, is_eligible))
            probed[probe] = True

    def _candidates(self, probe: int, is_eligible: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(self._lengths, self._lengths[probe])
        is_eligible = is_eligible & self._suffices(
            max_overlap, self._sizes + self._sizes[probe]
        )
        if not is_eligible.any():
            return np.empty(0, np.int64)
        prefix = self._shingles[self._starts[probe] :][: self._prefixes[probe]]
        hits = self._postings[
            arrays.concat_ranges(self._list_starts[prefix], self._list_lengths[prefix])
        ]
        n_hits = np.bincount(hits, minlength=len(self._ids))
        candidates = np.flatnonzero(
            is_eligible & (n_hits >= np.minimum(self._levels, self._levels[probe]))
        )
        return candidates[np.argsort(-n_hits[candidates], kind="stable")]

    def _connect(
        self, probe: int, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Verify the likeliest candidates first, in growing batches, as one edge can prune many."""
        component, batch_size = self._component, 4
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            overlaps = self._overlaps(probe, batch)
            size_sums = self._sizes[batch] + self._sizes[probe]
            for i in np.flatnonzero(self._suffices(overlaps, size_sums)):
                if (other_component := component[batch[i]]) == component[probe]:
                    continue
                if not self._every_link:
                    component[component == other_component] = component[probe]
                pair = sorted(self._ids[[probe, batch[i]]].tolist())
                yield *pair, overlaps[i] / (size_sums[i] - overlaps[i])
            candidates = candidates[component[candidates] != component[probe]]
            batch_size *= 8

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = self._shingles[self._starts[probe] :][: self._lengths[probe]]
        lengths = self._lengths[candidates]
        self._marked[probe_shingles] = True
        is_shared = self._marked[
            self._shingles[arrays.concat_ranges(self._starts[candidates], lengths)]
        ]
        self._marked[probe_shingles] = False
        return np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )

    def _suffices(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlaps.astype(np.int64) >= self._percent * (size_sums - overlaps)
