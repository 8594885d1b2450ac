"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is a substring of ``min_length`` bytes within one document.

1. Each window gets an *anchor*, the minimum hash of its n-grams of one third the window length, so
   equal windows have equal anchors. Anchors are counted over the whole corpus.
2. Each shard builds its suffix and LCP arrays to find local duplicate windows. Of the remaining
   windows, only those whose anchor also occurs elsewhere can be in another shard. They are emitted
   as runs in suffix order, each with the text span that contains its windows.
3. Runs are shuffled by a merge key derived from the anchor (the ``meeting`` column) and merged by
   binary search on their bytes.
4. Duplicate windows are shuffled back to their shards and removed.

Hashes are only used to partition windows. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from meterledger.llm import arrays
from meterledger.llm.shards import FrequencyLookup, ShardedCorpus
from meterledger.llm.suffix_array import (
    MAX_BYTES,
    POSITION_BITS,
    SuffixArray,
    compute_lcp,
    found_in_earlier_run,
    build_suffix_array,
)

_REPEATS_SCHEMA = "doc_id long, start long, windows long"
_RUNS_SCHEMA = f"{_REPEATS_SCHEMA}, meeting long, piece binary, order binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"

# Each window's offset within its run is stored in one byte.
_WINDOWS_PER_RUN = 256
_RUNS_PER_MERGE = 1024

# Small enough for a batch of hashes to stay in the CPU cache between passes.
_HASH_BATCH_SIZE = 1 << 14


def remove_duplicate_spans(
    documents: DataFrame,
    min_length: int = 100,
    shard_bytes: int = 1 << 20,
    runs_per_meeting: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id`` or a smaller offset in the same text, and windows are
    compared on the original input. The result has one row per document with ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans (``start``, exclusive ``end``) and ``kept_bytes``.
    The output is binary because a span boundary may split a multi-byte character; use
    ``make_valid_utf8`` to convert it to text.

    Windows are deduplicated within each shard before the shuffle. To limit skew, an anchor that
    occurs more than ``runs_per_meeting`` times is salted across several merge keys by window hash.

    Null text is treated as empty, and very long texts span several suffix arrays. Rows with a null
    ``doc_id`` are dropped, and rows that share a ``doc_id`` are deduplicated by keeping the minimum
    text. Empty input produces an empty result.
    """
    if not 1 <= min_length <= MAX_BYTES // 2:
        raise ValueError(f"min_length must be between 1 and {MAX_BYTES // 2}")
    shards = ShardedCorpus(documents, shard_bytes)
    runs_df = shards.map_with_frequencies(
        partial(_compute_anchors, width=min_length),
        min_length // 3 + 1,
        partial(_search_shard, width=min_length, runs_per_meeting=runs_per_meeting),
        _RUNS_SCHEMA,
    )
    sorted_runs_df = runs_df.repartition("meeting").sortWithinPartitions(
        "meeting", "doc_id", "start"
    )
    duplicates_df = sorted_runs_df.mapInArrow(
        lambda batches: _merge_runs(batches, min_length), _REPEATS_SCHEMA
    )
    return shards.map_with(
        duplicates_df, partial(_remove_spans, width=min_length), _RESULT_SCHEMA
    )


class _Block:
    """A shard slice that fits one suffix array, split into *segments* of same-anchor windows."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, width: int
    ) -> None:
        self.data = data
        self.width = width
        self._offsets = offsets
        self._ids = ids
        self.is_window = np.ones(len(data) - width + 1, bool)
        ends = np.clip(offsets[1:], 0, len(self.is_window))
        tail_starts = np.clip(
            np.maximum(offsets[:-1], offsets[1:] - width + 1), 0, ends
        )
        self.is_window[arrays.concat_ranges(tail_starts, ends - tail_starts)] = False

        ngram_size = max(width // 3, 1)
        min_hashes = np.empty(len(self.is_window), np.uint64)
        for batch_start in range(0, len(min_hashes), _HASH_BATCH_SIZE):
            hashes = arrays.rolling_hashes(
                data[batch_start : batch_start + _HASH_BATCH_SIZE + width - 1],
                ngram_size,
            )
            min_hashes[batch_start : batch_start + _HASH_BATCH_SIZE] = (
                arrays.rolling_min(hashes, width - ngram_size + 1)
            )
        doc_boundaries = offsets[(offsets > 0) & (offsets < len(min_hashes))]
        starts = np.sort(
            np.append(arrays.runs(min_hashes, self.is_window)[0], doc_boundaries)
        )
        lengths = np.diff(starts, append=len(min_hashes))
        is_segment = self.is_window[starts] & (lengths > 0)
        self.starts = starts[is_segment]
        self.lengths = lengths[is_segment]
        self.anchors = arrays.mix64(min_hashes[self.starts])

    def document(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document that contains each position."""
        return np.searchsorted(self._offsets, positions, "right") - 1

    def located(
        self, positions: np.ndarray, window_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Build the ``doc_id``, ``start`` and ``windows`` columns for the given block positions."""
        doc_indices = self.document(positions)
        starts = positions - self._offsets[doc_indices]
        return {
            "doc_id": self._ids[doc_indices],
            "start": starts,
            "windows": window_counts,
        }


def _iter_blocks(shard: pa.Table, width: int) -> Iterator[_Block]:
    data, offsets = arrays.flatten_bytes(shard["text"])
    doc_ids = shard["doc_id"].to_numpy()
    for block_start in range(0, len(data) - width + 1, MAX_BYTES - width + 1):
        yield _Block(
            data[block_start : block_start + MAX_BYTES],
            offsets - block_start,
            doc_ids,
            width,
        )


def _compute_anchors(shard: pa.Table, width: int) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.uint64), *(b.anchors for b in _iter_blocks(shard, width))]
    )


def _search_shard(
    shard: pa.Table,
    frequency_lookup: FrequencyLookup,
    width: int,
    runs_per_meeting: int,
) -> pa.Table:
    tables = []
    for block in _iter_blocks(shard, width):
        suffix_array = build_suffix_array(block.data)
        is_duplicate = _find_duplicates_within_block(block, suffix_array)
        tables.append(_build_resolved_duplicates(block, is_duplicate))
        tables.append(
            _build_sorted_runs(
                block, suffix_array, is_duplicate, frequency_lookup, runs_per_meeting
            )
        )
    return pa.concat_tables(tables) if tables else pa.table({})


def _find_duplicates_within_block(
    block: _Block, suffix_array: SuffixArray
) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier window in the block."""
    lcp = compute_lcp(block.data, suffix_array, block.width, block.width)
    matches_previous = np.zeros(len(lcp), bool)
    matches_previous[suffix_array.rank[lcp > 0]] = True
    start_ranks, lengths = arrays.find_true_runs(matches_previous)
    starts = suffix_array.order[arrays.concat_ranges(start_ranks - 1, lengths + 1)]
    group_ids = arrays.segment_ids(lengths + 1)
    starts, group_ids = (
        starts[block.is_window[starts]],
        group_ids[block.is_window[starts]],
    )
    group_offsets, group_sizes = arrays.runs(group_ids)
    is_duplicate = np.zeros_like(block.is_window)
    is_duplicate[starts] = starts > np.repeat(
        np.minimum.reduceat(starts, group_offsets), group_sizes
    )
    return is_duplicate


def _build_resolved_duplicates(block: _Block, is_duplicate: np.ndarray) -> pa.Table:
    """Build rows for duplicates already found within the block.

    They pass through the merge stage unchanged so that each shard is searched only once.
    """
    positions = np.flatnonzero(is_duplicate)
    first_indices, window_counts = arrays.runs(
        positions - np.arange(len(positions)), block.document(positions)
    )
    columns = block.located(positions[first_indices], window_counts)
    merge_keys = arrays.mix64(columns["doc_id"] + (columns["start"] << 32)).view(
        np.int64
    )
    nulls = pa.nulls(len(first_indices), pa.binary())
    return pa.table({**columns, "meeting": merge_keys, "piece": nulls, "order": nulls})


def _build_sorted_runs(
    block: _Block,
    suffix_array: SuffixArray,
    is_duplicate: np.ndarray,
    frequency_lookup: FrequencyLookup,
    runs_per_meeting: int,
) -> pa.Table:
    """Group first occurrences that may also be in another block into runs by segment and salt."""
    global_counts = frequency_lookup(block.anchors)
    _, anchor_indices, local_counts = np.unique(
        block.anchors, return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(global_counts > local_counts[anchor_indices])
    lengths = block.lengths[candidates]
    n_salts = -(-global_counts[candidates] // runs_per_meeting)
    offsets_in_segment = arrays.concat_ranges(0, lengths)
    positions = np.repeat(block.starts[candidates], lengths) + offsets_in_segment

    # A run key combines the start of the run's chunk of the segment with its merge key salt.
    run_keys = (positions - offsets_in_segment % _WINDOWS_PER_RUN) << POSITION_BITS
    hot_indices = np.flatnonzero(np.repeat(n_salts > 1, lengths))
    hashes = arrays.hash_spans(
        block.data, positions[hot_indices], np.full(len(hot_indices), block.width)
    )
    salt_moduli = np.repeat(np.minimum(n_salts, MAX_BYTES), lengths * (n_salts > 1))
    run_keys[hot_indices] |= hashes.view(np.int64) % salt_moduli

    sorted_keys = np.sort(
        (run_keys << POSITION_BITS | suffix_array.rank[positions])[
            ~is_duplicate[positions]
        ]
    )
    run_keys = sorted_keys >> POSITION_BITS
    positions = suffix_array.order[sorted_keys & MAX_BYTES]
    run_offsets, window_counts = arrays.runs(run_keys)
    starts = np.minimum.reduceat(positions, run_offsets)
    span_lengths = np.maximum.reduceat(positions, run_offsets) - starts + block.width
    span_bytes = block.data[arrays.concat_ranges(starts, span_lengths)]
    offsets_in_span = (positions - np.repeat(starts, window_counts)).astype(np.uint8)
    anchors = block.anchors[np.searchsorted(block.starts, starts, "right") - 1]
    return pa.table(
        {
            **block.located(starts, window_counts),
            "meeting": anchors.view(np.int64) + (run_keys[run_offsets] & MAX_BYTES),
            "piece": arrays.build_binary_column(
                span_bytes, arrays.lengths_to_offsets(span_lengths)
            ),
            "order": arrays.build_binary_column(
                offsets_in_span, arrays.lengths_to_offsets(window_counts)
            ),
        }
    )


def _merge_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for rows in arrays.iter_group_batches(batches, "meeting", _RUNS_PER_MERGE):
        resolved = rows.filter(rows["piece"].is_null())
        yield from resolved.select(["doc_id", "start", "windows"]).to_batches()
        if len(resolved) < len(rows):
            yield _find_duplicates_across_runs(
                rows.filter(rows["piece"].is_valid()), width
            )


def _find_duplicates_across_runs(runs: pa.Table, width: int) -> pa.RecordBatch:
    data, offsets = arrays.flatten_bytes(runs["piece"])
    lengths = runs["windows"].to_numpy()
    merge_keys = runs["meeting"].to_numpy()
    positions = (
        np.repeat(offsets[:-1], lengths) + arrays.flatten_bytes(runs["order"])[0]
    )
    # Skip the search for runs identical to an earlier one: all of their windows are duplicates.
    encoded_spans, encoded_orders = (
        runs[name].combine_chunks().dictionary_encode() for name in ("piece", "order")
    )
    content_keys = (
        encoded_spans.indices.to_numpy().astype(np.int64) << 32
        | encoded_orders.indices.to_numpy()
    )
    distinct_runs = np.sort(np.unique(content_keys, return_index=True)[1])
    search_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(lengths)[distinct_runs], lengths[distinct_runs]
    )
    windows = sliding_window_view(data, width)[positions[search_indices]]
    is_duplicate = np.ones(len(positions), bool)
    is_duplicate[search_indices] = found_in_earlier_run(
        windows, lengths[distinct_runs], merge_keys[distinct_runs]
    )
    duplicate_positions = np.sort(positions[is_duplicate])
    run_ids = arrays.segment_ids(lengths)[is_duplicate]
    first_indices, counts = arrays.runs(
        duplicate_positions - np.arange(len(duplicate_positions)), run_ids
    )
    run_ids = run_ids[first_indices]
    starts = (
        runs["start"].to_numpy()[run_ids]
        + duplicate_positions[first_indices]
        - offsets[run_ids]
    )
    return pa.record_batch(
        [runs["doc_id"].to_numpy()[run_ids], starts, counts],
        runs.select(["doc_id", "start", "windows"]).schema,
    )


def _remove_spans(shard: pa.Table, duplicates: pa.Table, width: int) -> pa.Table:
    data, offsets = arrays.flatten_bytes(shard["text"])
    duplicates = duplicates.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_indices = np.searchsorted(
        shard["doc_id"].to_numpy(), duplicates["doc_id"].to_numpy()
    )
    starts = duplicates["start"].to_numpy()
    ends = starts + duplicates["windows"].to_numpy() + width - 1
    # No window is reported twice, so sorting by start also sorts by end.
    first_indices, counts = arrays.runs(
        doc_indices, np.cumsum(starts > np.roll(ends, 1))
    )
    doc_indices = doc_indices[first_indices]
    starts = starts[first_indices]
    ends = ends[first_indices + counts - 1]

    span_bounds = np.column_stack([starts, ends]) + offsets[doc_indices, None]
    lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(data))
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    list_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[list_offsets]
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(list_offsets, spans),
            "kept_bytes": arrays.build_binary_column(
                kept_bytes, offsets - cumulative_removed
            ),
        }
    )
