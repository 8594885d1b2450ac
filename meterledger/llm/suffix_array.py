"""Build suffix and LCP arrays for a block of bytes, and merge sorted runs from multiple blocks."""

from typing import NamedTuple

import numpy as np

from meterledger.llm.arrays import uint64_windows, runs

# Sized so that two ranks and a position pack into one 64-bit integer, which NumPy sorts quickly.
POSITION_BITS = 21
MAX_BYTES = (1 << POSITION_BITS) - 1

_LANE_SIZE = 32


class SuffixArray(NamedTuple):
    """Suffix start positions in lexicographic ``order``, and the inverse permutation ``rank``."""

    order: np.ndarray
    rank: np.ndarray


def build_suffix_array(data: np.ndarray) -> SuffixArray:
    """Build the suffix array for an input of at most :data:`MAX_BYTES` bytes.

    Uses Larsson-Sadakane prefix doubling. Suffixes are first sorted by as many leading bytes as fit
    in an integer. Each pass then sorts only the groups that are still tied, by the rank of the
    suffix that follows their common prefix, which doubles the sorted prefix length.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a suffix array holds at most {MAX_BYTES} bytes")
    keys, depth = _encode_leading_symbols(data, 2 * POSITION_BITS)
    rank = np.full(size + 1, -1, np.int32)
    slots = np.arange(size, dtype=np.int32)
    suffixes = np.arange(size)
    while len(slots):
        keys <<= POSITION_BITS
        keys |= suffixes
        keys.sort()
        np.bitwise_and(keys, MAX_BYTES, out=suffixes)
        keys >>= POSITION_BITS
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = groups = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        keys = keys[: len(tied)]
        np.left_shift(groups.take(tied), POSITION_BITS, out=keys, dtype=np.int64)
        keys += rank[depth:].take(suffixes)
        depth *= 2
    order = np.empty(size, np.int32)
    order[rank[:size].astype(np.intp)] = np.arange(size, dtype=np.int32)
    return SuffixArray(order, rank[:size])


def compute_lcp(
    data: np.ndarray, suffix_array: SuffixArray, min_lcp: int, max_lcp: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its sorted predecessor.

    The result is indexed by text position and capped at ``max_lcp``. Uses Kasai's algorithm: the
    LCP decreases by at most one from one position to the next. The text is split into lanes that
    are scanned together with vectorized operations. Lengths below ``min_lcp`` are reported as 0, so
    by the same invariant a lane can be skipped if the next lane starts with a short enough LCP.
    """
    size, windows = len(data), uint64_windows(data)
    lcp = np.zeros(size, np.min_scalar_type(max_lcp))
    positions = np.arange(0, size, _LANE_SIZE)
    lane_lcp = _extend_lcp(
        windows, suffix_array, positions, np.zeros_like(positions), max_lcp
    )
    is_active = np.append(lane_lcp, 0)[1:] >= min_lcp - _LANE_SIZE
    for _ in range(_LANE_SIZE):
        positions = positions[is_active]
        lane_lcp = _extend_lcp(
            windows, suffix_array, positions, lane_lcp[is_active], max_lcp
        )
        lcp[positions] = lane_lcp * (lane_lcp >= min_lcp)
        positions = positions + 1
        lane_lcp = np.maximum(lane_lcp - 1, 0)
        is_active = positions < size
    return lcp


def found_in_earlier_run(
    strings: np.ndarray, run_lengths: np.ndarray, run_groups: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte matrix rows that also occur in an earlier run of the same group.

    Each run must be sorted ascending with no duplicates, and a group's runs must be contiguous.
    Adjacent runs are merged pairwise until one remains: a binary search in the earlier run either
    finds a string from the later run or gives its insertion point. Each string is prefixed with
    its pair id so that a single search covers all pairs.
    """
    first_runs, counts = runs(run_groups)
    group_start = np.repeat(first_runs, counts)
    n_runs = np.repeat(counts, counts)
    index_in_group = np.arange(len(run_groups)) - group_start
    run_ids = np.repeat(np.arange(len(run_groups)), run_lengths)
    is_duplicate = np.zeros(len(strings), bool)
    merged = np.flatnonzero(n_runs[run_ids] > 1)
    while len(merged):
        is_later = (index_in_group % 2 == 1)[run_ids[merged]]
        earlier = merged[~is_later]
        later = merged[is_later]
        index_in_group = index_in_group // 2
        n_runs = (n_runs + 1) // 2
        haystack = _numbered(
            strings[earlier], (group_start + index_in_group)[run_ids[earlier]]
        )
        needles = _numbered(
            strings[later], (group_start + index_in_group)[run_ids[later]]
        )
        insert_at = np.searchsorted(haystack, needles)
        is_duplicate[later] = is_match = (
            haystack[np.minimum(insert_at, len(haystack) - 1)] == needles
        )
        merged = np.insert(earlier, insert_at[~is_match], later[~is_match])
        merged = merged[n_runs[run_ids[merged]] > 1]
    return is_duplicate


def _encode_leading_symbols(data: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading bytes into a sort key, remapped to the alphabet in use.

    Return the keys and the number of bytes each key covers.
    """
    is_used = np.zeros(256, bool)
    is_used[data] = True
    symbol_bits = max(int(is_used.sum()).bit_length(), 1)
    half_length = key_bits // symbol_bits // 2
    symbols = np.pad(
        np.cumsum(is_used, dtype=np.int16).take(data), (0, 2 * half_length)
    )
    half_keys = np.zeros(len(data) + half_length, np.int32)
    for offset in range(half_length):
        half_keys <<= symbol_bits
        half_keys |= symbols[offset : offset + len(half_keys)]
    keys = np.left_shift(
        half_keys[:-half_length], half_length * symbol_bits, dtype=np.int64
    )
    keys |= half_keys[half_length:]
    return keys, 2 * half_length


def _extend_lcp(
    windows: np.ndarray,
    suffix_array: SuffixArray,
    positions: np.ndarray,
    lcp: np.ndarray,
    max_lcp: int,
) -> np.ndarray:
    """Extend the lower bounds in ``lcp``, eight bytes at a time, to a mismatch or length limit."""
    size = len(suffix_array.order)
    ranks = suffix_array.rank.take(positions)
    predecessors = np.where(ranks > 0, suffix_array.order.take(ranks - 1), size)
    limits = np.minimum(size - np.maximum(positions, predecessors), max_lcp)
    lanes = np.flatnonzero(lcp < limits)
    while len(lanes):
        length = lcp[lanes]
        diff_bits = (
            windows[positions[lanes] + length] ^ windows[predecessors[lanes] + length]
        )
        lcp[lanes] = length + (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3)
        lanes = lanes[(diff_bits == 0) & (length + 8 < limits[lanes])]
    return np.minimum(lcp, limits)


def _numbered(strings: np.ndarray, pair_ids: np.ndarray) -> np.ndarray:
    rows = np.hstack([pair_ids.astype(">u4").view(np.uint8).reshape(-1, 4), strings])
    return rows.view(f"S{rows.shape[1]}").ravel()
