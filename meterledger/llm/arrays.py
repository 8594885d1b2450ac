"""Vectorized helpers for processing Arrow batches on executors."""

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` of ``text`` each. Rows are never split."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 256
        for start, length in zip(
            *runs(lengths_to_offsets(row_sizes)[:-1] // target_bytes)
        ):
            yield batch.slice(start, length)


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``target_rows``, keeping groups intact."""
    buffered, n_buffered, last_key = [], 0, None
    for batch in filter(len, batches):
        keys, offset = batch[key].to_numpy(), 0
        group_starts = runs(keys)[0][int(keys[0] == last_key) :]
        while (
            index := np.searchsorted(group_starts, offset + target_rows - n_buffered)
        ) < len(group_starts):
            yield pa.Table.from_batches(
                [*buffered, batch[offset : group_starts[index]]]
            )
            buffered = []
            n_buffered = 0
            offset = group_starts[index]
        buffered.append(batch[offset:])
        n_buffered = n_buffered + len(keys) - offset
        last_key = keys[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    values = column.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from values of any item size; the inverse of :func:`flatten_bytes`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_word_code_points(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts and their boundary offsets.

    Words consist of characters in the given Unicode ``categories``. Each text is reduced to its
    words, with a single 0 as the delimiter before, between and after them.
    """
    lowered = pc.utf8_lower(texts)
    joined = "".join(f" {text} " for text in lowered.to_pylist())
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy() + 2)
    lookup = np.zeros(codes.max(initial=0) + 1, np.uint32)
    lookup[codes] = 1
    for code in np.flatnonzero(lookup).tolist():
        lookup[code] = code if unicodedata.category(chr(code))[0] in categories else 0
    codes = lookup.take(codes)
    keep_mask = codes != 0
    keep_mask[1:] |= codes[:-1] != 0
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return codes.take(keep_indices), np.searchsorted(keep_indices, offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to boundary offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs in which every column is constant."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of true values in a mask."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    remaining = (np.repeat(lengths, block_counts) - block_offsets).view(np.uint64)
    blocks = uint64_windows(data)[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return np.add.reduceat(
        mix64(blocks + remaining * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts)[:-1],
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` values by recursive doubling."""
    if width == 1:
        return np.multiply(values, np.uint64(GOLDEN_RATIO_64), dtype=np.uint64)
    step = 1 if width % 2 else width // 2
    head = rolling_hashes(values, width - step)
    tail = rolling_hashes(values, 1) if width % 2 else head
    hashes = head[:-step] * pow(_MIX_MULTIPLIERS[1], step, 1 << 64)
    hashes += tail[width - step :]
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
