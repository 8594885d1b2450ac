"""Test the vectorized helpers and the suffix array against pure Python implementations."""

from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterledger.llm import arrays
from meterledger.llm.suffix_array import (
    compute_lcp,
    found_in_earlier_run,
    build_suffix_array,
)

property_test_settings = settings(deadline=None, database=None, derandomize=True)
repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9]), max_size=60
).map(b"".join)
tripled_bytes = st.binary(min_size=30).map(lambda data: data * 3)


@property_test_settings
@given(
    repetitive_bytes | tripled_bytes | st.binary(),
    st.integers(0, 70),
    st.integers(1, 90),
)
def test_suffix_array_and_lcp_match_brute_force(data, min_length, max_length):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.order.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [data[start:] for start in suffix_array.order]
    prefix_lengths = [
        len(commonprefix(pair)[:max_length]) for pair in zip([b"", *suffixes], suffixes)
    ]
    actual = compute_lcp(
        np.frombuffer(data, np.uint8), suffix_array, min_length, max_length
    )[suffix_array.order]
    assert actual.tolist() == [
        length if length >= min_length else 0 for length in prefix_lengths
    ]


@property_test_settings
@given(
    st.lists(st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1), min_size=1)
)
def test_merge_flags_strings_seen_in_earlier_run_of_same_group(groups):
    runs = [
        (group_id, sorted(run))
        for group_id, group in enumerate(groups)
        for run in group
    ]
    strings = (
        np.array([divmod(value, 4) for _, run in runs for value in run], np.uint8) * 85
    )
    entries = [(group_id, value) for group_id, run in runs for value in run]
    is_duplicate = found_in_earlier_run(
        strings,
        np.array([len(run) for _, run in runs]),
        np.array([group_id for group_id, _ in runs]),
    )
    assert is_duplicate.tolist() == [
        entry in entries[:i] for i, entry in enumerate(entries)
    ]


@property_test_settings
@given(repetitive_bytes, st.integers(1, 35))
def test_rolling_functions_depend_only_on_window_contents(data, width):
    values = np.frombuffer(data, np.uint8)
    windows = [data[start : start + width] for start in range(len(data) - width + 1)]
    assert arrays.rolling_min(values, width).tolist() == list(map(min, windows))
    span_hashes = arrays.hash_spans(
        values, np.arange(len(windows)), np.full(len(windows), width)
    )
    for hashes in (arrays.rolling_hashes(values, width), span_hashes):
        assert (
            len(set(zip(hashes, windows, strict=True)))
            == len(set(hashes))
            == len(set(windows))
        )


@property_test_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 6), st.integers(1, 6))
def test_groups_are_not_split_across_batches(keys, batch_size, target_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    key_batches = [
        batch["key"].to_pylist()
        for batch in arrays.iter_group_batches(batches, "key", target_size)
    ]
    assert sum(key_batches, []) == sorted(keys)
    assert [key for batch in key_batches for key, _ in groupby(batch)] == sorted(
        set(keys)
    )
    assert all(batch.index(batch[-1]) < target_size for batch in key_batches)


def test_words_are_lowercased_and_delimited_by_single_separators():
    code_points, offsets = arrays.to_word_code_points(
        pa.array(["Ab,  É1", "", "?!", "z"]), "L"
    )
    normalized = [
        "".join(map(chr, part)) for part in np.split(code_points, offsets[1:-1])
    ]
    assert normalized == ["\0ab\0é\0", "\0", "\0", "\0z\0"]
