"""Partition a corpus into task-sized shards and count hashed keys across all shards."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.llm.arrays import build_binary_column, flatten_bytes, runs
from meterledger.llm.corpus import get_shuffle_partitions, select_id_and_text

FrequencyLookup = Callable[[np.ndarray], np.ndarray]

# Maximum fan-in: no task aggregates counts from more shards than this.
SHARDS_PER_BAND = 1 << 16

_BYTES_PER_ROW = 32
_KEYS_PER_BUCKET = 1 << 20
_KEY_COUNTS_SCHEMA = "shard int, bucket int, keys binary, counts binary"


class ShardedCorpus:
    """Documents hash-partitioned by ``doc_id`` into shards of about ``shard_bytes``.

    Large sources and heavily duplicated texts cannot skew a shard, and a retried task gets the same
    shard. All passes within one query reuse a single shuffle of the texts. Functions receive each
    shard as a table of ``doc_id`` and ``text``, sorted by ``doc_id``. Rows with a null ``doc_id``
    are dropped, and rows that share a ``doc_id`` are deduplicated by keeping the minimum text.
    """

    def __init__(
        self,
        documents: DataFrame,
        shard_bytes: int,
        shards_per_band: int = SHARDS_PER_BAND,
    ) -> None:
        if shard_bytes < 1 or shards_per_band < 2:
            raise ValueError(
                "a shard needs at least one byte, and a band at least two shards"
            )
        self._per_band = shards_per_band
        valid_df = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
        self._bytes = (
            valid_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 0
        )
        self._count = self._bytes // shard_bytes + 1
        self._rows = self._dealt(valid_df).repartition(
            get_shuffle_partitions(valid_df), "shard"
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard and the ``other_df`` rows whose ``doc_id`` maps to it."""
        return self._cogrouped(self._dealt(other_df), func, schema)

    def map_with_frequencies(
        self,
        key_func: Callable[[pa.Table], np.ndarray],
        bytes_per_key: int,
        func: Callable[[pa.Table, FrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``key_func`` globally, then apply ``func`` to each shard.

        ``func`` can look up the corpus-wide frequency of any key in its shard. All shards get the
        same count for a key. Counts are never underestimated, and are overestimated for about one
        key in 4,000: keys are shuffled as 32 bits within buckets, and the number of buckets scales
        with the key count estimated from ``bytes_per_key``. Each shard emits a key once, and only
        totals for repeated keys are returned.

        A hot key present in every shard would still send one row per shard to its bucket. To limit
        that skew, bands of ``shards_per_band`` shards pre-aggregate their counts, and the totals
        are then propagated back to the shards.
        """
        n_buckets = self._bytes // (bytes_per_key * _KEYS_PER_BUCKET) + 1

        def count_keys(shard: pa.Table) -> pa.Table:
            return _count_shard_keys(
                shard["shard"][0],
                _compact_keys(key_func(_deduplicate_documents(shard)), n_buckets),
            )

        def apply_with_frequencies(shard: pa.Table, totals: pa.Table) -> pa.Table:
            return func(shard, _build_frequency_lookup(totals, n_buckets))

        counts_df = self._rows.groupBy("shard").applyInArrow(
            count_keys, _KEY_COUNTS_SCHEMA
        )
        return self._cogrouped(
            self._totalled(counts_df, self._count), apply_with_frequencies, schema
        )

    def _totalled(self, counts_df: DataFrame, n_shards: int) -> DataFrame:
        if n_shards <= self._per_band:
            return counts_df.groupBy("bucket").applyInArrow(
                _aggregate_bucket_counts, _KEY_COUNTS_SCHEMA
            )
        n_bands = -(-n_shards // self._per_band)
        bands = counts_df.withColumn("band", F.col("shard") % n_bands).groupBy(
            "bucket", "band"
        )
        totals_df = self._totalled(
            bands.applyInArrow(_merge_band_counts, _KEY_COUNTS_SCHEMA), n_bands
        )
        return bands.cogroup(totals_df.groupBy("bucket", "shard")).applyInArrow(
            _propagate_band_totals, _KEY_COUNTS_SCHEMA
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id"), self._count).cast("int")
        )

    def _cogrouped(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        cogrouped = self._rows.groupBy("shard").cogroup(other_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, rows: func(_deduplicate_documents(shard), rows), schema
        )


def _deduplicate_documents(shard: pa.Table) -> pa.Table:
    sorted_shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_shard.select(["doc_id", "text"]).take(
        runs(sorted_shard["doc_id"].to_numpy())[0]
    )


def _compact_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each key's bucket into the upper 32 bits and its truncated hash into the lower 32."""
    return ((keys >> 32) * n_buckets & 0xFFFFFFFF00000000) | (keys & 0xFFFFFFFF)


def _count_shard_keys(shard_id: pa.Scalar, keys: np.ndarray) -> pa.Table:
    keys.sort()
    starts, counts = runs(keys)
    distinct_keys = keys[starts]
    bucket_starts = runs(distinct_keys >> 32)[0]
    offsets = np.append(bucket_starts, len(distinct_keys))
    return pa.table(
        {
            "shard": pa.repeat(shard_id, len(bucket_starts)),
            "bucket": (distinct_keys[bucket_starts] >> 32).astype(np.int32),
            "keys": build_binary_column(distinct_keys.astype(np.uint32), offsets),
            "counts": build_binary_column(counts.astype(np.uint32), offsets),
        }
    )


def _aggregate_bucket_counts(key_counts: pa.Table) -> pa.Table:
    """Sum one bucket's counts and return each shard's repeated keys with their totals."""
    keys, counts, _ = _unpack_key_counts(key_counts)
    return _build_repeated_key_table(key_counts, _sum_by_key(keys, counts)[0])


def _merge_band_counts(key_counts: pa.Table) -> pa.Table:
    """Merge a band's counts for one bucket into a single row, with the band id as its shard id."""
    keys, counts, _ = _unpack_key_counts(key_counts)
    totals, distinct_indices = _sum_by_key(keys, counts)
    offsets = np.array([0, len(distinct_indices)])
    return pa.table(
        {
            "shard": key_counts["band"][:1],
            "bucket": key_counts["bucket"][:1],
            "keys": build_binary_column(keys[distinct_indices], offsets),
            "counts": build_binary_column(totals[distinct_indices], offsets),
        }
    )


def _propagate_band_totals(key_counts: pa.Table, totals: pa.Table) -> pa.Table:
    """Like :func:`_aggregate_bucket_counts`, but use the global ``totals`` returned for a band."""
    repeated_keys, counts, _ = _unpack_key_counts(totals)
    return _build_repeated_key_table(
        key_counts,
        _lookup_counts(_unpack_key_counts(key_counts)[0], repeated_keys, counts),
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the total for each entry's key, and one index per distinct key, sorted by key."""
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    starts, lengths = runs(indexed_keys >> 32)
    sums = np.minimum(
        np.add.reduceat(counts[order], starts, dtype=np.uint64), 0xFFFFFFFF
    )
    totals = np.empty_like(counts)
    totals[order] = np.repeat(sums, lengths)
    return totals, order[starts]


def _build_repeated_key_table(key_counts: pa.Table, totals: np.ndarray) -> pa.Table:
    keys, _, offsets = _unpack_key_counts(key_counts)
    repeated_indices = np.flatnonzero(totals > 1)
    repeated_offsets = np.searchsorted(repeated_indices, offsets)
    columns = {
        "shard": key_counts["shard"],
        "bucket": key_counts["bucket"],
        "keys": build_binary_column(keys[repeated_indices], repeated_offsets),
        "counts": build_binary_column(totals[repeated_indices], repeated_offsets),
    }
    return pa.table(columns).filter(np.diff(repeated_offsets) > 0)


def _build_frequency_lookup(totals: pa.Table, n_buckets: int) -> FrequencyLookup:
    totals = totals.sort_by("bucket")
    keys, counts, offsets = _unpack_key_counts(totals)
    bucket_ids = np.repeat(
        totals["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    repeated_keys, counts = bucket_ids << 32 | keys, counts.astype(np.int64)
    return lambda query_keys: _lookup_counts(
        _compact_keys(query_keys, n_buckets), repeated_keys, counts
    )


def _lookup_counts(
    keys: np.ndarray, repeated_keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each key's count, defaulting to 1 if it is not in the sorted ``repeated_keys``."""
    if not len(repeated_keys):
        return np.ones(len(keys), counts.dtype)
    indices = np.searchsorted(repeated_keys[:-1], keys)
    return np.where(repeated_keys[indices] == keys, counts[indices], 1)


def _unpack_key_counts(
    key_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, offsets = flatten_bytes(key_counts["keys"])
    return (
        keys.view(np.uint32),
        flatten_bytes(key_counts["counts"])[0].view(np.uint32),
        offsets // 4,
    )
