"""Merge a large batch with one full shuffle instead of two.

Deduplication needs rows partitioned by record ID, while writing needs them partitioned by hour.
Since few records have duplicates, those are identified by ID hash and deduplicated separately, and
the remaining rows are shuffled directly by hour.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions.record_ids import pack_record_ids, unpack_record_ids
from meterledger.operators import dedup
from meterledger.session import enable_runtime_filters
from meterledger.sources.scratch import materialize

# With fewer rows or a higher duplicate ratio, the extra passes cost more than they save.
_MIN_ROWS = 500_000
_MAX_COPY_SHARE = 0.25

_TASK_ROWS = 500_000
_PLACE = ("recording_hour", "slice")


def prepare_bulk_readings(
    accepted: DataFrame,
    dedup_rule: dedup.DedupRule,
    existing_keys: DataFrame,
    hourly_row_counts: Collection[int],
) -> DataFrame | None:
    """Return deduplicated readings whose packed keys are not in ``existing_keys``, partitioned by hour.

    Returns ``None`` if the batch is small, has a high duplicate ratio, or has a record with enough
    duplicates to fill a task. It is faster to apply ``dedup_rule`` to the whole of such a batch,
    because it pre-aggregates before the shuffle.
    Write the result with ``spark.sql.requireAllClusterKeysForCoPartition`` disabled.
    """
    spark = accepted.sparkSession
    size = sum(hourly_row_counts)
    if (
        size < _MIN_ROWS
        or (duplicates := _find_duplicate_candidates(accepted, size)) is None
    ):
        return None
    num_salt_buckets = max(hourly_row_counts) // _TASK_ROWS + 1
    # A join preserves its inputs' partitioning only with at least the session's shuffle partition count.
    num_partitions = max(
        size // _TASK_ROWS + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def union_and_repartition(provisional: DataFrame, final: DataFrame) -> DataFrame:
        df = provisional.withColumn("is_final", F.lit(False))
        df = df.unionByName(final.withColumn("is_final", F.lit(True)))
        df = df.withColumn(
            "slice", F.pmod(F.xxhash64("record_id"), F.lit(num_salt_buckets))
        )
        return df.repartition(num_partitions, *_PLACE)

    deduplicated = dedup_rule(duplicates)
    candidates = union_and_repartition(
        pack_record_ids(accepted).select(deduplicated.columns), deduplicated
    ).alias("offered")
    excluded_keys = union_and_repartition(
        duplicates.select(existing_keys.columns).distinct(), existing_keys
    ).alias("barred")
    # An existing key excludes every matching row. A duplicate key excludes all but the deduplicated row.
    join_conditions = [
        F.expr(f"offered.{name} = barred.{name}") for name in (*_PLACE, "record_id")
    ]
    join_conditions.append(F.expr("barred.is_final OR NOT offered.is_final"))
    # Use a left join and filter: Spark would push an anti join below the repartition and shuffle twice.
    new_rows = candidates.join(excluded_keys, join_conditions, "left").filter(
        "barred.is_final IS NULL"
    )
    return unpack_record_ids(new_rows.select("offered.*"))


def _find_duplicate_candidates(accepted: DataFrame, size: int) -> DataFrame | None:
    """Return rows with a non-unique ID hash, with packed IDs, or ``None`` if there are too many."""
    hashed = accepted.withColumn("id_hash", F.xxhash64("record_id"))
    is_duplicate = F.col("count") > 1
    duplicate_hashes = materialize(
        hashed.groupBy("id_hash").count().filter(is_duplicate)
    )
    num_hashes, num_rows, max_group_size = duplicate_hashes.agg(
        F.count("*"), F.sum("count"), F.max("count")
    ).first()
    if num_hashes and (
        num_rows > _MAX_COPY_SHARE * size or max_group_size > _TASK_ROWS
    ):
        return None
    # Repeat the filter because Spark only builds a runtime filter from a scan with a predicate.
    duplicates = hashed.join(
        duplicate_hashes.filter(is_duplicate), "id_hash", "left_semi"
    ).drop("id_hash")
    with enable_runtime_filters(accepted.sparkSession, num_hashes):
        return materialize(pack_record_ids(duplicates))
