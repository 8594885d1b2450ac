"""Insert-only merge that makes every run idempotent."""

from collections.abc import Collection, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions.record_ids import pack_record_ids, unpack_record_ids
from meterledger.operators import dedup
from meterledger.plans import bulk
from meterledger.session import enable_runtime_filters, using
from meterledger.sources.scratch import materialize, temporary_results
from meterledger.sources.table import Change, Snapshot, Table
from meterledger.windows import day_key, is_in_hours, to_month_key

_KEY = list(dedup.READING_KEY)

_JOIN_SETTINGS = {
    # Deduplication partitions the batch by a subset of the join key, which avoids another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Inferred not-null filters would make Spark pack each id a second time.
    "spark.sql.constraintPropagation.enabled": "false",
}

# Treat a batch as a rerun if the stored keys in its on-time hours reach this fraction of its rows.
_REPEAT_SHARE = 0.8

# Up to this many late rows, prefiltering the stored keys is not worth the extra Spark jobs.
_FEW_STRAGGLERS = 1_000


def insert_new_readings(
    accepted_df: DataFrame,
    table: Table,
    dedup_rule: dedup.DedupRule,
    withdrawn: Table | None = None,
) -> Snapshot:
    """Deduplicate accepted rows with ``dedup_rule`` and insert the readings whose key is new.

    A key is new if it is in neither ``table`` nor ``withdrawn``. Existing rows are never updated,
    and only the hours present in the batch are checked. Both tables may be partitioned by recording
    hour, day or month. The rule receives packed record ids, which it should group by and pass
    through. For a table partitioned by hour, it must leave records without duplicates unchanged.
    """
    spark = accepted_df.sparkSession
    packed_df = pack_record_ids(accepted_df)
    deduplicated_df = dedup_rule(packed_df)

    def plan(snapshot: Snapshot) -> Change:
        withdrawn_snapshot = (
            Snapshot(table) if withdrawn is None else withdrawn.snapshot()
        )
        on_time_hours, late_hours = _count_rows_by_hour(packed_df)
        batch_hours = on_time_hours | late_hours
        if not batch_hours:
            return Change()
        read_partitions = _expand_partition_values(batch_hours)
        on_time_keys = _read_packed_keys(snapshot, on_time_hours)
        row_counts = batch_hours.values()
        existing_keys = on_time_keys.union(
            _find_existing_keys(snapshot, packed_df, late_hours)
        )
        if withdrawn_snapshot.writes:
            existing_keys = existing_keys.union(
                _read_packed_keys(withdrawn_snapshot, batch_hours)
            )
        if snapshot.writes and on_time_keys.count() >= _REPEAT_SHARE * sum(row_counts):
            # Compare keys first, so that full rows are shuffled only for new keys.
            new_keys = materialize(_find_new_keys(packed_df, existing_keys))
            if not (new_key_count := new_keys.count()):
                return Change(consulted=read_partitions)
            stack.enter_context(enable_runtime_filters(spark, new_key_count))
            new_df = deduplicated_df.join(
                new_keys.filter(is_in_hours("recording_hour", batch_hours)), _KEY
            )
            return Change(unpack_record_ids(new_df), consulted=read_partitions)
        if table.partition_by == "recording_hour":
            bulk_df = bulk.prepare_bulk_readings(
                accepted_df, dedup_rule, existing_keys, row_counts
            )
            if bulk_df is not None:
                return Change(consulted=read_partitions, copied=[bulk_df])
        return Change(
            unpack_record_ids(deduplicated_df.join(existing_keys, _KEY, "left_anti")),
            consulted=read_partitions,
        )

    with using(spark, _JOIN_SETTINGS), temporary_results(), ExitStack() as stack:
        return table.update(plan)


def _count_rows_by_hour(
    accepted_df: DataFrame,
) -> tuple[dict[str, int], dict[str, int]]:
    """Return row counts per recording hour, split into on-time hours and all other hours.

    An hour is on time if at least one of its rows was ingested in that same hour.
    """
    has_on_time_rows = F.bool_or(F.col("ingestion_hour") == F.col("recording_hour"))
    hour_counts = (
        accepted_df.groupBy("recording_hour")
        .agg(has_on_time_rows, F.count("*"))
        .collect()
    )
    return (
        {hour: count for hour, is_on_time, count in hour_counts if is_on_time},
        {hour: count for hour, is_on_time, count in hour_counts if not is_on_time},
    )


def _find_new_keys(accepted_df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    return accepted_df.select(_KEY).distinct().join(existing_keys, _KEY, "left_anti")


def _find_existing_keys(
    snapshot: Snapshot, accepted_df: DataFrame, hours: Mapping[str, int]
) -> DataFrame:
    """Return the keys stored in ``hours`` that also appear in the accepted rows.

    Each ingestion hour contains a few late rows for every hour of the past week, so scattered
    input folders touch most of the table. Joining the late rows separately lets Spark broadcast
    their keys or build a runtime filter, which drops the other stored keys during the scan.
    """
    hour_filter = is_in_hours("recording_hour", hours)
    row_count = sum(hours.values())
    stored_keys = _read_packed_keys(snapshot, hours)
    late_keys = accepted_df.filter(hour_filter).select(_KEY).distinct()
    if row_count <= _FEW_STRAGGLERS or not snapshot.folders(
        _expand_partition_values(hours)
    ):
        return stored_keys.join(late_keys, _KEY, "left_semi")
    # Spark only builds a runtime filter from a scan that has a predicate.
    late_keys = materialize(late_keys).filter(hour_filter)
    with enable_runtime_filters(stored_keys.sparkSession, row_count):
        return materialize(stored_keys.join(late_keys, _KEY, "left_semi"))


def _read_packed_keys(snapshot: Snapshot, hours: Collection[str]) -> DataFrame:
    stored_df = snapshot.read(_expand_partition_values(hours)).filter(
        is_in_hours("recording_hour", hours)
    )
    return pack_record_ids(stored_df.select(_KEY))


def _expand_partition_values(hours: Collection[str]) -> set[str]:
    """Return every hour, day and month partition value under which ``hours`` can be stored."""
    return {
        period for hour in hours for period in (hour, day_key(hour), to_month_key(hour))
    }
