"""Tests that table commits are atomic and concurrent writers do not lose updates."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.plans import maintenance
from meterledger.session import using
from meterledger.sources.table import Change, Table, WriteConflict
from tests.samples import make_df, collect_sorted_tuples

EARLY = "2026-03-02-06"
MIDDLE = "2026-03-02-07"
LATE = "2026-03-02-08"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        spark, str(tmp_path / "hourly"), schemas.HOURLY_USAGE, "recording_hour"
    )
    table.overwrite(build_usage_df(table, {EARLY: 1.0, MIDDLE: 2.0, LATE: 3.0}))
    return table


def build_usage_df(table, usage_by_hour):
    return make_df(
        table.spark, [("home", *pair) for pair in usage_by_hour.items()], table.schema
    )


def collect_hourly_usage(df):
    return collect_sorted_tuples(df, "recording_hour", "total_usage_gallons")


def test_replace_drops_partitions_without_new_rows_and_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.update(
        lambda _: Change(build_usage_df(table, {MIDDLE: 9.0}), replaces=[MIDDLE, LATE])
    )
    assert collect_hourly_usage(table.read()) == [(EARLY, 1.0), (MIDDLE, 9.0)]
    assert collect_hourly_usage(snapshot_df) == [
        (EARLY, 1.0),
        (MIDDLE, 2.0),
        (LATE, 3.0),
    ]


def test_failed_write_leaves_table_unchanged(table):
    before = table.snapshot()
    failing_col = F.when(
        F.col("recording_hour") == LATE, F.raise_error("staged")
    ).otherwise(0.0)
    with pytest.raises(PySparkException):
        table.overwrite(before.read().withColumn("total_usage_gallons", failing_col))
    assert table.snapshot() == before
    assert len(list(Path(table.path).glob("write=*"))) == 1
    assert collect_hourly_usage(table.read()) == [
        (EARLY, 1.0),
        (MIDDLE, 2.0),
        (LATE, 3.0),
    ]


def test_noop_change_creates_no_version_or_folder(table):
    assert table.update(lambda _: Change(build_usage_df(table, {}))).version == 1
    assert len(list(Path(table.path).glob("write=*"))) == 1


@pytest.mark.parametrize(("consulted", "plans"), [(None, 2), ([LATE], 2), ([EARLY], 1)])
def test_change_is_replanned_only_when_concurrent_write_overlaps_read_set(
    table, consulted, plans
):
    planned_versions = []

    def plan_change(snapshot):
        if not planned_versions:
            table.update(lambda _: Change(build_usage_df(table, {LATE: 4.0})))
        planned_versions.append(snapshot.version)
        return Change(build_usage_df(table, {EARLY: 5.0}), consulted=consulted)

    table.update(plan_change)
    assert len(planned_versions) == plans
    assert [gallons for _, gallons in collect_hourly_usage(table.read())] == [
        1.0,
        5.0,
        2.0,
        3.0,
        4.0,
    ]


def test_update_raises_write_conflict_when_retries_are_exhausted(table):
    def plan_change(snapshot):
        table.update(lambda _: Change(marks={"rival": snapshot.version}))
        return Change(replaces=[EARLY])

    with pytest.raises(WriteConflict):
        table.update(plan_change)
    assert EARLY in table.snapshot().partitions()


def test_concurrent_writers_do_not_lose_updates(table):
    def increment_count(_):
        writer_table = replace(table, spark=table.spark.newSession())
        writer_table.update(
            lambda snapshot: Change(marks={"count": snapshot.marks.get("count", 0) + 1})
        )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(increment_count, range(8)))
    assert table.snapshot().marks == {"count": 8}
    assert not list(Path(table.path).rglob("_pending-*"))


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    skewed_df = spark.range(0, 200_000, numPartitions=8).select(
        F.sha1(F.col("id").cast("string")).alias("customer_id"),
        F.when(F.col("id") < 10, EARLY).otherwise(LATE).alias("recording_hour"),
        F.lit(1.0).alias("total_usage_gallons"),
    )
    with using(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1MB"}):
        snapshot = table.overwrite(skewed_df)
    assert len(snapshot.read([EARLY]).inputFiles()) == 1
    assert len(snapshot.read([LATE]).inputFiles()) >= 4
    assert snapshot.read().count() == 200_000


def test_folders_expire_only_when_unreferenced_by_retained_versions(table):
    first_snapshot = table.snapshot()
    table.update(lambda _: Change(build_usage_df(table, {LATE: 4.0}), replaces=[LATE]))
    assert maintenance.list_expired_folders(
        table, 1, oldest_kept=2
    ) == first_snapshot.folders([LATE])
    assert maintenance.list_expired_folders(table, 1, oldest_kept=1) == []
