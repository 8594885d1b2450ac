"""Tests for the physical plan properties that scalability depends on, and for scratch storage."""

import re
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from meterledger.functions import salting
from meterledger.operators import sweep
from meterledger.queries import monitoring, stages
from meterledger.queries.rehearsal import compute_archive_hourly_usage
from meterledger.session import using
from meterledger.sources import files, scratch
from tests.plans import get_physical_plan
from tests.samples import collect_sorted_tuples


def test_window_filter_is_pushed_down_to_scan(spark, sample_archive):
    with using(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(stages.scan_window(spark, sample_archive))
    assert "GreaterThanOrEqual(ingestion_hour,2026-01-15-08)" in plan
    assert "LessThan(ingestion_hour,2026-01-15-14)" in plan


def test_hourly_usage_is_partially_aggregated_before_both_shuffles(
    spark, sample_archive
):
    plan = get_physical_plan(compute_archive_hourly_usage(spark, sample_archive))
    exchange_children = re.findall(r"Exchange .*\n(.*)", plan)
    assert ["partial_" in node for node in exchange_children] == [True, True]
    assert "file_name" not in plan and "file_time" not in plan


def test_prefix_sum_splits_hot_key_into_slices_and_sums_across_them(spark):
    rng = Random(5)
    deltas = [(rng.randrange(50), rng.choice([-1, 1, 3])) for _ in range(300)]
    query_points = [
        (7 if point_id % 2 else rng.randrange(-5, 55), point_id)
        for point_id in range(600)
    ]
    events = [("hot", time, delta, None) for time, delta in deltas]
    events += [("hot", time, 0, (point_id,)) for time, point_id in query_points]
    events_df = spark.createDataFrame(
        events, "key string, time int, step int, row struct<number: int>"
    )
    with using(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = sweep.with_prefix_sum(events_df, ["key", "time"], "total")

    assert (
        spark.read.parquet(*result_df.inputFiles()).select("slice").distinct().count()
        == 8
    )
    assert collect_sorted_tuples(result_df) == [
        (point_id, sum(delta for delta_time, delta in deltas if delta_time <= time))
        for time, point_id in query_points
    ]


@pytest.mark.parametrize(
    "query", [monitoring.unbilled_usage, monitoring.watermark_rule_gap]
)
def test_hot_record_id_is_partially_aggregated_before_shuffle(
    spark, sample_archive, query
):
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(query(spark, sample_archive))
    [exchange_child] = re.findall(r"Exchange hashpartitioning\(record_id.*\n(.*)", plan)
    assert "partial_" in exchange_child and "Broadcast" not in plan


def test_salting_spreads_hot_key_without_duplicating_rows(spark):
    salted_df = salting.with_salt(
        spark.range(5_000).withColumn("group", F.col("id") > 1), "id"
    )
    groups_df = salted_df.groupBy("group").agg(
        F.count("*").alias("size"), salting.collect_salts()
    )
    small_salt_count, hot_salt_count = sorted(
        len(group.salts) for group in groups_df.collect()
    )
    assert small_salt_count <= 2 and hot_salt_count > 1_000
    counts_df = (
        salting.salted_join(salted_df, groups_df, ["group"]).groupBy("size").count()
    )
    assert dict(counts_df.collect()) == {2: 2, 4_998: 4_998}


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    written_files = scratch.materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        file.startswith(checkpoint_dir.as_uri()) for file in written_files
    )


def test_temporary_folder_deletes_only_itself_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    with scratch.temporary_folder(spark) as folder:
        assert set(checkpoint_dir.iterdir()) - before == {Path(folder)}
    assert set(checkpoint_dir.iterdir()) == before


def test_cluster_without_checkpoint_dir_raises():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(Mock(conf={}, sparkContext=spark_context))


def test_filesystem_without_atomic_rename_requires_single_writer(spark):
    with pytest.raises(ValueError, match="atomically"):
        files.require_atomic_rename(spark, "s3a")
    with using(spark, {files.SINGLE_WRITER_SETTING: "true"}):
        files.require_atomic_rename(spark, "s3a")


def test_job_leaves_session_config_unchanged(spark, awkward_archive):
    before = spark.conf.getAll
    stages.merge_insert_only(spark, awkward_archive)
    assert spark.conf.getAll == before
