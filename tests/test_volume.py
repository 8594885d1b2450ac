"""Tests for shuffle volume and storage size. All readings and corrections are synthetic."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from random import Random
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.operators import dedup
from meterledger.plans import billing, bulk, export, merge, repair, totals
from meterledger.queries import runs, runs_sql
from meterledger.session import using
from meterledger.sources.usage_log import ParquetLog
from meterledger.windows import ALL_HOURS, HourRange
from tests.compare import assert_matches_sql
from tests.samples import make_timestamp, make_df, published, row

_rng = Random(7)
RECORD_IDS = [str(UUID(int=_rng.getrandbits(128))) for _ in range(12_000)]
ROWS = [
    row(f"03-02 0{i % 3}:00", record_id=record_id)
    for i, record_id in enumerate(RECORD_IDS)
]


@pytest.fixture
def log(spark, tmp_path) -> ParquetLog:
    source = ParquetLog(spark, str(tmp_path / "log"))
    source.deliver(make_df(spark, ROWS).coalesce(1))
    return source


@contextmanager
def shuffles(spark):
    """Measure the rows and bytes shuffled in the block, with automatic broadcast joins disabled."""
    scala_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = scala_context.dagScheduler().numTotalJobs()
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, scala_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = scala_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )


def test_corrections_do_not_shuffle_unaffected_readings(spark, log, ledger):
    billing.run_window(log, ALL_HOURS, ledger)
    corrections = [
        (1, RECORD_IDS[0], "withdraw"),
        (2, RECORD_IDS[1], "replace", 3.0),
        (3, RECORD_IDS[2], "withdraw"),
    ]
    with shuffles(spark) as metrics:
        repair.apply_corrections(
            make_df(spark, corrections, schemas.USAGE_CORRECTIONS), ledger
        )
    assert 0 < metrics["rows"] < len(ROWS) / 10
    assert list(published(ledger).values()) == [
        (3999, 3999),
        (4002, 8001),
        (3999, 12_000),
    ]


def test_corrections_exceeding_broadcast_limit_are_all_applied(
    spark, log, ledger, monkeypatch
):
    monkeypatch.setattr(repair, "_CHANGES_AT_ONCE", 1)
    billing.run_window(log, ALL_HOURS, ledger)
    corrections = [
        (n, RECORD_IDS[n], "withdraw" if n % 2 else "replace", 3.0) for n in range(4)
    ]
    repair.apply_corrections(
        make_df(spark, corrections, schemas.USAGE_CORRECTIONS), ledger
    )
    assert list(published(ledger).values()) == [
        (4001, 4001),
        (3999, 8000),
        (4002, 12_002),
    ]


def test_tables_and_exports_are_stored_compactly(log, ledger, tmp_path):
    billing.run_window(log, ALL_HOURS, ledger)
    export.export_totals(ledger, f"{tmp_path}/out/hourly", f"{tmp_path}/out/cumulative")
    stored_bytes = sum(
        file.stat().st_size for file in Path(ledger.readings.path).rglob("*.parquet")
    )
    assert stored_bytes < 25 * len(ROWS)
    assert {file.suffixes[-2] for file in (tmp_path / "out").rglob("*.parquet")} == {
        ".zstd"
    }


def test_overlapping_run_shuffles_packed_ids(spark, log, ledger):
    billing.ingest(log, HourRange(end="2026-03-02-02"), ledger)
    with shuffles(spark) as metrics:
        snapshot = billing.ingest(log, ALL_HOURS, ledger)
    assert 0 < metrics["bytes"] < 2 * 32 * len(ROWS)
    assert sorted(record.record_id for record in snapshot.read().collect()) == sorted(
        RECORD_IDS
    )


def test_updating_most_hours_shuffles_each_running_total_twice(spark, ledger):
    times = [f"03-{day:02d} {hour:02d}:00" for day in range(1, 9) for hour in range(24)]
    billing.ingest_rows(make_df(spark, map(row, times)), ledger)
    totals.publish(ledger)
    billing.ingest_rows(make_df(spark, map(row, times)), ledger)
    totals.refresh_hourly(ledger)
    with shuffles(spark) as metrics:
        totals.refresh_cumulative(ledger)
    assert metrics["rows"] == 2 * len(times)
    assert list(published(ledger).values()) == [
        (2, 2 * n + 2) for n in range(len(times))
    ]


def test_reingest_compares_keys_and_skips_deduplication(spark, log, ledger):
    snapshot = billing.ingest(log, ALL_HOURS, ledger)

    def with_failing_usage_column(df):
        return df.withColumn("usage_gallons", F.raise_error("computed").cast("double"))

    def failing_dedup_rule(df):
        return dedup.first_arrivals(with_failing_usage_column(df))

    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert billing.ingest_rows(log.read(), ledger, failing_dedup_rule) == snapshot


def test_late_files_shuffle_only_keys_of_readings_in_same_partitions(
    spark, log, ledger
):
    billing.run_window(log, ALL_HOURS, ledger)
    late_rows = [row(f"03-02 0{hour}:30", 2.0) for hour in range(3)]
    late_rows.append(row("03-02 01:30", 50.0, record_id=RECORD_IDS[0]))
    log.deliver(
        make_df(
            spark,
            [
                record | {"file_time": make_timestamp("03-03 12:00")}
                for record in late_rows
            ],
        )
    )
    with shuffles(spark) as metrics:
        billing.bill_late_files(log, ledger)
    assert 0 < metrics["bytes"] < 2 * 28 * len(ROWS)
    assert list(published(ledger).values()) == [
        (4002, 4002),
        (4002, 8004),
        (4002, 12_006),
    ]


def test_late_files_do_not_shuffle_unrelated_keys_from_earlier_hours(
    spark, log, ledger
):
    billing.run_window(log, ALL_HOURS, ledger)
    late_rows = [row(f"03-02 0{i % 3}:30", 2.0) for i in range(900)]
    late_rows += [record | {"usage_gallons": 50.0} for record in ROWS[:300]]
    arrival_fields = {
        "ingestion_hour": "2026-03-02-09",
        "file_time": make_timestamp("03-03 12:00"),
    }
    log.deliver(make_df(spark, [record | arrival_fields for record in late_rows]))
    with shuffles(spark) as metrics:
        billing.bill_late_files(log, ledger)
    assert 0 < metrics["rows"] < len(ROWS) / 2
    assert list(published(ledger).values()) == [
        (4600, 4600),
        (4600, 9200),
        (4600, 13_800),
    ]


def test_deduplication_of_many_late_rows_matches_reference_sql(
    spark, awkward_archive, monkeypatch
):
    monkeypatch.setattr(merge, "_FEW_STRAGGLERS", 0)
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        billed_df = runs.billing_late_files(spark, awkward_archive)
        assert_matches_sql(billed_df, runs_sql.BILLING_LATE_FILES, awkward_archive)


def test_hour_partitioned_write_shuffles_packed_ids(spark, log, tmp_path):
    partitioned_log = ParquetLog(spark, str(tmp_path / "by_hour"))
    with shuffles(spark) as metrics:
        partitioned_log.deliver(log.read(), hour_folders=True)
    assert 0 < metrics["bytes"] < 32 * len(ROWS)
    assert sorted(
        record.record_id for record in partitioned_log.read().collect()
    ) == sorted(RECORD_IDS)


def test_bulk_ingest_shuffles_rows_once(spark, ledger, monkeypatch):
    monkeypatch.setattr(bulk, "_MIN_ROWS", 1)
    wide_rows = [
        record | {"meter_id": _rng.randbytes(250).hex()} for record in ROWS[:2_000]
    ]
    with shuffles(spark) as metrics, using(
        spark, {"spark.sql.shuffle.partitions": "40"}
    ):
        snapshot = billing.ingest_rows(
            make_df(spark, wide_rows + wide_rows[:20]), ledger
        )
    assert 0 < metrics["bytes"] < 1.5 * 500 * len(wide_rows)
    assert snapshot.read().count() == len(wide_rows)
    assert len(snapshot.read().inputFiles()) == len(snapshot.partitions())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            runs.corrections_after_rerun, runs_sql.CORRECTIONS_AFTER_RERUN, id="runs"
        ),
    ],
)
def test_bulk_ingest_deduplication_matches_reference_sql(
    spark, awkward_archive, monkeypatch, query, sql
):
    for name, value in {"_MIN_ROWS": 1, "_MAX_COPY_SHARE": 1}.items():
        monkeypatch.setattr(bulk, name, value)
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, awkward_archive), sql, awkward_archive)
