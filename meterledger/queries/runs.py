"""End-to-end billing runs that simulate production scenarios."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import pairwise

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.operators import ingestion
from meterledger.operators.usage import HOUR_KEY
from meterledger.plans import audit, billing, export, maintenance, repair, totals
from meterledger.plans.ledger import Ledger, LedgerState
from meterledger.queries.rehearsal import (
    MONTH_END_HOUR,
    MID_MONTH_HOUR,
    NEXT_MONTH_START_HOUR,
    create_scratch_ledger,
)
from meterledger.session import create_single_row_df
from meterledger.sources import archive
from meterledger.sources.files import optimize_file_listing
from meterledger.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from meterledger.sources.table import Table, collect_partition_values
from meterledger.sources.usage_log import JsonLog, ParquetLog
from meterledger.windows import ALL_HOURS, HourRange, split_hour_ranges, shift_hour


def billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run billing over the full log and return the published hourly usage and running totals."""
    ledger = create_scratch_ledger(spark)
    billing.run_billing(archive.get_log_source(spark, data_dir), None, None, ledger)
    return ledger.totals()


def billing_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals billed from JSON Lines files in hourly folders, quarantining rejected lines."""
    ledger = create_scratch_ledger(spark, quarantine=True)
    with temporary_folder(spark) as folder:
        log = JsonLog(spark, folder)
        log.deliver(archive.usage_lines(spark, data_dir))
        billing.run_billing(log, None, None, ledger)
    return ledger.totals()


def billing_window_run(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-01-15T08:00:00",
    end: str = "2026-01-15T14:00:00",
) -> DataFrame:
    """Return totals and new-reading counts after billing one window on top of all earlier hours."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    before = billing.run_billing(log, None, start, ledger)
    after = billing.run_billing(log, start, end, ledger)
    return _with_new_reading_counts(ledger.totals(), before, after)


def billing_hourly_runs(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Bill the latest hours one run at a time; return totals with the last run to add to each."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    latest_hours = collect_partition_values(log.read(), "ingestion_hour")[-runs:]
    windows = [HourRange(end=min(latest_hours, default=None))]
    windows += [HourRange.closed(hour, hour) for hour in latest_hours]
    states = [billing.run_window(log, window, ledger) for window in windows]
    if not latest_hours:
        return ledger.totals().withColumn("last_run", F.lit(0))
    added_df = _numbered([_read_added_readings(*pair) for pair in pairwise(states)])
    last_runs_df = added_df.groupBy(*HOUR_KEY).agg(F.max("run_no").alias("last_run"))
    return (
        ledger.totals().join(last_runs_df, list(HOUR_KEY), "left").fillna(0, "last_run")
    )


def billing_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly table metrics after a run, a rerun, an overlapping run and another rerun."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    run_metrics = []
    for window in (HourRange(end=NEXT_MONTH_START_HOUR), HourRange(MONTH_END_HOUR)):
        state = billing.run_window(log, window, ledger)
        run_metrics.append(_compute_table_metrics(ledger, "usage_month"))
        rerun_state = billing.run_window(
            log, HourRange(end=NEXT_MONTH_START_HOUR), ledger
        )
        run_metrics.append(_compute_table_metrics(ledger, "usage_month"))
        audit.assert_same_rows(state, rerun_state)
    metrics_df = _numbered(run_metrics).drop("hourly_gallons")
    return metrics_df.withColumnRenamed("published_gallons", "billed_gallons")


def billing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals after processing three windows in reverse chronological order."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    for window in reversed(split_hour_ranges(MID_MONTH_HOUR, NEXT_MONTH_START_HOUR)):
        billing.run_window(log, window, ledger)
    return ledger.totals()


def billing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals after two of three runs are interrupted between writes and restarted."""
    log = archive.get_log_source(spark, data_dir)
    root = create_scratch_folder(spark)
    first_window, second_window, third_window = split_hour_ranges(
        MID_MONTH_HOUR, NEXT_MONTH_START_HOUR
    )
    ledger = Ledger.under(spark, root)
    billing.run_window(log, first_window, ledger)

    billing.ingest(log, second_window, ledger)
    ledger = Ledger.under(spark, root)
    billing.run_window(log, second_window, ledger)

    billing.ingest(log, third_window, ledger)
    totals.refresh_hourly(ledger)
    ledger = Ledger.under(spark, root)
    billing.run_window(log, third_window, ledger)
    return ledger.totals()


def billing_empty_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table metrics for a missing log, the full log, a future window and an empty log."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    empty_folder = create_scratch_folder(spark)
    latest_hour = max(
        collect_partition_values(log.read(), "ingestion_hour"),
        default=NEXT_MONTH_START_HOUR,
    )
    runs = [
        (ParquetLog(spark, f"{empty_folder}/missing"), ALL_HOURS),
        (log, ALL_HOURS),
        (log, HourRange(shift_hour(latest_hour, 1), shift_hour(latest_hour, 2))),
        (ParquetLog(spark, empty_folder), ALL_HOURS),
    ]
    run_metrics = []
    for source, window in runs:
        billing.run_window(source, window, ledger)
        run_metrics.append(_compute_table_metrics(ledger))
    metrics_df = _numbered(run_metrics).drop("published_gallons")
    return metrics_df.withColumnRenamed("hourly_gallons", "billed_gallons")


def billing_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals after a second run ingests the late-arriving files that the first missed."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    billing.ingest_rows(log.read().filter(ingestion.landed_on_time()), ledger)
    before = totals.publish(ledger)
    after = billing.bill_late_files(log, ledger)
    return _with_new_reading_counts(ledger.totals(), before, after)


def billing_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals after replaying the schedule, including skipped runs, reruns and backfills."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    skipped_runs_table = Table(
        spark, create_scratch_folder(spark), schemas.SKIPPED_RUNS, "status"
    )
    billing.replay_schedule(
        log, archive.run_windows(spark, data_dir), ledger, skipped_runs_table
    )
    return ledger.totals()


def billing_rebuild_hours(
    spark: SparkSession,
    data_dir: str,
    first_hour: str = "2026-01-26-00",
    last_hour: str = "2026-02-01-23",
) -> DataFrame:
    """Return totals after rebuilding a range of recording hours from each record's latest copy."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    billing.run_window(log, ALL_HOURS, ledger)
    repair.rebuild_hours(log, first_hour, last_hour, ledger)
    return ledger.totals()


def billing_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals after merging replacements and withdrawals into the published tables."""
    ledger = create_scratch_ledger(spark)
    billing.run_window(archive.get_log_source(spark, data_dir), ALL_HOURS, ledger)
    repair.apply_corrections(archive.usage_corrections(spark, data_dir), ledger)
    return ledger.totals()


def corrections_after_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals after rerunning a corrected month plus later hours; corrections persist."""
    log = archive.get_log_source(spark, data_dir)
    root = create_scratch_folder(spark)
    billing.run_window(
        log, HourRange(end=NEXT_MONTH_START_HOUR), Ledger.under(spark, root)
    )
    repair.apply_corrections(
        archive.usage_corrections(spark, data_dir), Ledger.under(spark, root)
    )
    ledger = Ledger.under(spark, root)
    billing.run_window(log, ALL_HOURS, ledger)
    return ledger.totals()


def standing_corrections(
    spark: SparkSession,
    data_dir: str,
    first_hour: str = "2026-01-26-00",
    last_hour: str = "2026-02-01-23",
) -> DataFrame:
    """Return totals after withdrawals, then replacements, then a rebuild that preserves both."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    billing.run_window(log, ALL_HOURS, ledger)
    corrections_df = archive.usage_corrections(spark, data_dir)
    for action in ("withdraw", "replace"):
        repair.apply_corrections(
            corrections_df.filter(F.col("action_type") == action), ledger
        )
    repair.rebuild_hours(log, first_hour, last_hour, ledger)
    return ledger.totals()


def billing_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export totals after two runs and the corrections, then read them back as plain Parquet."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    export_paths = create_scratch_folder(spark), create_scratch_folder(spark)
    for window in split_hour_ranges(NEXT_MONTH_START_HOUR):
        billing.run_window(log, window, ledger)
        export.export_totals(ledger, *export_paths)
    repair.apply_corrections(archive.usage_corrections(spark, data_dir), ledger)
    export.export_totals(ledger, *export_paths)
    with optimize_file_listing(spark, export_paths[0]):
        hourly_df = spark.read.schema(schemas.HOURLY_USAGE).parquet(export_paths[0])
        cumulative_df = spark.read.schema(schemas.CUMULATIVE_USAGE).parquet(
            export_paths[1]
        )
    return hourly_df.join(cumulative_df, list(HOUR_KEY), "full")


def run_summary(
    spark: SparkSession,
    data_dir: str,
    start: str = MID_MONTH_HOUR,
    end: str = "2026-01-15-14",
) -> DataFrame:
    """Return summaries of four runs: before a gap, after it, its backfill and a rerun of that."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    before, gap, after = split_hour_ranges(start, end)
    reports = [
        billing.run_and_report(log, window, ledger)
        for window in (before, after, gap, gap)
    ]
    return _numbered(
        [create_single_row_df(spark, report, schemas.RUN_SUMMARY) for report in reports]
    )


def table_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bills across the tables after a run stops before refreshing the running totals."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    completed_window, interrupted_window = split_hour_ranges(NEXT_MONTH_START_HOUR)
    billing.run_window(log, completed_window, ledger)
    billing.ingest(log, interrupted_window, ledger)
    totals.refresh_hourly(ledger)
    return audit.compare_bills(ledger.state())


def concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals after a backfill and the current run write to the same tables concurrently.

    Both update the running totals of the month they share, and neither update may be lost.
    """
    root = create_scratch_folder(spark)
    backfill_window, history_window, current_window = split_hour_ranges(
        MID_MONTH_HOUR, NEXT_MONTH_START_HOUR
    )

    @inheritable_thread_target(spark)
    def run_in_new_session(window: HourRange) -> None:
        session = spark.newSession()
        log = archive.get_log_source(session, data_dir)
        billing.run_window(log, window, Ledger.under(session, root))

    run_in_new_session(history_window)
    with ThreadPoolExecutor(max_workers=2) as pool:
        for future in [
            pool.submit(run_in_new_session, window)
            for window in (backfill_window, current_window)
        ]:
            future.result()
    return Ledger.under(spark, root).totals()


def bill_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that runs after month end made to previously published bills."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    hourly_snapshots = []
    for window in split_hour_ranges(NEXT_MONTH_START_HOUR):
        billing.ingest(log, window, ledger)
        hourly_snapshots.append(totals.refresh_hourly(ledger))
    return audit.find_restated_bills(
        *hourly_snapshots, HourRange(end=NEXT_MONTH_START_HOUR)
    )


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of two runs after compacting the closed hours that both wrote to."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    for window in split_hour_ranges(MID_MONTH_HOUR):
        billing.ingest(log, window, ledger)
    latest_hour = max(
        collect_partition_values(log.read(), "ingestion_hour"), default=MID_MONTH_HOUR
    )
    compacted_snapshot = maintenance.compact_closed_hours(ledger.readings, latest_hour)
    return compacted_snapshot.read().select(*schemas.RECORD_FIELDS, "recording_hour")


def _read_added_readings(before: LedgerState, after: LedgerState) -> DataFrame:
    return after.readings.added_since(before.readings).read()


def _with_new_reading_counts(
    rows: DataFrame, before: LedgerState, after: LedgerState
) -> DataFrame:
    added_by_hour = _read_added_readings(before, after).groupBy(*HOUR_KEY)
    counts_df = added_by_hour.agg(F.count("*").alias("new_readings"))
    return rows.join(counts_df, list(HOUR_KEY), "left").fillna(0, "new_readings")


def _compute_table_metrics(ledger: Ledger, *by: str) -> DataFrame:
    """Compute and materialize metrics for the tables as currently stored."""
    return materialize(audit.compute_table_metrics(ledger.state(), *by))


def _numbered(run_dfs: list[DataFrame]) -> DataFrame:
    numbered_dfs = [
        df.select(F.lit(run_no).alias("run_no"), "*")
        for run_no, df in enumerate(run_dfs, start=1)
    ]
    return reduce(DataFrame.union, numbered_dfs)
