"""Queries that exercise individual stages of the billing pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.operators import dedup, ingestion, usage, validation
from meterledger.plans import billing, quarantine, totals
from meterledger.queries.rehearsal import (
    MID_MONTH_HOUR,
    NEXT_MONTH_START_HOUR,
    compute_archive_hourly_usage,
    compute_archive_readings,
    create_scratch_ledger,
)
from meterledger.schemas import CUMULATIVE_USAGE, RECORD_FIELDS
from meterledger.sources import archive
from meterledger.sources.json_lines import parse_lines
from meterledger.sources.scratch import materialize
from meterledger.sources.table import build_source_markers
from meterledger.windows import ALL_HOURS, HourRange, split_hour_ranges


def parse_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw JSON line into typed columns, with a status that flags invalid lines."""
    parsed_df = parse_lines(archive.usage_lines(spark, data_dir))
    return parsed_df.select(
        "file_name", "line_no", "ingestion_hour", "status", *RECORD_FIELDS
    )


def scan_window(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-01-15T08:30:00",
    end: str = "2026-01-15T14:30:00",
) -> DataFrame:
    """Return the raw rows that a run would read for one window of ingestion hours."""
    raw_df = archive.get_log_source(spark, data_dir).read(
        HourRange.from_times(start, end)
    )
    return raw_df.select(*RECORD_FIELDS, "ingestion_hour")


def lateness_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete rows that are neither too late nor too early, with their recording hour."""
    return validation.accepted(archive.usage_log(spark, data_dir)).drop("file_time")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: every rejected row with its reason and source file."""
    quarantine_table = create_scratch_ledger(spark, quarantine=True).quarantine
    snapshot = quarantine.quarantine_rejected_rows(
        archive.usage_log(spark, data_dir), quarantine_table
    )
    return snapshot.read().select(
        *RECORD_FIELDS, "ingestion_hour", "file_name", "reason"
    )


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one run's readings, deduplicated to the first accepted arrival per record ID."""
    ledger = create_scratch_ledger(spark)
    billing.ingest(archive.get_log_source(spark, data_dir), ALL_HOURS, ledger)
    return ledger.readings.read().select(*RECORD_FIELDS, "recording_hour")


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings after two insert-only merges, each with the run that inserted it."""
    log = archive.get_log_source(spark, data_dir)
    ledger = create_scratch_ledger(spark)
    first_snapshot, second_snapshot = [
        billing.ingest(log, window, ledger)
        for window in split_hour_ranges(MID_MONTH_HOUR)
    ]
    existing_df = first_snapshot.read()
    added_df = second_snapshot.added_since(first_snapshot).read()
    readings_df = existing_df.withColumn("run_no", F.lit(1)).union(
        added_df.withColumn("run_no", F.lit(2))
    )
    return readings_df.select(*dedup.READING_KEY, *RECORD_FIELDS[1:], "run_no")


def hour_range_scan(
    spark: SparkSession,
    data_dir: str,
    first_hour: str = "2026-01-31-00",
    last_hour: str = "2026-02-03-23",
) -> DataFrame:
    """Return stored readings for an inclusive range of recording hours, using partition pruning."""
    snapshot = billing.ingest(
        archive.get_log_source(spark, data_dir), ALL_HOURS, create_scratch_ledger(spark)
    )
    partitions = HourRange.closed(first_hour, last_hour).among(snapshot.partitions())
    return snapshot.read(partitions).select(
        *RECORD_FIELDS, "ingestion_hour", "recording_hour"
    )


def recompute_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recording hours and months affected by each hourly run."""
    return ingestion.recompute_scope(
        validation.accepted(archive.usage_log(spark, data_dir))
    )


def hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table: gallons per customer and recording hour, summed across meters."""
    return (
        create_scratch_ledger(spark)
        .hourly.overwrite(compute_archive_hourly_usage(spark, data_dir))
        .read()
    )


def cumulative_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative table: each customer's month-to-date running total by hour."""
    cumulative_df = usage.running_totals(compute_archive_hourly_usage(spark, data_dir))
    return (
        create_scratch_ledger(spark)
        .cumulative.overwrite(cumulative_df)
        .read()
        .select(*CUMULATIVE_USAGE.names)
    )


def cumulative_incremental(
    spark: SparkSession, data_dir: str, first_hour: str = MID_MONTH_HOUR
) -> DataFrame:
    """Compute running totals from ``first_hour`` onward, continuing from earlier stored totals."""
    hourly_df = materialize(compute_archive_hourly_usage(spark, data_dir))
    cumulative_table = create_scratch_ledger(spark).cumulative
    cumulative_table.overwrite(
        usage.running_totals(hourly_df.filter(F.col("recording_hour") < first_hour))
    )
    return totals.extend_cumulative(cumulative_table, hourly_df, first_hour)


def cumulative_every_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill running totals to every hour, so a month's final hour always holds the bill."""
    return usage.forward_fill_totals(
        materialize(compute_archive_hourly_usage(spark, data_dir))
    )


def replace_hour_range(
    spark: SparkSession,
    data_dir: str,
    first_hour: str = "2026-01-31-00",
    last_hour: str = "2026-02-03-23",
) -> DataFrame:
    """Return the hourly table as of month end, with only the given range of hours recomputed."""
    ledger = create_scratch_ledger(spark)
    readings_snapshot = billing.ingest(
        archive.get_log_source(spark, data_dir), ALL_HOURS, ledger
    )
    month_end_df = readings_snapshot.read().filter(
        F.col("ingestion_hour") < NEXT_MONTH_START_HOUR
    )
    ledger.hourly.overwrite(
        usage.aggregate_hourly_usage(month_end_df),
        build_source_markers(readings_snapshot),
    )
    return totals.refresh_hourly(ledger, HourRange.closed(first_hour, last_hour)).read()


def replace_hour_suffix(
    spark: SparkSession, data_dir: str, first_hour: str = "2026-01-31-00"
) -> DataFrame:
    """Return the cumulative table as of month end, recomputed from ``first_hour`` onward."""
    ledger = create_scratch_ledger(spark)
    hourly_snapshot = ledger.hourly.overwrite(
        compute_archive_hourly_usage(spark, data_dir)
    )
    month_end_df = dedup.readings(
        archive.get_log_source(spark, data_dir).read(
            HourRange(end=NEXT_MONTH_START_HOUR)
        )
    )
    ledger.cumulative.overwrite(
        usage.running_totals(usage.aggregate_hourly_usage(month_end_df)),
        build_source_markers(hourly_snapshot),
    )
    cumulative_snapshot = totals.refresh_cumulative(ledger, HourRange(first_hour))
    return cumulative_snapshot.read().select(*CUMULATIVE_USAGE.names)


def hourly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each hourly total: what each run added and published."""
    return usage.compute_hourly_revisions(compute_archive_readings(spark, data_dir))
