"""Monitoring reports for the billing tables, log data quality, run schedule and meter fleet."""

from pyspark.sql import DataFrame, SparkSession

from meterledger.operators import (
    assignments,
    dedup,
    extent,
    forecasts,
    ingestion,
    meters,
    schedule,
    statistics,
    usage,
    validation,
)
from meterledger.plans import audit, billing
from meterledger.queries.rehearsal import (
    compute_archive_hourly_usage,
    compute_archive_readings,
    create_scratch_ledger,
)
from meterledger.sources import archive
from meterledger.windows import ALL_HOURS


def usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-run counts and summary statistics for hourly usage and running totals."""
    return statistics.summarize_totals(
        usage.running_totals(compute_archive_hourly_usage(spark, data_dir))
    )


def usage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the totals, ordered by customer and hour."""
    return statistics.preview_usage(compute_archive_hourly_usage(spark, data_dir))


def partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hourly partition of the written readings table, checked against its folders."""
    snapshot = billing.ingest(
        archive.get_log_source(spark, data_dir), ALL_HOURS, create_scratch_ledger(spark)
    )
    return audit.partition_report(snapshot)


def system_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate utility-wide usage by hour, day and month, with customer and meter counts."""
    return statistics.compute_demand(compute_archive_readings(spark, data_dir))


def late_usage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final utility-wide usage for the hours that can still receive late readings."""
    log_df = archive.usage_log(spark, data_dir)
    return forecasts.forecast_open_hours(
        dedup.readings(log_df), extent.last_hour(log_df)
    )


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active customers and meters by day and month."""
    return statistics.estimate_active_fleet(
        validation.accepted(archive.usage_log(spark, data_dir))
    )


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of hourly customer usage for each month."""
    return statistics.compute_usage_percentiles(
        compute_archive_hourly_usage(spark, data_dir)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of the delay between recording and file arrival."""
    return statistics.compute_delay_percentiles(archive.usage_log(spark, data_dir))


def ingestion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate and billed rows in each ingestion hour."""
    return ingestion.funnel(archive.usage_log(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated records and whether their duplicates conflict or arrived far apart."""
    return ingestion.duplicates(archive.usage_log(spark, data_dir))


def same_reading_new_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that were resent under a new record id and are therefore billed twice."""
    return ingestion.resent_under_new_id(compute_archive_readings(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays and the share of readings received by each delay."""
    return ingestion.delay_profile(compute_archive_readings(spark, data_dir))


def unbilled_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage that is never billed because every copy was rejected as too late or too early."""
    return ingestion.unbilled_usage(archive.usage_log(spark, data_dir))


def watermark_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed readings that a standard seven-day watermark would drop."""
    return ingestion.behind_plain_watermark(archive.usage_log(spark, data_dir))


def run_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scheduled run's validity and how many rows arrived before and after it started."""
    return schedule.audit_runs(
        archive.run_windows(spark, data_dir), archive.usage_log(spark, data_dir)
    )


def missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that no scheduled run has read, to identify the windows that need a rerun."""
    runs_df = archive.run_windows(spark, data_dir)
    log_df = archive.usage_log(spark, data_dir)
    return schedule.find_missed_files(runs_df, log_df)


def continuous_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters with positive usage in at least 24 consecutive hours."""
    return meters.detect_continuous_flow(compute_archive_readings(spark, data_dir))


def meter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect connectivity outages from consecutive readings that a meter buffered and sent late."""
    return meters.detect_outages(compute_archive_readings(spark, data_dir))


def meter_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters whose clocks run ahead by more than the five-minute tolerance."""
    return meters.detect_fast_clocks(archive.usage_log(spark, data_dir))


def misassigned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage billed to a customer who was not assigned to the meter at recording time."""
    assignments_df = archive.meter_assignments(spark, data_dir)
    return assignments.misassigned(
        compute_archive_readings(spark, data_dir), assignments_df
    )


def silent_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that were in service during a month but have no billed readings in it."""
    assignments_df = archive.meter_assignments(spark, data_dir)
    return assignments.silent_meters(
        compute_archive_readings(spark, data_dir), assignments_df
    )
