"""Validation rules that determine which log rows are billable.

Validation depends only on a row's own values and ingestion partition, never on other rows or the
current time. A rerun or backfill therefore accepts exactly the same rows, whenever it runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions import gallons, hours
from meterledger.functions.columns import built_once
from meterledger.limits import MAX_CLOCK_DRIFT_MINUTES, MAX_LATENESS_HOURS, RETRY_HOURS
from meterledger.schemas import RECORD_FIELDS


def accepted(log: DataFrame) -> DataFrame:
    """Return billable rows, including duplicates, with arrival metadata and ``recording_hour``."""
    valid_rows = log.filter(is_accepted()).select(
        *RECORD_FIELDS, "ingestion_hour", "file_time"
    )
    return with_recording_hour(valid_rows)


def get_rejected_rows(log: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with the first failed check as ``reason``."""
    reason = (
        F.when(F.isnull("recording_time"), "bad_time")
        .when(~_has_required_ids(), "bad_key")
        .when(~gallons.is_finite("usage_gallons"), "bad_usage")
        .when(is_late(), "late")
        .otherwise("early")
    )
    return log.filter(~is_accepted()).withColumn("reason", reason)


def with_timeliness(log: DataFrame) -> DataFrame:
    """Add ``status``: the rejection reason or, for billable rows, whether delivery was delayed."""
    status = (
        F.when(~is_complete(), "incomplete")
        .when(is_late(), "too_late")
        .when(is_early(), "too_early")
        .when(is_delayed(), "delayed")
        .otherwise("on_time")
    )
    return log.withColumn("status", status)


def with_recording_hour(df: DataFrame) -> DataFrame:
    """Add ``recording_hour``, the hour key derived from ``recording_time``."""
    return df.withColumn("recording_hour", hours.hour_key_at("recording_time"))


@built_once
def is_accepted() -> Column:
    """Check whether a row is complete and neither too late nor too early. Never null."""
    return is_complete() & ~is_late() & ~is_early()


@built_once
def is_complete() -> Column:
    """Check whether all five record fields are non-null and the usage amount is finite."""
    return (
        F.isnotnull("recording_time")
        & _has_required_ids()
        & gallons.is_finite("usage_gallons")
    )


def is_late() -> Column:
    """Check whether a row exceeds the meter's retention period at the start of its ingestion hour."""
    return F.col("recording_time") < folder_time(minutes=-MAX_LATENESS_HOURS * 60)


def is_early() -> Column:
    """Check whether a row postdates the end of its ingestion hour by more than the allowed drift."""
    return F.col("recording_time") > folder_time(minutes=60 + MAX_CLOCK_DRIFT_MINUTES)


def is_delayed() -> Column:
    """Check whether a row arrived after the normal delivery window, meaning its meter buffered it."""
    return F.col("recording_time") < folder_time(minutes=-RETRY_HOURS * 60)


@built_once
def folder_time(minutes: int) -> Column:
    """Return the start of the row's ingestion hour as a timestamp, offset by ``minutes``."""
    start_micros = hours.hour_number("ingestion_hour") * hours.MICROS_PER_HOUR
    return F.timestamp_micros(start_micros + minutes * hours.MICROS_PER_MINUTE)


def _has_required_ids() -> Column:
    return (
        F.isnotnull("record_id") & F.isnotnull("meter_id") & F.isnotnull("customer_id")
    )
