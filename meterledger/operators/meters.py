"""Meter diagnostics: detection of leaks, connectivity outages and fast clocks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions import gallons, hours
from meterledger.limits import MAX_CLOCK_DRIFT_MINUTES
from meterledger.operators import sweep, validation


def detect_continuous_flow(readings_df: DataFrame, min_hours: int = 24) -> DataFrame:
    """Find each meter's runs of consecutive hours with flow, which usually indicate a leak."""
    hourly_flow_df = (
        readings_df.groupBy(
            "meter_id", hours.hour_number_at("recording_time").alias("hour")
        )
        .agg(gallons.total("usage_gallons").alias("flow"))
        .filter(gallons.round_amount("flow") > 0)
    )
    # Gaps and islands: hour minus row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(Window.partitionBy("meter_id").orderBy("hour"))
    return (
        hourly_flow_df.withColumn("stretch", F.col("hour") - row_number)
        .groupBy("meter_id", "stretch")
        .agg(
            hours.hour_key(F.min("hour")).alias("first_hour"),
            hours.hour_key(F.max("hour")).alias("last_hour"),
            F.count("*").alias("flow_hours"),
            gallons.total("flow").alias("gallons"),
            F.min("flow").alias("min_hourly_gallons"),
        )
        .filter(F.col("flow_hours") >= min_hours)
        .drop("stretch")
    )


def detect_outages(readings_df: DataFrame, min_readings: int = 3) -> DataFrame:
    """Find runs of consecutive readings that a meter buffered and delivered late.

    Two delayed readings belong to one outage if the same number of on-time readings precedes them.
    """
    order_cols = ("meter_id", "recording_time", "record_id")
    delayed_row = F.when(
        validation.is_delayed(),
        F.struct(*order_cols, "usage_gallons", "ingestion_hour"),
    )
    timeline_df = readings_df.select(*order_cols, delayed_row.alias("row"))
    first_reading = F.min(F.struct("recording_time", "record_id"))
    outage_groups = sweep.with_preceding_null_count(
        timeline_df, order_cols, "timely_before"
    ).groupBy("meter_id", "timely_before")
    return (
        outage_groups.agg(
            first_reading["record_id"].alias("first_record_id"),
            first_reading["recording_time"].alias("first_time"),
            F.max("recording_time").alias("last_time"),
            F.count("*").alias("readings"),
            gallons.total("usage_gallons").alias("gallons"),
            F.max("ingestion_hour").alias("delivered_hour"),
        )
        .filter(F.col("readings") >= min_readings)
        .select(
            "first_record_id",
            "meter_id",
            "first_time",
            "last_time",
            "readings",
            "gallons",
            "delivered_hour",
        )
    )


def detect_fast_clocks(log_df: DataFrame) -> DataFrame:
    """Find meters with any row, billable or not, dated past its file time plus allowed drift."""
    lead_micros = F.unix_micros("recording_time") - F.unix_micros("file_time")
    is_ahead = lead_micros > MAX_CLOCK_DRIFT_MINUTES * hours.MICROS_PER_MINUTE
    hour_if_ahead = F.when(is_ahead, hours.hour_number("ingestion_hour"))
    return (
        log_df.dropna(subset=["meter_id", "recording_time"])
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(is_ahead).alias("rows_ahead"),
            hours.floor_div(F.max(lead_micros), hours.MICROS_PER_SECOND).alias(
                "max_lead_seconds"
            ),
            hours.hour_key(F.min(hour_if_ahead)).alias("first_hour"),
            hours.hour_key(F.max(hour_if_ahead)).alias("last_hour"),
        )
        .filter(F.col("rows_ahead") > 0)
    )
