"""Batch lookups that answer customer inquiries about usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions import gallons, hours
from meterledger.operators import usage
from meterledger.operators.usage import HOUR_KEY, MONTH_KEY


def filter_usage_for_inquiries(
    inquiries_df: DataFrame, hourly_df: DataFrame
) -> DataFrame:
    """Filter hourly usage to the customers and months referenced by an inquiry."""
    month = hours.month_of(hours.hour_key_at("about_time")).alias("usage_month")
    inquiry_keys_df = inquiries_df.select("customer_id", month).distinct()
    return (
        usage.with_usage_month(hourly_df)
        .join(inquiry_keys_df, list(MONTH_KEY), "left_semi")
        .select(hourly_df.columns)
    )


def get_inquiry_day_usage(inquiries_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return the customer's hourly usage and running totals on each inquiry's requested day."""
    inquiry_days_df = inquiries_df.withColumn(
        "day", hours.day_of(hours.hour_key_at("about_time"))
    )
    usage_df = totals_df.withColumn("day", hours.day_of("recording_hour"))
    return inquiry_days_df.join(usage_df, ["customer_id", "day"]).select(
        "inquiry_id",
        "recording_hour",
        "customer_id",
        "total_usage_gallons",
        "cumulative_usage_gallons",
    )


def compute_month_to_date(inquiries_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Return the month-to-date total and latest usage hour as of each inquiry's requested hour.

    The requested hours are unioned with the hourly totals as marker rows without usage, which pick
    up the running total. This as-of join avoids pairing all of a customer's inquiries and hours.
    """
    inquiry_hours_df = inquiries_df.withColumn(
        "recording_hour", hours.hour_key_at("about_time")
    )
    markers_df = inquiry_hours_df.select(*HOUR_KEY, F.lit(True).alias("asked")).dropna()
    timeline_df = (
        filter_usage_for_inquiries(inquiries_df, hourly_df)
        .unionByName(markers_df, allowMissingColumns=True)
        .groupBy(*HOUR_KEY)
        .agg(
            F.max("total_usage_gallons").alias("used"),
            F.bool_or("asked").alias("asked"),
        )
    )
    running_window = Window.partitionBy(*MONTH_KEY).orderBy("recording_hour")
    last_usage_hour = F.max(F.when(F.isnotnull("used"), F.col("recording_hour"))).over(
        running_window
    )
    running_total = F.coalesce(gallons.total_over("used", running_window), F.lit(0.0))
    month_to_date_df = (
        usage.with_usage_month(timeline_df)
        .withColumns(
            {"as_of_hour": last_usage_hour, "month_to_date_gallons": running_total}
        )
        .filter("asked")
    )
    return inquiry_hours_df.join(month_to_date_df, list(HOUR_KEY), "left").select(
        "inquiry_id", "as_of_hour", "month_to_date_gallons"
    )
