"""Forecasts of final usage for open hours and of month-end bills."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions import gallons, hours
from meterledger.limits import MAX_LATENESS_HOURS
from meterledger.operators import usage
from meterledger.sources.scratch import materialize

# Pseudo-count added to every day so that sparse data cannot produce spurious weekly seasonality.
_SMOOTHING_READINGS = 100


def forecast_open_hours(readings_df: DataFrame, current_hour: Column) -> DataFrame:
    """Estimate the final utility-wide usage of each hour that late readings can still change.

    Settled hours give the fraction of gallons that has arrived after each delay. An open hour's
    known usage is divided by the fraction for its age at ingestion hour number ``current_hour``.
    """
    totals_df = readings_df.groupBy("recording_hour", "ingestion_hour").agg(
        gallons.total("usage_gallons").alias("gallons")
    )
    with_age_df = totals_df.withColumn(
        "age", current_hour - hours.hour_number("recording_hour")
    )
    is_settled = F.col("age") >= MAX_LATENESS_HOURS
    delay = hours.hours_between("recording_hour", "ingestion_hour")
    by_delay_df = with_age_df.groupBy(
        F.when(is_settled, delay).otherwise(F.col("age")).alias("wait")
    ).agg(
        gallons.total(F.when(is_settled, F.col("gallons"))).alias("settled_gallons"),
        gallons.total(F.when(~is_settled, F.col("gallons"))).alias("known_gallons"),
        F.max(F.when(~is_settled, F.col("recording_hour"))).alias("recording_hour"),
    )
    # Unpartitioned windows are safe here: the time limits allow only 170 distinct delays.
    cumulative_gallons = gallons.total_over("settled_gallons", Window.orderBy("wait"))
    total_gallons = gallons.total_over("settled_gallons", Window.partitionBy())
    completion = F.when(
        (cumulative_gallons > 0) & (total_gallons > 0),
        cumulative_gallons / total_gallons,
    )
    return (
        by_delay_df.withColumn("completion", completion)
        .filter(F.isnotnull("recording_hour") & (F.col("wait") >= 0))
        .withColumn("estimated_gallons", F.col("known_gallons") / F.col("completion"))
        .select("recording_hour", "known_gallons", "completion", "estimated_gallons")
    )


@dataclass(frozen=True)
class MonthModel:
    """Fleet-wide day-of-week seasonality and average ingestion delay."""

    weekday_weights: tuple[float, ...]
    delay_days: float

    @classmethod
    def fit(cls, daily_df: DataFrame, today: date) -> MonthModel:
        """Fit to the month's days before ``today``, collecting one row per day to the driver."""
        fleet_df = daily_df.groupBy("usage_date").agg(
            F.sum("readings"), F.sum("delay_hours")
        )
        daily_rows = fleet_df.collect()
        counts = {day: reading_count for day, reading_count, _ in daily_rows}
        past_days = [
            today.replace(day=day_of_month) for day_of_month in range(1, today.day)
        ]
        smoothed_counts = {
            day: counts.get(day, 0) + _SMOOTHING_READINGS for day in past_days
        }
        mean_count = fmean(smoothed_counts.values()) if smoothed_counts else 1.0
        weights = tuple(
            fmean(
                [smoothed_counts[day] for day in past_days if day.weekday() == weekday]
                or [mean_count]
            )
            / mean_count
            for weekday in range(7)
        )
        total_delay_hours = sum(delay_hours for _, _, delay_hours in daily_rows)
        return cls(
            weights, max(total_delay_hours, 0) / 24 / max(sum(counts.values()), 1)
        )

    def growth(self, today: date) -> float:
        """Return the ratio of the month's remaining usage to that known at the start of ``today``."""
        _, days_in_month = calendar.monthrange(today.year, today.month)
        weights = [
            self.weekday_weights[today.replace(day=n + 1).weekday()]
            for n in range(days_in_month)
        ]
        elapsed_weight = sum(weights[: today.day - 1])
        known_weight = max(elapsed_weight - self.delay_days, elapsed_weight / 2)
        return sum(weights) / known_weight - 1 if known_weight else 0.0


def backtest_month_end(readings_df: DataFrame, today: date) -> DataFrame:
    """Compare each customer's bill as forecast at the start of ``today`` with the actual bill.

    The forecast uses only readings ingested before that day. A customer's largest reading is billed
    but not extrapolated, since an outlier such as filling a pool says little about future usage.
    """
    month_df = readings_df.filter(hours.month_of("recording_hour") == f"{today:%Y-%m}")
    is_known = (F.col("ingestion_hour") < f"{today}-00").alias("known")
    daily_df = materialize(
        usage.with_usage_date(month_df)
        .groupBy("customer_id", "usage_date", is_known)
        .agg(
            F.count("*").alias("readings"),
            gallons.total("usage_gallons").alias("gallons"),
            F.max("usage_gallons").alias("largest"),
            F.sum(hours.hours_between("recording_hour", "ingestion_hour")).alias(
                "delay_hours"
            ),
        )
    )
    growth = MonthModel.fit(daily_df.filter("known"), today).growth(today)

    def when_known(col_name: str) -> Column:
        return F.when(F.col("known"), F.col(col_name))

    known_gallons = gallons.total(when_known("gallons"))
    known_count = F.sum(when_known("readings"))
    baseline_gallons = F.coalesce(
        F.try_divide(known_gallons - F.max(when_known("largest")), known_count - 1)
        * known_count,
        known_gallons,
    )
    return (
        daily_df.groupBy("customer_id")
        .agg(
            known_gallons.alias("known_gallons"),
            gallons.total("gallons").alias("actual_gallons"),
            (known_gallons + F.greatest(baseline_gallons, F.lit(0.0)) * growth).alias(
                "forecast_gallons"
            ),
        )
        .filter(F.isnotnull("known_gallons"))
    )
