"""Summary statistics for the billing tables and meter fleet, exact or from mergeable sketches."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions import gallons, hours
from meterledger.operators import usage

# 2**14 registers estimate a distinct count with a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def summarize_totals(totals: DataFrame) -> DataFrame:
    """Compute counts and summary statistics of hourly and cumulative usage in a single pass."""
    amount_cols = {
        "hourly": "total_usage_gallons",
        "cumulative": "cumulative_usage_gallons",
    }
    table_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.count(amount_col).alias("n_rows"),
            F.count_distinct("customer_id").alias("customers"),
            F.try_divide(gallons.total(amount_col), F.count(amount_col)).alias(
                "mean_gallons"
            ),
            F.stddev_samp(amount_col).alias("stddev_gallons"),
            F.min(amount_col).alias("min_gallons"),
            F.max(amount_col).alias("max_gallons"),
        )
        for table_name, amount_col in amount_cols.items()
    ]
    return totals.agg(F.array(*table_stats).alias("tables")).select(F.inline("tables"))


def preview_usage(hourly: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first rows by customer and hour, with row numbers and running totals."""
    # Applying the limit first is safe because a running total depends only on preceding rows.
    first_rows = usage.running_totals(hourly.orderBy(*usage.HOUR_KEY).limit(num_rows))
    row_number = F.row_number().over(Window.orderBy(*usage.HOUR_KEY))
    return first_rows.select(row_number.alias("row_no"), *usage.TOTALS)


def summarize_partitions(readings: DataFrame) -> DataFrame:
    """Count the readings, customers, meters and source ingestion partitions per recording hour."""
    source_counts = readings.groupBy(
        *usage.HOUR_KEY, "meter_id", "ingestion_hour"
    ).count()
    return source_counts.groupBy("recording_hour").agg(
        F.sum("count").alias("readings"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("meter_id").alias("meters"),
        F.count_distinct("ingestion_hour").alias("source_folders"),
    )


def compute_demand(readings: DataFrame) -> DataFrame:
    """Aggregate total usage by hour, day and month, with exact customer and meter counts.

    Each grain is rolled up from the finer grain's per-meter rows instead of from the raw readings.
    """
    sum_exprs = (
        gallons.total("gallons").alias("gallons"),
        F.sum("readings").alias("readings"),
    )
    meter_usage = readings.select(
        "customer_id",
        "meter_id",
        F.col("recording_hour").alias("usage_period"),
        F.col("usage_gallons").alias("gallons"),
        F.lit(1).alias("readings"),
    )
    rollups = []
    for grain, to_period in {
        "hour": F.col,
        "day": hours.day_of,
        "month": hours.month_of,
    }.items():
        period = to_period("usage_period").alias("usage_period")
        meter_usage = meter_usage.groupBy(period, "customer_id", "meter_id").agg(
            *sum_exprs
        )
        period_totals = meter_usage.groupBy("usage_period").agg(
            *sum_exprs,
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("meter_id").alias("meters"),
        )
        rollups.append(period_totals.select(F.lit(grain).alias("grain"), "*"))
    return reduce(DataFrame.union, rollups)


def estimate_active_fleet(accepted: DataFrame) -> DataFrame:
    """Estimate the number of active customers and meters per day and per month.

    Only one small HyperLogLog sketch per task and day is shuffled. Monthly estimates merge the
    daily sketches.
    """
    id_cols = {"customers": "customer_id", "meters": "meter_id"}
    # Hash the IDs first because the sketch ignores the empty string, which is a valid ID.
    daily_sketches = accepted.groupBy(hours.day_of("recording_hour").alias("day")).agg(
        F.count("*").alias("log_rows"),
        *(
            F.hll_sketch_agg(F.xxhash64(id_cols[name]), _SKETCH_BITS).alias(name)
            for name in id_cols
        ),
    )
    period_by_grain = F.create_map(
        F.lit("day"), F.col("day"), F.lit("month"), hours.month_of("day")
    )
    return (
        daily_sketches.select(
            F.explode(period_by_grain).alias("grain", "usage_period"),
            "log_rows",
            *id_cols,
        )
        .groupBy("grain", "usage_period")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ),
        )
    )


def compute_usage_percentiles(
    hourly: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of hourly customer usage for each month."""
    usage_df = usage.with_usage_month(hourly).withColumnRenamed(
        "total_usage_gallons", "gallons"
    )
    return _approx_percentiles_by_group(
        usage_df, "usage_month", "gallons", percentiles, count_as="n_rows"
    )


def compute_delay_percentiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of recording-to-landing delay in seconds, per ingestion date."""
    delay_micros = F.unix_micros("file_time") - F.unix_micros("recording_time")
    delays = log.filter(F.isnotnull("recording_time")).select(
        hours.day_of("ingestion_hour").cast("date").alias("ingestion_date"),
        (delay_micros / hours.MICROS_PER_SECOND).alias("delay_seconds"),
    )
    return _approx_percentiles_by_group(
        delays, "ingestion_date", "delay_seconds", percentiles, count_as="log_rows"
    )


def _approx_percentiles_by_group(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    count_as: str,
) -> DataFrame:
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    value_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "found")
    return (
        df.groupBy(group_col)
        .agg(F.count("*").alias(count_as), estimates.alias("found"))
        .select(
            group_col, count_as, F.explode(value_by_percentile).alias("pct", value_col)
        )
        .select(group_col, "pct", count_as, value_col)
    )
