"""Usage estimates for meters that stopped reporting or whose readings were lost.

Most meters report only while water flows, so a period without readings does not imply missing data.
It counts as a gap only if it is longer than a meter can buffer its readings and is also highly
unlikely given that meter's reporting history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.functions import gallons, hours
from meterledger.limits import MAX_LATENESS_HOURS
from meterledger.operators import assignments, dedup, extent, validation
from meterledger.operators.usage import MONTH_KEY
from meterledger.sources.scratch import materialize

_BUFFER_DAYS = MAX_LATENESS_HOURS // 24
# A period without readings counts as idle if its probability for a working meter exceeds this.
_IDLE_CHANCE = 0.001
# Meters with fewer observed days than this fall back to the fleet's typical rate.
_MIN_OBSERVED_DAYS = 3

_METER_CUSTOMER_KEY = ("meter_id", "customer_id")


def estimate_usage(log_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Return measured usage and estimated missing usage per meter, customer and month.

    Missing usage has two components. The ``silent_days`` in a gap are imputed from the meter's
    daily usage on other days, falling back to the fleet's typical rate; ``basis`` records which.
    Readings outside the time limits count at their reported amount in the month of ingestion,
    since their recording time is either wrong or in a month that may be closed.

    A meter that ``never_reported`` for a customer may not be installed. Its silent days are listed
    under that basis so that it can be inspected, but they are not billed.
    """
    monthly_df = materialize(
        _aggregate_meter_months(
            _with_gap_flag(_build_meter_days(log_df, assignments_df))
        )
    )
    own_rate = F.col("own_rate")
    # Use a geometric mean so that a few industrial users do not skew the rate for households.
    fleet_rate = (
        monthly_df.select(*_METER_CUSTOMER_KEY, own_rate)
        .distinct()
        .agg(F.expm1(F.avg(F.log1p(own_rate))))
        .scalar()
    )
    missing_gallons = F.col("silent_days") * F.col("daily_gallons") + F.col(
        "lost_gallons"
    )
    has_reported = F.col("has_reported")
    basis = (
        F.when(~has_reported, "never_reported")
        .when(own_rate.isNull(), "fleet")
        .otherwise("own_history")
    )
    daily_rate = F.coalesce(own_rate, F.when(has_reported, fleet_rate), F.lit(0.0))
    return (
        monthly_df.withColumn("basis", basis)
        .withColumn("daily_gallons", gallons.round_amount(daily_rate))
        .select(
            *_METER_CUSTOMER_KEY,
            "usage_month",
            "measured_gallons",
            "silent_days",
            "basis",
            "daily_gallons",
            "lost_readings",
            "lost_gallons",
            gallons.round_amount(missing_gallons).alias("estimated_gallons"),
        )
    )


def filter_missing_usage(estimates_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`estimate_usage` to rows with silent days or lost readings."""
    return estimates_df.filter(_has_missing_usage())


def compute_estimated_bills(estimates_df: DataFrame) -> DataFrame:
    """Return measured, estimated and total gallons for bills affected by :func:`estimate_usage`."""
    is_estimated = _has_missing_usage() & (F.col("basis") != "never_reported")
    return (
        estimates_df.groupBy(*MONTH_KEY)
        .agg(
            gallons.total("measured_gallons").alias("measured_gallons"),
            F.count_if(is_estimated).alias("estimated_meters"),
            gallons.total("estimated_gallons").alias("estimated_gallons"),
        )
        .filter(F.col("estimated_meters") > 0)
        .withColumn(
            "bill_gallons", gallons.add("measured_gallons", "estimated_gallons")
        )
    )


def _has_missing_usage() -> Column:
    return (F.col("silent_days") > 0) | (F.col("lost_readings") > 0)


def _build_meter_days(log_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Return one row per meter, customer and day on which the meter was in service or reported."""
    is_lost = F.col("lost")
    usage_gallons = F.col("usage_gallons")
    effective_time = F.when(is_lost, validation.folder_time(minutes=0)).otherwise(
        F.col("recording_time")
    )
    reported_df = dedup.deduplicate_records(log_df).select(
        *_METER_CUSTOMER_KEY,
        hours.epoch_day(effective_time).alias("day"),
        F.when(~is_lost, usage_gallons).alias("measured"),
        F.when(is_lost, usage_gallons).alias("lost"),
        F.lit(True).alias("heard"),
    )
    return (
        reported_df.unionByName(
            _build_service_days(log_df, assignments_df), allowMissingColumns=True
        )
        .groupBy(*_METER_CUSTOMER_KEY, "day")
        .agg(
            gallons.total_or_zero("measured").alias("measured_gallons"),
            F.count("lost").alias("lost_readings"),
            gallons.total_or_zero("lost").alias("lost_gallons"),
            F.bool_or("heard").alias("heard"),
        )
    )


def _build_service_days(log_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Return each meter's days in service, with the customer and whether the day has any log rows.

    To avoid double billing, overlapping assignments resolve to the latest one, and a day is flagged
    ``heard`` even if its rows were rejected or reference another customer.
    """
    service_days_df = assignments.service_days(
        assignments_df.filter(F.isnotnull("customer_id")), extent.span(log_df)
    )
    latest_customer = F.max(F.struct("since", "customer_id"))["customer_id"].alias(
        "customer_id"
    )
    reported_days_df = log_df.select(
        "meter_id", hours.epoch_day("recording_time").alias("day")
    ).distinct()
    return (
        service_days_df.groupBy("meter_id", "day")
        .agg(latest_customer)
        .join(
            reported_days_df.withColumn("heard", F.lit(True)),
            ["meter_id", "day"],
            "left",
        )
        .fillna(False, "heard")
    )


def _with_gap_flag(daily_df: DataFrame) -> DataFrame:
    """Add a ``silent`` column that flags the days within a reporting gap."""
    day = F.col("day")
    has_reported = F.col("heard")
    run_length = F.col("length")
    meter_window = Window.partitionBy(*_METER_CUSTOMER_KEY)
    # Gaps and islands: day minus row number is constant over consecutive days with the same flag.
    run_id = day - F.row_number().over(meter_window.orderBy("heard", "day"))
    run_window = meter_window.orderBy("heard", "stretch").rangeBetween(0, 0)

    reported_days = F.count_if(has_reported).over(meter_window)
    other_days = F.count("*").over(meter_window) - run_length
    # Fraction of days with usage, smoothed towards zero for meters with little history.
    activity_rate = reported_days / (other_days + _BUFFER_DAYS)
    is_anomalous = (reported_days == 0) | (
        F.pow(1 - activity_rate, run_length) < _IDLE_CHANCE
    )
    # Exclude the meter's typical number of consecutive idle days from both ends of the run.
    typical_idle_days = F.zeroifnull(
        F.round(F.try_divide(other_days - reported_days, reported_days))
    )
    days_from_edge = F.least(
        day - F.min(day).over(run_window), F.max(day).over(run_window) - day
    )
    in_gap = (
        ~has_reported
        & (run_length > _BUFFER_DAYS)
        & is_anomalous
        & (days_from_edge >= typical_idle_days)
    )
    return (
        daily_df.withColumn("stretch", run_id)
        .withColumn("length", F.count("*").over(run_window))
        .withColumn("silent", in_gap)
    )


def _aggregate_meter_months(daily_df: DataFrame) -> DataFrame:
    """Roll up days to months and add ``own_rate``, the average gallons per day outside gaps."""
    month = hours.month_of(hours.hour_key(F.col("day") * 24)).alias("usage_month")
    monthly_df = daily_df.groupBy(*_METER_CUSTOMER_KEY, month).agg(
        gallons.total("measured_gallons").alias("measured_gallons"),
        F.sum("lost_readings").alias("lost_readings"),
        gallons.total("lost_gallons").alias("lost_gallons"),
        F.count_if("silent").alias("silent_days"),
        F.count_if(~F.col("silent")).alias("observed_days"),
        F.bool_or("heard").alias("heard"),
    )
    meter_window = Window.partitionBy(*_METER_CUSTOMER_KEY)
    total_gallons = gallons.total_over(
        F.col("measured_gallons") + F.col("lost_gallons"), meter_window
    )
    observed_days = F.sum("observed_days").over(meter_window)
    has_reported = F.bool_or("heard").over(meter_window)
    has_enough_history = has_reported & (observed_days >= _MIN_OBSERVED_DAYS)
    own_rate = F.when(
        has_enough_history, F.greatest(total_gallons / observed_days, F.lit(0.0))
    )
    return monthly_df.withColumns({"own_rate": own_rate, "has_reported": has_reported})
