"""Hourly usage per customer and month-to-date running totals.

Window functions here only run on hourly aggregates, so a customer's month has at most 744 rows,
even if that customer sends a third of all readings.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterledger.functions import gallons, hours
from meterledger.functions.columns import built_once
from meterledger.operators import extent

HOUR_KEY = ("customer_id", "recording_hour")
MONTH_KEY = ("customer_id", "usage_month")
TOTALS = (*HOUR_KEY, "total_usage_gallons", "cumulative_usage_gallons")


def with_usage_month(rows: DataFrame) -> DataFrame:
    """Add ``usage_month``, the month of recording, regardless of when the row arrived."""
    return rows.withColumn("usage_month", hours.month_of("recording_hour"))


def with_usage_date(rows: DataFrame) -> DataFrame:
    """Add ``usage_date``, the day of recording."""
    return rows.withColumn("usage_date", hours.day_of("recording_hour").cast("date"))


def aggregate_hourly_usage(
    readings: DataFrame, on_top_of: DataFrame | None = None
) -> DataFrame:
    """Sum gallons across meters per customer and recording hour; hours without readings have no row.

    ``on_top_of`` is existing hourly usage from other readings, which is included in the sums.
    """
    amounts = readings.select(*HOUR_KEY, "usage_gallons")
    if on_top_of is not None:
        amounts = amounts.union(on_top_of.select(*HOUR_KEY, "total_usage_gallons"))
    total = gallons.total("usage_gallons").alias("total_usage_gallons")
    return amounts.groupBy(*HOUR_KEY).agg(total)


def running_totals(hourly: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """Add month-to-date totals to hourly usage, both excluding and including the current hour.

    ``opening`` holds the opening balance per customer and month as ``bill_gallons``: the usage
    before the given hours. It lets a run extend a month without sorting its earlier hours again.
    """
    rows = with_usage_month(hourly)
    if opening is not None:
        opening_rows = opening.select(
            *MONTH_KEY, F.col("bill_gallons").alias("total_usage_gallons")
        )
        rows = rows.unionByName(opening_rows, allowMissingColumns=True)
    return rows.select(
        *hourly.columns,
        _month_total(through_row=-1).alias("previous_gallons"),
        _month_total(through_row=0).alias("cumulative_usage_gallons"),
    ).filter(F.isnotnull("recording_hour"))


def month_totals(rows: DataFrame, amount_col: str) -> DataFrame:
    """Sum readings or hourly usage into ``bill_gallons`` per customer and month."""
    return (
        with_usage_month(rows)
        .groupBy(*MONTH_KEY)
        .agg(gallons.total(amount_col).alias("bill_gallons"))
    )


def get_latest_totals(cumulative: DataFrame) -> DataFrame:
    """Return the latest running total (``bill_gallons``) and ``n_rows`` per customer and month."""
    latest_total = F.max_by(
        "cumulative_usage_gallons", hours.hour_number("recording_hour")
    )
    by_month = with_usage_month(cumulative).groupBy(*MONTH_KEY)
    return by_month.agg(
        latest_total.alias("bill_gallons"), F.count("*").alias("n_rows")
    )


def find_first_changes(changed: DataFrame) -> DataFrame:
    """Return the earliest changed recording hour per customer and month as ``first_change``."""
    first_hour = hours.hour_key(F.min(hours.hour_number("recording_hour")))
    return (
        with_usage_month(changed)
        .groupBy(*MONTH_KEY)
        .agg(first_hour.alias("first_change"))
    )


def filter_affected_rows(rows: DataFrame, first_changes: DataFrame) -> DataFrame:
    """Keep hourly rows whose running total is affected by a change from :func:`find_first_changes`."""
    joined = with_usage_month(rows).join(first_changes, list(MONTH_KEY))
    return joined.filter("recording_hour >= first_change").select(*rows.columns)


def filter_unaffected_rows(rows: DataFrame, first_changes: DataFrame) -> DataFrame:
    """Keep the rows that :func:`filter_affected_rows` excludes."""
    joined = with_usage_month(rows).join(first_changes, list(MONTH_KEY), "left")
    return joined.filter("(recording_hour >= first_change) IS NOT TRUE").select(
        *rows.columns
    )


def find_changed_hours(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys of the rows in the symmetric difference of two versions of hourly usage."""
    row_counts = old.union(new).groupBy(*HOUR_KEY, "total_usage_gallons").count()
    return row_counts.filter("count = 1").select(*HOUR_KEY)


def roll_back_bills(bills: DataFrame, stale_totals: DataFrame) -> DataFrame:
    """Roll ``bill_gallons`` back to its value before each customer's trailing ``stale_totals``."""
    previous_totals = with_usage_month(stale_totals).select(
        *MONTH_KEY,
        "previous_gallons",
        hours.hour_number("recording_hour").alias("number"),
    )
    by_month = bills.unionByName(previous_totals, allowMissingColumns=True).groupBy(
        *MONTH_KEY
    )
    opening = F.coalesce(F.min_by("previous_gallons", "number"), F.max("bill_gallons"))
    return by_month.agg(opening.alias("bill_gallons"))


def add_usage_to_bills(bills: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add hourly usage to ``bill_gallons`` for each customer and month."""
    new_usage = with_usage_month(hourly).select(*MONTH_KEY, "total_usage_gallons")
    by_month = (
        bills.select(*MONTH_KEY, "bill_gallons").union(new_usage).groupBy(*MONTH_KEY)
    )
    return by_month.agg(gallons.total("bill_gallons").alias("bill_gallons"))


def forward_fill_totals(hourly: DataFrame) -> DataFrame:
    """Forward-fill running totals over missing hours, up to month end or the latest hour overall.

    Each row is exploded to fill the gap before the next one, so the dense result is never shuffled.
    """
    hour_number = F.col("number")
    totals = with_usage_month(running_totals(hourly))
    totals = totals.withColumn("number", hours.hour_number("recording_hour"))
    gap_end = (
        F.coalesce(
            F.lead(hour_number).over(_month_window()),
            hours.month_end_hour("usage_month"),
        )
        - 1
    )
    fill_ranges = totals.withColumn(
        "until", F.least(gap_end, extent.last_hour(hourly, "recording_hour"))
    )
    hourly_gallons = F.when(
        F.col("filled") == hour_number, F.col("total_usage_gallons")
    ).otherwise(0.0)
    return fill_ranges.withColumn(
        "filled", F.explode(F.sequence(hour_number, "until"))
    ).select(
        "customer_id",
        hours.hour_key("filled").alias("recording_hour"),
        hourly_gallons.alias("total_usage_gallons"),
        "cumulative_usage_gallons",
    )


def compute_hourly_revisions(readings: DataFrame) -> DataFrame:
    """Return every published version of each hourly total, one per contributing ingestion hour."""
    increments = readings.groupBy(*HOUR_KEY, "ingestion_hour").agg(
        gallons.total("usage_gallons").alias("added_gallons")
    )
    # The lateness and clock drift limits cap each hour at 170 versions.
    version_window = Window.partitionBy(*HOUR_KEY).orderBy("ingestion_hour")
    return increments.select(
        "*",
        gallons.total_over("added_gallons", version_window).alias(
            "total_usage_gallons"
        ),
        F.row_number().over(version_window).alias("version_no"),
        F.lead("ingestion_hour").over(version_window).alias("superseded_hour"),
    )


@built_once
def _month_total(through_row: int) -> Column:
    frame = _month_window().rowsBetween(Window.unboundedPreceding, through_row)
    return F.coalesce(gallons.total_over("total_usage_gallons", frame), F.lit(0.0))


def _month_window() -> WindowSpec:
    # Opening balances have a null recording hour, so they sort first.
    return Window.partitionBy(*MONTH_KEY).orderBy(F.asc_nulls_first("recording_hour"))
