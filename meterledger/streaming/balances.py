"""Incrementally update month-to-date bills and raise usage threshold alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.functions import gallons, hours
from meterledger.operators import dedup, usage, validation
from meterledger.operators.usage import MONTH_KEY
from meterledger.plans import merge
from meterledger.sources.table import (
    Change,
    Snapshot,
    Table,
    get_synced_source_snapshot,
    build_source_markers,
)
from meterledger.sources.usage_log import UsageLog
from meterledger.streaming.runner import Batch, StreamReport, drain
from meterledger.windows import to_month_key

ALERT_THRESHOLDS = (100, 1_000, 10_000)


class BalanceTables:
    """Output tables for processed readings, the current bill per customer and month, and alerts."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.readings = Table(
            spark, f"{root}/readings", schemas.BALANCE_READINGS, "recording_date"
        )
        self.bills = Table(spark, f"{root}/bills", schemas.MONTH_TO_DATE, "usage_month")
        self.alerts = Table(
            spark, f"{root}/alerts", schemas.USAGE_ALERTS, "usage_month"
        )


def stream_balances(
    log: UsageLog,
    tables: BalanceTables,
    checkpoint: str,
    thresholds: Sequence[int] = (),
) -> StreamReport:
    """Add the readings that arrived since the last run to their bills, then stop.

    An alert is raised the first time a bill reaches each of the ``thresholds``. The bills table
    tracks the version of the readings table that it reflects, so replaying a batch is idempotent.
    """

    def build_bills_change(bills_snapshot: Snapshot) -> Change:
        readings_snapshot = tables.readings.snapshot()
        increment = readings_snapshot.added_since(
            get_synced_source_snapshot(tables.readings, by=bills_snapshot)
        )
        months = {to_month_key(day) for day in increment.partitions()}
        readings_df = usage.with_usage_month(increment.read())
        balances_df = bills_snapshot.read(months)
        if thresholds:
            _insert_new_alerts(
                _find_threshold_crossings(readings_df, balances_df, thresholds),
                months,
                tables.alerts,
            )
        return Change(
            _compute_balances(readings_df, balances_df),
            replaces=months,
            marks=build_source_markers(readings_snapshot),
        )

    def process_batch(batch: Batch) -> None:
        with log.reusing(batch.rows) as accepted_df:
            merge.insert_new_readings(
                accepted_df, tables.readings, _build_balance_readings
            )
        tables.bills.update(build_bills_change)

    return drain(
        log,
        checkpoint,
        lambda df: validation.accepted(df).drop("file_time"),
        process_batch,
    )


def _build_balance_readings(accepted_df: DataFrame) -> DataFrame:
    readings_df = dedup.first_arrivals_per_hour(accepted_df)
    return readings_df.withColumn("recording_date", hours.day_of("recording_hour"))


def _compute_balances(readings_df: DataFrame, balances_df: DataFrame) -> DataFrame:
    """Add new readings to the existing balances and return the updated bills."""
    latest_updated_hour = hours.hour_key(F.max(hours.hour_number("updated_hour")))
    increments_df = readings_df.select(
        *MONTH_KEY,
        F.col("usage_gallons").alias("bill_gallons"),
        F.lit(1).alias("readings"),
        F.col("recording_time").alias("last_recording_time"),
        F.col("ingestion_hour").alias("updated_hour"),
    )
    return (
        increments_df.unionByName(balances_df)
        .groupBy(*MONTH_KEY)
        .agg(
            gallons.total("bill_gallons").alias("bill_gallons"),
            F.sum("readings").alias("readings"),
            F.max("last_recording_time").alias("last_recording_time"),
            latest_updated_hour.alias("updated_hour"),
        )
    )


def _insert_new_alerts(
    crossings_df: DataFrame, months: set[str], alerts_table: Table
) -> None:
    join_keys = [*MONTH_KEY, "threshold_gallons"]
    alerts_table.update(
        lambda snapshot: Change(
            crossings_df.join(snapshot.read(months), join_keys, "left_anti")
        )
    )


def _find_threshold_crossings(
    readings_df: DataFrame, balances_df: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Find the first ingestion hour in ``readings_df`` with each bill at or above each threshold.

    The running total is evaluated per hour, so a peak counts even if negative readings later in
    the same batch offset it.
    """
    opening_usage_df = balances_df.select(
        *MONTH_KEY, F.col("bill_gallons").alias("usage_gallons")
    )
    hourly_usage_df = (
        readings_df.select(*MONTH_KEY, "usage_gallons", "ingestion_hour")
        .unionByName(opening_usage_df, allowMissingColumns=True)
        .groupBy(*MONTH_KEY, F.col("ingestion_hour").alias("alert_hour"))
        .agg(gallons.total("usage_gallons").alias("added"))
    )
    running_total_window = Window.partitionBy(*MONTH_KEY).orderBy(
        F.asc_nulls_first("alert_hour")
    )
    return (
        hourly_usage_df.withColumn(
            "known_gallons", gallons.total_over("added", running_total_window)
        )
        .filter(F.isnotnull("alert_hour"))
        .withColumn("threshold_gallons", F.explode(F.lit(list(thresholds))))
        .filter(gallons.round_amount("known_gallons") >= F.col("threshold_gallons"))
        .groupBy(*MONTH_KEY, "threshold_gallons")
        .agg(F.min(F.struct("alert_hour", "known_gallons")).alias("first"))
        .select(*MONTH_KEY, "threshold_gallons", "first.*")
    )
