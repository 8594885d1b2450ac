"""Read-only audit checks, each run against a fixed snapshot of the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions import gallons
from meterledger.operators import statistics, usage, validation
from meterledger.plans.ledger import LedgerState
from meterledger.sources.scratch import materialize
from meterledger.sources.table import Snapshot, collect_partition_values
from meterledger.windows import ALL_HOURS, HourRange


class AuditFailure(RuntimeError):
    """Raised when the stored tables do not match the expected output of the runs."""


def compare_bills(state: LedgerState) -> DataFrame:
    """Reconcile each bill across the three tables and mark it ``ok``, ``stale`` or ``missing``."""
    amount_cols = ("stored_gallons", "hourly_gallons", "published_gallons")
    stored = gallons.round_amount("stored_gallons")
    published = gallons.round_amount("published_gallons")
    status = F.when(published.isNull(), "missing").when(published == stored, "ok")
    return (
        _union_tables(state)
        .groupBy(*usage.MONTH_KEY)
        .agg(*(gallons.total(name).alias(name) for name in amount_cols))
        .withColumn("status", status.otherwise("stale"))
    )


def compute_table_metrics(state: LedgerState, *group_cols: str) -> DataFrame:
    """Compute row counts per table and billed gallons, overall or grouped by ``usage_month``."""
    count_cols = ("readings", "hourly_rows", "cumulative_rows")
    grouped = _union_tables(state).groupBy(*group_cols)
    return grouped.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols),
        gallons.total_or_zero("hourly_gallons").alias("hourly_gallons"),
        gallons.total_or_zero("published_gallons").alias("published_gallons"),
    )


def assert_same_rows(before: LedgerState, after: LedgerState) -> None:
    """Raise :class:`AuditFailure` unless each table has exactly the same rows in both states.

    Data files are immutable, so only partitions whose files differ need to be read.
    """
    for old, new in zip(before, after, strict=True):
        changed_partitions = new.changed_since(old)
        if not changed_partitions:
            continue
        old_rows = old.read(changed_partitions)
        new_rows = new.read(changed_partitions)
        if (
            not old_rows.exceptAll(new_rows)
            .union(new_rows.exceptAll(old_rows))
            .isEmpty()
        ):
            raise AuditFailure(
                f"{new.table.path} differs between versions {old.version} and {new.version}"
            )


def partition_report(readings: Snapshot) -> DataFrame:
    """Summarize readings per recording hour. Raise if those hours differ from the partitions."""
    df = readings.read().drop("recording_hour")
    report = materialize(
        statistics.summarize_partitions(validation.with_recording_hour(df))
    )
    unmatched = set(collect_partition_values(report, "recording_hour")) ^ set(
        readings.partitions()
    )
    if unmatched:
        raise AuditFailure(
            f"{readings.table.path}: rows and folders differ in {sorted(unmatched)}"
        )
    return report


def find_restated_bills(
    before: Snapshot, after: Snapshot, recording_hours: HourRange = ALL_HOURS
) -> DataFrame:
    """Return the bills that differ between two versions of the hourly table, with their deltas.

    Only partitions in ``recording_hours`` that were rewritten between the versions are read.
    """
    rewritten_hours = recording_hours.among(after.changed_since(before))
    amount = F.col("total_usage_gallons")
    negated_usage = before.read(rewritten_hours).withColumn("usage_gallons", -amount)
    deltas = usage.aggregate_hourly_usage(
        negated_usage, on_top_of=after.read(rewritten_hours)
    )
    by_month = usage.with_usage_month(
        deltas.filter(gallons.round_amount(amount) != 0)
    ).groupBy(*usage.MONTH_KEY)
    return by_month.agg(
        F.count("*").alias("changed_hours"),
        F.min("recording_hour").alias("first_changed_hour"),
        gallons.total(amount).alias("change_gallons"),
    )


def _union_tables(state: LedgerState) -> DataFrame:
    """Union the tables, each with its own metric columns, so one shuffle can compare them."""

    def select_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.withColumns(metrics).select(*usage.MONTH_KEY, *metrics)

    readings, hourly = (
        usage.with_usage_month(snapshot.read())
        for snapshot in (state.readings, state.hourly)
    )
    bills = usage.get_latest_totals(state.cumulative.read())
    metric_dfs = [
        select_metrics(
            readings, readings=F.lit(1), stored_gallons=F.col("usage_gallons")
        ),
        select_metrics(
            hourly, hourly_rows=F.lit(1), hourly_gallons=F.col("total_usage_gallons")
        ),
        select_metrics(
            bills,
            cumulative_rows=F.col("n_rows"),
            published_gallons=F.col("bill_gallons"),
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
