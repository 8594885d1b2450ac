"""Operational metrics for a billing run."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.operators import usage
from meterledger.operators.usage import HOUR_KEY
from meterledger.plans.ledger import LedgerState
from meterledger.plans.totals import split_hours_at_first_change


class RunSummary(NamedTuple):
    """The recording hour range of a run's accepted rows, and the run's effect on the tables.

    Among the published rows, ``rows_created`` counts new rows, ``hourly_updated`` counts existing
    rows that gained a reading, and ``cumulative_updated`` counts existing rows whose running total
    includes a new reading.
    """

    min_hour: str | None
    max_hour: str | None
    new_readings: int
    rows_created: int
    hourly_updated: int
    cumulative_updated: int


def summarize_run(
    accepted_df: DataFrame, before: LedgerState, after: LedgerState
) -> RunSummary:
    """Compute run metrics from the accepted rows and the ledger state before and after the run.

    Reads only the new readings and the keys of the hours that they can affect.
    """
    hour_bounds = accepted_df.agg(
        F.min("recording_hour"), F.max("recording_hour")
    ).first()
    added_readings = after.readings.added_since(before.readings)
    added_counts_df = (
        added_readings.read().groupBy(*HOUR_KEY).agg(F.count("*").alias("readings"))
    )
    _, affected_hours = split_hours_at_first_change(
        before.hourly.writes, added_readings.writes
    )
    updated_df = usage.filter_affected_rows(
        before.hourly.read(affected_hours), usage.find_first_changes(added_counts_df)
    )
    existed = F.col("existed")
    readings = F.col("readings")
    affected_df = (
        added_counts_df.withColumn("existed", F.lit(False))
        .union(updated_df.select(*HOUR_KEY, F.lit(0), F.lit(True)))
        .groupBy(*HOUR_KEY)
        .agg(F.sum(readings).alias("readings"), F.bool_or(existed).alias("existed"))
    )
    conditions = ~existed, existed & (readings > 0), existed
    counts = affected_df.agg(
        F.zeroifnull(F.sum(readings)), *map(F.count_if, conditions)
    ).first()
    return RunSummary(*hour_bounds, *counts)
