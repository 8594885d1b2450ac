"""The tables maintained by the billing pipeline."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterledger import schemas
from meterledger.operators import usage
from meterledger.sources.table import (
    Change,
    Snapshot,
    Table,
    get_synced_source_snapshot,
)
from meterledger.windows import (
    ALL_HOURS,
    EPOCH_HOUR,
    HourRange,
    hours_since_epoch,
    shift_hour,
)

_LATEST_INGESTION_HOUR_MARKER = "latest_ingestion_hour"


class LedgerState(NamedTuple):
    """Point-in-time snapshots of the three billing tables."""

    readings: Snapshot
    hourly: Snapshot
    cumulative: Snapshot


class Ledger:
    """Deduplicated readings, hourly usage and running totals, each partitioned by recording hour.

    Each table is derived from the previous one and records the source version it reflects, so the
    next run can resume an interrupted one from the stored state.

    Correction ``decisions`` and ``withdrawn`` readings are stored under the readings path, and each
    customer's month-to-date ``month_totals`` under the running totals path. If ``quarantine_path``
    is set, runs also store rejected rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        readings_path: str,
        hourly_path: str,
        cumulative_path: str,
        quarantine_path: str | None = None,
    ) -> None:
        hour_col = "recording_hour"
        month_col = "usage_month"
        sort_cols = ("customer_id",)
        self.readings = Table(spark, readings_path, schemas.READINGS, hour_col)
        self.hourly = Table(
            spark, hourly_path, schemas.HOURLY_USAGE, hour_col, sort_cols
        )
        self.cumulative = Table(
            spark, cumulative_path, schemas.RUNNING_TOTALS, hour_col, sort_cols
        )
        self.month_totals = Table(
            spark, f"{cumulative_path}/months", schemas.MONTH_TOTALS, month_col
        )
        self.withdrawn = Table(
            spark, f"{readings_path}/withdrawn", schemas.WITHDRAWN, month_col
        )
        self.decisions = Table(
            spark, f"{readings_path}/decided", schemas.DECISIONS, "action_type"
        )
        self._progress = Table(
            spark, f"{readings_path}/progress", schemas.READINGS, hour_col
        )
        self.quarantine = None
        if quarantine_path is not None:
            self.quarantine = Table(
                spark, quarantine_path, schemas.QUARANTINE, "ingestion_date"
            )

    @classmethod
    def under(cls, spark: SparkSession, root: str, quarantine: bool = False) -> Ledger:
        """Create a ledger with each table in its default subdirectory of ``root``."""
        paths = (f"{root}/{name}" for name in ("readings", "hourly", "cumulative"))
        return cls(spark, *paths, f"{root}/quarantine" if quarantine else None)

    def state(self) -> LedgerState:
        """Return the latest snapshot of each table, even if a run has only updated some of them."""
        return LedgerState(
            self.readings.snapshot(), self.hourly.snapshot(), self.cumulative.snapshot()
        )

    def published(self) -> LedgerState:
        """Return the latest consistent snapshots: the running totals and their source versions."""
        cumulative = self.cumulative.snapshot()
        hourly = get_synced_source_snapshot(self.hourly, by=cumulative)
        return LedgerState(
            get_synced_source_snapshot(self.readings, by=hourly), hourly, cumulative
        )

    def totals(self, recording_hours: HourRange = ALL_HOURS) -> DataFrame:
        """Read the published hourly usage and running totals for a range of recording hours."""
        cumulative = self.cumulative.snapshot()
        return cumulative.read(recording_hours.among(cumulative.partitions())).select(
            *usage.TOTALS
        )

    def next_hour(self) -> str | None:
        """Return the hour after the latest ingested hour, or ``None`` if nothing has been ingested."""
        high_water_mark = self._progress.snapshot().marks.get(
            _LATEST_INGESTION_HOUR_MARKER
        )
        return (
            None
            if high_water_mark is None
            else shift_hour(EPOCH_HOUR, high_water_mark + 1)
        )

    def record_ingested(self, hour: str) -> None:
        """Record ``hour`` as ingested, advancing the high-water mark if it is the latest so far."""
        hour_number = hours_since_epoch(hour)
        self._progress.update(
            lambda snapshot: Change(
                marks={
                    _LATEST_INGESTION_HOUR_MARKER: max(
                        hour_number,
                        snapshot.marks.get(_LATEST_INGESTION_HOUR_MARKER, hour_number),
                    )
                }
            )
        )
