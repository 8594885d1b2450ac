"""Track the latest file landing time for each customer and recording hour."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.functions import hours
from meterledger.operators.usage import HOUR_KEY
from meterledger.sources.table import (
    Change,
    Snapshot,
    Table,
    get_synced_source_snapshot,
    build_source_markers,
)
from meterledger.windows import day_key, is_in_hours


def landings_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the latest reading ``file_time`` per customer and hour."""
    return Table(spark, path, schemas.LAST_LANDINGS, "recording_date", sort_by=HOUR_KEY)


def refresh_landings(readings: Table, landings: Table) -> Snapshot:
    """Refresh the landings table incrementally, reading only new rows for append-only changes."""

    def plan_change(target: Snapshot) -> Change:
        source = readings.snapshot()
        last_synced = get_synced_source_snapshot(readings, by=target)
        changed_hours = source.changed_since(last_synced)
        appended_hours = source.extended_since(last_synced)
        if not changed_hours:
            return Change(marks=build_source_markers(source))
        affected_days = set(map(day_key, changed_hours))
        new_rows = source.read(changed_hours - appended_hours).union(
            source.added_since(last_synced).read(appended_hours)
        )
        retained_rows = target.read(affected_days).filter(
            ~is_in_hours("recording_hour", changed_hours - appended_hours)
        )
        file_times = retained_rows.select(*HOUR_KEY, "last_file_time").union(
            new_rows.select(*HOUR_KEY, "file_time")
        )
        latest_times = file_times.groupBy(*HOUR_KEY).agg(
            F.max("last_file_time").alias("last_file_time")
        )
        updated_rows = latest_times.withColumn(
            "recording_date", hours.day_of("recording_hour")
        )
        return Change(
            updated_rows, replaces=affected_days, marks=build_source_markers(source)
        )

    return landings.update(plan_change)
