"""Quarantine rows that fail billing validation so that they can be investigated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger.functions import hours
from meterledger.operators import validation
from meterledger.sources.table import Change, Snapshot, Table, collect_partition_values

_FILE_KEY = ["ingestion_hour", "file_name", "file_time"]


def quarantine_rejected_rows(log_df: DataFrame, quarantine_table: Table) -> Snapshot:
    """Write the rejected log rows to the quarantine table with their rejection reason.

    Rejected rows have no unique key, so they are deduplicated by source file. Files are immutable,
    so any file already in the table is skipped, regardless of which run or stream reprocesses it.
    """
    rejected_df = _get_rejected_rows(log_df)

    def plan(snapshot: Snapshot) -> Change:
        if not snapshot.writes:
            return Change(rejected_df)
        ingestion_dates = collect_partition_values(rejected_df, "ingestion_date")
        existing_files = snapshot.read(ingestion_dates).select(_FILE_KEY).distinct()
        return Change(
            rejected_df.join(existing_files, _FILE_KEY, "left_anti"),
            consulted=ingestion_dates,
        )

    return quarantine_table.update(plan)


def _get_rejected_rows(log_df: DataFrame) -> DataFrame:
    rejected_df = validation.get_rejected_rows(log_df).withColumn(
        "ingestion_date", hours.day_of("ingestion_hour")
    )
    if "unread" not in rejected_df.columns:
        return rejected_df.withColumn("line", F.lit(None).cast("string"))
    status = F.col("unread.status")
    reason = F.when(status.isin("blank", "malformed"), status).otherwise(
        F.col("reason")
    )
    return rejected_df.withColumns({"line": F.col("unread.line"), "reason": reason})
