"""Classify incoming rows by timeliness and route them to the accepted or quarantine table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.functions import gallons, hours
from meterledger.operators import validation
from meterledger.session import cached
from meterledger.sources.table import Change, Snapshot, Table, collect_partition_values
from meterledger.sources.usage_log import UsageLog
from meterledger.streaming.runner import Batch, StreamReport, drain


class ArrivalTables:
    """Output tables for billable rows, quarantined rows and counts by ingestion hour and status."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        layout = (schemas.CLASSIFIED_ARRIVALS, "ingestion_date")
        self.accepted = Table(spark, f"{root}/accepted", *layout, arrives_in_order=True)
        self.quarantine = Table(
            spark, f"{root}/quarantine", *layout, arrives_in_order=True
        )
        self.counts = Table(
            spark, f"{root}/counts", schemas.ARRIVAL_COUNTS, "ingestion_month"
        )


def stream_arrivals(
    log: UsageLog, tables: ArrivalTables, checkpoint: str
) -> StreamReport:
    """Route and count each row that arrived since the last run exactly once, then stop."""

    def process_batch(batch: Batch) -> None:
        arrivals_df = batch.rows.withColumn(
            "ingestion_date", hours.day_of("ingestion_hour")
        )
        is_billable = F.col("status").isin("on_time", "delayed")
        batch.append_once(tables.accepted, arrivals_df.filter(is_billable))
        batch.append_once(tables.quarantine, arrivals_df.filter(~is_billable))
        _upsert_arrival_counts(batch, tables.counts)

    return drain(log, checkpoint, validation.with_timeliness, process_batch)


def _upsert_arrival_counts(batch: Batch, table: Table) -> None:
    group_keys = ("ingestion_month", "ingestion_hour", "status")
    aggregations = (
        F.sum("log_rows").alias("log_rows"),
        gallons.total("gallons").alias("gallons"),
    )
    arrivals_df = batch.rows.withColumns(
        {
            "ingestion_month": hours.month_of("ingestion_hour"),
            "log_rows": F.lit(1),
            "gallons": F.when(F.col("status") != "incomplete", F.col("usage_gallons")),
        }
    )
    with cached(arrivals_df.groupBy(*group_keys).agg(*aggregations)) as counts_df:

        def build_upsert(snapshot: Snapshot) -> Change:
            months = collect_partition_values(counts_df, "ingestion_month")
            merged_df = (
                counts_df.unionByName(snapshot.read(months))
                .groupBy(*group_keys)
                .agg(*aggregations)
            )
            return Change(merged_df, replaces=months)

        batch.write_once(table, build_upsert)
