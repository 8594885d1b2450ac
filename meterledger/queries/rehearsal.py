"""Shared run boundaries, scratch tables and helpers for dry runs on archived data."""

from pyspark.sql import DataFrame, SparkSession

from meterledger.operators import dedup, usage
from meterledger.plans.ledger import Ledger
from meterledger.sources import archive
from meterledger.sources.scratch import create_scratch_folder

# Ingestion hours at which dry runs split the log into batches: a typical mid-month morning, and
# a month boundary, where late readings update the previous month after the next one has started.
MID_MONTH_HOUR = "2026-01-15-08"
MONTH_END_HOUR = "2026-01-31-23"
NEXT_MONTH_START_HOUR = "2026-02-01-00"


def create_scratch_ledger(spark: SparkSession, quarantine: bool = False) -> Ledger:
    """Return a ledger in a new scratch folder. Its tables do not exist until first written."""
    return Ledger.under(spark, create_scratch_folder(spark), quarantine)


def compute_archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that a single run over the entire archived log would store."""
    return dedup.readings(archive.usage_log(spark, data_dir))


def compute_archive_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly usage that a single run over the entire archived log would publish."""
    return usage.aggregate_hourly_usage(compute_archive_readings(spark, data_dir))
