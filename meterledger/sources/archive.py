"""Readers for the archived inputs, each stored as a ``NAME.parquet`` table in one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterledger import schemas
from meterledger.sources.usage_log import ParquetLog


def get_log_source(spark: SparkSession, data_dir: str) -> ParquetLog:
    """Return the archived usage log as a source that can be read by ingestion window."""
    return ParquetLog(spark, f"{data_dir}/usage_log.parquet")


def usage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw meter records, including their ingestion hour and source file."""
    return _read_table(spark, data_dir, "usage_log", schemas.USAGE_LOG)


def usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a usage log as unparsed JSON lines."""
    return _read_table(spark, data_dir, "usage_lines", schemas.USAGE_LINES)


def usage_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections that replace or withdraw readings."""
    return _read_table(spark, data_dir, "usage_corrections", schemas.USAGE_CORRECTIONS)


def meter_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the meter-to-customer assignments and their validity periods."""
    return _read_table(spark, data_dir, "meter_assignments", schemas.METER_ASSIGNMENTS)


def bill_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customers' point-in-time usage inquiries."""
    return _read_table(spark, data_dir, "bill_inquiries", schemas.BILL_INQUIRIES)


def run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduler's runs and their parameters."""
    return _read_table(spark, data_dir, "run_windows", schemas.RUN_WINDOWS)


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
