"""Batch and streaming access to the append-only usage log.

A log is a directory with one ``ingestion_hour=KEY`` partition per hour. A Parquet log may instead
be an unpartitioned table with an ``ingestion_hour`` column. A missing log is treated as empty.
"""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from meterledger import schemas
from meterledger.session import cached, create_empty_df
from meterledger.sources.files import (
    Location,
    append_files,
    repartition_for_write,
    optimize_file_listing,
)
from meterledger.sources.json_lines import parse_lines
from meterledger.windows import ALL_HOURS, HourRange

# Spark skips files more than maxFileAge older than the newest one; a million years disables that.
_UNLIMITED_FILE_AGE = "365000000d"


@dataclass(frozen=True)
class UsageLog(ABC):
    """Base class for usage log formats. Rows have at least the columns of ``schemas.USAGE_LOG``."""

    spark: SparkSession
    path: str

    def read(self, window: HourRange = ALL_HOURS) -> DataFrame:
        """Read the raw rows in a window of ingestion hours without listing other partitions."""
        hours = self._hour_folders()
        if hours:
            paths = [
                f"{self.path}/ingestion_hour={hour}" for hour in window.among(hours)
            ]
            reader = self.spark.read.option("basePath", self.path)
        else:
            paths = [] if self.is_empty() else [self.path]
            reader = self.spark.read
        if not paths:
            return create_empty_df(self.spark, schemas.USAGE_LOG)
        with optimize_file_listing(self.spark, self.path):
            return self._load(reader, paths).filter(window.covers("ingestion_hour"))

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream the raw rows, reading each file once regardless of its partition or age.

        Each micro-batch takes the oldest files first, up to ``max_bytes`` in total, and always
        includes at least one file.
        """
        reader = self.spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        with optimize_file_listing(self.spark, self.path):
            return self._load(reader, self.path)

    def completed(self, df: DataFrame, window: HourRange) -> DataFrame:
        """Extend ``df``, a subset of the log's files, with the rest of the window's partitions."""
        outside_window_df = df.filter(~window.covers("ingestion_hour"))
        return outside_window_df.unionByName(
            self.read(window), allowMissingColumns=True
        )

    def is_empty(self) -> bool:
        """Return whether the log has no data yet."""
        return not self._hour_folders()

    def reusing(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a context manager for reusing ``df``, caching it if cheaper than rereading it."""
        return nullcontext(df)

    def _hour_folders(self) -> list[str]:
        return Location(self.spark, self.path).partition_values("ingestion_hour")

    @abstractmethod
    def _load(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        """Load the files under ``paths`` as typed rows."""


class ParquetLog(UsageLog):
    """A usage log stored as Parquet, which needs no parsing."""

    def is_empty(self) -> bool:
        return all(
            name.startswith(("_", "."))
            for name in Location(self.spark, self.path).names()
        )

    def deliver(self, df: DataFrame, hour_folders: bool = False) -> None:
        """Append rows to the log as new files, optionally partitioned by ingestion hour."""
        if hour_folders:
            append_files(
                repartition_for_write(df, "ingestion_hour"), self.path, "ingestion_hour"
            )
        else:
            append_files(df, self.path)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        return reader.format("parquet").schema(schemas.USAGE_LOG).load(paths)


class JsonLog(UsageLog):
    """A JSON Lines usage log. The ``unread`` column holds each invalid line's status and text."""

    def deliver(self, lines_df: DataFrame) -> None:
        """Append lines to the log as new files, partitioned by ingestion hour."""
        repartitioned_df = repartition_for_write(
            lines_df.select("line", "ingestion_hour"), "ingestion_hour"
        )
        append_files(repartitioned_df, self.path, "ingestion_hour", "text")

    def reusing(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        return cached(df)

    def completed(self, df: DataFrame, window: HourRange) -> DataFrame:
        # Comparing file counts is much cheaper than reparsing the files.
        window_files_df = df.filter(window.covers("ingestion_hour")).select(
            "ingestion_hour", "file_name"
        )
        is_complete = window_files_df.distinct().count() == len(
            self.read(window).inputFiles()
        )
        return df if is_complete else super().completed(df, window)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        raw_df = (
            reader.format("text")
            .schema("line string, ingestion_hour string")
            .load(paths)
        )
        lines_df = raw_df.select(
            "*",
            "_metadata.file_name",
            F.col("_metadata.file_modification_time").alias("file_time"),
        )
        parse_error = F.when(F.col("status") != "ok", F.struct("status", "line"))
        return parse_lines(lines_df).select(
            *schemas.USAGE_LOG.fieldNames(), parse_error.alias("unread")
        )
