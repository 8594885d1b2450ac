"""File and directory utilities for any file system that Spark is configured to use."""

from __future__ import annotations

from contextlib import AbstractContextManager
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

from meterledger.functions.record_ids import pack_record_ids, unpack_record_ids
from meterledger.session import using

# IDs dominate table size, and Spark's default codec compresses random strings poorly.
_PARQUET_CODEC = "zstd"

_WRITER_OPTIONS = {
    # Record IDs are nearly unique, so Parquet would build a dictionary only to discard it.
    "parquet.enable.dictionary#record_id": "false",
}

# These object stores rename directories by copying, so two concurrent commits can both succeed.
_NON_ATOMIC_RENAME_SCHEMES = {"gs", "oss", "s3", "s3a", "s3n", "wasb", "wasbs"}
SINGLE_WRITER_SETTING = "spark.meterledger.singleWriter"

# With too few shuffle partitions, each holds many hours, and splitting an oversized one spreads
# all of those hours over multiple files.
_MIN_BUCKETS = 512

_WRITE_SETTINGS = {
    # Adaptive query execution (AQE) sizes the output files and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    # Opening a file per partition is costly even for small data, so keep parallelism high.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    "spark.sql.parquet.compression.codec": _PARQUET_CODEC,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def optimize_file_listing(
    spark: SparkSession, path: str
) -> AbstractContextManager[None]:
    """Return a context manager that avoids one listing task per hourly partition on mounted disks.

    Remote storage is unaffected: each listing there is a request, so parallel listing pays off.
    """
    conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {
        f"{conf_prefix}.threshold": "2000",
        f"{conf_prefix}.parallelism": str(spark.sparkContext.defaultParallelism),
    }
    return using(spark, settings if Location(spark, path).is_mounted() else {})


def require_atomic_rename(spark: SparkSession, scheme: str) -> None:
    """Reject stores without atomic rename, which can lose updates, unless in single-writer mode."""
    if (
        scheme in _NON_ATOMIC_RENAME_SCHEMES
        and spark.conf.get(SINGLE_WRITER_SETTING, None) != "true"
    ):
        raise ValueError(
            f"{scheme} cannot rename folders atomically; make sure that one job writes at a time"
            f" and set {SINGLE_WRITER_SETTING} to true"
        )


def repartition_for_write(
    rows: DataFrame, partition_by: str, *sort_by: str
) -> DataFrame:
    """Rebalance and sort rows so that small partitions produce one file and large ones several."""
    num_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_BUCKETS
    )
    if ("record_id", "string") in rows.dtypes:
        rebalanced_df = unpack_record_ids(
            pack_record_ids(rows).hint("rebalance", num_partitions, partition_by)
        )
    else:
        rebalanced_df = rows.hint("rebalance", num_partitions, partition_by)
    return rebalanced_df.sortWithinPartitions(partition_by, *sort_by)


def append_files(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Append rows to a directory as new files."""
    writer = rows.write.format(file_format).mode("append").options(**_WRITER_OPTIONS)
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    with using(rows.sparkSession, _WRITE_SETTINGS):
        writer.save(path)


def replace_files(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet with dynamic partition overwrite, replacing only the partitions in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with using(rows.sparkSession, _WRITE_SETTINGS):
        writer.partitionBy(*partition_by).parquet(path)


class Location:
    """A path accessed through the Hadoop FileSystem API. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted disk rather than remote storage."""
        return self._fs.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Transferring one string over Py4J is much faster than transferring thousands of objects.
        joined_paths = (
            self._java("scala.collection.mutable.ArraySeq").make(paths).mkString("\n")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\n") if path
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)


class NewFolder(Location):
    """A randomly named directory that is created on instantiation.

    This is the only kind of path that the library can rename or delete.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.token = uuid4().hex[:16]
        self._name = prefix + self.token
        super().__init__(spark, f"{parent.rstrip('/')}/{self._name}")
        self._fs.mkdirs(self._path)

    def claim(self, target: Location) -> bool:
        """Rename this directory to ``target``; if that exists, delete this one and return False.

        A rename never replaces a non-empty directory: it either fails or moves the source inside
        the target. Exactly one of several concurrent writers therefore succeeds.
        """
        require_atomic_rename(self._spark, self._fs.getUri().getScheme())
        if not self._fs.rename(self._path, target._path):
            self.discard()
            if not target.exists():
                raise OSError(f"could not rename {self.path} to {target.path}")
            return False
        nested_dir = target / self._name
        if nested_dir.exists():
            self.path, self._path = nested_dir.path, nested_dir._path
            self.discard()
            return False
        return True

    def discard(self) -> None:
        """Recursively delete this directory."""
        self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Mark this directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
