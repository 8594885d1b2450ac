"""Versioned, partitioned Parquet tables with atomic commits.

Overwriting partitions in place exposes a mix of old and new data to readers, and leaves that mix
behind after a crash. Instead, each change is written to its own directory and committed by
atomically renaming a small manifest that lists the active directories::

    hourly/write=1f0c.../recording_hour=2026-01-15-08/part-....parquet
    hourly/_versions/0000000007/manifest.json

Committed files are never modified or deleted, which gives readers snapshot isolation.
"""

from __future__ import annotations

import json
import logging
from collections import deque
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterledger.session import create_empty_df, using
from meterledger.sources.files import (
    Location,
    NewFolder,
    append_files,
    repartition_for_write,
    optimize_file_listing,
)

logger = logging.getLogger(__name__)

_MAX_COMMIT_ATTEMPTS = 10
_SOURCE_VERSION_MARKER = "source_version"

# Keep input splits small: each copy task sorts its rows by partition, and rows are many times
# larger in memory than on disk.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


class WriteConflict(RuntimeError):
    """Raised when a commit runs out of retries because of conflicting concurrent writes."""


@dataclass(frozen=True)
class Change:
    """An atomic change that drops the ``replaces`` partitions, adds ``rows`` and sets ``marks``.

    ``marks`` are progress markers, such as the ID of the last micro-batch written to the table.
    ``consulted`` is the read set: the partitions that the change depends on. Concurrent writes to
    other partitions do not conflict with it. By default, the change depends on the whole table.
    ``copied`` holds extra DataFrames that are already grouped by partition and skip the shuffle.
    """

    rows: DataFrame | None = None
    replaces: Collection[str] = ()
    marks: Mapping[str, int] = field(default_factory=dict)
    consulted: Collection[str] | None = None
    copied: Collection[DataFrame] = ()


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a table. Version 0 means that the table does not exist yet.

    ``writes`` maps each partition value to the IDs of the writes that contain its rows.
    """

    table: Table
    version: int = 0
    writes: Mapping[str, list[str]] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def partitions(self) -> list[str]:
        """Return the sorted values of all non-empty partitions."""
        return sorted(self.writes)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data directories of the given partitions (all by default)."""
        return [
            f"{self.table.path}/write={write_id}/{self.table.partition_by}={value}"
            for value in sorted(self.writes if partitions is None else set(partitions))
            for write_id in self.writes.get(value, ())
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing any other directory."""
        spark = self.table.spark
        schema = self.table.schema
        paths = self.folders(partitions)
        if not paths:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(StructType(list(schema)).add("write", "string"))
        with optimize_file_listing(spark, self.table.path):
            df = reader.option("basePath", self.table.path).parquet(*paths)
        return df.select(*schema.fieldNames())

    def changed_since(self, earlier: Snapshot) -> set[str]:
        """Return the partitions created, appended to, replaced or dropped since ``earlier``."""
        values = {*self.writes, *earlier.writes}
        return {
            value
            for value in values
            if self.writes.get(value) != earlier.writes.get(value)
        }

    def extended_since(self, earlier: Snapshot) -> set[str]:
        """Return the existing partitions that had append-only changes since ``earlier``."""
        return {
            value
            for value, write_ids in earlier.writes.items()
            if set(write_ids) < set(self.writes.get(value, ()))
        }

    def added_since(self, earlier: Snapshot) -> Snapshot:
        """Return an incremental view containing only the rows written after ``earlier``."""
        new_writes = {
            value: [
                write_id
                for write_id in write_ids
                if write_id not in earlier.writes.get(value, ())
            ]
            for value, write_ids in self.writes.items()
        }
        return replace(
            self,
            writes={
                value: write_ids for value, write_ids in new_writes.items() if write_ids
            },
        )


@dataclass(frozen=True)
class Table:
    """A table's location, schema and partitioning. Partition values are plain, non-null strings.

    Set ``arrives_in_order`` to skip the write shuffle when data arrives one or two partitions at
    a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    sort_by: tuple[str, ...] = ()
    arrives_in_order: bool = False
    # Versions are immutable, so cache recent snapshots to avoid rereading their manifests.
    _recent: deque[Snapshot] = field(
        default_factory=lambda: deque(maxlen=4), init=False, repr=False, compare=False
    )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version (the latest by default)."""
        if version is None:
            names = self._versions().names()
            version = max((int(name) for name in names if name.isdigit()), default=0)
        if version == 0:
            return Snapshot(self)
        for snapshot in list(self._recent):
            if snapshot.version == version:
                return snapshot
        manifest = json.loads(
            (self._versions() / f"{version:010d}/manifest.json").read_text()
        )
        snapshot = Snapshot(self, version, manifest["writes"], manifest["marks"])
        self._recent.append(snapshot)
        return snapshot

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if the table does not exist."""
        return self.snapshot().read()

    def overwrite(
        self, df: DataFrame, marks: Mapping[str, int] | None = None
    ) -> Snapshot:
        """Overwrite the entire table with ``df``."""
        return self.update(
            lambda current: Change(df, current.partitions(), marks or {})
        )

    def update(self, build_change: Callable[[Snapshot], Change]) -> Snapshot:
        """Commit the change built from the latest snapshot, creating the table if needed.

        Uses optimistic concurrency control: if another writer commits a conflicting change first,
        ``build_change`` is called again, so no update is lost. A no-op change does not increment
        an existing table's version.
        """
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            base = self.snapshot()
            change = build_change(base)
            write_dir = self._write(change.rows)
            self._copy(change.copied, write_dir)
            written_partitions = write_dir.partition_values(self.partition_by)
            committed = self._publish(base, change, write_dir.token, written_partitions)
            if committed is None or not written_partitions:
                write_dir.discard()
            if committed is not None:
                return committed
            logger.info(
                "%s changed after version %d; planning again", self.path, base.version
            )
        raise WriteConflict(
            f"gave up on {self.path} after {_MAX_COMMIT_ATTEMPTS} conflicts"
        )

    def _write(self, df: DataFrame | None) -> NewFolder:
        write_dir = NewFolder(self.spark, self.path, "write=")
        if df is None:
            return write_dir
        try:
            df = df.select(*self.schema.fieldNames())
            if not self.arrives_in_order:
                df = repartition_for_write(df, self.partition_by, *self.sort_by)
            append_files(df, write_dir.path, self.partition_by)
        except Exception:
            write_dir.discard()
            raise
        return write_dir

    def _copy(self, dfs: Iterable[DataFrame], write_dir: NewFolder) -> None:
        try:
            for df in dfs:
                with using(df.sparkSession, _SMALL_SPLIT_SETTINGS):
                    append_files(
                        df.select(*self.schema.names), write_dir.path, self.partition_by
                    )
        except Exception:
            write_dir.discard()
            raise

    def _publish(
        self,
        base: Snapshot,
        change: Change,
        write_id: str,
        written_partitions: list[str],
    ) -> Snapshot | None:
        """Commit the change as the next version, or return ``None`` on a write conflict."""
        current = base
        while True:
            candidate = _apply_change(current, change, write_id, written_partitions)
            if current.version and candidate == current:
                return current
            candidate = replace(candidate, version=current.version + 1)
            if self._claim(candidate):
                self._recent.append(candidate)
                return candidate
            if change.consulted is None:
                return None
            current = self.snapshot()
            if current.changed_since(base) & {*change.consulted, *change.replaces}:
                return None

    def _claim(self, snapshot: Snapshot) -> bool:
        versions_dir = self._versions()
        staging_dir = NewFolder(self.spark, versions_dir.path, "_pending-")
        manifest = {"writes": snapshot.writes, "marks": snapshot.marks}
        (staging_dir / "manifest.json").create(json.dumps(manifest, sort_keys=True))
        return staging_dir.claim(versions_dir / f"{snapshot.version:010d}")

    def _versions(self) -> Location:
        return Location(self.spark, f"{self.path}/_versions")


def build_source_markers(source: Snapshot) -> dict[str, int]:
    """Build the progress markers recording that a derived table is synced to ``source``."""
    return {_SOURCE_VERSION_MARKER: source.version}


def get_synced_source_snapshot(source: Table, by: Snapshot) -> Snapshot:
    """Return the snapshot of ``source`` that the derived table snapshot ``by`` is synced to."""
    return source.snapshot(by.marks.get(_SOURCE_VERSION_MARKER, 0))


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect a column's sorted distinct hours, days or months, few enough to fit on the driver."""
    return sorted(value for (value,) in df.select(column).distinct().collect())


def _apply_change(
    snapshot: Snapshot, change: Change, write_id: str, written_partitions: list[str]
) -> Snapshot:
    dropped_partitions = set(change.replaces)
    writes = {
        value: write_ids
        for value, write_ids in snapshot.writes.items()
        if value not in dropped_partitions
    }
    writes |= {
        value: [*writes.get(value, ()), write_id] for value in written_partitions
    }
    return replace(snapshot, writes=writes, marks={**snapshot.marks, **change.marks})
