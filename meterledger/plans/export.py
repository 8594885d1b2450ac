"""Export the published tables as plain Parquet, which any reader can open by path.

An export is partitioned by hour (``recording_hour=KEY``) and has one row per customer and hour.
Unlike the ledger, it is updated in place, so read it between exports and run one export at a time.
"""

from pyspark.sql.types import StructType

from meterledger import schemas
from meterledger.plans.ledger import Ledger
from meterledger.session import create_empty_df
from meterledger.sources.files import Location, repartition_for_write, replace_files
from meterledger.sources.table import Change, Snapshot, Table

_HOUR = "recording_hour"

# Readers ignore paths that begin with an underscore.
_PROGRESS = "_exported"


def export_totals(ledger: Ledger, hourly_path: str, cumulative_path: str) -> set[str]:
    """Sync both exports with the published tables and return the hours written.

    Only hours that changed since the last complete export, or that an interrupted export may have
    modified, are written. A partition whose rows were all deleted keeps a file with no rows.
    Raises ``ValueError`` if a target directory is non-empty and is not an export.
    """
    _, hourly, cumulative = ledger.published()
    written_hours = _export_changed_partitions(
        hourly, schemas.HOURLY_USAGE, hourly_path
    )
    return written_hours | _export_changed_partitions(
        cumulative, schemas.CUMULATIVE_USAGE, cumulative_path
    )


def _export_changed_partitions(
    current: Snapshot, schema: StructType, path: str
) -> set[str]:
    spark = current.table.spark
    export_dir = Location(spark, path)
    if (names := export_dir.names()) and _PROGRESS not in names:
        raise ValueError(f"{path} is not empty and holds no export")
    progress = Table(spark, (export_dir / _PROGRESS).path, schema, _HOUR)
    markers = progress.snapshot().marks
    exported_versions = range(markers.get("finished", 0), markers.get("begun", 0) + 1)
    stale_hours = {
        hour
        for version in exported_versions
        for hour in current.changed_since(current.table.snapshot(version))
    }

    progress.update(lambda _: Change(marks={"begun": current.version}))
    if current.folders(stale_hours):
        df = current.read(stale_hours).select(*schema.fieldNames())
        replace_files(repartition_for_write(df, _HOUR, "customer_id"), path, _HOUR)
    for hour in stale_hours.intersection(export_dir.partition_values(_HOUR)).difference(
        current.writes
    ):
        replace_files(
            create_empty_df(spark, schema).drop(_HOUR),
            (export_dir / f"{_HOUR}={hour}").path,
        )
    progress.update(lambda _: Change(marks={"finished": current.version}))
    return stale_hours
