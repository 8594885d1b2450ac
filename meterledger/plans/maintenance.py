"""Table maintenance: small-file compaction and retention."""

from meterledger.limits import MAX_LATENESS_HOURS
from meterledger.sources.table import Change, Snapshot, Table
from meterledger.windows import HourRange, shift_hour


def compact_closed_hours(readings: Table, now: str) -> Snapshot:
    """Compact each readings partition that is closed to late data as of ingestion hour ``now``.

    For a week, every run appends a small file of late readings to a partition. Run this daily.
    """
    closed_hours = HourRange(end=shift_hour(now, -MAX_LATENESS_HOURS))

    def plan_change(snapshot: Snapshot) -> Change:
        fragmented_hours = [
            hour
            for hour in closed_hours.among(snapshot.writes)
            if len(snapshot.writes[hour]) > 1
        ]
        return Change(
            snapshot.read(fragmented_hours),
            replaces=fragmented_hours,
            consulted=fragmented_hours,
        )

    return readings.update(plan_change)


def list_expired_folders(
    table: Table, first_version: int, oldest_kept: int
) -> list[str]:
    """List the folders referenced only by versions in ``[first_version, oldest_kept)``.

    Once those versions have no readers, the storage system's retention tooling may delete the
    folders. This library never deletes them, and manifests must be retained.
    """
    candidate_folders: set[str] = set()
    for version in range(first_version, oldest_kept):
        candidate_folders.update(table.snapshot(version).folders())
    return sorted(candidate_folders - set(table.snapshot(oldest_kept).folders()))
