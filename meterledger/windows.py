"""Hour keys and ranges, used for a run's ingestion window or a repair's recording hours."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterledger.limits import MAX_CLOCK_DRIFT_MINUTES

HOUR_KEY_FORMAT = "%Y-%m-%d-%H"
EPOCH_HOUR = "1970-01-01-00"


def parse_time(text: str) -> datetime:
    """Parse an ISO timestamp into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_hour(key: str) -> datetime:
    """Parse an hour key into the start of that hour. Raises ``ValueError`` if it is malformed."""
    start = datetime.strptime(key, HOUR_KEY_FORMAT).replace(tzinfo=UTC)
    if to_hour_key(start) != key:
        raise ValueError(f"{key!r} is not an hour key of the form yyyy-MM-dd-HH")
    return start


def to_hour_key(timestamp: datetime) -> str:
    """Format a UTC timestamp as an hour key."""
    return f"{timestamp.date().isoformat()}-{timestamp.hour:02d}"


def day_key(key: str) -> str:
    """Return the ``yyyy-MM-dd`` prefix of an hour key."""
    return key[:10]


def to_month_key(key: str) -> str:
    """Return the ``yyyy-MM`` prefix of an hour or day key."""
    return key[:7]


def shift_hour(key: str, hours: int) -> str:
    """Return the hour key ``hours`` hours after ``key``."""
    return to_hour_key(parse_hour(key) + timedelta(hours=hours))


def hours_since_epoch(key: str) -> int:
    """Return the hours from :data:`EPOCH_HOUR` to ``key``; :func:`shift_hour` converts back."""
    return (parse_hour(key) - parse_hour(EPOCH_HOUR)) // timedelta(hours=1)


def is_in_hours(column: str, keys: Iterable[str]) -> Column:
    """Build a predicate that checks whether a column contains one of the given hour keys.

    This makes one JVM call for the whole list, whereas ``isin`` makes several per key.
    """
    in_list = ", ".join(f"'{to_hour_key(parse_hour(key))}'" for key in keys)
    return F.expr(f"{column} IN ({in_list})") if in_list else F.lit(False)


def require_closed_window(end: str, now: datetime) -> None:
    """Raise ``ValueError`` if the window could still be open, allowing for clock drift."""
    if parse_time(end) + timedelta(minutes=MAX_CLOCK_DRIFT_MINUTES) > now:
        raise ValueError(
            f"the window's end {end} is not yet {MAX_CLOCK_DRIFT_MINUTES} minutes past"
        )


@dataclass(frozen=True)
class HourRange:
    """A half-open range of hour keys, ``[start, end)``. A bound of ``None`` means unbounded."""

    start: str | None = None
    end: str | None = None

    def __post_init__(self) -> None:
        bounds = [parse_hour(key) for key in (self.start, self.end) if key is not None]
        if bounds != sorted(bounds):
            raise ValueError(
                f"the range starts at {self.start}, after its end at {self.end}"
            )

    @classmethod
    def from_times(cls, start: str | None, end: str | None) -> HourRange:
        """Create a range from two ISO timestamps, each truncated to the hour."""
        start_time, end_time = (
            None if text is None else parse_time(text) for text in (start, end)
        )
        if start_time and end_time and start_time > end_time:
            raise ValueError(f"the range starts at {start}, after its end at {end}")
        return cls(
            start_time and to_hour_key(start_time), end_time and to_hour_key(end_time)
        )

    @classmethod
    def closed(cls, first: str, last: str) -> HourRange:
        """Create a range from ``first`` to ``last``, both inclusive."""
        if first > last:
            raise ValueError(f"the range starts at {first}, after its end at {last}")
        return cls(first, shift_hour(last, 1))

    def __contains__(self, key: str) -> bool:
        return (self.start is None or self.start <= key) and (
            self.end is None or key < self.end
        )

    def among(self, keys: Iterable[str]) -> list[str]:
        """Return the keys that fall within the range."""
        return [key for key in keys if key in self]

    def covers(self, column: str) -> Column:
        """Build a range predicate on an hour key column. Literal bounds allow partition pruning."""
        predicate = F.lit(True)
        if self.start is not None:
            predicate &= F.col(column) >= self.start
        if self.end is not None:
            predicate &= F.col(column) < self.end
        return predicate


ALL_HOURS = HourRange()


def split_hour_ranges(*boundaries: str) -> list[HourRange]:
    """Split the whole timeline at the given hour keys into consecutive ranges, oldest first."""
    return [
        HourRange(start, end)
        for start, end in zip([None, *boundaries], [*boundaries, None], strict=True)
    ]
