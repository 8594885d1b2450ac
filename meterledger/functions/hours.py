"""Column expressions for hours, days and months in UTC.

Tables identify an hour by its *key*, ``yyyy-MM-dd-HH``, which sorts chronologically. Arithmetic
uses its *number*, the hours since the Unix epoch. Nothing here depends on the session time zone, so
a cluster set to local time neither shifts hours nor merges two of them when daylight saving ends.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterledger.functions.columns import ColumnOrName, as_column, built_once

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding down even for negative values such as pre-epoch timestamps."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def day_of(key: ColumnOrName) -> Column:
    """Extract the ``yyyy-MM-dd`` day from an hour key."""
    return F.substring(key, 1, 10)


def month_of(key: ColumnOrName) -> Column:
    """Extract the ``yyyy-MM`` month from an hour key or a day."""
    return F.substring(key, 1, 7)


def hour_of_day(key: ColumnOrName) -> Column:
    """Extract the hour of day, 0 to 23, from an hour key."""
    return F.substring(key, 12, 2).cast("int")


@built_once
def hour_number(key: ColumnOrName) -> Column:
    """Convert an hour key to hours since the epoch."""
    return _first_hour_of_day(day_of(key).cast("date")) + hour_of_day(key)


@built_once
def hour_number_at(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to hours since the epoch, rounding down."""
    return floor_div(F.unix_micros(timestamp), MICROS_PER_HOUR)


@built_once
def hour_key(epoch_hour: ColumnOrName) -> Column:
    """Convert hours since the epoch to an hour key."""
    day = F.date_from_unix_date(floor_div(epoch_hour, 24).cast("int"))
    padded_hour = F.lpad(F.pmod(epoch_hour, F.lit(24)).cast("string"), 2, "0")
    return F.concat(day.cast("string"), F.lit("-"), padded_hour)


@built_once
def hour_key_at(timestamp: ColumnOrName) -> Column:
    """Return the key of the hour containing a timestamp."""
    return hour_key(hour_number_at(timestamp))


def hours_between(start_key: ColumnOrName, end_key: ColumnOrName) -> Column:
    """Return the number of hours from ``start_key`` to ``end_key``."""
    return hour_number(end_key) - hour_number(start_key)


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to days since the epoch, rounding down."""
    return floor_div(F.unix_micros(timestamp), MICROS_PER_DAY)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_micros(as_column(epoch_hour) * MICROS_PER_HOUR)


@built_once
def month_start(month: ColumnOrName, months_later: int = 0) -> Column:
    """Return the first epoch hour of a ``yyyy-MM`` month, offset by ``months_later`` months."""
    return _first_hour_of_day(F.add_months(_first_day_of_month(month), months_later))


def month_end_hour(month: ColumnOrName) -> Column:
    """Return the first epoch hour after a ``yyyy-MM`` month."""
    return month_start(month, months_later=1)


def month_range(first_month: ColumnOrName, last_month: ColumnOrName) -> Column:
    """Return an array of ``yyyy-MM`` months from ``first_month`` to ``last_month``, inclusive."""
    start_date = _first_day_of_month(first_month)
    end_date = _first_day_of_month(last_month)
    month_diff = (
        12 * (F.year(end_date) - F.year(start_date))
        + F.month(end_date)
        - F.month(start_date)
    )
    offsets = F.sequence(F.lit(0), month_diff)
    return F.transform(
        offsets,
        lambda offset: month_of(F.add_months(start_date, offset).cast("string")),
    )


def _first_day_of_month(month: ColumnOrName) -> Column:
    return F.concat(month, F.lit("-01")).cast("date")


def _first_hour_of_day(day: Column) -> Column:
    return F.unix_date(day).cast("long") * 24
