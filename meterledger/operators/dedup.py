"""Deduplication of accepted rows into readings.

Duplicates can have conflicting values, so a total ordering makes the choice deterministic. The row
is selected with an aggregate, which allows partial aggregation before the shuffle: even a record
sent a billion times reaches its reducer as one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.operators import validation
from meterledger.schemas import RECORD_FIELDS

# Takes accepted rows and returns deduplicated readings.
DedupRule = Callable[[DataFrame], DataFrame]

# Unique key of a stored reading. Including the hour lets a run read only the hours it affects.
READING_KEY = ("record_id", "recording_hour")

_VALUE_COLUMNS = ("recording_time", "meter_id", "customer_id", "usage_gallons")
ARRIVAL_ORDER = ("ingestion_hour", *_VALUE_COLUMNS)
LANDING_ORDER = ("file_time", *_VALUE_COLUMNS)


def readings(log_df: DataFrame) -> DataFrame:
    """Return a raw log's billable readings: the first accepted row for each record id."""
    return first_arrivals(validation.accepted(log_df).drop("file_time"))


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Keep the first row ingested for each record id. Used by batch runs."""
    return _deduplicate_by_record_id(rows, F.min)


def last_arrivals(rows: DataFrame) -> DataFrame:
    """Keep the last row ingested for each record id, so rebuilds pick up re-sent values."""
    return _deduplicate_by_record_id(rows, F.max)


def first_arrivals_per_hour(rows: DataFrame) -> DataFrame:
    """Keep the first row per reading key, regardless of batch boundaries. Used by streams."""
    return deduplicate_by_key(rows, READING_KEY, ARRIVAL_ORDER)


def first_landings_per_hour(rows: DataFrame) -> DataFrame:
    """Keep the first row per reading key by file time, for streams with out-of-order files."""
    return deduplicate_by_key(rows, READING_KEY, LANDING_ORDER)


def deduplicate_records(log_df: DataFrame) -> DataFrame:
    """Return one complete row per record id: the first accepted, or else the first, as ``lost``."""
    complete_df = log_df.filter(validation.is_complete()).select(
        *RECORD_FIELDS, "ingestion_hour", (~validation.is_accepted()).alias("lost")
    )
    return deduplicate_by_key(complete_df, ["record_id"], ["lost", *ARRIVAL_ORDER])


def deduplicate_by_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column] = F.min,
) -> DataFrame:
    """Keep each key's first row by ``order_cols`` (last with ``F.max``); other columns break ties."""
    other_cols = [name for name in rows.columns if name not in (*key_cols, *order_cols)]
    deduped_df = rows.groupBy(*key_cols).agg(
        agg_func(F.struct(*order_cols, *other_cols)).alias("winner")
    )
    return deduped_df.select(*key_cols, "winner.*")


def _deduplicate_by_record_id(
    rows: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    # Recomputing the hour is cheaper than carrying it through the shuffle.
    deduped_df = deduplicate_by_key(
        rows.drop("recording_hour"), ["record_id"], ARRIVAL_ORDER, agg_func
    )
    return validation.with_recording_hour(deduped_df)
