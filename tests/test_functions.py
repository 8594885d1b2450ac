"""Tests for hour keys, hour ranges and gallon aggregation."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from meterledger import HourRange
from meterledger.functions import gallons, hours
from meterledger.windows import (
    to_hour_key,
    parse_time,
    split_hour_ranges,
    require_closed_window,
)
from tests.samples import make_timestamp, make_df, collect_sorted_tuples

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def test_hour_keys_and_numbers_match_python_datetime(spark):
    rng = Random(1)
    timestamps = [
        EPOCH + timedelta(days=rng.uniform(-10_000, 100_000)) for _ in range(300)
    ]
    timestamps += [
        EPOCH - timedelta(microseconds=1),
        parse_time("2028-02-29T23:59:59.999999"),
    ]
    key_col = hours.hour_key_at("recording_time")
    result_df = make_df(spark, [{"recording_time": ts} for ts in timestamps]).select(
        key_col.alias("key"),
        hours.hour_start(hours.hour_number(key_col)).alias("start"),
    )
    hour_starts = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in sorted(timestamps)
    ]
    assert collect_sorted_tuples(result_df) == [
        (to_hour_key(start), start) for start in hour_starts
    ]


def test_month_functions_cross_year_boundary(spark):
    result_df = spark.range(1).select(
        hours.month_range(F.lit("2025-11"), F.lit("2026-01")).alias("months"),
        hours.hour_key(hours.month_end_hour(F.lit("2025-12"))).alias("end"),
    )
    assert collect_sorted_tuples(result_df) == [
        (["2025-11", "2025-12", "2026-01"], "2026-01-01-00")
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_matches_decimal_sum_regardless_of_partitioning(spark, partitions):
    rng = Random(2)
    amounts = [Decimal(rng.randrange(-(10**7), 10**8)) / 10**6 for _ in range(5_000)]
    df = make_df(spark, [{"usage_gallons": float(amount)} for amount in amounts])
    total_df = df.repartition(partitions).agg(
        gallons.total("usage_gallons").alias("total")
    )
    assert collect_sorted_tuples(total_df) == [(float(sum(amounts)),)]


def test_total_handles_extreme_values(spark):
    df = make_df(spark, [{"usage_gallons": amount} for amount in (1e300, 0.5, 1e300)])
    assert collect_sorted_tuples(
        df.agg(gallons.total("usage_gallons").alias("total"))
    ) == [(2e300,)]


def test_window_bounds_without_offset_default_to_utc():
    window = HourRange.from_times("2026-03-02T06:30:00", "2026-03-02T06:30:00-05:00")
    assert window == HourRange("2026-03-02-06", "2026-03-02-11")


@pytest.mark.parametrize(
    ("build", "start", "end"),
    [
        (HourRange.from_times, "2026-03-02T06:30:00", "2026-03-02T06:10:00"),
        (HourRange.from_times, "2026-03-02T06:30:00", "latest"),
        (HourRange.closed, "2026-03-02-07", "2026-03-02-06"),
        (HourRange, "2026-3-2-6", None),
    ],
)
def test_rejects_inverted_or_unparseable_bounds(build, start, end):
    with pytest.raises(ValueError):
        build(start, end)


def test_split_ranges_cover_each_hour_exactly_once():
    keys = ["2026-03-02-05", "2026-03-02-06", "2026-03-02-07", "2026-03-02-08"]
    ranges = split_hour_ranges(keys[1], keys[3])
    assert [window.among(keys) for window in ranges] == [keys[:1], keys[1:3], keys[3:]]


def test_window_must_have_ended_at_least_five_minutes_ago():
    require_closed_window("2026-03-02T07:00:00", now=make_timestamp("03-02 07:05"))
    with pytest.raises(ValueError, match="not yet"):
        require_closed_window(
            "2026-03-02T07:00:00", now=make_timestamp("03-02 07:04:59")
        )
