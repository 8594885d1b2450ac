"""Tests for approximate aggregates and models, checked against exact results or held-out data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.operators import (
    dedup,
    estimates,
    forecasts,
    profiles,
    statistics,
    validation,
)
from meterledger.queries import monitoring
from meterledger.queries.rules_sql import ACCEPTED_ROWS, READINGS, TOTALS
from meterledger.sources.archive import meter_assignments, usage_log
from tests.compare import run_sql
from tests.samples import (
    make_timestamp,
    make_df,
    build_readings_df,
    row,
    collect_sorted_tuples,
)


@pytest.fixture(params=["awkward_archive", "sample_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def query_as_dict(sql: str, archive: str) -> dict:
    """Run a two-column query and return a dict mapping the first column to the second."""
    keys, values = (column.to_pylist() for column in run_sql(sql, archive))
    return dict(zip(keys, values, strict=True))


def assert_percentiles(
    actual: list[tuple], groups: dict, percentiles: list[int]
) -> None:
    assert [result[:2] for result in actual] == [
        (group, pct) for group in sorted(groups) for pct in percentiles
    ]
    for group, pct, count, value in actual:
        values = np.round(groups[group], 6)
        value = np.round(value, 6)
        assert count == len(values)
        assert 100 * np.mean(values < value) <= pct + 0.5
        assert 100 * np.mean(values <= value) >= pct - 0.5


def test_usage_percentiles_are_within_rank_tolerance(spark, archive):
    sql = f"""{READINGS}, {TOTALS}
        SELECT usage_month, list(total_usage_gallons) FROM totals GROUP BY 1"""
    actual = collect_sorted_tuples(monitoring.approx_usage_quantiles(spark, archive))
    assert_percentiles(actual, query_as_dict(sql, archive), [25, 50, 75, 90, 99])


def test_delay_percentiles_are_within_rank_tolerance(spark, archive):
    sql = f"""{ACCEPTED_ROWS}
        SELECT CAST(folder_start AS DATE),
               list((epoch_us(file_time) - epoch_us(recording_time)) / 1e6)
        FROM judged WHERE recording_time IS NOT NULL GROUP BY 1"""
    actual = collect_sorted_tuples(monitoring.approx_delay_quantiles(spark, archive))
    assert_percentiles(actual, query_as_dict(sql, archive), [50, 90, 95, 99])


def test_fleet_estimates_are_close_to_exact_counts(spark, archive):
    sql = f"""{ACCEPTED_ROWS}
        SELECT period, [count(*), count(DISTINCT customer_id), count(DISTINCT meter_id)]
        FROM (SELECT *, unnest([recording_hour[:10], usage_month]) AS period FROM accepted)
        GROUP BY 1"""
    exact_counts = query_as_dict(sql, archive)
    actual = collect_sorted_tuples(monitoring.approx_active_meters(spark, archive))
    assert {period: row_count for _, period, row_count, _, _ in actual} == {
        p: n[0] for p, n in exact_counts.items()
    }
    for _, period, _, *approx_counts in actual:
        assert approx_counts == pytest.approx(exact_counts[period][1:], rel=0.05, abs=2)


def test_fleet_estimates_stay_accurate_when_cardinality_exceeds_sketch_registers(spark):
    rows = [
        row(f"03-0{1 + n % 2} 06:00", meter_id=str(n), customer_id="")
        for n in range(60_000)
    ]
    fleet_df = statistics.estimate_active_fleet(
        validation.accepted(make_df(spark, rows))
    )
    assert collect_sorted_tuples(fleet_df, "grain", "customers", "meters") == [
        (grain, 1, pytest.approx(meter_count, rel=0.03))
        for grain, meter_count in [("day", 30_000), ("day", 30_000), ("month", 60_000)]
    ]


def test_clustering_breaks_ties_by_lowest_cluster_id(spark):
    rows = [
        row("03-02 07:00"),
        row("03-02 23:00"),
        row("03-02 07:00", -1.0, customer_id="idle"),
    ]
    daily_df = profiles.compute_daily_profiles(build_readings_df(spark, rows))
    assert collect_sorted_tuples(
        profiles.cluster_profiles(daily_df, profiles.initial_centroids())
    ) == [("home", 1, 0.0)]


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    days = [make_timestamp("03-01 12:00") + timedelta(days=n) for n in range(31)]
    weekend_rows = [
        row(day) for day in days if day.weekday() >= 5 for _ in range(3_000)
    ]
    rows = [*weekend_rows, row("03-08 13:00", 5_000.0)]
    future_rows = [row("03-19 12:00", 1e6, arrives="03-21-00"), row("03-25 12:00", 1e6)]

    def run_backtest(log_rows):
        return collect_sorted_tuples(
            forecasts.backtest_month_end(
                build_readings_df(spark, log_rows), date(2026, 3, 21)
            )
        )

    [(_, known, actual, forecast)] = run_backtest(rows)
    assert abs(forecast - actual) < abs(known * 31 / 20 - actual)
    assert run_backtest(rows + future_rows) == [("home", known, actual + 2e6, forecast)]


def test_gap_estimate_is_close_to_held_out_usage(spark):
    rng = Random(3)
    days = [make_timestamp("03-01 12:00") + timedelta(days=n) for n in range(31)]
    delivered_rows, held_out_usage = [], {}
    for meter in (f"meter-{i:02d}" for i in range(30)):
        baseline, gap_start = rng.uniform(5, 500), rng.randrange(1, 20)
        rows = [
            row(day, baseline * rng.uniform(0.7, 1.3), meter_id=meter) for day in days
        ]
        delivered_rows += rows[:gap_start] + rows[gap_start + 10 :]
        held_out_usage[meter] = sum(
            record["usage_gallons"] for record in rows[gap_start : gap_start + 10]
        )
    assignments_df = make_df(
        spark,
        [(meter, "home") for meter in held_out_usage] * 2,
        schemas.METER_ASSIGNMENTS,
    )

    estimates_df = estimates.estimate_usage(
        make_df(spark, delivered_rows), assignments_df
    )
    assert collect_sorted_tuples(
        estimates_df, "meter_id", "silent_days", "estimated_gallons"
    ) == [
        (meter, 10, pytest.approx(gallons, rel=0.2))
        for meter, gallons in held_out_usage.items()
    ]


def test_two_week_holdout_from_realistic_log_is_estimated_within_tolerance(
    spark, archives
):
    log_df, assignments_df = (
        read(spark, f"{archives}/sf0.01") for read in (usage_log, meter_assignments)
    )
    in_holdout = (
        F.col("recording_time")
        .between(make_timestamp("01-15 00:00"), make_timestamp("01-29 00:00"))
        .eqNullSafe(True)
    )

    def estimate_gap_usage(df):
        gaps_by_meter = (
            estimates.estimate_usage(df, assignments_df)
            .filter("silent_days > 0")
            .groupBy("meter_id")
        )
        return dict(
            gaps_by_meter.agg(
                F.sum(F.col("silent_days") * F.col("daily_gallons"))
            ).collect()
        )

    existing_gaps = estimate_gap_usage(log_df)
    holdout_gaps = estimate_gap_usage(log_df.filter(~in_holdout))
    usage_rows = (
        dedup.readings(log_df)
        .filter(in_holdout)
        .groupBy("meter_id")
        .sum("usage_gallons")
        .collect()
    )
    held_out_usage = {
        meter: gallons for meter, gallons in usage_rows if meter not in existing_gaps
    }
    actual, predicted = np.array(
        [
            (held_out_usage[m], holdout_gaps[m])
            for m in held_out_usage
            if m in holdout_gaps
        ]
    ).T
    assert len(actual) >= 0.3 * len(held_out_usage) and actual.sum() >= 0.5 * sum(
        held_out_usage.values()
    )
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert np.median(predicted / actual) == pytest.approx(1, abs=0.25)


def test_estimates_bill_lost_readings_flag_never_reported_meters_and_ignore_short_gaps(
    spark,
):
    short_gap_rows = [
        row(f"03-{day:02d} 12:00", 34.0, meter_id="pausing") for day in (1, 9, 17)
    ]
    clock_reset_row = row(
        "01-01 00:00", 6.0, arrives="03-09-12", meter_id="reset", customer_id="shop"
    )
    log_df = make_df(
        spark,
        [*short_gap_rows, clock_reset_row, clock_reset_row, row("03-09 12:00", None)],
    )
    assignments = [
        ("pausing", "home"),
        ("unheard", "former", None, make_timestamp("03-12 00:00")),
        ("unheard", "home", make_timestamp("03-10 00:00")),
        ("unowned", None),
    ]
    estimates_df = estimates.estimate_usage(
        log_df, make_df(spark, assignments, schemas.METER_ASSIGNMENTS)
    )
    gaps_df = estimates.filter_missing_usage(estimates_df)
    assert collect_sorted_tuples(
        gaps_df, "meter_id", "customer_id", "silent_days", "basis", "estimated_gallons"
    ) == [
        ("reset", "shop", 0, "fleet", 6.0),
        ("unheard", "former", 9, "never_reported", 0.0),
        ("unheard", "home", 8, "never_reported", 0.0),
    ]
    bills_df = estimates.compute_estimated_bills(estimates_df)
    assert collect_sorted_tuples(bills_df, "customer_id", "bill_gallons") == [
        ("shop", 6.0)
    ]


def test_estimates_skip_rarely_used_meters_and_meters_reporting_another_customer(spark):
    rows = [row(f"03-{day:02d} 12:00", meter_id="cabin") for day in (1, 2, 16, 31)]
    rows += [row(f"03-{day:02d} 12:00", customer_id="former") for day in range(1, 32)]
    assignments_df = make_df(
        spark, [("cabin", "home"), ("meter", "home")], schemas.METER_ASSIGNMENTS
    )
    estimates_df = estimates.estimate_usage(make_df(spark, rows), assignments_df)
    assert collect_sorted_tuples(estimates.filter_missing_usage(estimates_df)) == []
