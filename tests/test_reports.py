"""Tests for boundary conditions in reports."""

from datetime import timedelta
from itertools import groupby
from random import Random

from meterledger import schemas
from meterledger.operators import inquiries, meters, schedule, usage
from tests.samples import (
    make_timestamp,
    make_df,
    build_readings_df,
    row,
    collect_sorted_tuples,
)


def test_continuous_flow_spans_month_boundary_but_ends_at_idle_hour(spark):
    times = [make_timestamp("03-31 12:00") + timedelta(hours=n) for n in range(48)]
    offsetting_rows = [row(times[24], amount) for amount in (0.1, 0.2, -1.3)]
    flows_df = meters.detect_continuous_flow(
        build_readings_df(spark, [*map(row, times), *offsetting_rows])
    )
    assert collect_sorted_tuples(flows_df) == [
        ("meter", "2026-03-31-12", "2026-04-01-11", 24, 24.0, 1.0)
    ]


def test_outages_match_sequential_reference_implementation(spark):
    rng = Random(4)
    rows = [
        row(
            make_timestamp("03-02 00:00")
            + timedelta(minutes=rng.randrange(span_minutes)),
            arrives="03-08-00" if rng.random() < 0.7 else None,
            meter_id=meter,
        )
        for meter, span_minutes in {
            "stuck clock": 1,
            "busy": 300,
            "quiet": 6_000,
        }.items()
        for _ in range(200)
    ]
    sorted_rows = sorted(
        rows, key=lambda r: (r["meter_id"], r["recording_time"], r["record_id"])
    )
    streaks = groupby(
        sorted_rows, lambda r: (r["meter_id"], r["ingestion_hour"] == "2026-03-08-00")
    )
    delayed_streaks = [
        list(streak) for (_, is_delayed), streak in streaks if is_delayed
    ]

    outages_df = meters.detect_outages(build_readings_df(spark, rows))
    assert collect_sorted_tuples(
        outages_df, "first_record_id", "readings", "last_time"
    ) == sorted(
        (outage[0]["record_id"], len(outage), outage[-1]["recording_time"])
        for outage in delayed_streaks
        if len(outage) >= 3
    )


def test_month_to_date_excludes_previous_months(spark):
    times = ["03-02 05:59", "03-02 06:00", "03-31 23:59", "04-01 00:00"]
    inquiry_rows = [
        (inquiry_id, "home", make_timestamp(time))
        for inquiry_id, time in enumerate(times)
    ] + [(9, "home")]
    inquiries_df = make_df(spark, inquiry_rows, schemas.BILL_INQUIRIES)
    hourly_df = usage.aggregate_hourly_usage(
        build_readings_df(spark, [row("03-02 06:30")])
    )
    assert collect_sorted_tuples(
        inquiries.compute_month_to_date(inquiries_df, hourly_df)
    ) == [
        (0, None, 0.0),
        (1, "2026-03-02-06", 1.0),
        (2, "2026-03-02-06", 1.0),
        (3, None, 0.0),
        (9, None, None),
    ]


def test_very_long_window_is_counted_without_exploding_every_hour(spark):
    long_window = (
        1,
        make_timestamp("03-02 07:05"),
        "0026-03-02T07:00:00",
        "2026-03-02T07:00:00",
    )
    runs_df = make_df(spark, [long_window], schemas.RUN_WINDOWS)
    log_df = make_df(
        spark,
        [
            row("03-02 06:00"),
            row("03-02 06:00", file_time=make_timestamp("03-02 07:05:01")),
        ],
    )
    assert schedule.explode_covered_hours(runs_df, log_df).count() == 1
    assert collect_sorted_tuples(schedule.audit_runs(runs_df, log_df)) == [
        (1, "ok", 5 * 146_097 * 24, 1, 1)
    ]
