"""Tests for timeliness thresholds, rejection reasons and deduplication rules."""

import math

from meterledger.operators import dedup, validation
from tests.samples import (
    make_timestamp,
    make_df,
    build_readings_df,
    row,
    collect_sorted_tuples,
)

ARRIVAL_FOLDER = "03-09-08"

# (row, timeliness status, rejection reason or None) for rows ingested in ARRIVAL_FOLDER.
VALIDATION_CASES = [
    (row("03-02 07:59:59.999999", arrives=ARRIVAL_FOLDER), "too_late", "late"),
    (row("03-02 08:00", arrives=ARRIVAL_FOLDER), "delayed", None),
    (row("03-09 06:59:59.999999", arrives=ARRIVAL_FOLDER), "delayed", None),
    (row("03-09 07:00", arrives=ARRIVAL_FOLDER), "on_time", None),
    (row("03-09 09:05", arrives=ARRIVAL_FOLDER), "on_time", None),
    (row("03-09 09:05:00.000001", arrives=ARRIVAL_FOLDER), "too_early", "early"),
    (row("03-09 08:00", -1e300, meter_id="", customer_id=" "), "on_time", None),
    (
        row("03-09 08:00", None, recording_time=None, meter_id=None),
        "incomplete",
        "bad_time",
    ),
    (row("03-09 08:00", None, customer_id=None), "incomplete", "bad_key"),
    (row("01-01 00:00", math.nan, arrives=ARRIVAL_FOLDER), "incomplete", "bad_usage"),
    (row("03-09 08:00", -math.inf), "incomplete", "bad_usage"),
]


def test_each_row_is_accepted_or_rejected_with_first_matching_reason(spark):
    log_df = make_df(spark, [record for record, _, _ in VALIDATION_CASES])
    assert collect_sorted_tuples(validation.accepted(log_df), "record_id") == [
        (record["record_id"],)
        for record, _, reason in VALIDATION_CASES
        if reason is None
    ]
    assert collect_sorted_tuples(
        validation.get_rejected_rows(log_df), "record_id", "reason"
    ) == [
        (record["record_id"], reason)
        for record, _, reason in VALIDATION_CASES
        if reason is not None
    ]


def test_timeliness(spark):
    log_df = validation.with_timeliness(
        make_df(spark, [record for record, _, _ in VALIDATION_CASES])
    )
    assert [
        status for _, status in collect_sorted_tuples(log_df, "record_id", "status")
    ] == [status for _, status, _ in VALIDATION_CASES]


def test_deduplication_prefers_accepted_row_over_rejected_duplicate(spark):
    early_row = row("03-09 10:00", 1.0, arrives=ARRIVAL_FOLDER, record_id="twice")
    on_time_row = row("03-09 10:00", 2.0, record_id="twice")
    assert collect_sorted_tuples(
        build_readings_df(spark, [early_row, on_time_row]), "usage_gallons"
    ) == [(2.0,)]
    assert collect_sorted_tuples(
        dedup.deduplicate_records(make_df(spark, [early_row, on_time_row])), "lost"
    ) == [(False,)]
    assert collect_sorted_tuples(
        dedup.deduplicate_records(make_df(spark, [early_row, early_row])), "lost"
    ) == [(True,)]


def test_dedup_rules_take_all_columns_from_same_row(spark):
    duplicates = [
        row(
            "03-09 08:10",
            3.0,
            record_id="r",
            meter_id="b",
            file_time=make_timestamp("03-10 00:00"),
        ),
        row("03-09 08:05", 2.0, arrives="03-09-09", record_id="r", meter_id="c"),
        row("03-09 09:00", 1.0, record_id="r", meter_id="a"),
    ]
    accepted_df = validation.accepted(make_df(spark, duplicates))
    expected_by_rule = {
        dedup.first_arrivals: [("b", 3.0)],
        dedup.last_arrivals: [("a", 1.0)],
        dedup.first_arrivals_per_hour: [("a", 1.0), ("b", 3.0)],
        dedup.first_landings_per_hour: [("a", 1.0), ("c", 2.0)],
    }
    for rule, expected in expected_by_rule.items():
        assert (
            collect_sorted_tuples(rule(accepted_df), "meter_id", "usage_gallons")
            == expected
        )
