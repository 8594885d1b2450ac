"""End-to-end billing tests, from input files to published tables, on hand-checkable data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from random import Random

import pytest

from meterledger import HourRange, JsonLog, Ledger, ParquetLog, run_billing, schemas
from meterledger.operators import usage
from meterledger.plans import audit, billing, totals
from meterledger.session import using
from meterledger.sources.table import Snapshot, Table
from meterledger.windows import parse_hour
from tests.samples import make_timestamp, make_df, published, row, collect_sorted_tuples


def run_billing_window(landing, ledger, start=None, end=None):
    """Run billing for the window between two optional timestamps in 2026."""
    return run_billing(
        landing.log, start and f"2026-{start}", end and f"2026-{end}", ledger
    )


def test_hourly_usage_sums_all_meters_per_customer(landing, ledger):
    landing.send(
        row("03-02 06:00", 0.1),
        row("03-02 06:59:59.999999", 0.2, meter_id="garden"),
        row("03-02 06:30", 8.0, customer_id="shop"),
    )
    run_billing_window(landing, ledger)
    assert published(ledger) == {"03-02-06": (0.3, 0.3)}
    assert published(ledger, "shop") == {"03-02-06": (8.0, 8.0)}


def test_running_total_skips_empty_hours_and_resets_monthly(landing, ledger):
    landing.send(
        row("03-31 19:10", 4.0),
        row("03-31 22:10", -1.0),
        row("03-31 23:10", 0.0),
        row("04-01 00:00", 6.0),
    )
    run_billing_window(landing, ledger)
    assert published(ledger) == {
        "03-31-19": (4.0, 4.0),
        "03-31-22": (-1.0, 3.0),
        "03-31-23": (0.0, 3.0),
        "04-01-00": (6.0, 6.0),
    }


def test_window_is_truncated_to_hours_and_end_exclusive(landing, ledger):
    landing.send(*(row(f"03-02 {hour:02d}:15") for hour in (7, 8, 9, 10)))
    run_billing_window(landing, ledger, "03-02T08:30:00", "03-02T10:30:00")
    assert list(published(ledger)) == ["03-02-08", "03-02-09"]


def test_deduplicates_retries_within_and_across_runs(landing, ledger):
    original = row("03-02 06:55", 2.0)
    retry = original | {"ingestion_hour": "2026-03-02-07", "usage_gallons": 1.0}
    landing.send(original, original, retry)
    first_state = run_billing_window(landing, ledger, end="03-02T07:00:00")
    assert run_billing_window(landing, ledger, start="03-02T07:00:00") == first_state
    assert run_billing_window(landing, ledger) == first_state
    assert published(ledger) == {"03-02-06": (2.0, 2.0)}


def test_late_reading_updates_only_its_hour_and_later_totals_in_same_month(
    landing, ledger
):
    landing.send(
        row("03-30 08:00"), row("03-30 09:00"), row("03-31 09:00"), row("04-01 09:00")
    )
    before = run_billing_window(landing, ledger)
    landing.send(row("03-30 09:30", 10.0, arrives="04-02-00"))
    after = run_billing_window(landing, ledger, start="04-02T00:00:00")

    assert published(ledger) == {
        "03-30-08": (1.0, 1.0),
        "03-30-09": (11.0, 12.0),
        "03-31-09": (1.0, 13.0),
        "04-01-09": (1.0, 1.0),
    }
    assert after.hourly.changed_since(before.hourly) == {"2026-03-30-09"}
    assert after.cumulative.changed_since(before.cumulative) == {
        "2026-03-30-09",
        "2026-03-31-09",
    }


def test_late_reading_recomputes_only_affected_customer_from_stored_total(
    landing, ledger, monkeypatch
):
    for day in (1, 9):
        landing.send(
            *(row(f"03-0{day} 08:00", customer_id=name) for name in ("home", "shop"))
        )
        run_billing_window(landing, ledger)
    running_totals_calls = []
    partitions_read = set()
    hourly_partitions_read = set()
    original_running_totals = usage.running_totals
    original_folders = Snapshot.folders

    def spy_running_totals(hourly, opening):
        running_totals_calls.append(
            (collect_sorted_tuples(hourly), collect_sorted_tuples(opening))
        )
        return original_running_totals(hourly, opening)

    def spy_folders(snapshot, partitions=None):
        paths = original_folders(snapshot, partitions)
        partition_values = [path.rpartition("=")[2] for path in paths]
        partitions_read.update(partition_values)
        if snapshot.table is ledger.hourly:
            hourly_partitions_read.update(partition_values)
        return paths

    monkeypatch.setattr(usage, "running_totals", spy_running_totals)
    monkeypatch.setattr(Snapshot, "folders", spy_folders)
    landing.send(row("03-05 08:00", 10.0, arrives="03-10-00"))
    run_billing_window(landing, ledger, start="03-10T00:00:00")
    expected_hourly = [("home", "2026-03-05-08", 10.0), ("home", "2026-03-09-08", 1.0)]
    assert running_totals_calls == [(expected_hourly, [("home", "2026-03", 1.0)])]
    assert partitions_read == {"2026-03", "2026-03-05-08", "2026-03-09-08"}
    assert hourly_partitions_read == {"2026-03-05-08"}
    assert published(ledger)["03-09-08"] == (1.0, 12.0)
    assert published(ledger, "shop")["03-09-08"] == (1.0, 2.0)


def test_monthly_totals_from_failed_run_are_not_double_counted(
    landing, ledger, monkeypatch
):
    original_write = Table._write

    def fail_on_cumulative_write(table, df):
        if table == ledger.cumulative:
            raise OSError("staged")
        return original_write(table, df)

    for hour in (6, 7):
        landing.send(row(f"03-02 0{hour}:00"))
        run_billing_window(landing, ledger)
    landing.send(row("03-02 08:00"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged"):
        patch.setattr(Table, "_write", fail_on_cumulative_write)
        run_billing_window(landing, ledger)
    run_billing_window(landing, ledger)
    assert published(ledger)["03-02-08"] == (1.0, 3.0)


def test_run_reports_summary_metrics(landing, ledger):
    landing.send(*(row(f"03-02 0{hour}:00") for hour in (5, 6, 7)))
    landing.send(
        row("03-02 07:00", customer_id="shop"), row("03-02 09:00"), row("03-02 09:10")
    )
    landing.send(row("03-02 06:30", 0.0, arrives="03-02-09"))
    run_billing_window(landing, ledger, end="03-02T09:00:00")
    windows = [
        HourRange("2026-03-02-09"),
        HourRange("2026-03-02-09"),
        HourRange("2026-03-03-00"),
    ]
    assert [
        billing.run_and_report(landing.log, window, ledger) for window in windows
    ] == [
        ("2026-03-02-06", "2026-03-02-09", 3, 1, 1, 2),
        ("2026-03-02-06", "2026-03-02-09", 0, 0, 0, 0),
        (None, None, 0, 0, 0, 0),
    ]


def test_backfill_updates_published_totals(landing, ledger):
    landing.send(row("03-02 06:00", 5.0), row("03-20 06:00", 2.0))
    run_billing_window(landing, ledger, start="03-10T00:00:00")
    run_billing_window(landing, ledger, end="03-10T00:00:00")
    assert published(ledger) == {"03-02-06": (5.0, 5.0), "03-20-06": (2.0, 7.0)}


@pytest.mark.parametrize("wrote_hourly", [False, True])
def test_any_later_run_recovers_interrupted_run(landing, ledger, wrote_hourly):
    landing.send(
        row("03-02 06:00"), row("03-02 07:00"), row("03-02 06:30", arrives="03-02-07")
    )
    run_billing_window(landing, ledger, end="03-02T07:00:00")
    billing.ingest(landing.log, HourRange("2026-03-02-07"), ledger)
    if wrote_hourly:
        totals.refresh_hourly(ledger)
    assert published(ledger) == {"03-02-06": (1.0, 1.0)}
    assert collect_sorted_tuples(audit.compare_bills(ledger.state()), "status") == [
        ("stale",)
    ]

    run_billing_window(landing, ledger, start="03-09T00:00:00")
    assert published(ledger) == {"03-02-06": (2.0, 2.0), "03-02-07": (1.0, 3.0)}


@pytest.mark.parametrize("kind", [JsonLog, ParquetLog])
def test_missing_or_empty_log_creates_empty_tables(spark, ledger, tmp_path, kind):
    (tmp_path / "empty").mkdir()
    for name in ("missing", "empty"):
        state = run_billing(kind(spark, str(tmp_path / name)), None, None, ledger)
        assert [(table.version, table.partitions()) for table in state] == [(1, [])] * 3
    assert published(ledger) == {}


def test_run_prunes_partitions_outside_window(spark, ledger, tmp_path):
    log = ParquetLog(spark, str(tmp_path / "log"))
    log.deliver(
        make_df(spark, [row("03-02 06:00"), row("03-02 07:00")]), hour_folders=True
    )
    # Intentionally corrupt file: the run would fail if it read this partition.
    (tmp_path / "log/ingestion_hour=2026-03-02-07/broken.parquet").write_text(
        "not Parquet"
    )
    run_billing(log, None, "2026-03-02T07:00:00", ledger)
    assert list(published(ledger)) == ["03-02-06"]


def test_rejected_rows_are_quarantined_once_across_reruns(spark, landing, tmp_path):
    ledger = Ledger.under(spark, str(tmp_path / "tables"), quarantine=True)
    landing.send(row("03-02 06:00"), row("02-01 06:00", arrives="03-02-06"))
    # Intentionally truncated JSON line.
    landing.send_lines("2026-03-02-07", '{"record_id": "cut')
    run_billing_window(landing, ledger)
    run_billing_window(landing, ledger, start="03-02T07:00:00")
    assert collect_sorted_tuples(
        ledger.quarantine.read(), "ingestion_hour", "reason", "line"
    ) == [
        ("2026-03-02-06", "late", None),
        ("2026-03-02-07", "malformed", '{"record_id": "cut'),
    ]
    assert published(ledger) == {"03-02-06": (1.0, 1.0)}


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_merge_is_exact_with_and_without_broadcast_join(spark, ledger, broadcast_limit):
    batch = [row("03-02 05:00", arrives="03-04-06") for _ in range(200)]
    batch += [row("03-04 06:00"), row("03-04 06:10")]
    with using(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for rows in (batch[::2], batch[100:], batch):
            billing.ingest_rows(make_df(spark, rows), ledger)
    assert collect_sorted_tuples(ledger.readings.read(), "record_id") == [
        (record["record_id"],) for record in batch
    ]


def test_out_of_order_overlapping_windows_match_single_run(
    spark, landing, ledger, tmp_path
):
    rng = Random(6)
    hours = ["03-30-12", "03-31-23", "04-01-00", "04-03-06"]
    rows = []
    for _ in range(150):
        hour_index = rng.randrange(len(hours))
        recording_time = parse_hour(f"2026-{hours[hour_index]}") + timedelta(
            minutes=rng.randrange(60)
        )
        record = row(
            recording_time, round(rng.uniform(-1, 9), 3), customer_id=rng.choice("abc")
        )
        ingestion_hours = rng.choices(hours[hour_index:], k=2)
        rows += [
            record | {"ingestion_hour": f"2026-{hour}"} for hour in ingestion_hours
        ]
    landing.send(*rows)
    for first, last in [(2, 2), (0, 0), (2, 3), (0, 1)]:
        window = HourRange.closed(f"2026-{hours[first]}", f"2026-{hours[last]}")
        billing.run_window(landing.log, window, ledger)
    single_run = run_billing_window(
        landing, Ledger.under(spark, str(tmp_path / "at once"))
    )

    assert collect_sorted_tuples(ledger.hourly.read()) == collect_sorted_tuples(
        single_run.hourly.read()
    )
    assert collect_sorted_tuples(ledger.cumulative.read()) == collect_sorted_tuples(
        single_run.cumulative.read()
    )
    # Deduplication keeps the first stored copy, so a reading's ingestion hour depends on run order.
    expected_records = {
        tuple(log_row[name] for name in schemas.RECORD_FIELDS) for log_row in rows
    }
    assert collect_sorted_tuples(
        ledger.readings.read(), *schemas.RECORD_FIELDS
    ) == sorted(expected_records)


def test_concurrent_runs_lose_no_data_and_readers_see_consistent_snapshots(
    spark, landing, tmp_path
):
    root = str(tmp_path / "shared")
    duplicate = row("03-01 12:00", 100.0)
    for day in (2, 3, 4):
        landing.send(
            row(f"03-0{day} 06:00"),
            row("03-01 12:30", 10.0, arrives=f"03-0{day}-06"),
            duplicate | {"ingestion_hour": f"2026-03-0{day}-06"},
        )

    def run_day(day):
        session = spark.newSession()
        window = HourRange.closed(f"2026-03-0{day}-00", f"2026-03-0{day}-23")
        billing.run_window(
            JsonLog(session, landing.log.path), window, Ledger.under(session, root)
        )

    reader = Ledger.under(spark, root)
    statuses = set()
    with ThreadPoolExecutor(3) as pool:
        futures = [pool.submit(run_day, day) for day in (2, 3, 4)]
        while not all(future.done() for future in futures):
            statuses.update(
                collect_sorted_tuples(audit.compare_bills(reader.published()), "status")
            )
    assert [future.exception() for future in futures] == [None] * 3
    assert statuses <= {("ok",)}
    assert list(published(reader).values()) == [
        (130, 130),
        (1, 131),
        (1, 132),
        (1, 133),
    ]


def test_schedule_replay_matches_sequential_valid_runs(spark, ledger, tmp_path):
    late_file = {"file_name": "slow.json", "file_time": make_timestamp("03-02 09:00")}
    rows = [
        row("03-02 06:10", 1.0, record_id="resent", **late_file),
        row("03-02 06:10", 2.0, arrives="03-02-07", record_id="resent"),
        row("03-02 06:20", 4.0, **late_file),
        row("03-02 08:10", 8.0),
    ]
    log = ParquetLog(spark, str(tmp_path / "log"))
    log.deliver(make_df(spark, rows))
    valid_runs = [
        (
            3,
            make_timestamp("03-02 08:05"),
            "2026-03-02T06:00:00",
            "2026-03-02T08:00:00",
        ),
        (
            2,
            make_timestamp("03-02 12:00"),
            "2026-03-02T06:00:00",
            "2026-03-02T07:00:00",
        ),
    ]
    invalid_runs = [
        (
            4,
            make_timestamp("03-02 09:04"),
            "2026-03-02T08:00:00",
            "2026-03-02T09:00:00",
        ),
        (
            5,
            make_timestamp("03-02 12:00"),
            "2026-03-02T09:00:00",
            "2026-03-02T08:00:00",
        ),
        (6, make_timestamp("03-02 12:00"), "2026-03-02T08:00:00", None),
    ]
    skipped_table = Table(
        spark, str(tmp_path / "skipped"), schemas.SKIPPED_RUNS, "status"
    )
    runs_df = make_df(spark, valid_runs + invalid_runs, schemas.RUN_WINDOWS)
    replayed = billing.replay_schedule(log, runs_df, ledger, skipped_table)

    sequential_ledger = Ledger.under(spark, str(tmp_path / "in turn"))
    for _, run_time, start, end in valid_runs:
        window_df = log.read(HourRange.from_times(start, end))
        billing.ingest_rows(
            window_df.filter(window_df.file_time <= run_time), sequential_ledger
        )
    audit.assert_same_rows(totals.publish(sequential_ledger), replayed)
    assert published(ledger) == {"03-02-06": (6.0, 6.0)}
    skip_reasons = dict(collect_sorted_tuples(skipped_table.read(), "run_id", "status"))
    assert skip_reasons == {4: "too_fresh", 5: "inverted", 6: "unreadable"}


def test_hours_stay_distinct_across_session_dst_fall_back(landing, ledger):
    landing.send(*(row(f"11-01 {hour:02d}:45") for hour in (3, 4, 5)))
    run_billing_window(landing, ledger)
    assert list(published(ledger)) == ["11-01-03", "11-01-04", "11-01-05"]


def test_only_changed_months_are_split_for_recomputation():
    hours = [
        "2026-01-31-23",
        "2026-02-01-00",
        "2026-02-09-00",
        "2026-02-20-00",
        "2026-03-01-00",
    ]
    earlier, stale = totals.split_hours_at_first_change(
        hours, changed=["2026-02-20-00", "2026-02-09-00"]
    )
    assert (earlier, stale) == (["2026-02-01-00"], ["2026-02-09-00", "2026-02-20-00"])
