"""Tests that streams drop no data to watermarks, count rows exactly once and keep state bounded."""

import os
import time
from functools import partial
from pathlib import Path

from meterledger import HourRange, Ledger, run_billing, stream_billing
from meterledger.streaming import arrivals, balances, silence
from tests.samples import make_timestamp, published, row, collect_sorted_tuples


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch's writes."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def write_files_with_mtime(landing, mtime: float, *rows: dict) -> None:
    """Write rows to new landing files and set their modification time to the given Unix time."""
    existing_files = set(landing.path.rglob("*.json"))
    landing.send(*rows)
    for file in set(landing.path.rglob("*.json")) - existing_files:
        os.utime(file, (mtime, mtime))


def test_files_are_processed_regardless_of_modification_time(
    landing, ledger, checkpoint
):
    now = time.time()
    decade_seconds = 10 * 366 * 24 * 3600
    write_files_with_mtime(landing, now + decade_seconds, row("03-02 06:00", 1.0))
    stream_billing(landing.log, ledger, checkpoint)
    write_files_with_mtime(landing, now, row("03-02 06:10", 2.0))
    write_files_with_mtime(landing, now - decade_seconds, row("03-02 06:20", 4.0))
    assert [
        stream_billing(landing.log, ledger, checkpoint).batches for _ in range(2)
    ] == [1, 0]
    assert published(ledger) == {"03-02-06": (7.0, 7.0)}


def test_backlog_is_deduplicated_consistently_across_micro_batches(
    landing, ledger, checkpoint
):
    make_duplicate = partial(row, "03-02 06:00", record_id="contested")
    rows = [
        make_duplicate(1.0, arrives="03-02-07"),
        make_duplicate(9.0),
        make_duplicate(5.0),
        row("03-02 08:00"),
    ]
    for i, record in enumerate(rows):
        write_files_with_mtime(landing, time.time() - 100 + i, record)
    assert stream_billing(landing.log, ledger, checkpoint, max_bytes=1).batches == 4
    assert published(ledger) == {"03-02-06": (5.0, 5.0), "03-02-08": (1.0, 6.0)}


def test_billing_stream_continues_from_batch_run_and_is_idempotent_on_replay(
    spark, landing, tmp_path, checkpoint
):
    ledger = Ledger.under(spark, str(tmp_path / "tables"), quarantine=True)
    landing.send(row("03-02 05:00"), row("03-02 06:00"), row("03-02 07:00"))
    landing.send(row("03-02 06:00", None), row("03-02 07:00", meter_id=None))
    run_billing(landing.log, "2026-03-02T06:00:00", "2026-03-02T07:00:00", ledger)
    stream_billing(landing.log, ledger, checkpoint, HourRange("2026-03-02-06"))
    delete_last_commit(checkpoint)
    assert (
        stream_billing(
            landing.log, ledger, checkpoint, HourRange("2026-03-02-06")
        ).batches
        == 1
    )
    assert published(ledger) == {"03-02-06": (1.0, 1.0), "03-02-07": (1.0, 2.0)}
    assert collect_sorted_tuples(ledger.quarantine.read(), "reason") == [
        ("bad_key",),
        ("bad_usage",),
    ]


def test_alerts_and_balances_are_idempotent_on_replay(
    spark, landing, tmp_path, checkpoint
):
    tables = balances.BalanceTables(spark, str(tmp_path / "balances"))
    run_stream = partial(
        balances.stream_balances, landing.log, tables, checkpoint, [100, 1000]
    )
    landing.send(row("03-02 06:00", 100.0), row("03-02 07:00", -50.0))
    run_stream()
    landing.send(row("03-02 08:00", 950.0))
    run_stream()
    delete_last_commit(checkpoint)
    assert run_stream().batches == 1

    assert collect_sorted_tuples(tables.bills.read(), "bill_gallons", "readings") == [
        (1000.0, 3)
    ]
    assert collect_sorted_tuples(
        tables.alerts.read(), "threshold_gallons", "alert_hour", "known_gallons"
    ) == [
        (100, "2026-03-02-06", 100.0),
        (1000, "2026-03-02-08", 1000.0),
    ]


def test_arrival_routing_is_idempotent_on_replay(spark, landing, tmp_path, checkpoint):
    tables = arrivals.ArrivalTables(spark, str(tmp_path / "arrivals"))
    for _ in range(2):
        landing.send(row("03-02 06:00", 2.0), row("03-02 06:00", meter_id=None))
        arrivals.stream_arrivals(landing.log, tables, checkpoint)
    delete_last_commit(checkpoint)
    arrivals.stream_arrivals(landing.log, tables, checkpoint)

    assert collect_sorted_tuples(tables.accepted.read(), "status") == [("on_time",)] * 2
    assert (
        collect_sorted_tuples(tables.quarantine.read(), "status")
        == [("incomplete",)] * 2
    )
    assert collect_sorted_tuples(
        tables.counts.read(), "status", "log_rows", "gallons"
    ) == [
        ("incomplete", 2, None),
        ("on_time", 2, 4.0),
    ]


def test_silent_meter_is_detected_before_it_resumes_reporting(
    spark, landing, tmp_path, checkpoint
):
    contacts_table = silence.contact_table(spark, str(tmp_path / "contacts"))

    def ingest_and_collect_silences(*rows):
        landing.send(*rows)
        silence.stream_contacts(landing.log, contacts_table, checkpoint)
        return collect_sorted_tuples(
            silence.read_silences(contacts_table), "next_heard_hour", "silent_hours"
        )

    assert (
        ingest_and_collect_silences(
            row("03-02 06:00", None), row("03-09 06:00", meter_id=None)
        )
        == []
    )
    assert ingest_and_collect_silences(row("03-09 07:00", meter_id=None)) == [
        (None, 169)
    ]
    assert ingest_and_collect_silences(row("03-09 09:00")) == [("2026-03-09-09", 171)]
    assert ingest_and_collect_silences(row("03-01 00:00")) == [("2026-03-09-09", 171)]
