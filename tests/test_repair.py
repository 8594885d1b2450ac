"""Tests for rebuilds, corrections, compaction of closed hours and table audits."""

import pytest
from pyspark.sql import functions as F

from meterledger import apply_corrections, rebuild_hours, run_billing, schemas
from meterledger.plans import audit, maintenance, totals
from meterledger.sources.table import Change
from tests.samples import (
    LandingDirectory,
    make_timestamp,
    make_df,
    published,
    row,
    collect_sorted_tuples,
)


def run_unbounded_billing(landing, ledger):
    return run_billing(landing.log, None, None, ledger)


def test_rebuild_reads_resent_values_from_all_candidate_ingestion_partitions(
    landing, ledger
):
    incorrect_row = row("03-02 06:00", 900.0)
    resent_row = incorrect_row | {
        "ingestion_hour": "2026-03-09-06",
        "usage_gallons": 9.0,
    }
    landing.send(
        incorrect_row,
        resent_row,
        row("03-02 06:05", arrives="03-02-05"),
        row("03-02 08:00"),
    )
    run_unbounded_billing(landing, ledger)
    assert published(ledger)["03-02-06"] == (901.0, 901.0)

    rebuild_hours(landing.log, "2026-03-02-06", "2026-03-02-06", ledger)
    first_rebuild_state = ledger.state()
    rebuild_hours(landing.log, "2026-03-02-06", "2026-03-02-06", ledger)
    audit.assert_same_rows(first_rebuild_state, ledger.state())
    assert published(ledger) == {"03-02-06": (10.0, 10.0), "03-02-08": (1.0, 11.0)}


def test_rebuild_from_cleaned_log_drops_empty_partitions(
    spark, landing, ledger, tmp_path
):
    landing.send(row("03-02 06:00", 5.0), row("03-02 08:00"))
    run_unbounded_billing(landing, ledger)
    cleaned_landing = LandingDirectory(spark, tmp_path / "cleaned")
    rebuild_hours(cleaned_landing.log, "2026-03-02-06", "2026-03-02-07", ledger)
    assert [table.partitions() for table in ledger.state()] == [["2026-03-02-08"]] * 3
    assert published(ledger) == {"03-02-08": (1.0, 1.0)}


def test_corrections_are_idempotent_and_persist_after_rerun(spark, landing, ledger):
    landing.send(
        row("03-02 06:00", 5.0, record_id="spurious"),
        row("03-02 07:00", 70.0, record_id="misread"),
        row("03-02 08:00"),
    )
    initial_state = run_unbounded_billing(landing, ledger)
    corrections = [
        (1, "spurious", "withdraw"),
        (2, "misread", "replace", 7.0, make_timestamp("03-04 12:00")),
        (3, "misread", "withdraw", None, make_timestamp("03-03 12:00")),
        (4, "misread", "replace", None, make_timestamp("03-05 12:00")),
    ]
    corrections_df = make_df(spark, corrections, schemas.USAGE_CORRECTIONS)
    apply_corrections(corrections_df, ledger)
    corrected_state = ledger.state()
    assert published(ledger) == {"03-02-07": (7.0, 7.0), "03-02-08": (1.0, 8.0)}
    assert collect_sorted_tuples(
        audit.find_restated_bills(initial_state.hourly, corrected_state.hourly)
    ) == [("home", "2026-03", 2, "2026-03-02-06", -68.0)]

    apply_corrections(corrections_df, ledger)
    assert run_unbounded_billing(landing, ledger) == corrected_state


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_correction_batches_are_order_independent(spark, landing, ledger, order):
    landing.send(
        *(
            row("03-02 06:00", 20.0, record_id=record_id)
            for record_id in ("back", "gone", "kept")
        )
    )
    run_unbounded_billing(landing, ledger)
    earlier = make_timestamp("03-03 00:00")
    later = make_timestamp("03-04 00:00")
    batches = [
        [(1, "back", "withdraw", None, earlier), (2, "gone", "replace", 5.0, earlier)],
        [(3, "back", "replace", 7.0, later), (4, "gone", "withdraw", None, later)],
    ]
    for i in order:
        apply_corrections(make_df(spark, batches[i], schemas.USAGE_CORRECTIONS), ledger)
    assert published(ledger) == {"03-02-06": (27.0, 27.0)}


def test_rebuild_preserves_corrections(spark, landing, ledger):
    landing.send(
        row("03-02 06:00", 2.0, record_id="misread"),
        row("03-02 06:00", 5.0, record_id="moved"),
        row("03-02 07:00", 5.0, record_id="moved"),
    )
    run_unbounded_billing(landing, ledger)
    corrections = [(1, "misread", "replace", 20.0), (2, "moved", "withdraw")]
    apply_corrections(make_df(spark, corrections, schemas.USAGE_CORRECTIONS), ledger)
    rebuild_hours(landing.log, "2026-03-02-06", "2026-03-02-07", ledger)
    run_unbounded_billing(landing, ledger)
    assert published(ledger) == {"03-02-06": (20.0, 20.0)}

    reinstatement_df = make_df(
        spark, [(3, "moved", "replace", 4.0)], schemas.USAGE_CORRECTIONS
    )
    apply_corrections(reinstatement_df, ledger)
    assert published(ledger) == {"03-02-06": (20.0, 20.0), "03-02-07": (4.0, 24.0)}


def test_compaction_merges_closed_hours_without_changing_rows(landing, ledger):
    for _ in range(2):
        landing.send(row("03-02 06:00"), row("03-02 07:00"))
        initial_state = run_unbounded_billing(landing, ledger)
    compacted = maintenance.compact_closed_hours(ledger.readings, now="2026-03-09-07")
    totals.publish(ledger)
    assert [len(compacted.folders([hour])) for hour in compacted.partitions()] == [1, 2]
    audit.assert_same_rows(initial_state, ledger.state())


def test_audits_detect_tampered_tables(landing, ledger):
    landing.send(row("03-02 06:00"))
    initial_state = run_unbounded_billing(landing, ledger)
    wrong_partition_df = initial_state.readings.read().withColumn(
        "recording_hour", F.lit("2026-03-02-09")
    )
    ledger.readings.update(lambda _: Change(wrong_partition_df))
    with pytest.raises(audit.AuditFailure, match="2026-03-02-09"):
        audit.partition_report(ledger.readings.snapshot())
    with pytest.raises(audit.AuditFailure, match="readings differs"):
        audit.assert_same_rows(initial_state, ledger.state())
