"""Tests for exports, read back as plain Parquet the way an external consumer would."""

import pyarrow.parquet as pq
import pytest

from meterledger import apply_corrections, export_totals, run_billing, schemas
from meterledger.plans import export
from tests.samples import make_df, row, collect_sorted_tuples


@pytest.fixture
def paths(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "hourly"), str(tmp_path / "cumulative")


def read_exported_usage(path: str) -> list[tuple[str, float]]:
    rows = pq.read_table(path).to_pylist()
    return sorted((hour[5:], amount) for _, amount, hour in map(dict.values, rows))


def withdraw_reading(spark, ledger, record_id: str) -> None:
    apply_corrections(
        make_df(spark, [(1, record_id, "withdraw")], schemas.USAGE_CORRECTIONS), ledger
    )


def test_incremental_export_reflects_late_reading_and_withdrawal(
    spark, landing, ledger, paths
):
    landing.send(
        row("03-02 05:00"),
        row("03-02 06:00"),
        row("03-02 07:00", 9.0, record_id="void"),
    )
    run_billing(landing.log, None, None, ledger)
    export_totals(ledger, *paths)
    landing.send(row("03-02 06:30", 2.0, arrives="03-03-00"))
    run_billing(landing.log, "2026-03-03T00:00:00", None, ledger)
    withdraw_reading(spark, ledger, "void")

    assert export_totals(ledger, *paths) == {"2026-03-02-06", "2026-03-02-07"}
    assert export_totals(ledger, *paths) == set()
    assert read_exported_usage(paths[0]) == [("03-02-05", 1.0), ("03-02-06", 3.0)]
    assert collect_sorted_tuples(spark.read.parquet(paths[1])) == [
        ("home", 1.0, "2026-03-02-05"),
        ("home", 4.0, "2026-03-02-06"),
    ]


def test_retry_after_interrupted_export_leaves_no_stale_rows(
    spark, landing, ledger, paths, monkeypatch
):
    landing.send(row("03-02 05:00"), row("03-02 07:00", 9.0, record_id="void"))
    run_billing(landing.log, None, None, ledger)
    original_replace_files = export.replace_files

    def write_and_fail(*args):
        original_replace_files(*args)
        raise OSError("staged")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged"):
        patch.setattr(export, "replace_files", write_and_fail)
        export_totals(ledger, *paths)
    withdraw_reading(spark, ledger, "void")
    export_totals(ledger, *paths)
    assert [read_exported_usage(path) for path in paths] == [[("03-02-05", 1.0)]] * 2


def test_rejects_output_directory_with_unrelated_files(ledger, tmp_path):
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(ValueError, match="holds no export"):
        export_totals(ledger, str(tmp_path), str(tmp_path / "cumulative"))
