"""Tests that the latest file time per customer and hour stays in sync with stored readings."""

from meterledger.plans.billing import ingest_rows
from meterledger.plans.landings import landings_table, refresh_landings
from meterledger.sources.table import Change
from tests.samples import make_timestamp, make_df, row, collect_sorted_tuples

EARLY, LATE = "2026-03-02-06", "2026-03-02-08"


def test_refresh_reflects_late_files_and_deleted_partitions(spark, ledger, tmp_path):
    table = landings_table(spark, str(tmp_path / "landings"))

    def refresh_and_collect() -> list[tuple]:
        landings_df = refresh_landings(ledger.readings, table).read()
        return collect_sorted_tuples(
            landings_df, "customer_id", "recording_hour", "last_file_time"
        )

    assert refresh_and_collect() == []
    on_time_rows = [
        row("03-02 06:00"),
        row("03-02 06:00", customer_id="shop"),
        row("03-02 08:00"),
    ]
    ingest_rows(make_df(spark, on_time_rows), ledger)
    assert refresh_and_collect()[0] == ("home", EARLY, make_timestamp("03-02 06:00"))

    ingest_rows(make_df(spark, [row("03-02 06:30", arrives="03-05-00")]), ledger)
    assert refresh_and_collect() == [
        ("home", EARLY, make_timestamp("03-05 00:00")),
        ("home", LATE, make_timestamp("03-02 08:00")),
        ("shop", EARLY, make_timestamp("03-02 06:00")),
    ]

    ledger.readings.update(lambda _: Change(replaces=[EARLY]))
    assert refresh_and_collect() == [("home", LATE, make_timestamp("03-02 08:00"))]
