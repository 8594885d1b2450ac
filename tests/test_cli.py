"""End-to-end tests for the command-line interface."""

import json

import pytest

from meterledger import HourRange, Ledger
from meterledger.cli import main
from meterledger.plans import billing
from tests.samples import published, row, collect_sorted_tuples


@pytest.fixture
def command(spark, tmp_path):
    def run_command(name: str, **options: object) -> int:
        flags = [f"--{key.replace('_', '-')}={value}" for key, value in options.items()]
        return main([name, f"--tables={tmp_path / 'tables'}", *flags], spark)

    return run_command


def test_run_accepts_explicit_table_paths_and_prints_summary(
    spark, landing, tmp_path, capsys
):
    landing.send(row("03-02 06:00", 2.0))
    paths = {
        name: f"{tmp_path}/own {name}" for name in ("readings", "hourly", "cumulative")
    }
    table_args = [f"--{name}={path}" for name, path in paths.items()]
    run_args = [
        "run",
        f"--log={landing.path}",
        "--start=2026-03-02T06",
        "--end=2026-03-02T07",
    ]
    with pytest.raises(ValueError, match="--tables or --cumulative"):
        main([*run_args, *table_args[:2]], spark)
    main([*run_args, *table_args], spark)
    main(
        [
            "export",
            *table_args,
            f"--hourly-to={tmp_path}/h",
            f"--cumulative-to={tmp_path}/c",
        ],
        spark,
    )

    assert json.loads(capsys.readouterr().out)["rows_created"] == 1
    assert published(Ledger(spark, *paths.values())) == {"03-02-06": (2.0, 2.0)}
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/c")) == [
        ("home", 2.0, "2026-03-02-06")
    ]


def test_check_fails_after_interrupted_run(command, landing, ledger):
    landing.send(row("03-02 06:00"))
    billing.ingest(landing.log, HourRange(), ledger)
    assert command("check") == 1


def test_run_rejects_window_ending_in_future(command, landing):
    with pytest.raises(ValueError, match="not yet"):
        command(
            "run",
            log=landing.path,
            start="2026-03-02T06:00:00",
            end="2999-01-01T00:00:00",
        )
