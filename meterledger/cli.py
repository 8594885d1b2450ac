"""The command line: one command for each job that a scheduler or an operator starts."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.operators import statistics
from meterledger.plans import audit, billing, closing, maintenance, repair
from meterledger.plans.export import export_totals
from meterledger.plans.ledger import Ledger
from meterledger.queries.catalog import all_queries
from meterledger.session import open_session
from meterledger.sources.usage_log import JsonLog, ParquetLog, UsageLog
from meterledger.streaming.billing import BATCH_BYTES, stream_billing
from meterledger.windows import (
    HourRange,
    to_hour_key,
    parse_hour,
    parse_time,
    require_closed_window,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

_LOG_READERS = {"json": JsonLog, "parquet": ParquetLog}
_TABLES = ("readings", "hourly", "cumulative")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Carry out one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterledger").setLevel(logging.INFO)
    return (
        arguments.command(spark or open_session(master=arguments.master), arguments)
        or 0
    )


def run(spark: SparkSession, arguments: Arguments) -> None:
    """Bill one window of ingestion hours, and print what that did as a line of JSON."""
    require_closed_window(arguments.end, datetime.now(UTC))
    window = HourRange.from_times(arguments.start, arguments.end)
    done = billing.run_and_report(
        _open_log(spark, arguments), window, _open_ledger(spark, arguments)
    )
    print(json.dumps(done._asdict()))


def stream(spark: SparkSession, arguments: Arguments) -> None:
    """Bill the files that have landed since the last start."""
    log = _open_log(spark, arguments)
    ledger = _open_ledger(spark, arguments)
    window = HourRange(arguments.first_hour)
    stream_billing(
        log, ledger, arguments.checkpoint, window, max_bytes=arguments.batch_bytes
    )


def export(spark: SparkSession, arguments: Arguments) -> None:
    """Bring the plain Parquet copies of the hourly and cumulative tables up to date."""
    export_totals(
        _open_ledger(spark, arguments), arguments.hourly_to, arguments.cumulative_to
    )


def rebuild(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild a range of recording hours from the log's latest copies."""
    log = _open_log(spark, arguments)
    ledger = _open_ledger(spark, arguments)
    repair.rebuild_hours(log, arguments.first_hour, arguments.last_hour, ledger)


def correct(spark: SparkSession, arguments: Arguments) -> None:
    """Apply a table of corrections to the stored readings."""
    issued = spark.read.schema(schemas.USAGE_CORRECTIONS).parquet(arguments.corrections)
    repair.apply_corrections(issued, _open_ledger(spark, arguments))


def close(spark: SparkSession, arguments: Arguments) -> None:
    """Issue the bills of the months that no late reading can change any more."""
    assigned = spark.read.schema(schemas.METER_ASSIGNMENTS).parquet(
        arguments.assignments
    )
    issued = closing.issued_table(spark, _table_path(arguments, "issued_bills"))
    closing.close_ledger(
        _open_ledger(spark, arguments), assigned, issued, arguments.now
    )


def compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the small files of the hours that no late reading can reach any more."""
    maintenance.compact_closed_hours(
        _open_ledger(spark, arguments).readings, arguments.now
    )


def check(spark: SparkSession, arguments: Arguments) -> int:
    """Compare the three tables, and exit with status 1 if a bill is out of date."""
    compared = audit.compare_bills(_open_ledger(spark, arguments).state())
    counts = dict(compared.groupBy("status").count().collect())
    print(
        ", ".join(
            f"{counts.get(status, 0)} {status}" for status in ("ok", "stale", "missing")
        )
    )
    return int(any(status != "ok" for status in counts))


def show(spark: SparkSession, arguments: Arguments) -> None:
    """Print the first published totals and a summary of all of them."""
    totals = _open_ledger(spark, arguments).totals(
        HourRange.from_times(arguments.start, arguments.end)
    )
    if arguments.customer is not None:
        totals = totals.filter(F.col("customer_id") == arguments.customer)
    totals.orderBy("customer_id", "recording_hour").show(arguments.rows, truncate=False)
    statistics.summarize_totals(totals).show(truncate=False)


def report(spark: SparkSession, arguments: Arguments) -> None:
    """Run a report or a rehearsal on archived tables, and print or store its result."""
    result = all_queries()[arguments.name](spark, arguments.archive)
    if arguments.output is None:
        result.show(arguments.rows, truncate=False)
    else:
        result.write.parquet(arguments.output)


def _open_log(spark: SparkSession, arguments: Arguments) -> UsageLog:
    return _LOG_READERS[arguments.format](spark, arguments.log)


def _open_ledger(spark: SparkSession, arguments: Arguments) -> Ledger:
    keeps_refused_rows = arguments.quarantine or arguments.tables
    names = (*_TABLES, "quarantine") if keeps_refused_rows else _TABLES
    return Ledger(spark, *(_table_path(arguments, name) for name in names))


def _table_path(arguments: Arguments, name: str) -> str:
    if own_path := getattr(arguments, name):
        return own_path
    if arguments.tables is None:
        raise ValueError(f"give --tables or --{name.replace('_', '-')}")
    return f"{arguments.tables}/{name}"


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _iso_time(text: str) -> str:
    return parse_time(text).isoformat()


def _hour_key(text: str) -> str:
    return to_hour_key(parse_hour(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterledger", description="Metered billing on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    hour = {"type": _hour_key, "metavar": "yyyy-MM-dd-HH"}

    def add(command: Command, reads_log: bool = False) -> argparse.ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command)
        options.add_argument(
            "--tables", help="folder of the tables that have no path of their own"
        )
        for name in (*_TABLES, "quarantine"):
            options.add_argument(
                f"--{name}", metavar="PATH", help=f"by default TABLES/{name}"
            )
        if reads_log:
            options.add_argument("--log", required=True, help="folder of the usage log")
            options.add_argument("--format", choices=_LOG_READERS, default="json")
        return options

    options = add(run, reads_log=True)
    options.add_argument(
        "--start", required=True, type=_iso_time, help="ISO time, inclusive"
    )
    options.add_argument(
        "--end", required=True, type=_iso_time, help="ISO time, exclusive"
    )

    options = add(stream, reads_log=True)
    options.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    options.add_argument(
        "--first-hour", help="leave earlier folders to batch runs", **hour
    )
    options.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="input per batch"
    )

    options = add(export)
    options.add_argument("--hourly-to", required=True, metavar="PATH")
    options.add_argument("--cumulative-to", required=True, metavar="PATH")

    options = add(rebuild, reads_log=True)
    options.add_argument("--first-hour", required=True, **hour)
    options.add_argument("--last-hour", required=True, **hour)

    add(correct).add_argument("--corrections", required=True, help="Parquet table")

    options = add(close)
    options.add_argument("--assignments", required=True, help="Parquet table")
    options.add_argument(
        "--issued-bills", metavar="PATH", help="by default TABLES/issued_bills"
    )
    options.add_argument(
        "--now", help="at most, and by default, the first unbilled hour", **hour
    )

    options = add(compact)
    options.add_argument(
        "--now", required=True, help="first ingestion hour not yet billed", **hour
    )

    add(check)

    options = add(show)
    options.add_argument(
        "--start", type=_iso_time, help="ISO time of recording, inclusive"
    )
    options.add_argument(
        "--end", type=_iso_time, help="ISO time of recording, exclusive"
    )
    options.add_argument("--customer", help="only this customer")
    options.add_argument("--rows", type=int, default=10)

    options = commands.add_parser(
        "report",
        help=report.__doc__,
        epilog="\n".join(
            f"{name}\n    {_docstring_summary(query)}"
            for name, query in all_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    options.set_defaults(command=report)
    options.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of those below"
    )
    options.add_argument(
        "--archive", required=True, help="folder of the archived tables"
    )
    options.add_argument("--output", help="new folder for the whole result, as Parquet")
    options.add_argument("--rows", type=int, default=20)
    return parser
