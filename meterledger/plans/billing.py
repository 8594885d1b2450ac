"""The billing job that the scheduler triggers every hour."""

import logging

from pyspark.sql import DataFrame

from meterledger.operators import dedup, ingestion, schedule, validation
from meterledger.plans import merge, quarantine, totals
from meterledger.plans.ledger import Ledger, LedgerState
from meterledger.plans.summary import RunSummary, summarize_run
from meterledger.sources.table import Snapshot, Table, collect_partition_values
from meterledger.sources.usage_log import UsageLog
from meterledger.windows import ALL_HOURS, HourRange, is_in_hours

logger = logging.getLogger(__name__)


def run_billing(
    log: UsageLog, start: str | None, end: str | None, ledger: Ledger
) -> LedgerState:
    """Bill the ingestion hours in ``[start, end)``, given as ISO times; ``None`` means unbounded.

    Runs are idempotent: windows may repeat, overlap, and run in any order or concurrently, and a
    failed run can simply be retried. Returns the table snapshots after the run.
    """
    return run_window(log, HourRange.from_times(start, end), ledger)


def run_window(log: UsageLog, window: HourRange, ledger: Ledger) -> LedgerState:
    """Like :func:`run_billing`, but take the window as a range of hour keys."""
    ingest(log, window, ledger)
    state = totals.publish(ledger)
    logger.info(
        "billed %s; table versions %s", window, [snapshot.version for snapshot in state]
    )
    return state


def run_and_report(log: UsageLog, window: HourRange, ledger: Ledger) -> RunSummary:
    """Like :func:`run_window`, but log and return a run summary.

    The metrics cover everything the run published, including work left by an interrupted run.
    """
    previous_state = ledger.published()
    with log.reusing(log.read(window)) as log_rows:
        ingest_rows(log_rows, ledger)
        report = summarize_run(
            validation.accepted(log_rows), previous_state, totals.publish(ledger)
        )
    logger.info("billed %s: %s", window, report)
    return report


def ingest(log: UsageLog, window: HourRange, ledger: Ledger) -> Snapshot:
    """Run the ingestion stage: insert the window's new readings and quarantine its rejected rows."""
    with log.reusing(log.read(window)) as log_rows:
        return ingest_rows(log_rows, ledger)


def ingest_rows(
    log_rows: DataFrame,
    ledger: Ledger,
    dedup_rule: dedup.DedupRule = dedup.first_arrivals,
) -> Snapshot:
    """Like :func:`ingest`, but take rows from any subset of the log's files."""
    if ledger.quarantine is not None:
        quarantine.quarantine_rejected_rows(log_rows, ledger.quarantine)
    snapshot = merge.insert_new_readings(
        validation.accepted(log_rows), ledger.readings, dedup_rule, ledger.withdrawn
    )
    _record_progress(log_rows, ledger)
    return snapshot


def bill_late_files(
    log: UsageLog, ledger: Ledger, window: HourRange = ALL_HOURS
) -> LedgerState:
    """Reprocess, in a single run, the window's partitions that received late-arriving files."""
    log_rows = log.read(window)
    late_hours = collect_partition_values(
        log_rows.filter(~ingestion.landed_on_time()), "ingestion_hour"
    )
    logger.info("%d folders gained files", len(late_hours))
    with log.reusing(
        log_rows.filter(is_in_hours("ingestion_hour", late_hours))
    ) as partition_rows:
        ingest_rows(partition_rows, ledger)
    return totals.publish(ledger)


def replay_schedule(
    log: UsageLog, runs: DataFrame, ledger: Ledger, skipped_runs_table: Table
) -> LedgerState:
    """Replay a list of scheduled runs against the tables, and record the invalid runs.

    This reads the log once and writes each table once, regardless of the number of runs.
    """
    skipped_runs_table.overwrite(schedule.get_skipped_runs(runs))
    visible_rows = schedule.get_visible_rows(runs, log.read())
    merge.insert_new_readings(
        visible_rows, ledger.readings, schedule.stored_by_runs, ledger.withdrawn
    )
    _record_progress(visible_rows, ledger)
    return totals.publish(ledger)


def _record_progress(log_rows: DataFrame, ledger: Ledger) -> None:
    if ingestion_hours := collect_partition_values(log_rows, "ingestion_hour"):
        ledger.record_ingested(ingestion_hours[-1])
