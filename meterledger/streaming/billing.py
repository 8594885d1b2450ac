"""Streaming billing job that discovers new files automatically and needs no explicit window."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterledger.operators import dedup
from meterledger.plans import totals
from meterledger.plans.billing import ingest_rows
from meterledger.plans.ledger import Ledger
from meterledger.sources.table import collect_partition_values
from meterledger.sources.usage_log import UsageLog
from meterledger.streaming.runner import Batch, StreamReport, drain
from meterledger.windows import ALL_HOURS, HourRange, shift_hour

BATCH_BYTES = 256 << 30


def stream_billing(
    log: UsageLog,
    ledger: Ledger,
    checkpoint: str,
    window: HourRange = ALL_HOURS,
    dedup_rule: dedup.DedupRule = dedup.first_arrivals_per_hour,
    publish: Callable[[Ledger], object] = totals.publish,
    max_bytes: int | None = BATCH_BYTES,
) -> StreamReport:
    """Bill the files that arrived since the last run, then stop.

    The readings table serves as the deduplication state, and each micro-batch reads only the hours
    within its rows' seven-day lateness limit. Unlike watermarked state, the table is shared with
    batch runs and drops nothing when a file arrives days after its partition's hour. It also makes
    replaying a micro-batch idempotent.

    A backlog is processed in micro-batches of about ``max_bytes``, each published and checkpointed.
    Spark may split a partition across micro-batches, which could let a lower-priority duplicate be
    ingested first. Each micro-batch therefore also reads the rest of every unbilled partition up
    to its latest hour, so new partitions are billed in full and oldest first, as in a single batch.
    Use ``max_bytes=None`` with a ``dedup_rule`` that does not prioritize by ingestion hour.

    Use ``window`` to resume after a backfill. ``publish`` is called after each micro-batch's merge.
    """

    def filter_to_window(df: DataFrame) -> DataFrame:
        return df.filter(window.covers("ingestion_hour"))

    def process_batch(batch: Batch) -> None:
        with log.reusing(batch.rows) as batch_df:
            if max_bytes is not None:
                batch_df = filter_to_window(
                    _with_complete_folders(
                        batch_df, log, ledger.next_hour() or window.start
                    )
                )
            ingest_rows(batch_df, ledger, dedup_rule)
        publish(ledger)

    return drain(log, checkpoint, filter_to_window, process_batch, max_bytes=max_bytes)


def _with_complete_folders(
    batch_df: DataFrame, log: UsageLog, start_hour: str | None
) -> DataFrame:
    new_hours = HourRange(start_hour).among(
        collect_partition_values(batch_df, "ingestion_hour")
    )
    if not new_hours:
        return batch_df
    return log.completed(batch_df, HourRange(start_hour, shift_hour(new_hours[-1], 1)))
