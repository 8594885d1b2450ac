"""Data repair jobs. Unlike a billing run, these jobs modify stored readings."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterledger import schemas
from meterledger.functions.record_ids import pack_record_ids, unpack_record_ids
from meterledger.limits import MAX_LATENESS_HOURS
from meterledger.operators import corrections, dedup, usage, validation
from meterledger.plans import totals
from meterledger.plans.ledger import Ledger
from meterledger.session import enable_runtime_filters
from meterledger.sources.scratch import materialize, temporary_results
from meterledger.sources.table import Change, Snapshot, collect_partition_values
from meterledger.sources.usage_log import UsageLog
from meterledger.windows import HourRange, is_in_hours, shift_hour

_KEY = list(dedup.READING_KEY)

# Maximum number of changed readings per broadcast.
_CHANGES_AT_ONCE = 100_000


def get_ingestion_window(first_hour: str, last_hour: str) -> HourRange:
    """Return the ingestion hours that can contain accepted rows for these recording hours."""
    # Clock skew can put a row's recording hour one hour after its ingestion hour.
    return HourRange.closed(
        shift_hour(first_hour, -1), shift_hour(last_hour, MAX_LATENESS_HOURS)
    )


@temporary_results()
def rebuild_hours(
    log: UsageLog, first_hour: str, last_hour: str, ledger: Ledger
) -> None:
    """Overwrite an inclusive range of recording hours with the latest log row for each record.

    Hours that no longer have any rows in the log end up empty. Decisions from earlier corrections
    are reapplied.
    """
    recording_range = HourRange.closed(first_hour, last_hour)
    accepted_df = validation.accepted(
        log.read(get_ingestion_window(first_hour, last_hour))
    )
    readings_df = dedup.last_arrivals(
        pack_record_ids(accepted_df.filter(recording_range.covers("recording_hour")))
    )
    if (decisions_snapshot := ledger.decisions.snapshot()).writes:
        decisions_df = pack_record_ids(corrections.decisions(decisions_snapshot.read()))
        corrected_df = materialize(
            corrections.apply_decisions(readings_df, decisions_df)
        )
        _save_withdrawn_readings(
            unpack_record_ids(corrected_df.filter("withdrawn")),
            ledger,
            instead_of=recording_range,
        )
        readings_df = corrected_df.filter("NOT withdrawn")
    ledger.readings.update(
        lambda snapshot: Change(
            unpack_record_ids(readings_df), recording_range.among(snapshot.writes)
        )
    )
    totals.publish(ledger)


@temporary_results()
def apply_corrections(corrections_df: DataFrame, ledger: Ledger) -> None:
    """Update, delete and restore readings according to the corrections, then republish the totals.

    Decisions that match a reading are persisted and the latest one wins, so applying corrections
    in batches, in any order, is equivalent to applying them all at once. Withdrawn readings move
    to a separate table, which prevents a rerun from billing them again and lets a later replacement
    restore them. Only hours with an actual change are rewritten, so a rerun writes nothing.
    """

    def plan(snapshot: Snapshot) -> Change:
        existing_decisions = ledger.decisions.read()
        decisions_df = corrections.decisions(
            existing_decisions.union(corrections_df.select(*existing_decisions.columns))
        )
        matched_df = _match_decisions(
            snapshot.read(), ledger.withdrawn.read(), decisions_df
        )
        _save_decisions(matched_df.select("record_id", "decision.*"), ledger)
        changes_df = matched_df.filter(
            "IF(is_stored, withdrawn OR amended, NOT withdrawn)"
        )
        counts_by_hour = dict(changes_df.groupBy("recording_hour").count().collect())
        if not counts_by_hour:
            return Change()
        _save_withdrawn_readings(changes_df.filter("withdrawn"), ledger)
        rewritten_dfs = [
            _apply_reading_changes(snapshot, changes_df, *batch)
            for batch in _batch_hours(counts_by_hour)
        ]
        restored_df = changes_df.filter("NOT is_stored")
        hours = list(counts_by_hour)
        return Change(
            restored_df, replaces=hours, consulted=hours, copied=rewritten_dfs
        )

    ledger.readings.update(plan)
    totals.publish(ledger)


def _match_decisions(
    stored_df: DataFrame, withdrawn: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Return the readings that have a decision. Previously restored ones count as ``is_stored``."""
    restorable_df = withdrawn.filter(F.isnotnull("customer_id")).select(
        *stored_df.columns, F.lit(False)
    )
    readings_df = stored_df.withColumn("is_stored", F.lit(True)).union(restorable_df)
    # This predicate is always true, but Spark does not build a runtime filter without one.
    decisions_df = materialize(decisions_df).filter(
        F.col("action_type").isin("withdraw", "replace")
    )
    matched_df = corrections.apply_decisions(readings_df, decisions_df, "inner")
    with enable_runtime_filters(matched_df.sparkSession, decisions_df.count()):
        return materialize(
            dedup.deduplicate_by_key(matched_df, _KEY, ["is_stored"], F.max)
        )


def _batch_hours(counts_by_hour: Mapping[str, int]) -> Iterator[tuple[list[str], int]]:
    """Yield batches of hours with their change counts. Only single hours can exceed the limit."""
    hours, size = [], 0
    for hour, count in sorted(counts_by_hour.items()):
        if hours and size + count > _CHANGES_AT_ONCE:
            yield hours, size
            hours, size = [], 0
        hours.append(hour)
        size += count
    yield hours, size


def _apply_reading_changes(
    snapshot: Snapshot, changes_df: DataFrame, hours: list[str], size: int
) -> DataFrame:
    """Return the stored readings in ``hours`` with updates applied and withdrawn rows removed.

    ``size`` is the number of changes in these hours and determines whether they are broadcast.
    """
    updates_df = changes_df.filter(is_in_hours("recording_hour", hours)).select(
        *_KEY, "withdrawn", F.col("usage_gallons").alias("new_gallons")
    )
    if size <= _CHANGES_AT_ONCE:
        updates_df = F.broadcast(updates_df)
    readings_df = (
        snapshot.read(hours)
        .join(updates_df, _KEY, "left")
        .filter("withdrawn IS NOT TRUE")
    )
    return readings_df.withColumn(
        "usage_gallons", F.coalesce("new_gallons", "usage_gallons")
    )


def _save_decisions(decisions_df: DataFrame, ledger: Ledger) -> None:
    ledger.decisions.update(
        lambda snapshot: Change(decisions_df.subtract(snapshot.read()))
    )


def _save_withdrawn_readings(
    rows: DataFrame, ledger: Ledger, instead_of: HourRange | None = None
) -> None:
    """Upsert withdrawn readings. Other rows in the ``instead_of`` range keep only their key."""
    new_df = usage.with_usage_month(rows).select(*schemas.WITHDRAWN.names)
    months = set(collect_partition_values(new_df, "usage_month"))
    is_superseded = (
        F.lit(False) if instead_of is None else instead_of.covers("recording_hour")
    )

    def plan(snapshot: Snapshot) -> Change:
        rewritten_months = months.union(
            collect_partition_values(
                snapshot.read().filter(is_superseded), "usage_month"
            )
        )
        existing_df = snapshot.read(rewritten_months).join(new_df, _KEY, "left_anti")
        tombstones_df = existing_df.filter(is_superseded).select(*_KEY, "usage_month")
        full_rows_df = new_df.unionByName(existing_df.filter(~is_superseded))
        return Change(
            full_rows_df.unionByName(tombstones_df, allowMissingColumns=True),
            replaces=rewritten_months,
        )

    ledger.withdrawn.update(plan)
