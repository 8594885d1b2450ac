"""Incrementally refresh hourly usage and running totals from the stored readings.

Each step compares its source table with the version it last processed and recomputes only the
hours that differ. It needs no input from the run that changed the source, so it also completes
the work of a crashed or concurrent run.
"""

from collections.abc import Iterable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame

from meterledger.limits import MAX_LATENESS_HOURS
from meterledger.operators import usage
from meterledger.plans.ledger import Ledger, LedgerState
from meterledger.session import cached
from meterledger.sources.scratch import materialize
from meterledger.sources.table import (
    Change,
    Snapshot,
    Table,
    collect_partition_values,
    get_synced_source_snapshot,
    build_source_markers,
)
from meterledger.windows import HourRange, is_in_hours, to_month_key

# Marks the last forced recompute of the hourly table, whose changes may not come from the readings.
_RECOMPUTED_VERSION_MARKER = "recomputed_version"

# An ingestion folder can cover the previous week, its own hour and, with clock skew, the next hour.
_MAX_HOURS_PER_FOLDER = MAX_LATENESS_HOURS + 2


def publish(ledger: Ledger) -> LedgerState:
    """Refresh hourly usage, then the running totals, and return the resulting ledger state."""
    refresh_hourly(ledger)
    refresh_cumulative(ledger)
    return ledger.state()


def refresh_hourly(ledger: Ledger, recompute: HourRange | None = None) -> Snapshot:
    """Overwrite the hours whose readings changed, and any hours in ``recompute``.

    For append-only hours, the new readings are added to the existing aggregates, so a late row
    does not trigger a rescan of that hour's other readings.
    """

    def plan(hourly: Snapshot) -> Change:
        readings = ledger.readings.snapshot()
        last_synced = get_synced_source_snapshot(ledger.readings, by=hourly)
        forced_hours = _get_hours_in_range(recompute, readings, hourly)
        stale_hours = readings.changed_since(last_synced) | forced_hours
        if not stale_hours:
            return Change(marks=build_source_markers(readings))
        append_only_hours = readings.extended_since(last_synced) - forced_hours
        pending_df = readings.read(stale_hours - append_only_hours).union(
            readings.added_since(last_synced).read(append_only_hours)
        )
        hourly_df = usage.aggregate_hourly_usage(
            pending_df, on_top_of=hourly.read(append_only_hours)
        )
        markers = build_source_markers(readings) | (
            {_RECOMPUTED_VERSION_MARKER: hourly.version + 1} if forced_hours else {}
        )
        return Change(hourly_df, replaces=stale_hours, marks=markers)

    return ledger.hourly.update(plan)


def refresh_cumulative(ledger: Ledger, recompute: HourRange | None = None) -> Snapshot:
    """Bring the running totals up to date with the hourly usage.

    Only customers whose usage changed are recomputed, each from their first changed hour and
    starting from their stored total. With ``recompute``, stored totals are ignored and all
    customers are recomputed from that hour to the end of its month. The same happens when most
    hours in a long range changed, since filtering out the unaffected customers would cost more
    than recomputing them.
    """

    def plan(cumulative: Snapshot) -> Change:
        hourly = ledger.hourly.snapshot()
        last_synced = get_synced_source_snapshot(ledger.hourly, by=cumulative)
        forced_hours = _get_hours_in_range(recompute, hourly, cumulative)
        changed = hourly.changed_since(last_synced) | forced_hours
        if not changed:
            return Change(marks=build_source_markers(hourly))
        if (
            forced_hours
            or not cumulative.writes
            or _should_recompute_all(changed, hourly)
        ):
            return _recompute_cumulative(hourly, cumulative, changed)
        first_changes_df = stack.enter_context(
            cached(_find_first_changed_hours(ledger, last_synced, hourly))
        )
        return _update_cumulative_incrementally(
            ledger, hourly, cumulative, changed, first_changes_df, stack
        )

    with ExitStack() as stack:
        return ledger.cumulative.update(plan)


def extend_cumulative(
    cumulative: Table, hourly_df: DataFrame, first_hour: str
) -> DataFrame:
    """Extend the stored running totals with the hourly usage from ``first_hour`` onward.

    Earlier usage is not needed: each customer resumes from their last stored total of that month.
    Returns the new totals, with ``previous_gallons`` holding the total before each row's hour.
    """
    target_range = HourRange(first_hour)
    month_to_date = HourRange(f"{to_month_key(first_hour)}-01-00", first_hour)
    snapshot = cumulative.snapshot()
    opening_totals = usage.get_latest_totals(
        snapshot.read(month_to_date.among(snapshot.partitions()))
    )
    totals_df = materialize(
        usage.running_totals(
            hourly_df.filter(target_range.covers("recording_hour")), opening_totals
        )
    )
    cumulative.update(
        lambda current: Change(
            totals_df,
            target_range.among(current.writes),
            _build_month_markers(current.writes),
        )
    )
    return totals_df


def split_hours_at_first_change(
    hours: Iterable[str], changed: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Split the hours of changed months into those before the month's first change and the rest."""
    first_change_by_month = {
        to_month_key(hour): hour for hour in sorted(changed, reverse=True)
    }
    candidate_hours = sorted(
        hour for hour in hours if to_month_key(hour) in first_change_by_month
    )
    return (
        [
            hour
            for hour in candidate_hours
            if hour < first_change_by_month[to_month_key(hour)]
        ],
        [
            hour
            for hour in candidate_hours
            if hour >= first_change_by_month[to_month_key(hour)]
        ],
    )


def _should_recompute_all(changed: set[str], hourly: Snapshot) -> bool:
    _, stale_hours = split_hours_at_first_change(hourly.writes, changed)
    return len(changed) > max(_MAX_HOURS_PER_FOLDER, len(stale_hours) / 2)


def _recompute_cumulative(
    hourly: Snapshot, cumulative: Snapshot, changed: set[str]
) -> Change:
    earlier_hours, stale_hours = split_hours_at_first_change(
        {*hourly.writes, *cumulative.writes}, changed
    )
    opening_totals = usage.month_totals(
        hourly.read(earlier_hours), "total_usage_gallons"
    )
    totals_df = usage.running_totals(hourly.read(stale_hours), opening_totals)
    return Change(
        totals_df,
        replaces=stale_hours,
        marks=build_source_markers(hourly) | _build_month_markers(changed),
    )


def _find_first_changed_hours(
    ledger: Ledger, last_synced: Snapshot, hourly: Snapshot
) -> DataFrame:
    """Return the first changed hour for each customer and month.

    Uses the new readings for append-only hours, and diffs the hourly snapshots for the others.
    """
    old_readings, new_readings = (
        get_synced_source_snapshot(ledger.readings, by=snapshot)
        for snapshot in (last_synced, hourly)
    )
    no_forced_recompute = last_synced.marks.get(
        _RECOMPUTED_VERSION_MARKER
    ) == hourly.marks.get(_RECOMPUTED_VERSION_MARKER)
    append_only_hours = (
        new_readings.extended_since(old_readings) if no_forced_recompute else set()
    )
    rewritten_hours = hourly.changed_since(last_synced) - append_only_hours
    appended_keys = (
        new_readings.added_since(old_readings)
        .read(append_only_hours)
        .select(*usage.HOUR_KEY)
    )
    modified_keys = usage.find_changed_hours(
        last_synced.read(rewritten_hours), hourly.read(rewritten_hours)
    )
    return usage.find_first_changes(appended_keys.union(modified_keys))


def _update_cumulative_incrementally(
    ledger: Ledger,
    hourly: Snapshot,
    cumulative: Snapshot,
    changed: set[str],
    first_changes_df: DataFrame,
    stack: ExitStack,
) -> Change:
    """Recompute totals for the changed customers and copy the other rows of the rewritten hours.

    Cumulative rows include their hour's usage, so only ``changed`` hours are read from ``hourly``.
    """
    _, stale_hours = split_hours_at_first_change(
        {*hourly.writes, *cumulative.writes}, changed
    )
    months = sorted({to_month_key(hour) for hour in changed})
    bills_df = reduce(
        DataFrame.union,
        (_read_month_totals(ledger, cumulative, month) for month in months),
    )
    stale_totals = stack.enter_context(
        cached(
            usage.filter_affected_rows(cumulative.read(stale_hours), first_changes_df)
        )
    )
    opening_totals = stack.enter_context(
        cached(usage.roll_back_bills(bills_df, stale_totals))
    )
    updated_usage = stack.enter_context(
        cached(usage.filter_affected_rows(hourly.read(changed), first_changes_df))
    )
    unchanged_usage = stale_totals.filter(~is_in_hours("recording_hour", changed))
    usage_df = updated_usage.union(unchanged_usage.select(updated_usage.columns))

    month_totals_change = Change(
        usage.add_usage_to_bills(opening_totals, usage_df),
        replaces=months,
        consulted=(),
    )
    markers = _build_month_markers(
        months, ledger.month_totals.update(lambda _: month_totals_change).version
    )
    rewritten_hours = changed.union(
        collect_partition_values(usage_df, "recording_hour")
    )
    updated_totals = usage.running_totals(
        usage_df,
        opening_totals.join(first_changes_df, list(usage.MONTH_KEY), "left_semi"),
    )
    totals_df = usage.filter_unaffected_rows(
        cumulative.read(rewritten_hours), first_changes_df
    ).unionByName(updated_totals)
    return Change(
        totals_df,
        replaces=rewritten_hours,
        marks=build_source_markers(hourly) | markers,
    )


def _read_month_totals(ledger: Ledger, cumulative: Snapshot, month: str) -> DataFrame:
    """Return each customer's latest running total, scanning the month only if none are saved."""
    if version := cumulative.marks.get(month):
        return ledger.month_totals.snapshot(version).read([month])
    month_df = cumulative.read(
        hour for hour in cumulative.writes if to_month_key(hour) == month
    )
    return usage.get_latest_totals(month_df).drop("n_rows")


def _build_month_markers(hours: Iterable[str], version: int = 0) -> dict[str, int]:
    """Map each month to the month totals version that is consistent with the running totals.

    Month totals are committed first and read only through these markers, so versions left behind
    by a crashed or superseded run are never read.
    """
    return {to_month_key(hour): version for hour in hours}


def _get_hours_in_range(
    hour_range: HourRange | None, source: Snapshot, target: Snapshot
) -> set[str]:
    return (
        set()
        if hour_range is None
        else set(hour_range.among([*source.writes, *target.writes]))
    )
