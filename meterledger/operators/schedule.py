"""Determine which log rows were visible to each scheduled run, for all runs at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions import hours
from meterledger.limits import MAX_CLOCK_DRIFT_MINUTES
from meterledger.operators import dedup, extent, validation

_WINDOW_BOUND_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_RUN_ORDER = ("triggered_at", "run_id")


def validate_runs(runs: DataFrame) -> DataFrame:
    """Add each run's ``status`` and its window bounds as hour numbers ``start_hour`` and ``end_hour``.

    A run is ``too_fresh`` if, allowing for clock drift, its last partition might still have been open.
    """
    start = _parse_window_bound("window_start")
    end = _parse_window_bound("window_end")
    closed_at = end + F.expr(f"INTERVAL {MAX_CLOCK_DRIFT_MINUTES} MINUTES")
    status = (
        F.when(start.isNull() | end.isNull(), "unreadable")
        .when(start > end, "inverted")
        .when(closed_at > F.col("triggered_at"), "too_fresh")
        .otherwise("ok")
    )
    return runs.select(
        "*",
        status.alias("status"),
        hours.hour_number_at(start).alias("start_hour"),
        hours.hour_number_at(end).alias("end_hour"),
    )


def get_skipped_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with invalid parameters, with the reason in ``status``."""
    return validate_runs(runs).filter(~_is_valid_run()).select(*runs.columns, "status")


def explode_covered_hours(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Explode each valid run into one row per ingestion hour in its window, to allow an equi-join.

    Windows are clamped to the log's hour range, so a bound in the year 9999 adds no cost.
    """
    log_range = extent.span(log)
    first_hour = F.greatest("start_hour", F.lit(log_range.start))
    last_hour = F.least("end_hour", F.lit(log_range.stop)) - 1
    return (
        validate_runs(runs)
        .filter(_is_valid_run() & (first_hour <= last_hour))
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .select(*_RUN_ORDER, hours.hour_key("hour").alias("ingestion_hour"))
    )


def get_visible_rows(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each accepted row once per run that covers its hour and started after its file landed."""
    covered_rows = validation.accepted(log).join(
        explode_covered_hours(runs, log), "ingestion_hour"
    )
    return covered_rows.filter(_landed_before_trigger())


def stored_by_runs(visible_rows: DataFrame) -> DataFrame:
    """Return the readings that the runs would store from :func:`get_visible_rows` if run in order.

    A run's candidate rows do not depend on earlier runs, and the first insert for a key is never
    overwritten. Two aggregations can therefore simulate any number of runs.
    """
    candidates = dedup.deduplicate_by_key(
        visible_rows, ["run_id", "record_id"], dedup.ARRIVAL_ORDER
    )
    return dedup.deduplicate_by_key(candidates, dedup.READING_KEY, _RUN_ORDER).drop(
        *_RUN_ORDER
    )


def audit_runs(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Return each run's status and, for valid runs, the counts of visible and late-arriving rows."""
    arrival_counts = log.groupBy("ingestion_hour", "file_time").agg(
        F.count("*").alias("log_rows")
    )
    run_counts = (
        arrival_counts.join(explode_covered_hours(runs, log), "ingestion_hour")
        .groupBy("run_id")
        .agg(
            F.sum(F.when(_landed_before_trigger(), F.col("log_rows"))).alias(
                "rows_seen"
            ),
            F.sum(F.when(~_landed_before_trigger(), F.col("log_rows"))).alias(
                "rows_later"
            ),
        )
    )
    return (
        validate_runs(runs)
        .join(run_counts, "run_id", "left")
        .select(
            "run_id",
            "status",
            F.when(_is_valid_run(), F.col("end_hour") - F.col("start_hour")).alias(
                "window_hours"
            ),
            F.when(_is_valid_run(), F.zeroifnull("rows_seen")).alias("rows_seen"),
            F.when(_is_valid_run(), F.zeroifnull("rows_later")).alias("rows_later"),
        )
    )


def find_missed_files(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Find files with rows that no valid run read, because none covered them or they landed late."""
    latest_runs = (
        explode_covered_hours(runs, log)
        .groupBy("ingestion_hour")
        .agg(F.max("triggered_at").alias("triggered_at"))
    )
    file_row_counts = log.groupBy("ingestion_hour", "file_name", "file_time").count()
    has_no_run = F.isnull("triggered_at")
    cause = F.when(has_no_run, "no_run").otherwise("landed_late")
    return (
        file_row_counts.join(latest_runs, "ingestion_hour", "left")
        .filter(has_no_run | ~_landed_before_trigger())
        .groupBy("ingestion_hour", "file_name", cause.alias("cause"))
        .agg(F.sum("count").alias("missed_rows"))
        .select("ingestion_hour", "file_name", "missed_rows", "cause")
    )


def _parse_window_bound(col_name: str) -> Column:
    utc_timestamp = F.concat(col_name, F.lit("Z")).try_cast("timestamp_ltz")
    return F.when(F.col(col_name).rlike(_WINDOW_BOUND_PATTERN), utc_timestamp)


def _is_valid_run() -> Column:
    return F.col("status") == "ok"


def _landed_before_trigger() -> Column:
    return F.col("file_time") <= F.col("triggered_at")
