"""DuckDB SQL reference queries for :mod:`meterledger.queries.runs`."""

from meterledger.queries.rehearsal import (
    MONTH_END_HOUR,
    MID_MONTH_HOUR,
    NEXT_MONTH_START_HOUR,
)
from meterledger.queries.rules_sql import (
    ACCEPTED_LINES,
    ACCEPTED_ROWS,
    ARRIVAL_ORDER,
    BATCH_READINGS,
    CORRECTIONS,
    READINGS,
    RECORD_COLUMNS,
    RUN_COVERS_FOLDER,
    RUNS,
    SELECT_TOTALS,
    TOTALS,
    TOTALS_COLUMNS,
    incremental_runs_sql,
    deduplicate_sql,
)

_OLDEST_WINDOW = f"ingestion_hour < '{MID_MONTH_HOUR}'"
_MIDDLE_WINDOW = f"ingestion_hour >= '{MID_MONTH_HOUR}' AND ingestion_hour < '{NEXT_MONTH_START_HOUR}'"
_FIRST_MONTH_WINDOW = f"ingestion_hour < '{NEXT_MONTH_START_HOUR}'"
_NEWEST_WINDOW = f"ingestion_hour >= '{NEXT_MONTH_START_HOUR}'"

_SELECT_WITH_NEW_READINGS = f"""{TOTALS}
SELECT {TOTALS_COLUMNS}, count(*) FILTER (run_no = 2) AS new_readings
FROM totals JOIN readings USING (customer_id, recording_hour) GROUP BY ALL"""

BILLING_RUN = f"{READINGS}, {SELECT_TOTALS}"

BILLING_RUN_FROM_FILES = f"{ACCEPTED_LINES}, {BATCH_READINGS}, {SELECT_TOTALS}"

BILLING_WINDOW_RUN = f"""{ACCEPTED_ROWS},
{incremental_runs_sql(_OLDEST_WINDOW, "ingestion_hour BETWEEN '2026-01-15-08' AND '2026-01-15-13'")},
{_SELECT_WITH_NEW_READINGS}"""

_IN_LATEST_HOURS = "ingestion_hour IN (SELECT ingestion_hour FROM latest ORDER BY 1 LIMIT {} OFFSET {})"
BILLING_HOURLY_RUNS = f"""{ACCEPTED_ROWS},
latest AS (SELECT DISTINCT ingestion_hour FROM log ORDER BY 1 DESC LIMIT 3),
{incremental_runs_sql("NOT " + _IN_LATEST_HOURS.format(3, 0), *(_IN_LATEST_HOURS.format(1, offset) for offset in range(3)))},
{TOTALS}
SELECT {TOTALS_COLUMNS}, max(run_no) - 1 AS last_run
FROM totals JOIN readings USING (customer_id, recording_hour) GROUP BY ALL"""

BILLING_RERUN = f"""{ACCEPTED_ROWS},
{incremental_runs_sql(_FIRST_MONTH_WINDOW, _FIRST_MONTH_WINDOW, f"ingestion_hour >= '{MONTH_END_HOUR}'", _FIRST_MONTH_WINDOW)}
SELECT after AS run_no, usage_month, count(*) AS readings,
       count(DISTINCT (customer_id, recording_hour)) AS hourly_rows, hourly_rows AS cumulative_rows,
       CAST(sum(amount) AS DOUBLE) AS billed_gallons
FROM readings JOIN (VALUES (1), (2), (3), (4)) AS states(after) ON readings.run_no <= after
GROUP BY after, usage_month"""

BILLING_BACKFILL = f"{ACCEPTED_ROWS}, {incremental_runs_sql(_NEWEST_WINDOW, _MIDDLE_WINDOW, _OLDEST_WINDOW)}, {SELECT_TOTALS}"

BILLING_RESTART = f"{ACCEPTED_ROWS}, {incremental_runs_sql(_OLDEST_WINDOW, _MIDDLE_WINDOW, _NEWEST_WINDOW)}, {SELECT_TOTALS}"

BILLING_EMPTY_WINDOW = f"""{READINGS}
SELECT run_no, count(record_id) AS readings,
       count(DISTINCT (customer_id, recording_hour)) FILTER (record_id IS NOT NULL) AS hourly_rows,
       hourly_rows AS cumulative_rows, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS billed_gallons
FROM (VALUES (1), (2), (3), (4)) AS states(run_no) LEFT JOIN readings ON run_no >= 2
GROUP BY run_no"""

_IS_ON_TIME = "file_time <= folder_start + INTERVAL 65 MINUTE"
_HOUR_HAS_LATE_FILES = (
    f"ingestion_hour IN (SELECT ingestion_hour FROM judged WHERE NOT {_IS_ON_TIME})"
)
BILLING_LATE_FILES = f"""{ACCEPTED_ROWS}, {incremental_runs_sql(_IS_ON_TIME, _HOUR_HAS_LATE_FILES)},
{_SELECT_WITH_NEW_READINGS}"""

BILLING_SCHEDULED_RUNS = f"""{ACCEPTED_ROWS}, {RUNS},
offers AS (
  SELECT * FROM accepted JOIN runs ON {RUN_COVERS_FOLDER} AND file_time <= started
  QUALIFY row_number() OVER (PARTITION BY run_id, record_id ORDER BY {ARRIVAL_ORDER}) = 1),
readings AS (
  SELECT * FROM offers
  QUALIFY row_number() OVER (PARTITION BY record_id, recording_hour ORDER BY started, run_id) = 1),
{SELECT_TOTALS}"""

_IN_REBUILD_RANGE = "recording_hour BETWEEN '2026-01-26-00' AND '2026-02-01-23'"
_READINGS_AFTER_REBUILD = f"""
  SELECT * FROM ({deduplicate_sql()}) WHERE NOT {_IN_REBUILD_RANGE}
  UNION ALL
  SELECT * FROM ({deduplicate_sql(_IN_REBUILD_RANGE, order=f"({ARRIVAL_ORDER}) DESC")})"""
BILLING_REBUILD_HOURS = (
    f"{ACCEPTED_ROWS}, readings AS ({_READINGS_AFTER_REBUILD}), {SELECT_TOTALS}"
)


def _corrected_totals_sql(readings_sql: str, reached: str = "true") -> str:
    """Return SQL for totals with the latest valid correction applied where ``reached`` holds."""
    return f"""{CORRECTIONS},
readings AS (
  SELECT customer_id, usage_month, recording_hour, coalesce(new_amount, amount) AS amount
  FROM ({readings_sql}) AS reading
  LEFT JOIN corrections ON reading.record_id = corrections.record_id AND counts AND {reached}
  WHERE action_type IS DISTINCT FROM 'withdraw'),
{SELECT_TOTALS}"""


BILLING_APPLY_CORRECTIONS = (
    f"{ACCEPTED_ROWS}, {_corrected_totals_sql(deduplicate_sql())}"
)

CORRECTIONS_AFTER_RERUN = f"""{ACCEPTED_ROWS}, {incremental_runs_sql(_FIRST_MONTH_WINDOW, "true", name="billed")},
{_corrected_totals_sql("FROM billed", reached="run_no = 1")}"""

STANDING_CORRECTIONS = (
    f"{ACCEPTED_ROWS}, {_corrected_totals_sql(_READINGS_AFTER_REBUILD)}"
)

BILLING_EXPORT = f"""{ACCEPTED_ROWS}, {incremental_runs_sql(_FIRST_MONTH_WINDOW, _NEWEST_WINDOW, name="billed")},
{_corrected_totals_sql("FROM billed")}"""

_GAP_WINDOW = f"ingestion_hour BETWEEN '{MID_MONTH_HOUR}' AND '2026-01-15-13'"
_GAP_RUN_WINDOWS = (
    _OLDEST_WINDOW,
    "ingestion_hour >= '2026-01-15-14'",
    _GAP_WINDOW,
    _GAP_WINDOW,
)
_RUN_HOUR_RANGES = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, min(recording_hour) AS min_hour, max(recording_hour) AS max_hour"
    f" FROM accepted WHERE {predicate}"
    for run_no, predicate in enumerate(_GAP_RUN_WINDOWS, start=1)
)
RUN_SUMMARY = f"""{ACCEPTED_ROWS}, {incremental_runs_sql(*_GAP_RUN_WINDOWS)},
spans AS ({_RUN_HOUR_RANGES}),
pairs AS (
  SELECT spans.run_no, customer_id, usage_month, recording_hour,
         count(*) FILTER (readings.run_no = spans.run_no) AS gained,
         bool_or(readings.run_no < spans.run_no) AS existed
  FROM spans JOIN readings ON readings.run_no <= spans.run_no GROUP BY ALL),
effects AS (
  SELECT *, sum(gained) OVER (PARTITION BY run_no, customer_id, usage_month
                              ORDER BY recording_hour) AS gained_so_far
  FROM pairs)
SELECT run_no, min_hour, max_hour, CAST(coalesce(sum(gained), 0) AS BIGINT) AS new_readings,
       count(*) FILTER (NOT existed) AS rows_created,
       count(*) FILTER (existed AND gained > 0) AS hourly_updated,
       count(*) FILTER (existed AND gained_so_far > 0) AS cumulative_updated
FROM spans LEFT JOIN effects USING (run_no) GROUP BY ALL"""

TABLE_CONSISTENCY_CHECK = f"""{ACCEPTED_ROWS}, {incremental_runs_sql(_FIRST_MONTH_WINDOW, _NEWEST_WINDOW)},
sums AS (
  SELECT customer_id, usage_month, sum(amount) AS stored,
         sum(amount) FILTER (run_no = 1) AS published
  FROM readings GROUP BY ALL)
SELECT customer_id, usage_month, CAST(stored AS DOUBLE) AS stored_gallons,
  CAST(stored AS DOUBLE) AS hourly_gallons, CAST(published AS DOUBLE) AS published_gallons,
  CASE WHEN published IS NULL THEN 'missing'
       WHEN round(published, 6) <> round(stored, 6) THEN 'stale' ELSE 'ok' END AS status
FROM sums"""

# The concurrent windows are over a week apart, so they share no keys and can commit in either order.
CONCURRENT_RUNS = f"{ACCEPTED_ROWS}, {incremental_runs_sql(_MIDDLE_WINDOW, _OLDEST_WINDOW, _NEWEST_WINDOW)}, {SELECT_TOTALS}"

BILL_RESTATEMENTS = f"""{ACCEPTED_ROWS}, {incremental_runs_sql(_FIRST_MONTH_WINDOW, _NEWEST_WINDOW)},
changes AS (
  SELECT customer_id, usage_month, recording_hour, sum(amount) AS change FROM readings
  WHERE run_no = 2 AND recording_hour < '{NEXT_MONTH_START_HOUR}'
  GROUP BY ALL HAVING round(change, 6) <> 0)
SELECT customer_id, usage_month, count(*) AS changed_hours,
       min(recording_hour) AS first_changed_hour, CAST(sum(change) AS DOUBLE) AS change_gallons
FROM changes GROUP BY ALL"""

COMPACT_READINGS = f"""{ACCEPTED_ROWS}, {incremental_runs_sql(_OLDEST_WINDOW, f"NOT {_OLDEST_WINDOW}")}
SELECT {RECORD_COLUMNS}, recording_hour FROM readings"""
