"""DuckDB SQL reference queries for :mod:`meterledger.queries.stages`."""

from meterledger.queries.rehearsal import MID_MONTH_HOUR, NEXT_MONTH_START_HOUR
from meterledger.queries.rules_sql import (
    ACCEPTED_ROWS,
    PARSED_LINES,
    READINGS,
    RECORD_COLUMNS,
    TOTALS,
    incremental_runs_sql,
    hour_start_sql,
)

PARSE_USAGE_LINES = rf"""
WITH {PARSED_LINES}
SELECT file_name, line_no, ingestion_hour,
  CASE WHEN regexp_full_match(line, '[\s\v\pZ]*') THEN 'blank'
       WHEN NOT is_object THEN 'malformed'
       WHEN record_id IS NULL OR meter_id IS NULL OR customer_id IS NULL
         OR recording_time IS NULL OR usage_gallons IS NULL THEN 'incomplete'
       ELSE 'ok' END AS status,
  {RECORD_COLUMNS}
FROM log"""

SCAN_WINDOW = f"""{ACCEPTED_ROWS}
SELECT {RECORD_COLUMNS}, ingestion_hour FROM log
WHERE ingestion_hour BETWEEN '2026-01-15-08' AND '2026-01-15-13'"""

LATENESS_FILTER = f"{ACCEPTED_ROWS} SELECT {RECORD_COLUMNS}, ingestion_hour, recording_hour FROM accepted"

REJECTED_RECORDS = f"""{ACCEPTED_ROWS}
SELECT {RECORD_COLUMNS}, ingestion_hour, file_name, reason FROM judged WHERE reason IS NOT NULL"""

DEDUP_READINGS = f"{READINGS} SELECT {RECORD_COLUMNS}, recording_hour FROM readings"

MERGE_INSERT_ONLY = f"""{ACCEPTED_ROWS},
{incremental_runs_sql(f"ingestion_hour < '{MID_MONTH_HOUR}'", f"ingestion_hour >= '{MID_MONTH_HOUR}'")}
SELECT record_id, recording_hour, meter_id, customer_id, recording_time, usage_gallons, run_no
FROM readings"""

HOUR_RANGE_SCAN = f"""{READINGS}
SELECT {RECORD_COLUMNS}, ingestion_hour, recording_hour FROM readings
WHERE recording_hour BETWEEN '2026-01-31-00' AND '2026-02-03-23'"""

RECOMPUTE_SCOPE = f"""{ACCEPTED_ROWS},
scope AS (
  SELECT ingestion_hour, min(recording_hour) AS min_hour, max(recording_hour) AS max_hour,
         count(DISTINCT recording_hour) AS touched_hours,
         count(DISTINCT (customer_id, recording_hour)) AS touched_keys,
         max(max(recording_hour)) OVER (ORDER BY ingestion_hour) AS recompute_through
  FROM accepted GROUP BY ingestion_hour)
SELECT *, array_to_string([
    strftime(month_start, '%Y-%m') FOR month_start IN generate_series(
      strptime(min_hour[:7], '%Y-%m'), strptime(recompute_through[:7], '%Y-%m'), INTERVAL 1 MONTH)
  ], ',') AS affected_months
FROM scope"""

HOURLY_USAGE = f"""{READINGS}, {TOTALS}
SELECT customer_id, recording_hour, total_usage_gallons FROM totals"""

CUMULATIVE_USAGE = f"""{READINGS}, {TOTALS}
SELECT customer_id, recording_hour, cumulative_usage_gallons FROM totals"""

CUMULATIVE_INCREMENTAL = f"""{READINGS}, {TOTALS}
SELECT customer_id, recording_hour, total_usage_gallons,
       CAST(so_far - used AS DOUBLE) AS previous_gallons, cumulative_usage_gallons
FROM totals WHERE recording_hour >= '{MID_MONTH_HOUR}'"""

CUMULATIVE_EVERY_HOUR = f"""{READINGS}, {TOTALS},
spans AS (
  SELECT customer_id, usage_month, {hour_start_sql("min(recording_hour)")} AS since,
         least(date_trunc('month', since) + INTERVAL 1 MONTH - INTERVAL 1 HOUR,
               (SELECT max(recording_time) FROM readings)) AS until
  FROM hourly GROUP BY customer_id, usage_month),
clock AS (
  SELECT customer_id, usage_month,
    strftime(unnest(generate_series(since, until, INTERVAL 1 HOUR)), '%Y-%m-%d-%H')
      AS recording_hour
  FROM spans)
SELECT customer_id, recording_hour, CAST(coalesce(used, 0) AS DOUBLE) AS total_usage_gallons,
  CAST(sum(used) OVER (PARTITION BY customer_id, usage_month ORDER BY recording_hour) AS DOUBLE)
    AS cumulative_usage_gallons
FROM clock LEFT JOIN hourly USING (customer_id, usage_month, recording_hour)"""

_OLD_AND_NEW_SUMS = f"""{READINGS},
versions AS (
  SELECT customer_id, usage_month, recording_hour, sum(amount) AS new_sum,
         sum(amount) FILTER (ingestion_hour < '{NEXT_MONTH_START_HOUR}') AS old_sum
  FROM readings GROUP BY ALL)"""

REPLACE_HOUR_RANGE = f"""{_OLD_AND_NEW_SUMS}
SELECT customer_id, recording_hour,
  CAST(if(recording_hour BETWEEN '2026-01-31-00' AND '2026-02-03-23', new_sum, old_sum) AS DOUBLE)
    AS total_usage_gallons
FROM versions WHERE total_usage_gallons IS NOT NULL"""

REPLACE_HOUR_SUFFIX = f"""{_OLD_AND_NEW_SUMS}
SELECT customer_id, recording_hour,
  CAST(if(recording_hour >= '2026-01-31-00', sum(new_sum) OVER so_far, sum(old_sum) OVER so_far)
    AS DOUBLE) AS cumulative_usage_gallons
FROM versions
WINDOW so_far AS (PARTITION BY customer_id, usage_month ORDER BY recording_hour)
QUALIFY recording_hour >= '2026-01-31-00' OR old_sum IS NOT NULL"""

HOURLY_REVISIONS = f"""{READINGS}
SELECT customer_id, recording_hour, ingestion_hour, CAST(sum(amount) AS DOUBLE) AS added_gallons,
       CAST(sum(sum(amount)) OVER versions AS DOUBLE) AS total_usage_gallons,
       CAST(row_number() OVER versions AS INTEGER) AS version_no,
       lead(ingestion_hour) OVER versions AS superseded_hour
FROM readings GROUP BY customer_id, recording_hour, ingestion_hour
WINDOW versions AS (PARTITION BY customer_id, recording_hour ORDER BY ingestion_hour)"""
