"""DuckDB SQL reference queries for :mod:`meterledger.queries.streams`."""

from meterledger.queries.rehearsal import MONTH_END_HOUR, NEXT_MONTH_START_HOUR
from meterledger.queries.rules_sql import (
    ACCEPTED_LINES,
    ACCEPTED_ROWS,
    SELECT_TOTALS,
    STREAM_READINGS,
    deduplicate_sql,
    hour_start_sql,
)

_READINGS = f"{ACCEPTED_ROWS}, {STREAM_READINGS}"
_DEDUP_KEY = "record_id, recording_hour"
_LANDING_ORDER = "file_time, recording_time, meter_id, customer_id, usage_gallons"

STREAM_BILLING_RUN = f"{_READINGS}, {SELECT_TOTALS}"

STREAM_BILLING_RESTART = STREAM_BILLING_RUN

STREAM_BILLING_FROM_FILES = f"{ACCEPTED_LINES}, {STREAM_READINGS}, {SELECT_TOTALS}"

STREAM_LATE_FILES = f"""{ACCEPTED_ROWS}
SELECT customer_id, recording_hour, CAST(sum(amount) AS DOUBLE) AS total_usage_gallons,
       max(file_time) AS last_file_time
FROM ({deduplicate_sql(key=_DEDUP_KEY, order=_LANDING_ORDER)}) GROUP BY ALL"""

STREAM_AFTER_BACKFILL = f"""{ACCEPTED_ROWS},
backfilled AS ({deduplicate_sql(f"ingestion_hour < '{NEXT_MONTH_START_HOUR}'")}),
streamed AS ({deduplicate_sql(f"ingestion_hour >= '{MONTH_END_HOUR}'", _DEDUP_KEY)}),
readings AS (
  SELECT * FROM backfilled
  UNION ALL
  SELECT * FROM streamed ANTI JOIN backfilled USING ({_DEDUP_KEY})),
{SELECT_TOTALS}"""

STREAM_DEDUP = f"""{_READINGS}
SELECT {_DEDUP_KEY}, meter_id, customer_id, recording_time, usage_gallons FROM readings"""

STREAM_CLOSED_HOURS = f"""{_READINGS}
SELECT customer_id, recording_hour, count(*) AS readings,
       CAST(sum(amount) AS DOUBLE) AS total_usage_gallons
FROM readings
WHERE {hour_start_sql("recording_hour")} + INTERVAL 169 HOUR <= (SELECT max(folder_start) FROM judged)
GROUP BY ALL"""

STREAM_LATE_DATA = f"""{ACCEPTED_ROWS},
sorted AS (
  SELECT *, CASE WHEN reason IN ('late', 'early') THEN 'too_' || reason
                 WHEN reason IS NOT NULL THEN 'incomplete'
                 WHEN recording_time < folder_start - INTERVAL 1 HOUR THEN 'delayed'
                 ELSE 'on_time' END AS status
  FROM judged)
SELECT ingestion_hour, status, count(*) AS log_rows,
       CAST(sum(amount) FILTER (status <> 'incomplete') AS DOUBLE) AS gallons
FROM sorted GROUP BY ALL"""

STREAM_MONTH_TO_DATE = f"""{_READINGS}
SELECT customer_id, usage_month, CAST(sum(amount) AS DOUBLE) AS bill_gallons, count(*) AS readings,
       max(recording_time) AS last_recording_time, max(ingestion_hour) AS updated_hour
FROM readings GROUP BY ALL"""

STREAM_USAGE_ALERTS = f"""{_READINGS},
known AS (
  SELECT customer_id, usage_month, ingestion_hour,
    sum(sum(amount)) OVER (PARTITION BY customer_id, usage_month ORDER BY ingestion_hour) AS total
  FROM readings GROUP BY customer_id, usage_month, ingestion_hour)
SELECT customer_id, usage_month, threshold_gallons, min(ingestion_hour) AS alert_hour,
       CAST(arg_min(total, ingestion_hour) AS DOUBLE) AS known_gallons
FROM known JOIN (VALUES (100), (1000), (10000)) AS thresholds(threshold_gallons)
  ON round(total, 6) >= threshold_gallons
GROUP BY ALL"""

STREAM_METER_SILENCE = f"""{ACCEPTED_ROWS},
contacts AS (
  SELECT meter_id, ingestion_hour AS last_heard_hour,
    lead(ingestion_hour) OVER (PARTITION BY meter_id ORDER BY ingestion_hour) AS next_heard_hour
  FROM (SELECT DISTINCT meter_id, ingestion_hour FROM log WHERE meter_id IS NOT NULL))
SELECT *, date_diff('hour', {hour_start_sql("last_heard_hour")},
    coalesce({hour_start_sql("next_heard_hour")}, (SELECT max(folder_start) FROM judged))) AS silent_hours
FROM contacts WHERE silent_hours > 168"""
