"""DuckDB reference queries for :mod:`meterledger.queries.monitoring`."""

from meterledger.queries.rules_sql import (
    ACCEPTED_ROWS,
    ARRIVAL_ORDER,
    ASSIGNMENTS,
    READINGS,
    RUN_COVERS_FOLDER,
    RUNS,
    TOTALS,
    TOTALS_COLUMNS,
)

_DELAY_HOURS = "date_diff('hour', date_trunc('hour', recording_time), folder_start)"

USAGE_SUMMARY = f"""{READINGS}, {TOTALS},
amounts AS (
  SELECT table_name, customer_id,
         if(table_name = 'hourly', total_usage_gallons, cumulative_usage_gallons) AS gallons
  FROM (VALUES ('hourly'), ('cumulative')) AS tables(table_name) LEFT JOIN totals ON true)
SELECT table_name, count(gallons) AS n_rows, count(DISTINCT customer_id) AS customers,
       avg(gallons) AS mean_gallons, stddev_samp(gallons) AS stddev_gallons,
       min(gallons) AS min_gallons, max(gallons) AS max_gallons
FROM amounts GROUP BY ALL"""

USAGE_PREVIEW = f"""{READINGS}, {TOTALS}
SELECT CAST(row_number() OVER (ORDER BY customer_id, recording_hour) AS INTEGER) AS row_no,
       {TOTALS_COLUMNS}
FROM totals QUALIFY row_no <= 10"""

PARTITION_REPORT = f"""{READINGS}
SELECT recording_hour, count(*) AS readings, count(DISTINCT customer_id) AS customers,
       count(DISTINCT meter_id) AS meters, count(DISTINCT ingestion_hour) AS source_folders
FROM readings GROUP BY ALL"""

SYSTEM_DEMAND = f"""{READINGS},
periods AS (
  SELECT *, unnest(['hour', 'day', 'month']) AS grain,
         unnest([recording_hour, recording_hour[:10], usage_month]) AS usage_period
  FROM readings)
SELECT grain, usage_period, CAST(sum(amount) AS DOUBLE) AS gallons, count(*) AS readings,
       count(DISTINCT customer_id) AS customers, count(DISTINCT meter_id) AS meters
FROM periods GROUP BY ALL"""

LATE_USAGE_ESTIMATE = f"""{READINGS},
aged AS (
  SELECT recording_hour, {_DELAY_HOURS} AS delay, amount,
    date_diff('hour', date_trunc('hour', recording_time), (SELECT max(folder_start) FROM judged))
      AS age
  FROM readings),
settled AS (SELECT delay, sum(amount) AS amount FROM aged WHERE age >= 168 GROUP BY ALL),
unsettled AS (
  SELECT recording_hour, age, CAST(sum(amount) AS DOUBLE) AS known_gallons
  FROM aged WHERE age BETWEEN 0 AND 167 GROUP BY ALL),
shares AS (
  SELECT *, (SELECT sum(amount) FROM settled WHERE delay <= age) AS arrived,
         (SELECT sum(amount) FROM settled) AS everything
  FROM unsettled)
SELECT recording_hour, known_gallons,
       if(arrived > 0 AND everything > 0, CAST(arrived AS DOUBLE) / everything, NULL) AS completion,
       known_gallons / completion AS estimated_gallons
FROM shares"""

INGESTION_FUNNEL = f"""{READINGS},
arrived AS (
  SELECT ingestion_hour, count(DISTINCT file_name) AS files, count(*) AS received,
         count(reason) AS rejected
  FROM judged GROUP BY ALL)
SELECT ingestion_hour, files, received, rejected, received - rejected - count(record_id) AS repeats,
       count(record_id) AS readings, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS billed_gallons
FROM arrived LEFT JOIN readings USING (ingestion_hour)
GROUP BY ingestion_hour, files, received, rejected"""

DUPLICATE_REPORT = f"""{ACCEPTED_ROWS}
SELECT record_id, count(*) AS copies, min(ingestion_hour) AS first_hour,
       max(ingestion_hour) AS last_hour,
       max(folder_start) > min(folder_start) + INTERVAL 1 HOUR AS beyond_retry,
       count(DISTINCT (meter_id, customer_id, recording_time, usage_gallons)) AS versions
FROM judged WHERE record_id IS NOT NULL GROUP BY ALL HAVING copies > 1"""

SAME_READING_NEW_ID = f"""{READINGS},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY meter_id, recording_time ORDER BY ingestion_hour, record_id) = 1 AS is_first
  FROM readings)
SELECT meter_id, recording_time, count(*) AS readings,
       min(record_id) FILTER (is_first) AS first_record_id,
       min(customer_id) FILTER (is_first) AS customer_id,
       CAST(sum(amount) FILTER (NOT is_first) AS DOUBLE) AS excess_gallons
FROM ranked GROUP BY ALL HAVING count(*) > 1"""

ARRIVAL_DELAY_PROFILE = f"""{READINGS}
SELECT CAST({_DELAY_HOURS} AS INTEGER) AS delay_hours, count(*) AS readings,
       CAST(sum(amount) AS DOUBLE) AS gallons,
       sum(count(*)) OVER (ORDER BY delay_hours) / sum(count(*)) OVER () AS arrived_share
FROM readings GROUP BY delay_hours"""

UNBILLED_USAGE = f"""{ACCEPTED_ROWS},
lost AS (
  SELECT * FROM judged ANTI JOIN accepted USING (record_id) WHERE reason IN ('late', 'early')
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY {ARRIVAL_ORDER}) = 1)
SELECT customer_id, reason, count(*) AS lost_records, CAST(sum(amount) AS DOUBLE) AS lost_gallons,
       count(DISTINCT meter_id) AS meters
FROM lost GROUP BY ALL"""

WATERMARK_RULE_GAP = f"""{READINGS},
newest AS (SELECT ingestion_hour, max(recording_time) AS newest_time FROM accepted GROUP BY ALL),
watermarks AS (
  SELECT this.ingestion_hour, max(earlier.newest_time) - INTERVAL 168 HOUR AS watermark_time
  FROM newest AS this JOIN newest AS earlier ON earlier.ingestion_hour < this.ingestion_hour
  GROUP BY ALL)
SELECT record_id, customer_id, ingestion_hour, recording_time, usage_gallons, watermark_time
FROM readings JOIN watermarks USING (ingestion_hour) WHERE recording_time < watermark_time"""

RUN_WINDOW_AUDIT = f"""{ACCEPTED_ROWS}, {RUNS},
counts AS (
  SELECT run_id, count(*) FILTER (file_time <= started) AS seen,
         count(*) FILTER (file_time > started) AS later
  FROM runs JOIN judged ON {RUN_COVERS_FOLDER} GROUP BY ALL)
SELECT run_id, status,
       if(status = 'ok', date_diff('hour', first_folder, end_folder), NULL) AS window_hours,
       if(status = 'ok', coalesce(seen, 0), NULL) AS rows_seen,
       if(status = 'ok', coalesce(later, 0), NULL) AS rows_later
FROM runs LEFT JOIN counts USING (run_id)"""

MISSED_FILES = f"""{ACCEPTED_ROWS}, {RUNS}
SELECT ingestion_hour, file_name, count(*) AS missed_rows,
       if(EXISTS (SELECT 1 FROM runs WHERE {RUN_COVERS_FOLDER}), 'landed_late', 'no_run') AS cause
FROM judged WHERE NOT EXISTS (SELECT 1 FROM runs WHERE {RUN_COVERS_FOLDER} AND started >= file_time)
GROUP BY ingestion_hour, folder_start, file_name"""

CONTINUOUS_FLOW = f"""{READINGS},
flowing AS (
  SELECT meter_id, recording_hour, date_trunc('hour', recording_time) AS hour_start,
         sum(amount) AS flow
  FROM readings GROUP BY ALL HAVING round(flow, 6) > 0),
stretches AS (
  SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY meter_id ORDER BY hour_start))
    AS stretch
  FROM flowing)
SELECT meter_id, min(recording_hour) AS first_hour, max(recording_hour) AS last_hour,
       count(*) AS flow_hours, CAST(sum(flow) AS DOUBLE) AS gallons,
       CAST(min(flow) AS DOUBLE) AS min_hourly_gallons
FROM stretches GROUP BY meter_id, stretch HAVING flow_hours >= 24"""

METER_OUTAGES = f"""{READINGS},
marked AS (
  SELECT *, recording_time < folder_start - INTERVAL 1 HOUR AS delayed,
    count(*) FILTER (NOT delayed) OVER (PARTITION BY meter_id ORDER BY recording_time, record_id)
      AS outage
  FROM readings)
SELECT first(record_id ORDER BY recording_time, record_id) AS first_record_id, meter_id,
       min(recording_time) AS first_time, max(recording_time) AS last_time, count(*) AS readings,
       CAST(sum(amount) AS DOUBLE) AS gallons, max(ingestion_hour) AS delivered_hour
FROM marked WHERE delayed GROUP BY meter_id, outage HAVING count(*) >= 3"""

METER_CLOCK_DRIFT = f"""{ACCEPTED_ROWS},
leads AS (
  SELECT *, epoch_us(recording_time) - epoch_us(file_time) AS micros, micros > 300000000 AS ahead
  FROM log WHERE meter_id IS NOT NULL AND recording_time IS NOT NULL)
SELECT meter_id, count(*) AS log_rows, count(*) FILTER (ahead) AS rows_ahead,
       max(micros) // 1000000 AS max_lead_seconds,
       min(ingestion_hour) FILTER (ahead) AS first_hour,
       max(ingestion_hour) FILTER (ahead) AS last_hour
FROM leads GROUP BY ALL HAVING bool_or(ahead)"""

_METER_ASSIGNMENTS = "SELECT 1 FROM assignments AS a WHERE a.meter_id = r.meter_id"
_ACTIVE_ASSIGNMENTS = f"{_METER_ASSIGNMENTS} AND service_start <= recording_time AND recording_time < service_end"
MISASSIGNED_READINGS = f"""{READINGS}, {ASSIGNMENTS},
checked AS (
  SELECT *, CASE WHEN NOT EXISTS ({_METER_ASSIGNMENTS}) THEN 'unknown_meter'
                 WHEN NOT EXISTS ({_ACTIVE_ASSIGNMENTS}) THEN 'out_of_service'
                 WHEN NOT EXISTS ({_ACTIVE_ASSIGNMENTS} AND a.customer_id = r.customer_id)
                   THEN 'other_customer' END AS problem
  FROM readings AS r)
SELECT meter_id, customer_id, problem, count(*) AS readings, CAST(sum(amount) AS DOUBLE) AS gallons,
       min(recording_time) AS first_time, max(recording_time) AS last_time
FROM checked WHERE problem IS NOT NULL GROUP BY ALL"""

SILENT_METERS = f"""{READINGS}, {ASSIGNMENTS},
months AS (
  SELECT DISTINCT usage_month, date_trunc('month', recording_time) AS month_start FROM readings),
expected AS (
  SELECT DISTINCT meter_id, usage_month, month_start FROM assignments JOIN months
    ON service_start < month_start + INTERVAL 1 MONTH AND service_end > month_start)
SELECT meter_id, usage_month,
       (SELECT max(recording_time) FROM readings AS r
        WHERE r.meter_id = expected.meter_id AND recording_time < month_start) AS last_reading_time
FROM expected ANTI JOIN readings USING (meter_id, usage_month)"""
