"""DuckDB reference queries for :mod:`meterledger.queries.customers`."""

from meterledger.queries.rules_sql import (
    ASSIGNMENTS,
    BILLS,
    CORRECTIONS,
    READINGS,
    TOTALS,
    to_utc_sql,
)

_IS_FINAL = "month_start + INTERVAL 1 MONTH + INTERVAL 168 HOUR <= (SELECT max(folder_start) FROM judged)"
_INQUIRIES = f"""
asked AS (
  SELECT inquiry_id, customer_id, strftime({to_utc_sql("about_time")}, '%Y-%m-%d-%H') AS about_hour
  FROM bill_inquiries)"""

MONTHLY_BILL = f"""{READINGS}, {BILLS}
SELECT customer_id, usage_month, last_hour, CAST(bill AS DOUBLE) AS bill_gallons,
       {_IS_FINAL} AS is_final
FROM bills"""

MONTH_CLOSE = f"""{READINGS}, {BILLS}, {ASSIGNMENTS},
closed AS (SELECT DISTINCT usage_month, month_start FROM bills WHERE {_IS_FINAL}),
billed AS (
  SELECT customer_id, usage_month FROM bills SEMI JOIN closed USING (usage_month)
  UNION
  SELECT customer_id, usage_month FROM assignments JOIN closed
    ON service_start < month_start + INTERVAL 1 MONTH AND service_end > month_start
  WHERE customer_id IS NOT NULL)
SELECT customer_id, usage_month, count(record_id) AS readings,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS bill_gallons
FROM billed LEFT JOIN readings USING (customer_id, usage_month) GROUP BY ALL"""

CORRECTION_OUTCOMES = f"""{READINGS}, {CORRECTIONS}
SELECT correction_id,
  CASE WHEN NOT usable THEN 'unusable' WHEN readings.record_id IS NULL THEN 'unmatched'
       WHEN counts THEN 'applied' ELSE 'superseded' END AS outcome,
  if(counts, customer_id, NULL) AS customer_id, if(counts, usage_month, NULL) AS usage_month,
  CAST(if(counts, if(action_type = 'replace', new_amount, 0) - amount, NULL) AS DOUBLE)
    AS change_gallons
FROM corrections LEFT JOIN readings ON readings.record_id = corrections.record_id"""

LATE_BILL_ADJUSTMENTS = f"""{READINGS},
marked AS (
  SELECT *, folder_start >= date_trunc('month', recording_time) + INTERVAL 1 MONTH AS late
  FROM readings)
SELECT customer_id, usage_month,
       CAST(coalesce(sum(amount) FILTER (NOT late), 0) AS DOUBLE) AS month_end_gallons,
       count(*) FILTER (late) AS late_readings,
       CAST(sum(amount) FILTER (late) AS DOUBLE) AS late_gallons,
       CAST(sum(amount) AS DOUBLE) AS bill_gallons,
       max(ingestion_hour) FILTER (late) AS settled_hour
FROM marked GROUP BY ALL HAVING bool_or(late)"""

BILL_BY_METER = f"""{READINGS}
SELECT customer_id, usage_month, meter_id, count(*) AS readings,
       CAST(sum(amount) AS DOUBLE) AS meter_gallons,
       min(recording_time) AS first_time, max(recording_time) AS last_time,
       CAST(sum(sum(amount)) OVER (PARTITION BY customer_id, usage_month) AS DOUBLE) AS bill_gallons
FROM readings GROUP BY customer_id, usage_month, meter_id"""

BILL_CHANGE = f"""{READINGS}, {BILLS}
SELECT this.customer_id, this.usage_month, CAST(this.bill AS DOUBLE) AS bill_gallons,
       CAST(before.bill AS DOUBLE) AS previous_gallons,
       if(round(before.bill, 6) > 0, bill_gallons / previous_gallons, NULL) AS bill_ratio
FROM bills AS this LEFT JOIN bills AS before
  ON before.customer_id = this.customer_id
  AND before.month_start + INTERVAL 1 MONTH = this.month_start"""

TOP_CUSTOMERS = f"""{READINGS}, {BILLS}
SELECT usage_month,
  CAST(row_number() OVER (whole ORDER BY round(bill, 6) DESC, customer_id) AS INTEGER) AS bill_rank,
  customer_id, CAST(bill AS DOUBLE) AS bill_gallons,
  if(round(sum(bill) OVER whole, 6) <> 0, bill_gallons / sum(bill) OVER whole, NULL) AS month_share
FROM bills WINDOW whole AS (PARTITION BY usage_month) QUALIFY bill_rank <= 10"""

DAILY_STATEMENT = f"""{READINGS}, {TOTALS}
SELECT customer_id, CAST(recording_hour[:10] AS DATE) AS usage_date,
       CAST(sum(used) AS DOUBLE) AS day_gallons,
       arg_max(cumulative_usage_gallons, recording_hour) AS month_to_date_gallons,
       first(recording_hour ORDER BY round(used, 6) DESC, recording_hour) AS peak_hour,
       first(total_usage_gallons ORDER BY round(used, 6) DESC, recording_hour) AS peak_gallons
FROM totals GROUP BY ALL"""

USAGE_SPIKES = f"""{READINGS},
days AS (
  SELECT customer_id, CAST(recording_time AS DATE) AS usage_date,
         CAST(round(sum(amount), 6) AS DECIMAL(30, 7)) AS used
  FROM readings GROUP BY ALL),
medians AS (SELECT customer_id, quantile_cont(used, 0.5) AS middle FROM days GROUP BY ALL)
SELECT customer_id, usage_date, CAST(used AS DOUBLE) AS day_gallons,
       CAST(middle AS DOUBLE) AS median_gallons
FROM days JOIN medians USING (customer_id) WHERE middle > 0 AND used > 5 * middle"""

CUSTOMER_LOOKUP = f"""{READINGS}, {TOTALS}, {_INQUIRIES}
SELECT inquiry_id, recording_hour, customer_id, total_usage_gallons, cumulative_usage_gallons
FROM asked JOIN totals USING (customer_id) WHERE recording_hour[:10] = about_hour[:10]"""

MONTH_TO_DATE_LOOKUP = f"""{READINGS}, {TOTALS}, {_INQUIRIES}
SELECT inquiry_id, max(recording_hour) AS as_of_hour,
  if(asked.customer_id IS NULL OR about_hour IS NULL, NULL, CAST(coalesce(sum(used), 0) AS DOUBLE))
    AS month_to_date_gallons
FROM asked LEFT JOIN hourly ON hourly.customer_id = asked.customer_id
  AND usage_month = about_hour[:7] AND recording_hour <= about_hour
GROUP BY inquiry_id, asked.customer_id, about_hour"""
