"""Billing rules as DuckDB SQL common table expressions, shared by the sibling SQL modules.

The reference queries favor simplicity over scalability, so that they validate the Spark jobs
independently rather than mirror their implementation. Timestamps are timezone-naive UTC.
"""

ARRIVAL_ORDER = "ingestion_hour, recording_time, meter_id, customer_id, usage_gallons"
RECORD_COLUMNS = "record_id, meter_id, customer_id, recording_time, usage_gallons"


def to_utc_sql(column: str) -> str:
    """Return SQL that converts a timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def hour_start_sql(hour_key: str) -> str:
    """Return SQL that parses an hour key into the timestamp at the start of that hour."""
    return f"strptime({hour_key}, '%Y-%m-%d-%H')"


_LOG = f"""
log AS (
  SELECT * REPLACE ({to_utc_sql("recording_time")} AS recording_time, {to_utc_sql("file_time")} AS file_time)
  FROM usage_log)"""

PARSED_LINES = r"""
objects AS (
  SELECT *, CASE WHEN json_valid(line) THEN
              CASE WHEN json_type(line) = 'OBJECT' THEN CAST(line AS JSON) END END AS body
  FROM usage_lines),
texts AS (
  SELECT *, ['VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'] AS id_types,
         regexp_extract(body ->> 'recording_time',
           '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
           ['clock', 'sign', 'hh', 'mm']) AS iso
  FROM objects),
log AS (
  SELECT file_name, line_no, ingestion_hour, line, body IS NOT NULL AS is_object,
    CASE WHEN json_type(body, 'record_id') IN id_types THEN body ->> 'record_id' END AS record_id,
    CASE WHEN json_type(body, 'meter_id') IN id_types THEN body ->> 'meter_id' END AS meter_id,
    CASE WHEN json_type(body, 'customer_id') IN id_types THEN body ->> 'customer_id' END
      AS customer_id,
    TRY_CAST(iso.clock AS TIMESTAMP) - to_minutes(
      coalesce(TRY_CAST(iso.sign || iso.hh AS INTEGER), 0) * 60
      + coalesce(TRY_CAST(iso.sign || '0' || iso.mm AS INTEGER), 0)) AS recording_time,
    CASE WHEN json_type(body, 'usage_gallons') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(body ->> 'usage_gallons' AS DOUBLE) END AS usage_gallons
  FROM texts)"""

_VALIDATED_ROWS = f"""
judged AS (
  SELECT *, {hour_start_sql("ingestion_hour")} AS folder_start,
    strftime(recording_time, '%Y-%m-%d-%H') AS recording_hour,
    strftime(recording_time, '%Y-%m') AS usage_month,
    TRY_CAST(CAST(usage_gallons AS VARCHAR) AS DECIMAL(38, 9)) AS amount,
    CASE WHEN recording_time IS NULL THEN 'bad_time'
         WHEN record_id IS NULL OR meter_id IS NULL OR customer_id IS NULL THEN 'bad_key'
         WHEN usage_gallons IS NULL OR NOT isfinite(usage_gallons) THEN 'bad_usage'
         WHEN recording_time < folder_start - INTERVAL 168 HOUR THEN 'late'
         WHEN recording_time > folder_start + INTERVAL 65 MINUTE THEN 'early' END AS reason
  FROM log),
accepted AS (SELECT * FROM judged WHERE reason IS NULL)"""

ACCEPTED_ROWS = f"WITH {_LOG}, {_VALIDATED_ROWS}"
ACCEPTED_LINES = f"WITH {PARSED_LINES}, {_VALIDATED_ROWS}"


def deduplicate_sql(
    predicate: str = "true", key: str = "record_id", order: str = ARRIVAL_ORDER
) -> str:
    """Return a query that filters accepted rows by ``predicate`` and keeps the first per key."""
    return f"""
  SELECT * FROM accepted WHERE {predicate}
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"""


def incremental_runs_sql(*predicates: str, name: str = "readings") -> str:
    """Return CTEs for one insert-only run per predicate, tagging readings with their ``run_no``."""
    ctes = ["stored_0 AS (SELECT *, 0 AS run_no FROM accepted WHERE false)"]
    for run_no, predicate in enumerate(predicates, start=1):
        ctes.append(f"""
stored_{run_no} AS (
  SELECT * FROM stored_{run_no - 1}
  UNION ALL
  SELECT *, {run_no} FROM ({deduplicate_sql(predicate)})
  ANTI JOIN stored_{run_no - 1} USING (record_id, recording_hour))""")
    return f"{', '.join(ctes)}, {name} AS (SELECT * FROM stored_{len(predicates)})"


BATCH_READINGS = f"readings AS ({deduplicate_sql()})"
STREAM_READINGS = f"readings AS ({deduplicate_sql(key='record_id, recording_hour')})"
READINGS = f"{ACCEPTED_ROWS}, {BATCH_READINGS}"

TOTALS = """
hourly AS (
  SELECT customer_id, usage_month, recording_hour, sum(amount) AS used FROM readings GROUP BY ALL),
totals AS (
  SELECT *,
         sum(used) OVER (PARTITION BY customer_id, usage_month ORDER BY recording_hour) AS so_far,
         CAST(used AS DOUBLE) AS total_usage_gallons,
         CAST(so_far AS DOUBLE) AS cumulative_usage_gallons
  FROM hourly)"""

TOTALS_COLUMNS = (
    "customer_id, recording_hour, total_usage_gallons, cumulative_usage_gallons"
)
SELECT_TOTALS = f"{TOTALS} SELECT {TOTALS_COLUMNS} FROM totals"

BILLS = """
bills AS (
  SELECT customer_id, usage_month, sum(amount) AS bill, max(recording_hour) AS last_hour,
         strptime(usage_month, '%Y-%m') AS month_start
  FROM readings GROUP BY customer_id, usage_month)"""

ASSIGNMENTS = f"""
assignments AS (
  SELECT meter_id, customer_id,
         coalesce({to_utc_sql("service_start")}, TIMESTAMP '-infinity') AS service_start,
         coalesce({to_utc_sql("service_end")}, TIMESTAMP 'infinity') AS service_end
  FROM meter_assignments)"""

CORRECTIONS = """
corrections AS (
  SELECT correction_id, record_id, action_type,
    TRY_CAST(CAST(usage_gallons AS VARCHAR) AS DECIMAL(38, 9)) AS new_amount,
    coalesce(action_type = 'withdraw' OR action_type = 'replace' AND isfinite(usage_gallons), false)
      AS usable,
    usable AND row_number() OVER (PARTITION BY record_id, usable
      ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1 AS counts
  FROM usage_corrections)"""

_PARSE_WINDOW_BOUND = (
    r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d')"
    " THEN try_strptime({0}, '%Y-%m-%dT%H:%M:%S') END"
)
RUNS = f"""
runs AS (
  SELECT run_id, {to_utc_sql("triggered_at")} AS started,
    {_PARSE_WINDOW_BOUND.format("window_start")} AS since, {_PARSE_WINDOW_BOUND.format("window_end")} AS until,
    date_trunc('hour', since) AS first_folder, date_trunc('hour', until) AS end_folder,
    CASE WHEN since IS NULL OR until IS NULL THEN 'unreadable'
         WHEN since > until THEN 'inverted'
         WHEN until > started - INTERVAL 5 MINUTE THEN 'too_fresh' ELSE 'ok' END AS status
  FROM run_windows)"""
RUN_COVERS_FOLDER = (
    "status = 'ok' AND folder_start >= first_folder AND folder_start < end_folder"
)
