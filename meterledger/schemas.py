"""Explicit schemas for the inputs and published tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
GALLONS = DoubleType()
LONG = LongType()


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw record sent by a meter.
RECORD = _build_schema(
    record_id=TEXT,
    meter_id=TEXT,
    customer_id=TEXT,
    recording_time=TIME,
    usage_gallons=GALLONS,
)
RECORD_FIELDS = tuple(RECORD.fieldNames())

# Inputs.
USAGE_LOG = _build_schema(RECORD, ingestion_hour=TEXT, file_name=TEXT, file_time=TIME)
USAGE_LINES = _build_schema(
    file_name=TEXT, line_no=LONG, ingestion_hour=TEXT, line=TEXT
)
USAGE_CORRECTIONS = _build_schema(
    correction_id=LONG,
    record_id=TEXT,
    action_type=TEXT,
    usage_gallons=GALLONS,
    issued_at=TIME,
    note=TEXT,
)
METER_ASSIGNMENTS = _build_schema(
    meter_id=TEXT, customer_id=TEXT, service_start=TIME, service_end=TIME
)
BILL_INQUIRIES = _build_schema(inquiry_id=LONG, customer_id=TEXT, about_time=TIME)
RUN_WINDOWS = _build_schema(
    run_id=LONG, triggered_at=TIME, window_start=TEXT, window_end=TEXT
)

# The three billing tables. Readings include the arrival time of the copy kept by deduplication.
READINGS = _build_schema(
    RECORD, ingestion_hour=TEXT, file_time=TIME, recording_hour=TEXT
)
HOURLY_USAGE = _build_schema(
    customer_id=TEXT, recording_hour=TEXT, total_usage_gallons=GALLONS
)
CUMULATIVE_USAGE = _build_schema(
    customer_id=TEXT, recording_hour=TEXT, cumulative_usage_gallons=GALLONS
)
# Running totals include the hourly usage and previous total, so they can resume from any hour.
RUNNING_TOTALS = _build_schema(
    HOURLY_USAGE, previous_gallons=GALLONS, cumulative_usage_gallons=GALLONS
)

# Auxiliary tables.
MONTH_TOTALS = _build_schema(customer_id=TEXT, usage_month=TEXT, bill_gallons=GALLONS)
WITHDRAWN = _build_schema(READINGS, usage_month=TEXT)
DECISIONS = _build_schema(
    record_id=TEXT,
    issued_at=TIME,
    correction_id=LONG,
    usage_gallons=GALLONS,
    action_type=TEXT,
)
RUN_SUMMARY = _build_schema(
    min_hour=TEXT,
    max_hour=TEXT,
    new_readings=LONG,
    rows_created=LONG,
    hourly_updated=LONG,
    cumulative_updated=LONG,
)
QUARANTINE = _build_schema(USAGE_LOG, reason=TEXT, line=TEXT, ingestion_date=TEXT)
SKIPPED_RUNS = _build_schema(RUN_WINDOWS, status=TEXT)
ISSUED_BILLS = _build_schema(
    customer_id=TEXT, usage_month=TEXT, readings=LONG, bill_gallons=GALLONS
)
MONTHLY_BILLS = _build_schema(ISSUED_BILLS, last_hour=TEXT, is_final=BooleanType())

# Tables maintained by streaming queries.
CLEAN_READINGS = _build_schema(RECORD, recording_hour=TEXT, ingestion_date=TEXT)
BALANCE_READINGS = _build_schema(
    RECORD, ingestion_hour=TEXT, recording_hour=TEXT, recording_date=TEXT
)
CLOSED_HOURS = _build_schema(
    customer_id=TEXT,
    recording_hour=TEXT,
    readings=LONG,
    total_usage_gallons=GALLONS,
    recording_date=TEXT,
)
LAST_LANDINGS = _build_schema(
    customer_id=TEXT, recording_hour=TEXT, last_file_time=TIME, recording_date=TEXT
)
CLASSIFIED_ARRIVALS = _build_schema(USAGE_LOG, status=TEXT, ingestion_date=TEXT)
ARRIVAL_COUNTS = _build_schema(
    ingestion_hour=TEXT,
    status=TEXT,
    log_rows=LONG,
    gallons=GALLONS,
    ingestion_month=TEXT,
)
MONTH_TO_DATE = _build_schema(
    customer_id=TEXT,
    usage_month=TEXT,
    bill_gallons=GALLONS,
    readings=LONG,
    last_recording_time=TIME,
    updated_hour=TEXT,
)
USAGE_ALERTS = _build_schema(
    customer_id=TEXT,
    usage_month=TEXT,
    threshold_gallons=IntegerType(),
    alert_hour=TEXT,
    known_gallons=GALLONS,
)
METER_CONTACT = _build_schema(
    meter_id=TEXT,
    last_heard_hour=TEXT,
    next_heard_hour=TEXT,
    silent_hours=LONG,
    state=TEXT,
)
