"""Time thresholds that determine which readings are billed."""

# An offline meter buffers its readings for seven days.
MAX_LATENESS_HOURS = 7 * 24

# Meter, ingestion and scheduler clocks may differ by up to five minutes.
MAX_CLOCK_DRIFT_MINUTES = 5

# A normal delivery, or its retry, takes at most an hour.
RETRY_HOURS = 1
