"""Generate a small archive in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed lines.
"""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from meterledger import schemas
from meterledger.windows import parse_hour
from tests.samples import make_arrow_table, make_timestamp

FOLDERS = [
    "2026-01-01-00",
    "2026-01-15-07",
    "2026-01-15-08",
    "2026-01-15-14",
    "2026-01-25-23",
    "2026-01-31-23",
    "2026-02-01-00",
    "2026-02-01-01",
    "2026-02-07-23",
    "2026-02-08-00",
]
CUSTOMERS = ["hot"] * 5 + ["", "Acct", "acct", " acct ", "café", "café", "\U0001f4a7"]
METERS = ["hot"] * 4 + ["", "M1", "m1", "m2", "m" * 300]
AMOUNTS = [0.0, 0.1, 0.2, 0.7, 1.0, 2.5, 3.000001, 40.0, -0.3, -40.0]
BAD_AMOUNTS = [None, math.nan, math.inf, -math.inf]
BAD_BOUNDS = [
    None,
    "latest",
    "2026-02-30T00:00:00",
    "2026-01-15 08:00:00",
    "2026-1-15T08:00:00",
]

_TICK = timedelta(microseconds=1)
_HOUR = timedelta(hours=1)
_WEEK = timedelta(days=7)
_MAX_FUTURE_OFFSET = timedelta(minutes=65)
_BOUNDARY_OFFSETS = [
    -_WEEK,
    -_WEEK - _TICK,
    _MAX_FUTURE_OFFSET,
    _MAX_FUTURE_OFFSET + _TICK,
    -_HOUR,
    -_HOUR - _TICK,
    -_TICK,
]

TABLE_SCHEMAS = {
    "usage_log": schemas.USAGE_LOG,
    "usage_lines": schemas.USAGE_LINES,
    "usage_corrections": schemas.USAGE_CORRECTIONS,
    "meter_assignments": schemas.METER_ASSIGNMENTS,
    "bill_inquiries": schemas.BILL_INQUIRIES,
    "run_windows": schemas.RUN_WINDOWS,
}


def write_random_archive(output_dir: Path, seed: int = 7) -> str:
    """Write all six tables with random rows. The output is deterministic for a given seed."""
    rng = Random(seed)
    log_rows = _generate_log(rng)
    return write_tables(
        output_dir,
        usage_log=log_rows,
        usage_lines=_generate_lines(rng, log_rows),
        usage_corrections=_generate_corrections(rng, log_rows),
        meter_assignments=_generate_assignments(rng, log_rows),
        bill_inquiries=_generate_inquiries(rng, log_rows),
        run_windows=_generate_runs(rng),
    )


def write_tables(output_dir: Path, **rows_by_table: list) -> str:
    """Write an archive with the given rows per table. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_log(rng: Random) -> list[dict]:
    rows: list[dict] = []
    for i in range(900):
        row = _generate_row(rng, f"r{i}" if i else "", rng.choice(FOLDERS))
        rows.append(row)
        while rng.random() < 0.3:
            candidate_hours = FOLDERS[FOLDERS.index(row["ingestion_hour"]) :][:3]
            duplicate = _generate_row(
                rng, row["record_id"], rng.choice(candidate_hours)
            )
            shared_fields = rng.sample(schemas.RECORD_FIELDS, rng.choice([3, 4, 5, 5]))
            rows.append(duplicate | {field: row[field] for field in shared_fields})
    rows += [_generate_row(rng, "hot", rng.choice(FOLDERS)) for _ in range(200)]
    rows += [dict(row) for row in rng.sample(rows, 50)]
    for row in rng.sample(rows, 100):
        field = rng.choice(schemas.RECORD_FIELDS)
        row[field] = rng.choice(BAD_AMOUNTS) if field == "usage_gallons" else None
    rng.shuffle(rows)
    return rows


def _generate_row(rng: Random, record_id: str, ingestion_hour: str) -> dict:
    start = parse_hour(ingestion_hour)
    minutes = timedelta(minutes=rng.randrange(0, 60, 5))
    offsets = [
        minutes,
        minutes - 2 * _HOUR,
        minutes - _WEEK,
        rng.choice(_BOUNDARY_OFFSETS),
    ]
    offsets.append(timedelta(days=rng.choice([-21_000, 3_650])))
    delay_seconds = rng.choice([30 * 60, 30 * 60, 65 * 60, 65 * 60 + 1, 9 * 24 * 3600])
    use_rare_ids = rng.random() < 0.06
    return {
        "record_id": record_id,
        "meter_id": f"rare{rng.randrange(15)}" if use_rare_ids else rng.choice(METERS),
        "customer_id": (
            f"rare{rng.randrange(15)}" if use_rare_ids else rng.choice(CUSTOMERS)
        ),
        "recording_time": start + rng.choices(offsets, [10, 3, 3, 4, 1])[0],
        "usage_gallons": 12_345.678 if rng.random() < 0.01 else rng.choice(AMOUNTS),
        "ingestion_hour": ingestion_hour,
        "file_name": f"after-{delay_seconds}.json",
        "file_time": start + timedelta(seconds=delay_seconds),
    }


def _generate_lines(rng: Random, log_rows: list[dict]) -> list[tuple]:
    def format_timestamp(timestamp: datetime) -> str:
        zone = rng.choice(
            [None, timezone(timedelta(0)), timezone(-timedelta(hours=3.5))]
        )
        return (
            timestamp.astimezone(zone) if zone else timestamp.replace(tzinfo=None)
        ).isoformat()

    lines = []
    for line_number, row in enumerate(log_rows):
        record = {field: row[field] for field in rng.sample(schemas.RECORD_FIELDS, 5)}
        if not math.isfinite(record["usage_gallons"] or 0):
            record["usage_gallons"] = rng.choice(["1.5", True, [1]])
        if rng.random() < 0.1:
            field = rng.choice([*schemas.RECORD_FIELDS[:4], "radio", "RECORD_ID"])
            record[field] = rng.choice(
                [17, "true", False, {"a": [1]}, "2026-02-30T00:00:00"]
            )
        line = json.dumps(
            record, default=format_timestamp, ensure_ascii=rng.random() < 0.5
        )
        if rng.random() < 0.08:
            line = rng.choice(
                ["", " \t", "null", line[:-9], line * 2, f"[{line}]", f"{line} x"]
            )
        lines.append((row["file_name"], line_number, row["ingestion_hour"], line))
    return lines


def _generate_corrections(rng: Random, log_rows: list[dict]) -> list[tuple]:
    record_ids = (
        [row["record_id"] for row in log_rows[:60]] + ["hot"] * 20 + ["unknown", None]
    )
    actions = ["replace", "replace", "withdraw", "Replace", "review", None]
    timestamps = [
        None,
        make_timestamp("02-09 10:00"),
        make_timestamp("02-09 10:00"),
        make_timestamp("02-10 10:00"),
    ]
    column_values = (record_ids, actions, AMOUNTS + BAD_AMOUNTS, timestamps)
    return [(i, *map(rng.choice, column_values)) for i in range(250)]


def _generate_assignments(rng: Random, log_rows: list[dict]) -> list[tuple]:
    bounds = [row["recording_time"] for row in log_rows[:40]] + [
        make_timestamp("02-01 00:00"),
        None,
    ] * 8
    meter_ids = METERS[:-1] + [f"rare{i}" for i in range(10)] + ["never heard"]
    column_values = (meter_ids, [*CUSTOMERS, "no usage", None], bounds, bounds)
    rows = [tuple(map(rng.choice, column_values)) for _ in range(70)]
    return rows + rows[:10]


def _generate_inquiries(rng: Random, log_rows: list[dict]) -> list[tuple]:
    timestamps = [row["recording_time"] for row in log_rows[:40]] + [
        make_timestamp("01-20 12:00"),
        None,
    ] * 4
    column_values = ([*CUSTOMERS, "rare1", "rare2", "unknown", None], timestamps)
    return [(i, *map(rng.choice, column_values)) for i in range(150)]


def _generate_runs(rng: Random) -> list[tuple]:
    runs = [
        (0, make_timestamp("01-15 09:05"), "0001-01-01T00:00:00", "2026-01-15T09:00:00")
    ]
    for run_id in range(1, 40):
        start = parse_hour(rng.choice(FOLDERS[:-1])) + timedelta(
            minutes=rng.choice([0, 30])
        )
        end = start + timedelta(minutes=rng.choice([60, 60, 60, 10, 0, -60]))
        delay = timedelta(seconds=rng.choice([299, 300, 300, 301, 20 * 24 * 3600]))
        bounds = [f"{timestamp:%Y-%m-%dT%H:%M:%S}" for timestamp in (start, end)]
        if rng.random() < 0.2:
            bounds[rng.randrange(2)] = rng.choice(BAD_BOUNDS)
        runs.append((run_id, end + delay, *bounds))
    return runs
