"""Helpers for building small test inputs. All meters, customers and readings are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterledger import JsonLog, Ledger, schemas
from meterledger.operators import dedup
from meterledger.windows import to_hour_key, parse_hour, parse_time

_id_counter = count()


def make_timestamp(time: str) -> datetime:
    """Parse ``MM-dd HH:mm``, with optional seconds, as a timestamp in 2026."""
    return parse_time(f"2026-{time}")


def row(
    time: str | datetime,
    gallons: float | None = 1.0,
    arrives: str | None = None,
    **overrides,
):
    """Build a usage log row with a unique record ID.

    ``arrives`` is the ingestion hour as ``MM-dd-HH`` and defaults to the recording hour.
    """
    recording_time = make_timestamp(time) if isinstance(time, str) else time
    ingestion_hour = f"2026-{arrives}" if arrives else to_hour_key(recording_time)
    return {
        "record_id": f"record-{next(_id_counter):06d}",
        "meter_id": "meter",
        "customer_id": "home",
        "recording_time": recording_time,
        "usage_gallons": gallons,
        "ingestion_hour": ingestion_hour,
        "file_name": f"{ingestion_hour}.json",
        "file_time": parse_hour(ingestion_hour),
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema from dicts or tuples. Omitted columns are null."""
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=False))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema=schemas.USAGE_LOG
) -> DataFrame:
    """Build a DataFrame from rows, using the usage log schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def build_readings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of deduplicated readings from usage log rows."""
    return dedup.readings(make_df(spark, rows))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = df.select(*columns or "*").toArrow()
    records = zip(*(column.to_pylist() for column in table), strict=True)
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def published(
    ledger: Ledger, customer_id: str = "home"
) -> dict[str, tuple[float, float]]:
    """Return a customer's published hourly usage and running total, keyed by ``MM-dd-HH``."""
    rows = [
        record
        for record in collect_sorted_tuples(ledger.totals())
        if record[0] == customer_id
    ]
    totals = {
        hour[5:]: (hourly_usage, running_total)
        for _, hour, hourly_usage, running_total in rows
    }
    assert len(totals) == len(rows)
    return totals


class LandingDirectory:
    """A landing directory of JSON Lines files that simulates an ingestion server's output."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.path = path
        self.log = JsonLog(spark, str(path))

    def send(self, *rows: dict) -> None:
        """Write the rows as one new file per ingestion hour partition."""
        for hour in sorted({log_row["ingestion_hour"] for log_row in rows}):
            records = [
                {name: log_row[name] for name in schemas.RECORD_FIELDS}
                for log_row in rows
                if log_row["ingestion_hour"] == hour
            ]
            self.send_lines(
                hour, *(json.dumps(r, default=datetime.isoformat) for r in records)
            )

    def send_lines(self, hour: str, *lines: str) -> None:
        """Write raw lines to a new file in the given ingestion hour partition."""
        partition_dir = self.path / f"ingestion_hour={hour}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"file-{next(_id_counter)}.json").write_text(
            "".join(f"{line}\n" for line in lines)
        )
