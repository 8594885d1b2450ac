"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats to about 12 digits."""
    actual = _normalize_table(result_df.toArrow())
    expected = _normalize_table(run_sql(sql, data_dir))
    assert actual.schema == expected.schema
    pd.testing.assert_frame_equal(
        actual.to_pandas(), expected.to_pandas(), rtol=1e-12, atol=1e-9
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]


def _normalize_table(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
