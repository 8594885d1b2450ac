"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = Iterable[tuple[int | None, str | None]]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """component_id digest document found keep kept lang_pred lines n_lines partition row
score shard spans start text_hash words""".split()

SYLLABLES = {
    "north": "sk ald fj ord hav en ny tt gr ull".split(),
    "south": "la mi ta co re zi no pe lu ia".split(),
    "east": "жи ка ло ми ту не ро да ве сё".split(),
}


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples, with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def corpus(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame with ``doc_id``, ``text`` and :data:`CONFLICTING_COLUMNS`."""
    extended_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    return table(
        spark, extended_rows, doc_id=pa.int64(), text=pa.string(), **extra_columns
    )


def words(rng: random.Random, count: int, language: str = "south") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: random.Random, word_count: int, language: str = "south") -> str:
    """Generate a text of ``word_count`` random words."""
    return " ".join(words(rng, word_count, language))
