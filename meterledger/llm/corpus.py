"""Corpus table readers and column helpers shared by the operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FOLDS = 5

# The key includes the text hash so rows with a duplicate ``doc_id`` still get their own results.
ROW_KEY = ["doc_id", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` from a directory of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(
    name: str = "word_bpe_49k.json", tokenizer_dir: str | None = None
) -> str:
    """Return the path of a tokenizer vocabulary file, by default under ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, avoiding column name collisions."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_hash() -> Column:
    """Return the ``text_hash`` column, the second component of :data:`ROW_KEY`."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def held_out() -> Column:
    """Return whether a document is in the held-out fold, the 20% excluded from all training.

    Rows with a null ``doc_id`` have no fold and are also held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS
    return F.coalesce(fold == 0, F.lit(True))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which is assumed to be tuned for the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
