"""Salted joins for attaching group aggregates back to their rows when keys are skewed.

Each row gets a salt. The aggregate collects the salts used by its group and is replicated once per
salt. Joining on the group key and the salt then spreads a hot key over up to ``NUM_SALTS`` tasks,
while the aggregate of a two-row group has at most two copies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024


def with_salt(df: DataFrame, hash_col: str) -> DataFrame:
    """Add ``salt`` by hashing a column that varies within a group. Stable across task retries."""
    return df.withColumn("salt", F.pmod(F.hash(hash_col), F.lit(NUM_SALTS)))


def collect_salts() -> Column:
    """Aggregate: collect the group's distinct salts as ``salts``."""
    return F.collect_set("salt").alias("salts")


def salted_join(
    salted_df: DataFrame, aggregates_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join salted rows to their group aggregates on ``join_keys`` and the salt."""
    replicated_df = aggregates_df.withColumn("salt", F.explode("salts")).drop("salts")
    return salted_df.join(replicated_df, [*join_keys, "salt"], "left").drop("salt")
