"""Helpers for Spark sessions, temporary SQL settings and caching."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def open_session(
    app_name: str = "meterledger",
    master: str | None = None,
    log_level: str = "WARN",
    shuffle_partitions: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests.

    If ``master`` is omitted, ``spark-submit`` determines it. The library works with any classic
    session, but not with Spark Connect, which does not expose the Hadoop FileSystem API.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", shuffle_partitions)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_single_row_df(
    spark: SparkSession, values: Sequence[object], schema: StructType
) -> DataFrame:
    """Create a single-row DataFrame without the Python worker that ``createDataFrame`` starts."""
    pairs = zip(values, schema, strict=True)
    columns = [
        F.lit(value).cast(field.dataType).alias(field.name) for value, field in pairs
    ]
    return spark.range(0, 1, 1, 1).select(columns)


@contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit.

    Settings are session-scoped, so jobs on separate threads each need their own ``newSession()``.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def enable_runtime_filters(
    spark: SparkSession, num_keys: int
) -> AbstractContextManager[None]:
    """Return a context manager that enables runtime Bloom filters sized for ``num_keys`` join keys.

    The filter drops most non-matching rows before the shuffle. Spark injects it only if the keys
    come from a filtered scan. It also caps the filter size, so a very large key count only lets
    more false positives through to the join.
    """
    conf_prefix = "spark.sql.optimizer.runtime.bloomFilter"
    settings = {
        f"{conf_prefix}.applicationSideScanSizeThreshold": "0",
        f"{conf_prefix}.creationSideThreshold": "1g",
        f"{conf_prefix}.expectedNumItems": str(num_keys + 1),
        f"{conf_prefix}.numBits": str(16 * (num_keys + 1)),
    }
    return using(spark, settings)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is kept, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
