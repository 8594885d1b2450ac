"""Distributed prefix sums for skewed data, where one key may have too many rows for a window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterledger.sources.scratch import materialize

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Return the fields of each ``row``, with the prefix sum of ``step`` as ``output_col``.

    ``df`` must have the ``order_by`` columns, a numeric ``step`` and a struct ``row``. An entry with
    a null ``row`` only contributes its step, and sorts first on ties.

    Spark splits a sort into equally sized range partitions regardless of key skew. Each partition
    is summed independently and then offset by the totals of the preceding partitions.
    """
    row, is_last = F.col("row"), F.col("is_last")
    indexed = _with_partition_position(
        df.orderBy(*order_by, row.asc_nulls_first()), "step", "row"
    )
    partition_window = Window.partitionBy("slice").orderBy("position")
    local_sums = indexed.select(
        "slice",
        "row",
        F.sum("step")
        .over(partition_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("so_far"),
        F.lead("position").over(partition_window).isNull().alias("is_last"),
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitioning.
    materialized = materialize(local_sums.filter(row.isNotNull() | is_last))
    return _add_partition_offsets(
        materialized.filter(row.isNotNull()), materialized.filter(is_last), output_col
    )


def with_preceding_null_count(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Return the fields of each ``row``, with the count of preceding null rows as ``output_col``.

    The count is derived from the row's position, so null rows are not shuffled again after the sort.
    """
    row, position = F.col("row"), F.col("position")
    indexed = _with_partition_position(df.orderBy(*order_by), "row")
    grouped = indexed.groupBy(
        "slice", "row", F.when(row.isNotNull(), position).alias("own")
    )
    materialized = materialize(
        grouped.agg(F.max(position).alias("position")).drop("own")
    )
    rank = F.row_number().over(Window.partitionBy("slice").orderBy(position))
    local_counts = materialized.filter(row.isNotNull()).withColumn(
        "so_far", position - rank
    )
    partition_totals = materialized.groupBy("slice").agg(
        (F.max(position) - F.count(row)).alias("so_far")
    )
    return _add_partition_offsets(local_counts, partition_totals, output_col)


def _with_partition_position(sorted_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` with each row's partition ID (``slice``) and 1-based ``position`` in it."""
    position = (F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1).alias(
        "position"
    )
    return sorted_df.select(F.spark_partition_id().alias("slice"), position, *columns)


def _add_partition_offsets(
    df: DataFrame, partition_totals: DataFrame, output_col: str
) -> DataFrame:
    # The global window is cheap because it sorts only one row per partition.
    offset = F.sum("so_far").over(Window.orderBy("slice")) - F.col("so_far")
    offsets = partition_totals.select("slice", offset.alias("before"))
    total = F.col("before") + F.col("so_far")
    return df.join(offsets, "slice").select("row.*", total.alias(output_col))
