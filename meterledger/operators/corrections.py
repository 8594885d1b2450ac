"""Retroactive corrections that replace a reading's gallons or withdraw the reading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions import gallons, salting
from meterledger.operators import usage


def decisions(corrections_df: DataFrame) -> DataFrame:
    """Return the latest valid correction per record id. The result is also a corrections table."""
    latest_df = (
        corrections_df.filter(_is_valid_correction())
        .groupBy("record_id")
        .agg(_latest_correction())
    )
    new_gallons = F.col("latest.new_gallons")
    return latest_df.select(
        "record_id",
        "latest.issued_at",
        "latest.correction_id",
        new_gallons.alias("usage_gallons"),
        F.when(new_gallons.isNull(), "withdraw")
        .otherwise("replace")
        .alias("action_type"),
    )


def apply_decisions(
    readings_df: DataFrame, decisions_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply corrected amounts to the readings and attach each correction as ``decision``.

    A reading is flagged ``withdrawn``, ``amended`` or neither. An inner join drops readings that
    have no correction.
    """
    decision = F.struct(*decisions_df.drop("record_id").columns).alias("decision")
    corrected_gallons = F.coalesce("decision.usage_gallons", "usage_gallons")
    return readings_df.join(
        decisions_df.select("record_id", decision), "record_id", how
    ).withColumns(
        {
            "withdrawn": F.col("decision.action_type").eqNullSafe("withdraw"),
            "amended": corrected_gallons != F.col("usage_gallons"),
            "usage_gallons": corrected_gallons,
        }
    )


def compute_correction_outcomes(
    corrections_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Return each correction's outcome and, if applied, the affected bill and change in gallons."""
    salted_df = salting.with_salt(corrections_df, "correction_id")
    latest_df = (
        salted_df.filter(_is_valid_correction())
        .groupBy("record_id")
        .agg(_latest_correction(), salting.collect_salts())
    )
    change_gallons = gallons.add(
        F.coalesce("latest.new_gallons", F.lit(0.0)), -F.col("usage_gallons")
    )
    applied_df = latest_df.join(
        usage.with_usage_month(readings_df), "record_id"
    ).select(
        "record_id",
        "salts",
        F.col("latest.correction_id").alias("winner_id"),
        F.struct(
            "customer_id", "usage_month", change_gallons.alias("change_gallons")
        ).alias("effect"),
    )
    is_applied = F.col("correction_id") == F.col("winner_id")
    outcome = (
        F.when(~_is_valid_correction(), "unusable")
        .when(F.isnull("winner_id"), "unmatched")
        .when(is_applied, "applied")
        .otherwise("superseded")
    )
    return (
        salting.salted_join(salted_df, applied_df, ["record_id"])
        .withColumn("effect", F.when(is_applied, F.col("effect")))
        .select("correction_id", outcome.alias("outcome"), "effect.*")
    )


def _is_valid_correction() -> Column:
    action = F.col("action_type")
    is_valid_replacement = action.eqNullSafe("replace") & gallons.is_finite(
        "usage_gallons"
    )
    return action.eqNullSafe("withdraw") | is_valid_replacement


def _latest_correction() -> Column:
    """Aggregate to the latest correction. A null ``issued_at`` sorts first; ids break ties."""
    new_gallons = F.when(F.col("action_type") == "replace", F.col("usage_gallons"))
    sort_key = F.struct("issued_at", "correction_id", new_gallons.alias("new_gallons"))
    return F.max(sort_key).alias("latest")
