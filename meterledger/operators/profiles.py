"""K-means clustering of customers by their time-of-day usage profile."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions import hours
from meterledger.functions.columns import built_once
from meterledger.sources.scratch import materialize

HOURS_OF_DAY = range(24)

Centroids = list[list[float]]

# Precision for comparing distances and centroids; smaller differences are floating-point noise.
_DECIMALS = 12


def compute_daily_profiles(readings_df: DataFrame) -> DataFrame:
    """Return each customer's ``shares``: the fraction of positive usage in each hour of the day."""
    hour = F.pmod(hours.hour_number_at("recording_time"), F.lit(24))
    hourly_df = (
        readings_df.filter(F.col("usage_gallons") > 0)
        .groupBy("customer_id", hour.alias("hour"))
        .agg(F.sum("usage_gallons").alias("gallons"))
    )
    customers_df = hourly_df.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "gallons"))).alias(
            "by_hour"
        ),
        F.sum("gallons").alias("gallons"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour_of_day: F.zeroifnull(F.try_element_at("by_hour", hour_of_day))
        / F.col("gallons"),
    )
    return customers_df.select("customer_id", shares.alias("shares"))


def initial_centroids() -> Centroids:
    """Return four centroids with uniform usage over the night, morning, afternoon or evening."""
    return [
        [(hour // 6 == quarter) / 6 for hour in HOURS_OF_DAY] for quarter in range(4)
    ]


def cluster_profiles(
    profiles_df: DataFrame, centroids: Centroids, iterations: int = 10
) -> DataFrame:
    """Run k-means from ``centroids`` and return each customer's cluster and centroid distance.

    Fixed initial centroids keep cluster numbers comparable from month to month, unlike MLlib's
    random initialization. Each iteration is a single scan that collects only the new centroids.
    """
    profiles_df = materialize(profiles_df)
    for _ in range(iterations):
        previous_centroids = centroids
        centroids = _update_centroids(profiles_df, centroids)
        if _round_centroids(centroids) == _round_centroids(previous_centroids):
            break
    return _assign_clusters(profiles_df, centroids).drop("shares")


def _assign_clusters(profiles_df: DataFrame, centroids: Centroids) -> DataFrame:
    centroids_col = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return (
        profiles_df.withColumn("centres", centroids_col)
        .withColumn("nearest", _nearest_centroid())
        .select(
            "customer_id", "shares", "nearest.cluster_no", "nearest.centre_distance"
        )
    )


@built_once
def _nearest_centroid() -> Column:
    def build_distance_struct(centroid: Column, cluster_no: Column) -> Column:
        squared_diffs = F.zip_with(
            "shares", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(
            F.rint(distance * 10.0**_DECIMALS).alias("rank"),
            cluster_no.alias("cluster_no"),
            distance.alias("centre_distance"),
        )

    return F.array_min(F.transform("centres", build_distance_struct))


def _update_centroids(profiles_df: DataFrame, centroids: Centroids) -> Centroids:
    """Recompute each centroid as the mean of its profiles; empty clusters keep their centroid."""
    mean_shares = F.array(*(F.expr(f"avg(shares[{hour}])") for hour in HOURS_OF_DAY))
    cluster_means = dict(
        _assign_clusters(profiles_df, centroids)
        .groupBy("cluster_no")
        .agg(mean_shares)
        .collect()
    )
    return [
        cluster_means.get(cluster_no, centroid)
        for cluster_no, centroid in enumerate(centroids)
    ]


def _round_centroids(centroids: Centroids) -> Centroids:
    return [[round(share, _DECIMALS) for share in centroid] for centroid in centroids]
