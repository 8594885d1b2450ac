"""Distributed connected components for graphs too large to fit on one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must be materialized and have two integer columns. Each iteration repoints every
    edge to its root's root (pointer jumping), partitions the edges by node, and contracts each
    partition to star graphs. Every iteration halves the tree depth and is materialized in shared
    storage. The initial contraction partitions edges arbitrarily to handle skew: afterwards, even
    a node that had most of the edges has at most one per partition.
    """
    num_partitions = edges_df.count() // edges_per_task + 1
    stars_df = _contract_edges(
        edges_df.toDF("node", "root"), F.xxhash64("node", "root"), num_partitions
    )
    while not _has_converged(stars_df):
        parents_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        repointed_df = stars_df.join(materialize(parents_df), "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        stars_df = _contract_edges(repointed_df, F.xxhash64("node"), num_partitions)
    return stars_df


def _contract_edges(
    edges_df: DataFrame, partition_key: Column, num_partitions: int
) -> DataFrame:
    partitioned_df = edges_df.withColumn(
        "portion", F.pmod(partition_key, num_partitions)
    )
    return materialize(
        partitioned_df.groupBy("portion").applyInArrow(
            _to_star_edges, "node long, root long"
        )
    )


def _to_star_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[root[is_non_root]]})


def _has_converged(stars_df: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    endpoints_df = stars_df.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_count = F.count_if(F.col("is_root") == 0) + F.max("is_root")
    return (
        endpoints_df.groupBy("end")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
