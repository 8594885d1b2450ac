"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Count shingle frequencies over the corpus and take each document's rarest shingles as its prefix
   (see :mod:`meterledger.llm.prefixes`). Deduplicate identical sets to one representative.
2. For each prefix shingle, select the most typical document containing it as the pivot (``hub``),
   and assign every document to the pivots of its prefix. Any similar pair then shares a pivot, and
   a document is shuffled once per pivot instead of once per shingle or candidate.
3. Split each pivot's documents into bounded-size blocks that all include the pivot, and self-join
   each block. This connects most of a large cluster in linear time.
4. Join the documents still outside a pivot's largest component against all of its blocks, one tile
   per task, so that no edge that would change a cluster is missed.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.functions.salting import salted_join, collect_salts, with_salt
from meterledger.llm import prefixes
from meterledger.llm.arrays import iter_group_batches
from meterledger.llm.components import connected_components
from meterledger.llm.shards import ShardedCorpus
from meterledger.sources.scratch import materialize_with_cleanup, materialize

_BYTES_PER_WORD = 6
_ROWS_PER_CALL = 128

# For block sizing, a document takes one slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 2048


@dataclass(frozen=True)
class NearDuplicates:
    """The result of :func:`similarity_join`.

    ``members`` has one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum
    id in its connected component) and ``representative_id`` (the minimum id with an identical
    shingle set). ``links`` holds verified pairs of representatives (``left_id``, ``right_id``,
    ``similarity``): enough to connect each component, or all similar pairs if ``every_link`` is set.
    """

    members: DataFrame
    links: DataFrame


def similarity_join(
    documents: DataFrame,
    words: int = 5,
    percent: int = 75,
    shard_bytes: int = 4 << 20,
    block_size: int = 256,
    every_link: bool = False,
) -> NearDuplicates:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is a sequence of ``words``
    tokens, or the whole text if it is shorter, and is identified by a 64-bit hash. ``every_link``
    does not change the components, but its cost is quadratic in the cluster size.

    Null and blank texts have no shingles and are never linked. Rows with a null ``doc_id`` are
    dropped, and the minimum text is used for a duplicate id. Empty input produces empty results.
    """
    if words < 1 or not 1 <= percent <= 100:
        raise ValueError("words must be positive and percent between 1 and 100")
    profiles = materialize(
        ShardedCorpus(documents, shard_bytes).map_with_frequencies(
            lambda shard: prefixes.build_shingle_sets(shard, words)[0],
            _BYTES_PER_WORD,
            partial(prefixes.profiles, words=words, percent=percent),
            prefixes.PROFILE_SCHEMA,
        )
    )
    shingle_sets = materialize(_deduplicate_shingle_sets(profiles))
    assignments = materialize(_assign_blocks(shingle_sets, percent, block_size))
    tiles = (
        _build_block_pair_tiles(assignments)
        if every_link
        else _blocks_with_pivot(assignments)
    )
    links = materialize(_join_tiles(tiles, shingle_sets, percent, every_link))
    roots = connected_components(links.drop("similarity"))
    if (
        not every_link
        and (tiles := _build_unresolved_tiles(assignments, roots, block_size))
        is not None
    ):
        links = links.unionByName(
            materialize(_join_tiles(tiles, shingle_sets, percent))
        )
        roots = connected_components(links.drop("similarity"))
    return NearDuplicates(
        _build_members(profiles, shingle_sets, roots), links.distinct()
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep only the minimum ``doc_id`` of each near-duplicate cluster, preserving the schema.

    Rows with a null ``doc_id`` are kept. Rows with the same id are kept or dropped together.
    """

    def find_duplicate_ids() -> DataFrame:
        members = similarity_join(documents, words, percent).members
        return members.filter("component_id < doc_id").select("doc_id")

    duplicate_ids = materialize_with_cleanup(find_duplicate_ids)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _deduplicate_shingle_sets(profiles: DataFrame) -> DataFrame:
    value_columns = [
        name for name in profiles.columns if name not in ("doc_id", "digest")
    ]
    return (
        profiles.filter("reach > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(name).alias(name) for name in value_columns),
        )
    )


def _assign_blocks(shingle_sets: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Assign documents to pivots (``hub``), with a ``block`` index and the number of ``blocks``."""
    postings = shingle_sets.select(
        "doc_id",
        "n_shingles",
        "commonness",
        F.size("shared").cast("long").alias("n_shared"),
        F.posexplode(F.slice("shared", 1, F.col("reach").cast("int"))).alias(
            "place", "shingle"
        ),
    )
    pivots = postings.groupBy("shingle").agg(
        F.max_by("doc_id", F.struct("commonness", "doc_id")).alias("hub"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("holders"),
    )
    # Positional filter: if this is a pair's first common shingle, the suffix from here bounds the overlap.
    max_overlap = F.col("n_shared") - F.col("place")
    can_meet_threshold = 100 * max_overlap >= percent * (
        F.col("n_shingles") + F.col("smallest") - max_overlap
    )
    weight = F.ceil(F.col("n_shared") / _SHINGLES_PER_SLOT).alias("weight")
    candidate_postings = postings.join(
        materialize(pivots.filter("holders > 1")), "shingle"
    ).filter(can_meet_threshold)
    candidates = with_salt(
        candidate_postings.select("hub", "doc_id", weight).distinct(), "doc_id"
    )
    pivot_stats = candidates.groupBy("hub").agg(
        F.count("*").alias("guests"),
        F.ceil(F.sum("weight") / block_size).alias("blocks"),
        collect_salts(),
    )
    assignments = (
        salted_join(candidates, pivot_stats, ["hub"])
        .filter("guests > 1")
        .drop("guests")
    )
    return assignments.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))


def _blocks_with_pivot(assignments: DataFrame) -> DataFrame:
    """Build one tile per block, adding the pivot per block so no row has to list all the blocks."""
    blocks = assignments.filter("blocks > 1").select("hub", "block").distinct()
    pivot_rows = blocks.withColumn("doc_id", F.col("hub"))
    return pivot_rows.unionByName(assignments.select(pivot_rows.columns)).select(
        F.xxhash64("hub", "block").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("component"),
        F.lit(True).alias("probes"),
        F.lit(True).alias("indexed"),
    )


def _build_unresolved_tiles(
    assignments: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame | None:
    """Build tiles for the documents outside the largest component of each multi-block pivot.

    Each batch (``party``) of them is paired with every block. Return None if there are none.
    """
    candidates = _with_root(
        assignments.filter("blocks > 1"), roots, "doc_id", "component"
    )
    component_weights = candidates.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    pivot_stats = component_weights.groupBy("hub").agg(
        F.max_by("component", F.struct("weight", "component")).alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_size).alias("parties"),
    )
    unresolved_pivots = materialize(pivot_stats.filter("parties > 0"))
    if unresolved_pivots.isEmpty():
        return None
    candidates = candidates.join(unresolved_pivots, "hub")
    probes = (
        candidates.filter("component != main")
        .withColumn("party", F.pmod(F.hash("doc_id"), "parties"))
        .withColumn("block", F.explode(_index_range("blocks")))
    )
    indexed = candidates.withColumn("party", F.explode(_index_range("parties")))
    return _build_tiles(probes, indexed)


def _build_block_pair_tiles(assignments: DataFrame) -> DataFrame:
    candidates = assignments.withColumns(
        {"component": F.col("doc_id"), "party": F.col("block")}
    )
    probes = candidates.withColumn(
        "block", F.explode(F.sequence("party", F.col("blocks") - 1))
    )
    indexed = candidates.withColumn(
        "party", F.explode(F.sequence(F.lit(0).cast("long"), "block"))
    )
    return _build_tiles(probes, indexed)


def _build_tiles(probes: DataFrame, indexed: DataFrame) -> DataFrame:
    combined = probes.withColumn("probes", F.lit(True)).unionByName(
        indexed.withColumn("probes", F.lit(False))
    )
    tile = F.xxhash64("hub", "block", "party").alias("tile")
    return combined.select(
        tile, "doc_id", "component", "probes", (~F.col("probes")).alias("indexed")
    )


def _join_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, percent: int, every_link: bool = False
) -> DataFrame:
    tiles_with_shingles = tiles.join(shingle_sets.drop("digest"), "doc_id")
    return (
        tiles_with_shingles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: (
                prefixes.join_tile(batch, percent, every_link)
                for batch in iter_group_batches(batches, "tile", _ROWS_PER_CALL)
            ),
            prefixes.LINK_SCHEMA,
        )
    )


def _build_members(
    profiles: DataFrame, shingle_sets: DataFrame, roots: DataFrame
) -> DataFrame:
    representatives = shingle_sets.select(
        "digest", F.col("doc_id").alias("representative_id")
    )
    components = _with_root(representatives, roots, "representative_id", "component_id")
    columns = ["doc_id", "n_shingles", "component_id", "representative_id"]
    singletons = profiles.filter("reach = 0").select(
        "doc_id", "n_shingles", "doc_id", "doc_id"
    )
    return (
        profiles.filter("reach > 0")
        .join(components, "digest")
        .select(columns)
        .union(singletons)
    )


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    joined = df.join(roots.toDF(node_col, root_col), node_col, "left")
    return joined.withColumn(root_col, F.coalesce(root_col, node_col))


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)
