"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous
stage and ``sf_dir`` is the directory containing the corpus tables. All stages except the last
preserve the input columns. Every stage accepts an empty DataFrame and passes through extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
)
from meterledger.llm.corpus import held_out, read_table, get_tokenizer_path
from meterledger.sources.scratch import materialize_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no corpus language profile."""
    return language_id.drop_unidentified(
        docs, language_id.train_language_profiles(docs.filter(~held_out()))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in the first document containing it, and recompute ``n_chars``.

    A document is dropped only if all its lines are removed. Null or empty documents are always kept.
    """
    deduplicated_df = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs)
    )
    retained_df = deduplicated_df.filter("n_dropped < n_lines").select("document.*")
    return retained_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Blank texts never count as duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens.

    Return one row per document chunk, with its token IDs and its position in the sequence.
    """
    return packing.explode_pieces(
        packing.pack_documents(docs, get_tokenizer_path(), word_by_word=True)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory.

    Once a result is materialized, its upstream intermediate data is deleted, so the directory never
    holds more than two copies of the corpus.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
