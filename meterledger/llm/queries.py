"""Report queries that run each operator as ``(spark, data_dir)`` on a directory of corpus tables.

Reports cover every document and contain digests instead of text, so runs can be compared or
audited without storing a second copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterledger.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    packing,
    suffix_dedup,
    toxicity,
)
from meterledger.llm.corpus import held_out, read_table, get_tokenizer_path


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's whole-text license match, if any, and the licenses it mentions."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("digest").alias("canonical_sha256"),
        F.col("license").alias("whole_text_license"),
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, and which ones."""
    documents = _read_documents(spark, data_dir)
    matches_df = decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    metrics_df = matches_df.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.count_if("reparameterised").alias("n_reparameterised"),
        F.max("coverage").alias("coverage"),
        F.concat_ws(
            ",", F.sort_array(F.collect_list("item_id")).cast("array<string>")
        ).alias("items"),
    )
    report_df = documents.select("doc_id").join(metrics_df, "doc_id", "left")
    metric_cols = metrics_df.columns[1:]
    flagged_df = report_df.select(
        "doc_id", F.col("n_items").isNotNull().alias("contaminated"), *metric_cols
    )
    return flagged_df.fillna(0, metric_cols).fillna("", metric_cols)


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate lines dropped per document, as a count and a digest of the kept text."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    deduped_df = line_dedup.apply_bitmaps(
        documents, line_dedup.build_keep_bitmaps(documents)
    )
    kept_text = F.coalesce("document.text", F.lit(""))
    return deduped_df.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(kept_text, 256).alias("kept_sha256"),
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in packed sequences of at most 2048 tokens."""
    documents = _read_documents(spark, data_dir)
    sequences = packing.pack_documents(
        documents, get_tokenizer_path(), word_by_word=True
    )
    return packing.explode_pieces(sequences).drop("token_ids")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (5-word shingles, Jaccard >= 0.75)."""
    return jaccard_join.similarity_join(_read_documents(spark, data_dir)).members


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, using profiles from the 80% training split."""
    documents = _read_documents(spark, data_dir)
    profiles = language_id.train_language_profiles(documents.filter(~held_out()))
    predictions_df = language_id.identify_languages(documents, profiles)
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate spans (100+ bytes) removed per document and a digest of the kept bytes."""
    return suffix_dedup.remove_duplicate_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity, using a model trained without the 20% held-out labels."""
    documents = _read_documents(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored_df = toxicity.score_toxicity(
        documents, toxicity.train_toxicity(documents, train_labels)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
