"""Test the corpus reports and pipeline on realistic and empty corpora."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterledger.llm import queries, queries_sql
from meterledger.llm.__main__ import REPORTS, main
from meterledger.sources.scratch import materialize
from tests.compare import assert_matches_sql
from tests.llm.samples import CONFLICTING_COLUMNS, corpus, generate_text
from tests.samples import collect_sorted_tuples


@pytest.mark.parametrize("name", ["line_dedup_report", "near_copy_report"])
def test_report_matches_reference_sql(spark, sample_archive, name):
    result_df = getattr(queries, name)(spark, sample_archive)
    assert_matches_sql(result_df, getattr(queries_sql, name.upper()), sample_archive)


def test_identifies_language_of_held_out_documents(spark, sample_archive, tmp_path):
    main(
        ["language_report", f"--corpus={sample_archive}", f"--output={tmp_path}/found"],
        spark,
    )
    labeled_df = spark.read.parquet(f"{sample_archive}/documents.parquet")
    predictions_df = (
        spark.read.parquet(f"{tmp_path}/found")
        .filter("held_out")
        .join(labeled_df, "doc_id")
    )
    pairs = collect_sorted_tuples(predictions_df, "lang", "lang_pred")
    assert sum(lang == predicted for lang, predicted in pairs) >= 0.97 * len(pairs) > 20


@pytest.mark.parametrize("query", [*REPORTS.values(), corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, sample_archive, tmp_path, query):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_archive}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_and_empty_text(spark, sample_archive, name, stage):
    rows = [(1, None), (1, None), (2, ""), (None, None)]
    documents_df = corpus(spark, rows).withColumn("lang", F.lit("la"))
    output_rows = stage(spark, documents_df, sample_archive).collect()
    assert len(output_rows) == (0 if name == "language_id" else len(rows))


def test_pipeline_cleans_up_intermediate_results(spark, sample_archive):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    pieces_df = corpus_pipeline.run(spark, sample_archive)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    sizes_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length"), F.expr("max(offset + length)")
    )
    sizes = collect_sorted_tuples(sizes_df)
    assert sizes and all(total == end <= 2048 for _, total, end in sizes)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(18)
    first, second, third, benchmark_text, footer = (
        generate_text(rng, count) for count in (90, 90, 90, 20, 8)
    )
    texts = [
        f"{first}\n{footer}",
        None,
        "1 2 3",
        f"{second}\n{footer}",
        f"{first} lami",
    ]
    texts += [f"{third} {benchmark_text}", texts[0]]
    columns = {
        "doc_id": range(7),
        "text": texts,
        "lang": [None] + ["la"] * 6,
        "n_chars": [0] * 7,
    }
    documents_df = spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, ["x"] * 7))
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    results = [documents_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(df.dtypes == documents_df.dtypes for df in results[:-1])
    assert [
        [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for df in results[1:]
    ] == [
        [0, 3, 4, 5, 6],
        [0, 3, 4, 5],
        [0, 3, 5],
        [0, 3],
        [0, 3],
    ]
    assert collect_sorted_tuples(results[-2], "doc_id", "text", "n_chars")[1] == (
        3,
        second,
        len(second),
    )
