"""Removing lines that an earlier document already holds, with built-in functions only.

A line's key is the line without ASCII white space at its ends and with A-Z in lower case. A key
of at least ``min_length`` characters stays only in the smallest ``doc_id`` that holds it, there
as often as it occurs. The decision is taken on 128-bit hashes, so no text is sorted, and it is
returned as a run-length encoded bitmap per document.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterledger.llm.corpus import (
    ROW_KEY,
    get_shuffle_partitions,
    text_hash,
    select_id_and_text,
    text_or_empty,
)
from meterledger.sources.scratch import materialize

MIN_LENGTH = 10


def build_keep_bitmaps(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Per document: ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and the bitmap ``keep``.

    ``keep`` lists the runs of set bits as (``start``, ``length``), counting lines from 0.

    A null or empty text is one empty line. Rows that share a ``doc_id`` count as one document and
    take no line from each other; each of their distinct texts has its own bitmap. A row without
    ``doc_id`` has none and takes no line from anyone. An empty table gives an empty result.
    """
    known = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
    split = known.select(
        "doc_id", text_hash(), _split_lines(F.col("text")).alias("lines")
    )
    # A range partitioner reads its input twice, so the texts are hashed once beforehand.
    hashed = materialize(
        split.select(
            *ROW_KEY,
            F.size("lines").alias("n_lines"),
            _hashes(min_length).alias("keys"),
        )
    )
    repeats = _find_duplicate_lines(hashed.select(*ROW_KEY, F.inline("keys")))
    lost = repeats.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("position")).alias("dropped")
    )
    dropped = F.coalesce("dropped", F.array().cast("array<int>"))
    sizes = hashed.groupBy(*ROW_KEY).agg(F.max("n_lines").alias("n_lines"))
    return sizes.join(lost, ROW_KEY, "left").select(
        *ROW_KEY,
        "n_lines",
        F.size(dropped).alias("n_dropped"),
        _kept_line_runs(dropped, F.col("n_lines")).alias("keep"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Per row: ``document``, the whole row with its text cut down, ``n_lines`` and ``n_dropped``.

    A row that loses no line is returned as it is, even if its text or its ``doc_id`` is null. One
    that loses all lines keeps the empty text.
    """
    rows = documents.select(F.struct("*").alias("document"), "doc_id", text_hash())
    text = F.col("document.text")
    joined = rows.join(bitmaps, ROW_KEY, "left").withColumn("text", text)
    split = joined.withColumn("lines", _split_lines(text_or_empty()))
    runs = F.transform("keep", lambda run: F.slice("lines", run.start + 1, run.length))
    kept = F.when(
        F.col("n_dropped") > 0, F.array_join(F.flatten(runs), "\n")
    ).otherwise(text)
    return split.select(
        F.col("document").withField("text", kept).alias("document"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_duplicate_lines(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """The same rows and columns, with the repeated lines taken out of ``text``."""
    return apply_bitmaps(documents, build_keep_bitmaps(documents, min_length)).select(
        "document.*"
    )


def _split_lines(text: Column) -> Column:
    # The generator keeps the optimizer from moving the split into a loop over the lines.
    return F.explode(F.array(F.split(text, "\n")))


def _hashes(min_length: int) -> Column:
    def hashed(key: Column, position: Column) -> Column:
        halves = F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
        return F.when(
            F.length(key) >= min_length, F.struct(position.alias("position"), *halves)
        )

    stripped = F.transform("lines", lambda line: F.btrim(line, F.lit(whitespace)))
    return F.array_compact(F.transform(F.transform(stripped, _ascii_lower), hashed))


def _ascii_lower(line: Column) -> Column:
    is_ascii = F.octet_length(line) == F.length(line)
    by_table = F.translate(line, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(line)).otherwise(by_table)


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """The lines whose key is in a smaller ``doc_id`` too.

    A key's occurrences first compete within slices of the documents, and only each slice's winner
    goes on. So a line on every page of a site is spread over as many tasks as there are.
    """
    sliced = lines.withColumn(
        "slice", F.pmod(F.hash("doc_id"), F.lit(get_shuffle_partitions(lines)))
    )
    heats = _mark_first_occurrence(sliced, "high", "low", "slice")
    finals = _mark_first_occurrence(heats.filter("is_first"), "high", "low")
    return heats.filter("NOT is_first").unionByName(finals.filter("NOT is_first"))


def _mark_first_occurrence(lines: DataFrame, *key: str) -> DataFrame:
    ordered = lines.repartitionByRange(*key).sortWithinPartitions(
        *key, "doc_id", "position"
    )
    so_far = Window.partitionBy(*key).orderBy("doc_id", "position")
    first = F.first("doc_id").over(
        so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ordered.withColumn("is_first", F.col("doc_id") == first)


def _kept_line_runs(dropped: Column, n_lines: Column) -> Column:
    gaps = F.zip_with(
        F.array_prepend(dropped, -1),
        F.array_append(dropped, n_lines),
        lambda last, following: F.struct(
            (last + 1).alias("start"), (following - last - 1).alias("length")
        ),
    )
    return F.filter(gaps, lambda run: run.length > 0)
