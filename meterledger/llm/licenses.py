"""Detect licences by the digest of their canonical text, using only built-in Spark functions.

Canonicalisation removes the differences between equivalent copies of a licence: case, punctuation,
layout, comment markers, list numbers, copyright lines and regional spellings. Any other change
produces a different digest, so a licence with an added clause does not match the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterledger.llm.corpus import select_id_and_text, text_or_empty
from meterledger.llm.license_catalog import build_license_catalog

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    " & ": " and ",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

# Require more than the word "copyright": a wrapped licence line can start with "copyright notice".
_COPYRIGHT_PATTERN = r"(?:copyright:?\h*+(?:\(c\)|[©\d<\[])|©|\(c\)\h*+\d{4})[^\n]*+"
_RIGHTS_RESERVED_PATTERN = r"(?:\n[^\p{L}\n]*+all rights reserved)?"
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}[.)]|[a-z]\))\h"
_LINE_PREFIX_PATTERN = rf"(?md)^[\h#*/;%!<>-]*+(?:{_COPYRIGHT_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_NUMBER_PATTERN})"
_PUNCTUATION_PATTERN = r"[^\p{L}\p{N}\n]+"


def compute_license_digests(license_texts: DataFrame) -> DataFrame:
    """Return ``digest`` and ``license`` for a table of ``license`` and ``text``, e.g. the SPDX list.

    Rows with a null ``license`` or an empty canonical text are dropped.
    """
    canonical = license_texts.select(
        "license", _canonicalize(text_or_empty()).alias("text")
    )
    valid = canonical.filter(
        F.col("license").isNotNull() & F.col("text").rlike("[^\n]")
    )
    return valid.select(
        _canonical_digest(F.col("text")).alias("digest"), "license"
    ).distinct()


def scan_licenses(documents: DataFrame, digests: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``license`` and ``licenses`` for each document.

    ``digest`` is the SHA-256 of the full canonical text. ``license`` is the licence with that
    digest (the first in sort order if several match), or null. Since most documents only mention a
    licence, each paragraph and line is also looked up; ``licenses`` is a sorted list of all matches.

    The built-in catalog has a fixed size and is broadcast. For custom ``digests``, Spark picks the
    join strategy by size. Only digests are shuffled: one per document and one per match.

    A null text is treated as empty and has no licence. Rows with the same ``doc_id`` (including
    null) and canonical text are deduplicated. Empty input produces an empty result.
    """
    if digests is None:
        digests = F.broadcast(
            compute_license_digests(build_license_catalog(documents.sparkSession))
        )
    canonical = select_id_and_text(documents).select(
        "doc_id", _canonicalize(F.col("text")).alias("text")
    )
    paragraphs = F.filter(
        F.split("text", "\n\n"), lambda paragraph: paragraph != F.col("text")
    )
    segments = F.concat(F.array("text"), paragraphs, F.split("text", "\n"))
    hashed = canonical.select(
        "doc_id", F.transform(segments, _canonical_digest).alias("parts")
    )
    joined = hashed.select(
        "doc_id",
        F.col("parts")[0].alias("entire"),
        F.explode_outer("parts").alias("digest"),
    ).join(digests.select("digest", "license"), "digest", "left")
    is_full_text = F.col("digest") == F.col("entire")
    return (
        joined.filter(is_full_text | F.col("license").isNotNull())
        .groupBy("doc_id", "entire")
        .agg(
            F.array_min(F.collect_set(F.when(is_full_text, F.col("license")))).alias(
                "license"
            ),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
        .withColumnRenamed("entire", "digest")
    )


def _canonicalize(text: Column) -> Column:
    """Normalise text to its significant letters and digits, preserving line breaks."""
    text = F.regexp_replace(F.lower(text), _LINE_PREFIX_PATTERN, "")
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    return F.regexp_replace(text, _PUNCTUATION_PATTERN, "")


def _canonical_digest(canonical: Column) -> Column:
    return F.sha2(F.replace(canonical, F.lit("\n"), F.lit("")), 256)
