"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcube.llm import (line_dedup, mixing, packing, passage_dedup, pii, quality_model, quality_rules, simhash_dedup,
                          url_filter, vector_dedup)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("formatted", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(places("formatted"), 256).alias("base_sha256"), places("spans").alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 1024."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings, by cosine within a label."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a quarter of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return quality_model.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), held_out)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document should occur in the target mix, and how often it does."""
    return (mixing.mix_documents(_table(spark, folder, "documents"))
            .select("document.doc_id", "document.source", "document.lang", "topic", "tokens", "rate", "copies", "sampled"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    judged = quality_rules.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("document.doc_id", *[f"stats.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept", "rejected_by")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page may be used, by rules and a block list of hosts."""
    return url_filter.judge_pages(_table(spark, folder, "pages"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents, by SimHash fingerprints."""
    classes = simhash_dedup.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return line_dedup.remove_boilerplate(_table(spark, folder, "documents"))


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur more than once."""
    left = passage_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
