"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``documents``; the last returns packed pieces with their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcube.llm.common import staged
from tillcube.llm.line_dedup import remove_boilerplate
from tillcube.llm.mixing import mix_documents
from tillcube.llm.packing import pack_documents
from tillcube.llm.quality_rules import judge_documents
from tillcube.llm.simhash_dedup import keep_one_of_each


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_documents(docs, labels).filter("kept").select("document.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many sites share."""
    return remove_boilerplate(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample of the documents with the target shares of sources, languages and topics; scarce ones repeat."""
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mix_documents(docs).filter("sampled").select("document", copies).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 1024."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality rules", drop_bad_documents),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
