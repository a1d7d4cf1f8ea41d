"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; its result is
written as Parquet and read back as the next one's documents. All but the last keep the
columns of documents and drop rows:

1. language: documents without a clear language go;
2. exact dedup: of equal texts, the one with the most characters stays;
3. near-duplicate groups: one document of each group of similar texts stays;
4. benchmark decontamination: documents that contain a benchmark item go;
5. packing: what is left is tokenized and placed in sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ambulytics.llm.decontaminate import drop_contaminated
from ambulytics.llm.exact_dedup import drop_equal_texts
from ambulytics.llm.jaccard_join import drop_similar_texts
from ambulytics.llm.language import drop_unidentified
from ambulytics.llm.packing import pack_documents
from ambulytics.llm.tables import read_table, saved


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is certain enough."""
    return drop_unidentified(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_equal_texts(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_similar_texts(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no item of the folder's benchmark table is found."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("exact dedup", keep_distinct_texts),
    ("near-duplicate groups", keep_one_of_similar_texts),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
