"""From raw documents to packed training sequences.

Low quality and toxic documents go, one document of each group of near
duplicates stays, passages that an earlier document has are cut, and what is
left is tokenized and packed. Every stage works on all that the one before
kept; its result is written to the shared folder and read back, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tacfreq.llm import packing, quality, repeats, simhash, toxicity
from tacfreq.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.kept_documents(docs)


def harmless_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that a model of the labelled ones does not find toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train(toxicity.training_rows(docs, labels), docs)
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the passages that an earlier one has."""
    return repeats.without_repeats(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents with their places in the sequences."""
    return packing.packed(stored(packing.token_pieces(docs, keep_ids=True), "pieces"), ["doc_id", "piece"])


STAGES = [
    ("quality_rules", good_documents),
    ("toxicity", harmless_documents),
    ("near_duplicates", different_documents),
    ("repeated_passages", fresh_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents in ``folder`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
