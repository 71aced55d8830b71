"""The operators applied to whole tables: each job takes a session and the
folder that holds the tables, and returns one row per document, page, vector or
piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tacfreq.llm import (
    bpe,
    language,
    ngrams,
    packing,
    pages,
    phrases,
    quality,
    repeats,
    simhash,
    tokencounts,
    toxicity,
    vectors,
)
from tacfreq.storage import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _split(parts: int) -> Column:
    """The part of a document, 0 to ``parts - 1``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    held_out = _split(3) == 1
    filters = language.train(docs.where(~held_out))
    found = language.language(F.col("text"), filters).alias("found")
    return docs.select("doc_id", held_out.alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one has, and what is left."""
    return repeats.repeat_digests(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of every document and whether the quality rules keep it."""
    return quality.judged(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document, or piece of a long one, lies in the sequences."""
    pieces = stored(packing.token_pieces(_table(spark, folder, "documents")), "pieces")
    return packing.packed(pieces, ["doc_id", "piece"])


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, learned from six sevenths."""
    docs = _table(spark, folder, "documents")
    held_out = _split(7) == 2
    model = ngrams.WordPairModel(docs.where(~held_out))
    return ngrams.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _split(5) == 0
    model = toxicity.train(toxicity.training_rows(docs, labels.where(~held_out)), docs)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = _table(spark, folder, "pages").select("page_id", "url", pages.extracted(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    trip = bpe.round_trip(F.col("text")).alias("trip")
    return _table(spark, folder, "documents").select("doc_id", trip).select("doc_id", "trip.*")


def vector_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The links of every vector and its group of near duplicates."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of every language of the documents."""
    return phrases.collocations(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """How many tokens every document has, and whether more than ``limit``."""
    counts = tokencounts.token_counts(_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
