"""Training-data jobs over the tables of one folder: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm import (
    clustering, divergence, embeddings, exact_dedup, language, mixing, nearest, packing, repeated_lines, scoring,
    shards, simhash, toxicity,
)
from marketflow.llm.common import in_split
from marketflow.sources.tables import read_table
from marketflow.workspace import new_work_dir


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents equal to it stays."""
    marked = exact_dedup.mark_copies(spark, read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_copies(spark, read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of every document, and when; sorted by first use, unused ones last."""
    mixed = mixing.mix(spark, read_table(spark, data_dir, "documents"))
    first = F.get("moments", F.lit(0)).asc_nulls_last()
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "moments").orderBy(first, "doc_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack(spark, read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_split("doc_id", 4, 2)
    filters = language.learn(spark, docs, ~held_out)
    found = language.identify(docs, filters, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language model scores of every document; a seventh of them is held out of learning."""
    held_out = in_split("doc_id", 7, 2)
    found = scoring.score_documents(spark, read_table(spark, data_dir, "documents"), ~held_out)
    return found.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of nearly equal vectors with the same label."""
    return embeddings.near_vectors(spark, read_table(spark, data_dir, "embeddings"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' tokens as shuffled binary shards; where each document's tokens lie."""
    return shards.write_shards(spark, read_table(spark, data_dir, "documents"), new_work_dir(spark, "shards"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is toxic; a fifth of the labels is held out of learning."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_split("doc_id", 5, 0)
    judge = toxicity.learn(spark, docs, read_table(spark, data_dir, "labels"), ~held_out)
    return toxicity.judge_documents(docs, judge).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    cleaned = repeated_lines.without_repeated_lines(spark, read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed", "n_lines")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth identifier."""
    return nearest.nearest_vectors(spark, read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, and how tight and where it is."""
    return clustering.cluster_vectors(spark, read_table(spark, data_dir, "embeddings"))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in word use, and by which terms."""
    return divergence.source_divergence(spark, read_table(spark, data_dir, "documents"))
