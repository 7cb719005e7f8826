"""Corpus jobs over a folder of Parquet tables; each returns its full result as a table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm import (
    codes,
    decontaminate,
    divergence,
    language,
    licenses,
    lines,
    packing,
    similar,
    sketches,
    substrings,
    surrogates,
    topk,
    toxicity,
)
from tenure.llm.sampling import held_out
from tenure.llm.store import written
from tenure.operators.skew import broadcast_if_small

#: Session setting with the secret that surrogates depend on.
KEY_CONF = "tenure.surrogates.key"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, removed_lines and text of all documents, without line blocks that earlier documents have."""
    cleaned = lines.without_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "removed_lines", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, and how much of them."""
    return decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = table(spark, data_dir, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), packing.default_ranks())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_replaced and text of all documents, with personal data replaced by surrogates."""
    key = spark.conf.get(KEY_CONF, "set tenure.surrogates.key to a secret")
    return surrogates.replace_personal_data(table(spark, data_dir, "documents"), key).select("doc_id", "n_replaced", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more on three-word runs."""
    return similar.group_similar(table(spark, data_dir, "documents"), width=3, percent=90)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur more than once, as counts and a digest."""
    cleaned = substrings.without_repeated_bytes(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out third."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.learn(docs, table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score_documents(docs, model)
    predicted = (F.col("score") >= toxicity.REJECT_FROM).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"), "spans")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out third."""
    docs = table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    return language.identify(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all vectors with their errors, the errors summed by label, and a digest of the codebooks."""
    coded, books = codes.compress(table(spark, data_dir, "embeddings"))
    coded = written(coded, "vector-codes")
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    per_label = broadcast_if_small(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.array_join(F.transform("code", lambda x: F.lpad(F.hex(x), 2, "0")), "")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more on three-word runs, and the one of each that stays."""
    groups = sketches.near_duplicates(table(spark, data_dir, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
