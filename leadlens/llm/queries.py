"""Whole-table jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import decontamination, language_id, licences, near_duplicates, nearest, packing, personal_data, repeated_passages, secret_scan, toxicity, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = toxicity.toxicity(spark, docs, labels.where(_fold(4) != 2))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return packing.pack(spark, _table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    left = repeated_passages.without_repeats(spark, _table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its near duplicates."""
    return near_duplicates.near_duplicates(spark, _table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = secret_scan.joined(F.array_sort(F.concat("base", "added")))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(secret_scan.joined(F.col("base")), 256).alias("base_sha256"), spans.alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also re-parameterised ones."""
    return decontamination.contaminated(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(spark, vectors.where("vec_id % 100 = 0"), vectors)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with their families."""
    return licences.find_licences(spark, _table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify(spark, docs, docs.where(_fold(3) != 1))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    found = personal_data.find_personal_data(spark, _table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    of_kind = lambda kind: F.array_sort(F.filter(F.concat("base", "added"), lambda s: s["kind"] == kind))
    ordered = F.concat(*map(of_kind, personal_data.KINDS + personal_data.FURTHER_KINDS))
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(secret_scan.joined(F.col("base")), 256).alias("base_sha256"), secret_scan.joined(ordered).alias("spans"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every vector."""
    return whitening.whiten(spark, _table(spark, folder, "embeddings"))
