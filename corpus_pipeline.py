"""Clean a corpus and pack it into training sequences, one stage after another.

Each stage takes (spark, docs, folder) and reads the documents its predecessor kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from leadlens.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't count as toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = toxicity.toxicity(spark, docs, labels).where(F.col("score") >= toxicity.TOXIC).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    kept = near_duplicates.near_duplicates(spark, docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = decontamination.contaminated(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mask."""
    found = secret_scan.find_secrets(docs.select("text", F.struct("*").alias("row")))  # keeps columns of any name apart
    text = secret_scan.masked(F.col("text"), F.array_sort(F.concat("base", "added")))
    return found.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents' places in sequences of 2048 tokens."""
    return packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
