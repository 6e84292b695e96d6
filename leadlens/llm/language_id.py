"""Identify languages with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes; their
maxima feed a softmax.  The network is trained in numpy and applied to every window of
every text; a text's answer is the mean over its windows.  It learns from at most
``TEXTS`` distinct texts of each language, and from equally many windows of each, so
neither copies nor frequent languages crowd out a rare one.  Null texts and texts
without a letter are ``und`` with score 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.text_arrays import bounded, flat_text

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 12
TEXTS, TRAINING_WINDOWS = 500, 2000  # of each language in the labelled sample
Tables = list[np.ndarray]


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zero-padded windows of all rows, and the row of each."""
    sizes = np.diff(offsets)
    n = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), n)
    first = np.cumsum(n) - n
    out = np.zeros(int(n.sum()) * WINDOW, np.uint8)
    at = np.arange(len(data)) - np.repeat(offsets[:-1] - first * WINDOW, sizes)
    out[at] = data
    return out.reshape(-1, WINDOW), row


def _pooled(x: np.ndarray, tables: Tables) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of each filter in each window, and where it was."""
    values, places = [], []
    for width, table in zip(WIDTHS, tables, strict=True):
        total = sum(table[k][x[:, k : WINDOW - width + 1 + k]] for k in range(width))
        at = total.argmax(1)
        places.append(at)
        values.append(np.take_along_axis(total, at[:, None], 1)[:, 0])
    return np.concatenate(values, 1), np.concatenate(places, 1)


def _chances(pooled: np.ndarray, weights: np.ndarray) -> np.ndarray:
    z = np.maximum(pooled, 0) @ weights[:-1] + weights[-1]
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def train(x: np.ndarray, y: np.ndarray, classes: int, epochs: int = 12) -> tuple[Tables, np.ndarray]:
    """Fit filters (one response per byte value and place) and softmax weights by Adagrad."""
    rng = np.random.default_rng(7)
    tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, classes)).astype(np.float32)
    squares = [np.full_like(t, 1e-3) for t in (*tables, weights)]
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
            pooled, places = _pooled(x[part], tables)
            error = _chances(pooled, weights)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            active = np.maximum(pooled, 0)
            back = (error @ weights[:-1].T) * (pooled > 0)
            grads = [np.zeros_like(t) for t in tables]
            for i, width in enumerate(WIDTHS):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                for k in range(width):
                    seen = np.take_along_axis(x[part], places[:, own] + k, 1)
                    np.add.at(grads[i][k], (seen, np.arange(FILTERS)), back[:, own])
            grads.append(np.vstack([active.T @ error, error.sum(0)]))
            for value, grad, square in zip((*tables, weights), grads, squares, strict=True):
                square += grad**2
                value -= 0.05 * grad / np.sqrt(square)
    return tables, weights


def _apply(shared):
    def run(batches):
        tables, weights, names = shared.value
        for rows in bounded(batches, most=1 << 20):
            x, row = windows(*flat_text(rows.column("text")))
            total = np.zeros((rows.num_rows, len(names)))
            for i in range(0, len(x), 512):
                np.add.at(total, row[i : i + 512], _chances(_pooled(x[i : i + 512], tables)[0], weights))
            total /= np.maximum(total.sum(1, keepdims=True), 1e-9)
            known = rows.column("lettered").to_numpy(zero_copy_only=False)
            label = [names[i] if k else "und" for i, k in zip(total.argmax(1), known, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(label, pa.string()), pa.array(np.where(known, total.max(1), 0.0))], ["doc_id", "lang_pred", "score"])

    return run


def training_sample(labelled: DataFrame) -> DataFrame:
    """The ``TEXTS`` distinct texts of each language with the smallest hashes."""
    rows = labelled.select("lang", "text", F.xxhash64("text").alias("h"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n"))
    # Hashes spread evenly, so this leaves about three times the texts needed, whatever the
    # size of the language, and only these are sorted.
    near = rows.join(F.broadcast(sizes), "lang").where(F.col("h") / 2.0**64 + 0.5 <= 3.0 * TEXTS / F.col("n"))
    order = Window.partitionBy("lang").orderBy("h")
    return near.dropDuplicates(["lang", "h"]).withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS).drop("place")


def identify(spark: SparkSession, docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score of each document, learned from ``labelled`` text and lang."""
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered"))
    sample = training_sample(labelled.where("lang is not null").where(lettered)).orderBy("lang", "h").collect()
    names = sorted({r.lang for r in sample})
    if not names:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    x, row = windows(*flat_text(pa.array([r.text for r in sample], pa.string())))
    y = np.array([names.index(r.lang) for r in sample])[row]
    rng, picked = np.random.default_rng(3), []
    for k in range(len(names)):
        own = rng.permutation(np.flatnonzero(y == k))
        picked.append(np.resize(own, TRAINING_WINDOWS))  # repeats the windows of a rare language
    picked = np.concatenate(picked)
    tables, weights = train(x[picked], y[picked], len(names))
    return docs.mapInArrow(_apply(spark.sparkContext.broadcast((tables, weights, names))), "doc_id long, lang_pred string, score double")
