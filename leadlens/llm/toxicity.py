"""Score documents for toxicity after undoing obfuscated spelling.

A character trigram model is counted over the whole corpus.  Words with digits or
symbols that can stand for letters, stretched letters or letters set apart become
lattices of possible readings, and a Viterbi search picks the likeliest reading under
that model.  Words of any length and word beginnings that labelled toxic documents hold far more often
than clean ones form a lexicon; a logistic model turns a document's matches into a
score.  Null and empty texts have no matches and get the lowest score.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOXIC = 0.3  # least score of a document that counts as toxic
LABELLED_TEXTS = 3000  # bound of the labelled sample, for each label
EVIDENCE = 24.0  # least likelihood-ratio statistic of a lexicon entry
CACHED_WORDS = 300_000  # memory bound of a worker's cache; results don't depend on it
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "l", "+": "t"}
SWAP, SKIP, UNREAD = 1.0, 0.5, 6.0  # costs of a substituted, a dropped and a dropped but readable character
# Symbols between two letters are read once only: long rows of dots are common.
_ODD = re.compile(rf"[{re.escape(''.join(READINGS))}]|[^\W\d_][^\w\s]*+(?:(?<=[.*\-])|[\d_][\d._*\-]*+)[^\W\d_]|([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<!\w)[\w@$!|+](?:[ ._*\-][\w@$!|+]){2,}(?!\w)")
_LETTERS = re.compile(r"[^\W\d_]+")


def _trigrams(batches):
    """Counts of byte triples of lower-cased text; bytes outside a-z fold to 32 codes."""
    fold = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 + b % 5 if b >= 128 else 0 for b in range(256)], np.int32)
    from leadlens.llm.text_arrays import bounded, flat_text

    total = np.zeros(1 << 15, np.int64)
    for rows in bounded(batches):
        codes = fold[flat_text(rows.column("text"))[0]]
        total += np.bincount(codes[:-2] << 10 | codes[1:-1] << 5 | codes[2:], minlength=1 << 15)
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["code", "n"])


def language_model(docs: DataFrame) -> np.ndarray:
    """Log chance of each character after the two before it."""
    counts = np.full(1 << 15, 0.1)
    for r in docs.select("text").mapInArrow(_trigrams, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        counts[r.code] += r.n
    counts = counts.reshape(32, 32, 32)
    return np.log(counts / counts.sum(2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of an obfuscated word."""
    code = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % 5
    # A state holds its cost, the length of its reading and the reading's letters, last one first.
    paths = {(0, 0, ""): (0.0, 0, None)}
    for c in word.lower():
        following: dict = {}
        for (a, b, last), (cost, size, text) in paths.items():
            steps = [(c, 0.0)] if c.isalpha() else [(x, SWAP) for x in READINGS.get(c, "")]
            options = [(a, b, last, cost + (UNREAD if c in READINGS and c != last else SKIP), size, text)] if c == last or not c.isalpha() else []
            options += [(b, code(x), x, cost + paid - model[a][b][code(x)], size + 1, (x, text)) for x, paid in steps]
            for p, q, x, total, length, out in options:
                if total < following.get((p, q, x), (math.inf,))[0]:
                    following[p, q, x] = total, length, out
        paths = following
    # A longer reading pays for more letters, so readings are compared per letter.
    _, text = min((((cost - model[a][b][0]) / (size + 1), text) for (a, b, _), (cost, size, text) in paths.items()), key=lambda end: end[0])
    letters = []
    while text:
        letter, text = text
        letters.append(letter)
    return "".join(reversed(letters))


def _features(word: str, model: np.ndarray) -> frozenset[str]:
    parts = _LETTERS.findall(word)
    if _ODD.search(word):
        # Numbers are read too, but as features of their own: 455 is seldom meant as a word.
        parts.append(restore(word, model) if parts else "=" + restore(word, model))
    return frozenset(f for p in parts if p.strip("=") for f in (p, *(p[:n] + "~" for n in (4, 5, 6) if len(p) >= n)))


def _texts(batches, read):
    """Each row's doc_id, label and words, and what ``read`` gives for each word."""
    known: dict = {}
    for batch in batches:
        labels = batch.column("toxic").to_pylist() if "toxic" in batch.schema.names else [None] * batch.num_rows
        for doc, text, label in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), labels, strict=True):
            text = (text or "").lower()
            words = set(text.split()) | {re.sub(r"[ ._*\-]", "", m[0]) for m in _SPACED.finditer(text)}
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in words.difference(known):
                known[w] = read(w)
            yield doc, label, words, known


def _counted(shared):
    def run(batches):
        counts = {0: Counter(), 1: Counter()}
        model = shared.value.tolist()  # lists are faster to read one value at a time
        for _, label, words, known in _texts(batches, lambda w: _features(w, model)):
            counts[label].update(set().union(*(known[w] for w in words)))
        names = list(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([counts[1][f] for f in names], pa.int64()), pa.array([0] * len(names), pa.int64())], ["feature", "toxic", "clean"])
        names = list(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([0] * len(names), pa.int64()), pa.array([counts[0][f] for f in names], pa.int64())], ["feature", "toxic", "clean"])

    return run


def _matched(shared):
    def run(batches):
        model, lexicon = shared.value
        model, out = model.tolist(), []
        # Only a word's weight is kept: its features take many times the memory.
        weight = lambda w: max((lexicon.get(f, 0.0) for f in _features(w, model)), default=0.0)
        for doc, label, words, known in _texts(batches, weight):
            found = [v for w in words if (v := known[w])]
            out.append((doc, label, max(found, default=0.0), math.log1p(len(found))))
            if len(out) == 5000:
                yield _rows(out)
                out = []
        yield _rows(out)

    return run


def _rows(out: list) -> pa.RecordBatch:
    columns = list(zip(*out, strict=True)) or [[]] * 4
    kinds = (pa.int64(), pa.int32(), pa.float64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "toxic", "strongest", "matches"])


def toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """doc_id and score of each of ``docs``; ``labels`` are looked up in ``corpus``."""
    corpus = docs if corpus is None else corpus
    context = spark.sparkContext
    docs, corpus = (t.select(F.col("doc_id").cast("long"), "text") for t in (docs, corpus))
    model = language_model(docs)
    shares = {r.toxic: r["count"] for r in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    pick = lambda x: labels.where(F.col("toxic") == x).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).orderBy(F.xxhash64("doc_id")).limit(LABELLED_TEXTS)
    sample = corpus.join(F.broadcast(pick(0).unionAll(pick(1))), "doc_id")
    size = {x: min(LABELLED_TEXTS, shares.get(x, 0)) for x in (0, 1)}
    counts = sample.mapInArrow(_counted(context.broadcast(model)), "feature string, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rate, total = (size[1] + 0.5) / (size[0] + size[1] + 1), F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / total / rate) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / total / (1 - rate))).otherwise(0))
    weight = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((size[0] + 1) / (size[1] + 1)))
    # A text holds a bounded number of words, so a bounded sample gives a bounded lexicon.
    chosen = counts.where("toxic >= 3").where((evidence > EVIDENCE) & (weight > 1.5)).select("feature", weight.alias("weight"))
    lexicon = {r.feature: r.weight for r in chosen.collect()}
    shared = context.broadcast((model, lexicon))
    schema = "doc_id long, toxic int, strongest double, matches double"
    seen = sample.mapInArrow(_matched(shared), schema).collect()
    x = np.array([(1, r.strongest, r.matches) for r in seen]).reshape(-1, 3)
    y = np.array([r.toxic for r in seen], float)
    w = np.array([shares[r.toxic] / size[r.toxic] for r in seen])
    beta = np.zeros(3)
    for _ in range(30):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (w * (y - p)) - 0.1 * beta)
    logit = beta[0] + beta[1] * F.col("strongest") + beta[2] * F.col("matches")
    return docs.mapInArrow(_matched(shared), schema).select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))
