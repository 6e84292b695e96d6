"""Find credentials in text with patterns and character Markov models.

Three patterns give the base spans.  Two first-order Markov models, one of random
strings and one of ordinary identifiers, are counted from a labelled sample: values
that follow a pattern against long plain words.  A long token whose log-likelihood
ratio favours the random model becomes a further span.  Everything runs as built-in
Spark expressions.  Offsets are code points, end exclusive.

Null and empty texts have no spans.  Repeated rows are scanned like any other.  Texts of
any length are scanned whole; lists grow in blocks, so thousands of spans stay cheap.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.samples import distinct_texts

VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE}+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}"
TRAINING_TEXTS = 4000  # bound of the labelled sample
BLOCK = 256  # entries of a list handled at once; results don't depend on it
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _blocks(items: Column) -> Column:
    """A list that isn't empty, cut into lists of ``BLOCK`` entries."""
    cut = lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")), lambda i: F.slice(all_, i * BLOCK + 1, BLOCK))
    return F.flatten(F.transform(F.array(items), cut))  # the lambda reads ``items`` only once


def _walk(items: Column, start: Column, step, kind: str) -> Column:
    """All that ``step`` puts out, from the first entry of ``items`` to the last.

    ``step`` takes the state and an entry; it returns the next state and an array of type
    ``kind``.  Arrays are copied when they grow, so each block fills one of its own.
    """

    def inner(state: Column, item: Column) -> Column:
        after, out = step(state["now"], item)
        return F.struct(after.alias("now"), F.concat(state["out"], out).alias("out"))

    def outer(state: Column, block: Column) -> Column:
        begin = F.struct(state["now"].alias("now"), F.array().cast(kind).alias("out"))
        done = lambda s: F.struct(s["now"].alias("now"), F.concat(state["out"], F.array(s["out"])).alias("out"))
        return F.aggregate(block, begin, inner, done)

    begin = F.struct(start.alias("now"), F.array().cast(f"array<{kind}>").alias("out"))
    return F.aggregate(_blocks(items), begin, outer, lambda state: F.flatten(state["out"]))


def _matches(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """Spans of the leftmost non-overlapping matches that pass ``keep``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return end, F.when(pair["hit"].isNotNull() & keep(pair["hit"]), F.array(span)).otherwise(F.array().cast(SPAN))

    return F.when(text.rlike(pattern), _walk(pairs, F.lit(0), step, SPAN)).otherwise(F.array().cast(SPAN))


def _apart(more: Column, base: Column) -> Column:
    """Spans of ``more``, which don't overlap each other, that touch none of ``base``."""
    last = F.array(F.struct(F.lit(2**31 - 1).alias("start"), F.lit(0).alias("rank"), F.lit(2**31 - 1).alias("end"), F.lit("").alias("kind")))
    none = F.array().cast(SPAN)

    def step(state: Column, s: Column) -> tuple[Column, Column]:
        # A further span waits until the next span shows whether it overlaps.
        further = s["kind"] == "random"
        hit = ~further & F.exists(state["waits"], lambda w: s["start"] < w["end"])
        waits = F.when(further & (s["start"] >= state["end"]), F.array(s)).otherwise(none)
        end = F.when(further, state["end"]).otherwise(F.greatest(state["end"], s["end"]))
        return F.struct(end.alias("end"), waits.alias("waits")), F.when(hit, none).otherwise(state["waits"])

    start = F.struct(F.lit(0).alias("end"), none.alias("waits"))
    found = _walk(F.concat(F.array_sort(F.concat(base, more)), last), start, step, SPAN)
    return F.when((F.size(more) > 0) & (F.size(base) > 0), found).otherwise(more)


def _model(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character given the one before, random over ordinary."""
    sample = distinct_texts(docs, TRAINING_TEXTS)
    random = F.concat(*(F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g in ((ASSIGN, 1), (ACCESS, 0), (HEX, 0))))
    plain = F.regexp_extract_all("text", F.lit("[A-Za-z_]{8,}"), F.lit(0))
    labelled = lambda values, label: F.transform(values, lambda x: F.struct(F.lit(label).alias("random"), x.alias("value")))
    values = sample.select(F.explode(F.concat(labelled(random, 1), labelled(plain, 0))).alias("v"))
    pairs = values.where(F.length("v.value") >= 8).select("v.random", F.explode(F.transform(F.sequence(F.lit(1), F.length("v.value") - 1), lambda i: F.col("v.value").substr(i, F.lit(2)))).alias("pair"))
    counts = np.full((2, 128, 128), 0.05)
    for r in pairs.groupBy("random", "pair").count().collect():  # at most 2 x 128 x 128 rows
        counts[r.random, ord(r.pair[0]), ord(r.pair[1])] += r["count"]
    chance = np.log(counts / counts.sum(2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def find_secrets(docs: DataFrame) -> DataFrame:
    """Each document with ``base`` and ``added`` arrays of spans."""
    weights = F.lit(_model(docs))
    text = F.coalesce("text", F.lit(""))

    def unlikely(token: Column) -> Column:
        code = lambda i: F.ascii(token.substr(i, F.lit(1)))
        ratio = F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda total, i: total + F.get(weights, code(i) * 128 + code(i + 1)))
        return token.rlike("[0-9]") & (ratio > math.log(1000))

    yes = lambda hit: F.lit(True)
    long_value = lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 1)) >= 12
    base = F.concat(_matches(text, ASSIGN, "assign", 0, long_value), _matches(text, ACCESS, "access", 1, yes), _matches(text, HEX, "hex", 2, yes))
    spans = F.struct(F.array_sort(base).alias("base"), _matches(text, TOKEN, "random", 3, unlikely).alias("more"))
    apart = lambda s: F.struct(s["base"].alias("base"), _apart(s["more"], s["base"]).alias("added"))
    return docs.withColumn("secrets", F.transform(F.array(spans), apart)[0]).select(*docs.columns, "secrets.*")


def joined(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced; spans are sorted by start and may overlap."""

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        gap = F.struct(at.alias("start"), s["start"].alias("end"))
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, F.array(gap)).otherwise(F.array().cast(kind))

    def pieces(block: Column) -> Column:
        # Places are counted from the start of a string, so each block reads a short one.
        first, last = block[0]["start"], F.element_at(block, -1)["end"]
        cut = lambda part: F.transform(block, lambda g: part.substr(g["start"] - first + 1, g["end"] - g["start"]))
        return F.flatten(F.transform(F.array(text.substr(first + 1, last - first)), cut))

    kind = "array<struct<start:int,end:int>>"
    rest = F.struct(F.array_max(F.transform(spans, lambda s: s["end"])).alias("start"), F.length(text).alias("end"))
    gaps = F.concat(_walk(spans, F.lit(0), step, kind), F.array(rest))
    return F.when(F.size(spans) > 0, F.array_join(F.flatten(F.transform(_blocks(gaps), pieces)), mask)).otherwise(text)
