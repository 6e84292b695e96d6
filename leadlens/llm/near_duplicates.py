"""Group near-duplicate documents with ProbMinHash sketches.

Each five-word shingle, weighted by how often it occurs, sends a Poisson stream of
arrivals to random registers, and a register keeps its earliest arrival.  A stream
ends once it can no longer beat any register of its document.  Two documents agree
on a register with the probability Jaccard similarity of their shingle weights.
Documents that agree on a whole band of registers meet in that band's group.  Exact
copies take part once.

Groups that share documents form one unit, and a unit's members are compared exactly: at
least ``threshold`` of all distinct shingles must be common.  Linked documents form classes.
Only members of different classes need comparing, so a group of like texts takes about one
comparison a member.  A unit too large for one task is dealt over several, twice, which
joins most of its classes.  Where classes still meet in a band's group, pieces of that group
are then compared two by two, so no pair that shares a group is left out.

Texts of fewer than five words have one shingle, the whole text.  Null texts and
texts without words are classes of their own, except that equal texts are copies.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.text_arrays import bounded, flat_text, mixed, span_hashes, window_hashes, word_spans
from leadlens.operators.common import join_per_key
from leadlens.operators.ranking import running_totals
from leadlens.session import checkpoint_root, remove_folder, scratch_path

WORDS, BANDS, ROWS = 5, 24, 5
#: Most shingles compared in one task at a time.  A short text counts as SHORT shingles, so
#: a unit also has at most UNIT / SHORT members.
UNIT, SHORT = 1 << 21, 512
#: Text turned into shingles at a time.  Their arrays take dozens of times as much memory.
TEXT_BYTES = 1 << 20


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight of each row's distinct shingles, ordered by row."""
    starts, ends, rows = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    hashes, first = window_hashes(words, rows, WORDS)
    short = np.flatnonzero((np.diff(rows) > 0) & (np.diff(rows) < WORDS))
    row = np.concatenate([np.searchsorted(rows, first, "right") - 1, short])
    hashes = np.concatenate([hashes, span_hashes(words, rows[short], rows[short + 1])])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])][: len(row)])
    return row[new], hashes[new], np.diff(np.r_[new, len(row)])


def sketch(row: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """For each row, the shingle that arrives first at each register."""
    size = BANDS * ROWS
    time, owner = np.full(n * size, np.inf), np.zeros(n * size, np.uint64)
    now, state, live = np.zeros(len(row)), hashes.copy(), np.arange(len(row))
    while len(live):
        state[live] = mixed(state[live] + np.uint64(0x9E3779B97F4A7C15))
        draw = state[live]
        now[live] -= np.log(((draw >> np.uint64(11)) + np.uint64(1)) / 2.0**53) / weights[live]
        register = row[live] * size + (mixed(draw) % np.uint64(size)).astype(np.int64)
        order = np.lexsort((now[live], register))
        firsts = order[np.r_[True, np.diff(register[order]) > 0]]
        at, arrivals = register[firsts], now[live[firsts]]
        better = arrivals < time[at]
        time[at[better]], owner[at[better]] = arrivals[better], hashes[live[firsts[better]]]
        live = live[now[live] < time.reshape(n, size).max(1)[row[live]]]
    return owner.reshape(n, BANDS, ROWS)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values.view(np.int64)))


def _shingles(batches):
    for rows in bounded(batches, most=TEXT_BYTES):
        row, hashes, _ = shingles(*flat_text(rows.column("text")))
        sets = _lists(hashes, np.bincount(row, minlength=rows.num_rows))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sets], ["doc_id", "shingles"])


def _sketches(batches):
    for rows in bounded(batches, most=TEXT_BYTES):
        n = rows.num_rows
        row, hashes, weights = shingles(*flat_text(rows.column("text")))
        owner = sketch(row, hashes, weights, n)
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], n, 0)
        for r in range(ROWS):
            keys = mixed(keys * np.uint64(31) + owner[:, :, r])
        filled = np.bincount(row, minlength=n) > 0
        ids = rows.column("doc_id").filter(pa.array(filled))
        size = pa.array(np.bincount(row, minlength=n)[filled])
        yield pa.RecordBatch.from_arrays([ids, size, _lists(keys[filled].ravel(), np.full(len(ids), BANDS))], ["doc_id", "size", "bands"])


def joined_classes(labels: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, threshold: float) -> np.ndarray:
    """Each member's smallest label after joining all classes with similar members.

    ``hashes`` holds the members' distinct shingles one after another, ``sizes`` their numbers.
    """
    labels, starts = labels.copy(), np.r_[0, np.cumsum(sizes)]
    code = np.unique(hashes, return_inverse=True)[1]
    marked = np.zeros(len(hashes), np.uint8)
    left = np.argsort(labels, kind="stable")  # members that no class has reached yet
    codes = np.concatenate([code[starts[i] : starts[i + 1]] for i in left])
    while len(left):
        label, reached = labels[left[0]], labels[left] == labels[left[0]]
        queue = []
        while True:
            if reached.any():
                queue.extend(left[reached])
                labels[left[reached]] = label
                codes, left = codes[np.repeat(~reached, sizes[left])], left[~reached]
            if not queue or not len(left):
                break
            at = queue.pop()
            own = code[starts[at] : starts[at + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[codes], np.r_[0, np.cumsum(sizes[left])[:-1]], dtype=np.int64)
            marked[own] = 0
            similar = common >= threshold * (sizes[at] + sizes[left] - common)
            reached = np.isin(labels[left], labels[left[similar]]) if similar.any() else similar
    return labels


def _units(batches):
    """The rows of one unit after another, from rows sorted by unit."""
    held, last = [], None
    for batch in batches:
        units = batch.column("unit").to_numpy()
        for start, end in pairwise(np.unique(np.r_[0, np.flatnonzero(np.diff(units)) + 1, len(units)])):
            if held and units[start] != last:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(start, end - start))
            last = units[start]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _compared(threshold: float):
    """For each unit: its members with a smaller label than before."""

    def run(batches):
        for unit in _units(batches):
            labels, sets = unit.column("label").to_numpy(), unit.column("shingles").combine_chunks()
            if (labels == labels[0]).all():
                continue
            found = joined_classes(labels, sets.value_lengths().to_numpy().astype(np.int64), sets.flatten().to_numpy(), threshold)
            new = np.flatnonzero(found < labels)
            yield pa.RecordBatch.from_arrays([pa.array(found[new]), pa.array(labels[new])], ["a", "b"])

    return run


def _links(docs: DataFrame, rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs of labels to join, from rows of unit, doc_id and label."""
    ids = rows.select("doc_id").distinct()
    sets = docs.join(ids, "doc_id", "left_semi").mapInArrow(_shingles, "doc_id long, shingles array<long>")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = rows.join(sets, "doc_id").select("unit", "label", "shingles").repartition(parts, "unit").sortWithinPartitions("unit")
    return sets.mapInArrow(_compared(threshold), "a long, b long").distinct().checkpoint()


def _meetings(member: DataFrame, labels: DataFrame) -> DataFrame:
    """Units of two pieces of a band's group each, wherever two classes meet."""
    member = member.join(labels, "doc_id")
    mixed = member.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where("low < high")
    member = join_per_key(member, mixed, "band", "n", "inner").select("band", "label", "doc_id", "cost")
    placed = running_totals(member, ["band", "label", "doc_id"], {"cost": "cost"})
    placed = placed.select("band", "label", "doc_id", F.floor(F.col("cum_cost") * 2 / UNIT).alias("piece")).checkpoint()
    piece = placed.groupBy("band", "piece").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    other = piece.select("band", F.col("piece").alias("piece2"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    two = piece.join(other, "band").where("piece <= piece2 and least(low, low2) < greatest(high, high2)")
    two = two.select("band", F.xxhash64("band", "piece", "piece2").alias("unit"), F.explode(F.array_distinct(F.array("piece", "piece2"))).alias("piece"))
    return placed.join(two, ["band", "piece"]).select("unit", "doc_id", "label")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Give linked classes the smallest label among them, until no link joins two classes."""
    while True:
        ends = links.join(labels.withColumnsRenamed({"doc_id": "a", "label": "la"}), "a").join(labels.withColumnsRenamed({"doc_id": "b", "label": "lb"}), "b")
        lower = ends.where("la <> lb").select(F.greatest("la", "lb").alias("label"), F.least("la", "lb").alias("to")).groupBy("label").agg(F.min("to").alias("to"))
        lower = lower.checkpoint()
        if lower.isEmpty():
            return labels
        labels = labels.join(lower, "label", "left").select("doc_id", F.coalesce("to", "label").alias("label")).checkpoint()


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each doc_id with the smallest doc_id of its class: doc_id, class_id."""
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    keyed = docs.select("doc_id", F.coalesce(F.sha2("text", 256), F.concat(F.lit("null "), "doc_id")).alias("key"))
    copies = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    firsts = copies.select(F.col("first").alias("doc_id"))

    folder = scratch_path(spark, "sketches")
    docs.mapInArrow(_sketches, "doc_id long, size long, bands array<long>").join(firsts, "doc_id", "left_semi").write.parquet(folder)
    cost = F.greatest("size", F.lit(SHORT)).alias("cost")
    member = spark.read.parquet(folder).select("doc_id", cost, F.explode("bands").alias("band"))
    groups = member.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    met = join_per_key(member, groups, "band", "n", "inner").select("first", "doc_id", "cost").distinct().checkpoint()

    labels = met.groupBy("doc_id").agg(F.first("cost").alias("cost")).checkpoint()
    own = labels.select("doc_id", F.col("doc_id").alias("label")).checkpoint()
    unit = _merged(own, met.where("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))).withColumnRenamed("label", "unit")
    sizes = unit.join(labels, "doc_id").groupBy("unit").agg(F.ceil(F.sum("cost") / UNIT).alias("tasks"), F.count("*").alias("n"))
    unit = join_per_key(unit, sizes, "unit", "n").select("doc_id", "unit", "tasks").checkpoint()
    large = unit.where("tasks > 1")
    dealt = lambda rows, turn: rows.withColumn("unit", F.xxhash64("unit", F.pmod(F.xxhash64("doc_id", F.lit(turn)), "tasks")))
    labels = _merged(own, _links(docs, dealt(unit, 0).join(own, "doc_id"), threshold))
    if not large.isEmpty():
        labels = _merged(labels, _links(docs, dealt(large, 1).join(labels, "doc_id"), threshold))
        rest = member.join(large.select("doc_id"), "doc_id", "left_semi")
        labels = _merged(labels, _links(docs, _meetings(rest, labels), threshold))
    remove_folder(spark, folder)
    whole = copies.join(labels.withColumnRenamed("doc_id", "first"), "first", "left").select("key", "copies", F.coalesce("label", "first").alias("class_id"))
    return join_per_key(keyed, whole, "key", "copies").select("doc_id", "class_id")
