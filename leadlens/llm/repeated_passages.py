"""Remove passages that repeat across documents, found with FM-indexes over words.

A window is 13 consecutive words.  Neighbouring windows that share their anchor, the
three-word run with the smallest hash, travel together as one segment, so equal windows
of all documents meet in one shard.  Each shard builds an FM-index of its segments (a
wavelet matrix over the Burrows-Wheeler transform) and searches every window backward.
The interval of a window's matches gives the smallest document that holds it.  A word
goes if a window over it also starts in a document with a smaller id.

Anchors of more than ``HOT_SEGMENTS`` segments, estimated from an even sample, would crowd
a shard, so their windows travel alone, keyed by all 13 words.  Segments are most of what
moves between tasks: common words travel as 16-bit codes and the others as 64-bit hashes,
so shards compare full hashes whatever the coding.  They move in ``PASSES`` parts, each
removed before the next, which bounds the disk that the job needs.

Null and empty texts have no words.  Rows without doc_id keep all words and remove
none.  Repeated rows and repeated ids keep a row each; equal ids never remove each other.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.text_arrays import bounded, flat_text, mixed, span_hashes, window_hashes, word_spans
from leadlens.session import scratch_path

WINDOW, ANCHOR = 13, 3
PASSES = 2
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
HOT_SEGMENTS = 400_000
SAMPLED = 64  # one in so many segments is counted to find hot anchors
RARE = 65_535  # code of a word without a code; so many words have one
LEAST_REPEATS = 2  # among a quarter of the words in a stretch of text, for a word to be counted as common
SEGMENTS_PER_SHARD = 400_000
SEARCHED_AT_ONCE = 1 << 18


def segments(text: pa.Array, hot: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word hashes of all rows, then row, place in the row, first word, windows, hash and key of each segment."""
    data, offsets = flat_text(text)
    begins, ends, rows = word_spans(data, offsets)
    words = span_hashes(data, begins, ends)
    grams = np.zeros(len(words), np.uint64)
    hashes, at = window_hashes(words, rows, ANCHOR)
    grams[at] = hashes
    at = np.arange(len(words))
    start = at[at + WINDOW <= np.repeat(rows[1:], np.diff(rows))]
    best, anchor = grams[start], start.copy()
    for k in range(1, WINDOW - ANCHOR + 1):
        later = grams[start + k]
        anchor = np.where(later < best, start + k, anchor)
        best = np.minimum(later, best)
    alone = np.isin(best, hot)
    new = np.flatnonzero(alone | np.r_[True, anchor[1:] != anchor[:-1]][: len(start)])
    windows, first = np.diff(np.r_[new, len(start)]), start[new]
    row = np.searchsorted(rows, first, "right") - 1
    segment = span_hashes(words, first, first + windows + WINDOW - 1)
    return words, row, first - rows[row], first, windows, segment, np.where(alone[new], segment, best[new])


def _crowds(batches):
    """Counts of all segments, of sampled anchors and of words that repeat in a stretch of text."""
    for rows in bounded(batches):
        words, row, place, *_, key = segments(rows.column("text"), np.zeros(0, np.uint64))
        doc = rows.column("doc_id").to_numpy()[row].view(np.uint64)
        anchors, n = np.unique(key[mixed(mixed(doc) + place.view(np.uint64)) % np.uint64(SAMPLED) == 0], return_counts=True)
        common, m = np.unique(words[::4], return_counts=True)  # every fourth word shows which are common
        common, m = common[m >= LEAST_REPEATS], m[m >= LEAST_REPEATS]
        kind = np.repeat(["all", "anchor", "word"], [1, len(anchors), len(common)])
        keys = np.concatenate([np.zeros(1, np.uint64), anchors, common]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(keys), pa.array(np.concatenate([[len(key)], n * SAMPLED, m]))], ["kind", "key", "n"])


def _coded(words: np.ndarray, common: np.ndarray) -> np.ndarray:
    """16-bit codes of word hashes: places in the sorted array ``common``, or ``RARE``."""
    at = np.searchsorted(common, words)
    known = np.r_[common, np.uint64(0)][at] == words
    return np.where(known & (at < len(common)), at, RARE).astype(np.uint16)


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    places = (np.r_[0, np.cumsum(sizes)] * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(places), pa.py_buffer(values)])


def _spread(hot, common, part):
    def run(batches):
        for rows in bounded(batches):
            words, row, _, first, windows, segment, key = segments(rows.column("text"), hot.value)
            codes = _coded(words, common.value)
            rare_before = np.r_[0, np.cumsum(codes == RARE)]
            doc = rows.column("doc_id").to_numpy()[row]
            own = np.flatnonzero(mixed(key) % np.uint64(PASSES) == part)
            order = own[np.lexsort((doc[own], segment[own]))]
            new = np.flatnonzero(np.r_[True, np.diff(segment[order]) != 0][: len(order)])
            one, last = order[new], order[np.r_[new[1:], len(order)][: len(new)] - 1]
            size = windows[one] + WINDOW - 1
            ends = np.cumsum(size)
            at = np.repeat(first[one] - ends + size, size) + np.arange(size.sum())
            rare = words[at[codes[at] == RARE]]
            coded = _binary(codes[at], size), _binary(rare, rare_before[first[one] + size] - rare_before[first[one]])
            yield pa.RecordBatch.from_arrays([*(pa.array(x.view(np.int64)) for x in (key[one], doc[one], doc[last])), *coded], ["key", "low", "high", "codes", "rare"])

    return run


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Sorted places of all suffixes; only those that are still tied are sorted again."""
    bits = int(text.max()).bit_length()
    width = max(1, 63 // max(bits, 1))  # so many symbols fit in one number
    padded = np.r_[text, np.zeros(width, np.int64)]
    key = text
    for k in range(1, width):
        key = key << bits | padded[k : k + len(text)]
    order = np.argsort(key)
    key, tied = key[order], np.arange(len(text))
    rank = np.zeros(len(text) + 1, np.int64)  # place of the first suffix of a tie; the last entry stands for the end
    while len(tied):
        new = np.r_[True, key[1:] != key[:-1]]
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[~(new & np.r_[new[1:], True])]
        some = order[tied]
        key = rank[some] * (len(text) + 1) + rank[np.minimum(some + width, len(text))]
        by_key = np.argsort(key)
        order[tied], key = some[by_key], key[by_key]
        width *= 2
    return order


class WordIndex:
    """FM-index of many short word sequences: which of them hold a given window."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        many, ends = len(sizes), np.cumsum(sizes + 1) - 1
        self.alphabet, codes = np.unique(words, return_inverse=True)
        # Every sequence ends in a mark of its own, smaller than all words.
        text = np.empty(len(words) + many, np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[ends], text[inside] = np.arange(many), codes + many
        order = _suffix_order(text)
        self.owner = np.searchsorted(ends, order)
        self.text = np.where(inside, text - many + 1, 0)
        self.before = np.r_[0, np.cumsum(np.bincount(self.text, minlength=len(self.alphabet) + 1))]
        self._build(self.text[order - 1])

    def _build(self, last: np.ndarray) -> None:
        """Bits of the transform from the highest down, each level sorted by the bit above."""
        self.levels = []
        symbols = np.arange(len(self.alphabet) + 1)
        self.base = np.zeros(len(symbols), np.int64)
        for bit in reversed(range(int(len(self.alphabet)).bit_length())):
            ones = (last >> bit & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(64 - len(ones) % 64, bool)], bitorder="little").view(np.uint64)
            sums = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.levels.append((bit, packed, sums, len(ones) - int(ones.sum())))
            self.base = self._down(self.base, symbols, *self.levels[-1])
            last = np.concatenate([last[~ones], last[ones]])

    @staticmethod
    def _down(at, symbol, bit, packed, sums, zeros):
        block = at >> 6
        ones = sums[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
        return np.where(symbol >> bit & 1, zeros + ones, at - ones)

    def _step(self, at: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        start = self.before[symbol] - self.base[symbol]
        for level in self.levels:
            at = self._down(at, symbol, *level)
        return start + at

    def search(self, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Interval of the matches of text[first:first + length], for each ``first``.

        A search ends early once only the window itself is left; its interval then has size 1.
        """
        symbol = self.text[first + length - 1]
        low, high = self.before[symbol], self.before[symbol + 1]
        live = np.flatnonzero(high - low > 1)
        for k in reversed(range(length - 1)):
            symbol = self.text[first[live] + k]
            low[live], high[live] = self._step(low[live], symbol), self._step(high[live], symbol)
            live = live[high[live] - low[live] > 1]
        return low, high


def earliest(words: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Smallest document that holds each window, for the windows of all sequences in turn."""
    index = WordIndex(words, sizes)
    windows = sizes - WINDOW + 1
    done = np.cumsum(windows)
    first = np.repeat(np.cumsum(sizes + 1) - sizes - 1 - done + windows, windows) + np.arange(windows.sum())
    out, holders = np.repeat(docs, windows), docs[index.owner]
    found = [index.search(first[i : i + SEARCHED_AT_ONCE], WINDOW) for i in range(0, len(first), SEARCHED_AT_ONCE)]
    low, high = (np.concatenate(x) for x in zip(*found, strict=True))
    several = np.flatnonzero(high - low > 1)
    if len(several):
        begin, one, back = np.unique(low[several], return_index=True, return_inverse=True)
        cuts = np.stack([begin, high[several][one]], 1).ravel()
        out[several] = np.minimum.reduceat(np.r_[holders, holders[-1:]], cuts)[::2][back]
    return out


def _shard(common):
    def run(batches):
        """For each segment that several documents may share, the first holder of each window."""
        batches = list(batches)
        if not sum(b.num_rows for b in batches):
            return
        table = pa.Table.from_batches(batches)
        key, low, high = (table.column(c).to_numpy() for c in ("key", "low", "high"))
        _, group, n = np.unique(key, return_inverse=True, return_counts=True)
        kept = np.flatnonzero((n[group] > 1) | (low < high))
        if not len(kept):
            return
        table, low, high = table.take(pa.array(kept)), low[kept], high[kept]
        codes, offsets = flat_text(table.column("codes").combine_chunks())
        codes, ends = np.frombuffer(codes.tobytes(), np.uint16), offsets[1:] // 2
        words = np.r_[common.value, np.zeros(RARE + 1 - len(common.value), np.uint64)][codes]
        words[codes == RARE] = np.frombuffer(flat_text(table.column("rare").combine_chunks())[0].tobytes(), np.uint64)
        sizes = np.diff(offsets) // 2
        segment = span_hashes(words, ends - sizes, ends).view(np.int64)
        # Copies of a segment from several tasks become one.
        order = np.lexsort((low, segment))
        one = np.flatnonzero(np.r_[True, np.diff(segment[order]) != 0])
        latest, order = np.maximum.reduceat(high[order], one), order[one]
        starts, sizes = (ends - sizes)[order], sizes[order]
        ends = np.cumsum(sizes)
        words = words[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]
        firsts = earliest(words, sizes, low[order])
        ends = np.cumsum(sizes - WINDOW + 1)
        useful = np.minimum.reduceat(firsts, np.r_[0, ends[:-1]]) < latest
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(firsts))
        yield from pa.table({"segment": segment[order], "firsts": lists}).filter(pa.array(useful)).to_batches(max_chunksize=10_000)

    return run


def _places(hot):
    def run(batches):
        for rows in bounded(batches):
            _, row, place, _, _, segment, _ = segments(rows.column("text"), hot.value)
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(take), rows.column("text_key").take(take), pa.array(place.astype(np.int32)), pa.array(segment.view(np.int64))], ["doc_id", "text_key", "place", "segment"])

    return run


def _kept(batches):
    for rows in bounded(batches):
        out = []
        for text, repeats in zip(rows.column("text").to_pylist(), rows.column("repeats"), strict=True):
            words = (text or "").encode().split()  # bytes split at ASCII white space only
            change = np.zeros(len(words) + 1, np.int64)
            if repeats.is_valid:
                first = repeats.values.to_numpy()
                np.add.at(change, first, 1)
                np.add.at(change, first + WINDOW, -1)
            keep = np.cumsum(change)[:-1] == 0
            out.append((len(words), len(words) - int(keep.sum()), b" ".join(compress(words, keep.tolist())).decode()))
        n, removed, text = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the words left joined by single spaces."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    known = docs.where("doc_id is not null")
    crowds = known.select("doc_id", "text").mapInArrow(_crowds, "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")).checkpoint()
    total = crowds.where("kind = 'all'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = crowds.where("kind = 'anchor'").where(F.col("n") > HOT_SEGMENTS).select("key")
    words = crowds.where("kind = 'word'").orderBy(F.desc("n"), "key").limit(RARE).select("key")
    hot, common = (spark.sparkContext.broadcast(np.sort(np.array([r.key for r in t.collect()], np.int64).view(np.uint64))) for t in (often, words))

    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // (PASSES * SEGMENTS_PER_SHARD)))
    path, before = scratch_path(spark, "passages"), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        for part in range(PASSES):
            spread = known.select("doc_id", "text").mapInArrow(_spread(hot, common, part), "key long, low long, high long, codes binary, rare binary")
            spread.repartition(shards, "key").mapInArrow(_shard(common), "segment long, firsts array<long>").write.mode("append").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    shared = spark.read.schema("segment long, firsts array<long>").parquet(path)

    places = known.mapInArrow(_places(hot), "doc_id long, text_key long, place int, segment long")
    held = F.filter(F.transform("firsts", lambda f, i: F.when(f < F.col("doc_id"), F.col("place") + i)), lambda p: p.isNotNull())
    repeats = places.join(shared, "segment").select("doc_id", "text_key", held.alias("repeats")).where(F.size("repeats") > 0)
    repeats = repeats.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("repeats")).alias("repeats"))
    found = docs.join(repeats, ["doc_id", "text_key"], "left").select("doc_id", "text", "repeats")
    return found.mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept string")
