"""Finds stretches of text that repeat themselves at once, such as a looping paragraph.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that is at least twice as long as q and can't be extended.  Words are appended
one by one to a suffix automaton, whose links form a tree.  Each appended word's
prefix accesses its path to the root, as in a link-cut tree: the path becomes one
segment coloured with the word's position, and each segment it cuts tells where the
suffixes up to some length ended last.  Two ends that lie no further apart than that
length make a square, and the same squares at the next words extend it to a run.
Each word costs O(log n) amortised steps, however often the text repeats.

Only part of a text can lie in runs: every run of at least MIN_WORDS words is covered
by windows of PROBE words that occur twice in it.  numpy finds the stretches so
covered, and the automaton takes those alone.  Memory is some hundred bytes for each
word of the longest such stretch.

A null or empty text has no words and no runs.  Repeated documents are each judged on
their own.  Words are split at ASCII white space and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.text_arrays import bounded, flat_text, mixed, span_hashes, window_hashes, word_spans

#: The shortest run that counts.  A run is no shorter than two periods, so at least
#: half of MIN_WORDS consecutive words occur again one period later.
MIN_WORDS = 12
PROBE = MIN_WORDS // 2


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and link of every state, and the state of each prefix."""
    step, length, link, prefix = [{}], [0], [-1], []
    last = 0
    for word in words:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at >= 0:
            there = step[at][word]
            if length[there] == length[at] + 1:
                link[new] = there
            else:
                copy = len(step)
                step.append(step[there].copy())
                length.append(length[at] + 1)
                link.append(link[there])
                while at >= 0 and step[at].get(word) == there:
                    step[at][word] = copy
                    at = link[at]
                link[there] = link[new] = copy
        last = new
        prefix.append(new)
    return length, link, prefix


class _Paths:
    """Coloured root paths of a tree, each a splay tree ordered by depth, as in a link-cut tree."""

    def __init__(self, link: list[int]):
        n = len(link)
        self.up, self.left, self.right, self.colour = link[:], [-1] * n, [-1] * n, [-1] * n

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) >= 0 and (left[p] == x or right[p] == x):
            g = up[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == x):
                self._rotate(p)
            elif inner:
                self._rotate(x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child >= 0:
            up[child] = p
        up[p], up[x] = x, g
        if g >= 0:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        self.colour[x] = self.colour[p]

    def access(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from ``node`` to the root; yield each cut segment's lowest node and colour."""
        below, x = -1, node
        while x >= 0:
            self._splay(x)
            if self.colour[x] >= 0:
                yield x, self.colour[x]
            cut = self.right[x]
            if cut >= 0:
                self.colour[cut] = self.colour[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self._splay(node)
        self.colour[node] = colour


def stretch_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run with at least two periods in a list of words."""
    length, link, prefix = _automaton(words)
    paths, ends = _Paths(link), {}
    for at, node in enumerate(prefix):
        for lowest, before in paths.access(node, at):
            period, common = at - before, length[lowest]
            if period <= common:
                ends[before - common + 1, period] = at
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def _covered(grams: np.ndarray, first: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Start and end words of the stretches that windows occurring twice in one row cover.

    A window and its next occurrence both lie in a run, so they are at most half the
    stretch apart; windows whose next occurrence is further away cover nothing.
    """
    keys = mixed(grams + np.searchsorted(rows, first, "right").astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    here, there = first[order[:-1][same]], first[order[1:][same]]
    while True:
        change = np.zeros(n + 1, np.int64)
        for at in (here, there):
            np.add.at(change, at, 1)
            np.add.at(change, at + PROBE, -1)
        inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
        inside_rows = np.flatnonzero(np.diff(inside.astype(np.int8)))
        starts, ends = inside_rows[::2], inside_rows[1::2]
        if not len(here):
            return np.stack([starts, ends], 1)
        mine = np.searchsorted(starts, here, "right") - 1
        near = (there < ends[mine]) & (2 * (there - here) <= ends[mine] - starts[mine])
        if near.all():
            return np.stack([starts, ends], 1)
        here, there = here[near], there[near]


def _runs(batch: pa.RecordBatch) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Each text's runs, and its words without those that only repeat a run's first period."""
    data, offsets = flat_text(batch.column("text"))
    starts, ends, rows = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
    texts = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    for start, end in _covered(*window_hashes(words, rows, PROBE), rows, len(words)).tolist():
        # A stretch may touch the next row's; runs never cross rows.
        row = int(np.searchsorted(rows, start, "right")) - 1
        while start < end:
            stop = min(end, int(rows[row + 1]))
            own = texts[row][start - rows[row] : stop - rows[row]]
            known: dict[bytes, int] = {}
            for run_start, length, period in stretch_runs([known.setdefault(w, len(known)) for w in own]):
                if length >= MIN_WORDS:
                    found[row].append((int(start - rows[row]) + run_start, length, period))
            start, row = stop, row + 1
    for row, runs in enumerate(found):
        runs.sort(key=lambda r: (r[0], r[2]))
        if runs:
            kept = np.ones(len(texts[row]), bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            texts[row] = [texts[row][i] for i in np.flatnonzero(kept).tolist()]
    return found, [b" ".join(t) for t in texts]


RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every document's runs by start and period, and its text with each run cut to one period.

    Returns the id, ``runs`` (start word from 0, length and period in words) and
    ``collapsed`` (kept words joined by one space; never null).  One row for each row of
    ``docs``; other columns are ignored.
    """

    def run(batches):
        for batch in bounded(batches):
            found, texts = _runs(batch)
            runs = pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in doc] for doc in found], _RUNS_ARROW)
            yield pa.RecordBatch.from_arrays([batch.column("id"), runs, pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("id"), "text").mapInArrow(run, f"id {kind}, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", key)
