"""Concatenate tokenised documents and cut the stream into fixed-length sequences.

Pass one tokenises every document and stores its ids with their offset inside the
task's share of the input.  Prefix sums over one total per task turn these into
global offsets, and pass two cuts at every multiple of the sequence length.  Only
the last sequence can fall short, so padding is below one sequence in all.

Null and empty texts hold just the end id.  Repeated rows are packed like any
other.  An empty table gives no pieces.  Columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.session import scratch_path

END_ID = 1
#: Memory bounds of a worker's caches; results don't depend on them.
CACHED_WORDS, CACHED_PIECES = 400_000, 1_000_000
TOKENS = "doc_id long, part int, part_offset long, n_tokens long, ids binary"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


#: Words of these characters alone are cut into pieces here; others go to the tokenizer whole.
_PLAIN = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]*")
#: The vocabulary's own split, for lower-case plain words: short forms, letters, single digits, other signs.
_PIECE = re.compile(r"\n|'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ\n]+")
#: Stands between words while their packed ids are joined: no id comes near it, at any offset.
_GAP = b"\xff" * 8
PIECES_PER_TEXT = 500


class _Encoder:
    """Token ids of words, each worked out once by a worker process.

    It is broadcast empty.  A worker fills its copy task by task, and Spark lets go of the
    copy once the worker turns to other work.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer_file = tokenizer_file
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_file(self.tokenizer_file)

    @cached_property
    def closes(self) -> np.ndarray:
        """Whether a token ends a word, by its id."""
        vocabulary = self.tokenizer.get_vocab()
        closes = np.zeros(max(vocabulary.values()) + 1, bool)
        closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        return closes

    def learn(self, texts: list[list[str]]) -> dict[str, bytes]:
        """Ids of all words of the texts as packed 32-bit numbers."""
        for cache, most in ((self.words, CACHED_WORDS), (self.pieces, CACHED_PIECES)):
            if len(cache) > most:
                cache.clear()
        new = set().union(*texts).difference(self.words)
        plain = [w for w in new if _PLAIN.fullmatch(w)]
        # One search over all plain words; the line feeds between them are pieces of their own.
        pieces = _PIECE.findall("\n".join(plain).lower())
        self._learn_pieces(list(set(pieces).difference(self.pieces, "\n")))
        self.pieces["\n"] = _GAP
        self.words.update(zip(plain, b"".join([self.pieces[p] for p in pieces]).split(_GAP), strict=True) if plain else ())
        rest = list(new.difference(plain))
        for word, ids in zip(rest, self._encode(rest), strict=True):
            self.words[word] = ids.tobytes()
        return self.words

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_pieces(self, new: list[str]) -> None:
        """Encode many pieces as one text; each ends with the one token that closes a word."""
        groups = [new[i : i + PIECES_PER_TEXT] for i in range(0, len(new), PIECES_PER_TEXT)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups]), strict=True):
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) != len(group):
                raise ValueError("the tokenizer doesn't close every word with one token")
            packed = ids.tobytes()
            for piece, start, end in zip(group, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                self.pieces[piece] = packed[4 * start : 4 * end]


def _encoder(tokenizer_file: str) -> _Encoder:
    """An encoder that knows no words yet."""
    return _Encoder(tokenizer_file)


def _tokenise(shared):
    def run(batches):
        encoder, at = shared.value, 0
        part, end = TaskContext.get().partitionId(), np.uint32(END_ID).tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                # This vocabulary never joins text across a space or a line feed.
                texts = [(t or "").replace("\n", " ").split(" ") for t in rows.column("text").to_pylist()]
                known = encoder.learn(texts)
                ids = [b"".join([known[w] for w in words]) + end for words in texts]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                offsets = at + np.cumsum(n) - n
                at += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(n), part, np.int32)), pa.array(offsets), pa.array(n), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "part_offset", "n_tokens", "ids"],
                )

    return run


def _cut(length: int):
    def run(batches):
        for batch in batches:
            out = []
            for doc, at, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "at", "n_tokens", "ids")), strict=True):
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, n - start)
                    out.append((doc, start, size, zlib.crc32(ids[4 * start : 4 * (start + size)]), n, sequence, offset))
                    start += size
            names = [c.split()[0] for c in PIECES.split(", ")]
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def pack(spark: SparkSession, docs: DataFrame, tokenizer_file: str, length: int = 2048) -> DataFrame:
    """One row per piece: which ids of a document stand where in which sequence."""
    path = scratch_path(spark, "tokens")
    encoder = spark.sparkContext.broadcast(_encoder(tokenizer_file))
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tokenise(encoder), TOKENS).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(TOKENS).parquet(path)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per input partition
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = tokens.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("part_offset")).alias("at"), "n_tokens", "ids")
    return placed.mapInArrow(_cut(length), PIECES)
