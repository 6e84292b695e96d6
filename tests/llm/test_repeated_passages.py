"""Made-up word sequences with passages in common, compared with a dictionary of all windows."""

import random
import re

from pyspark.sql import functions as F

from leadlens.llm import repeated_passages
from leadlens.llm.repeated_passages import WINDOW, without_repeats


def _plain(docs: list[tuple]) -> list[tuple]:
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, words in split:
        for k in range(len(words) - WINDOW + 1):
            window = tuple(words[k : k + WINDOW])
            first[window] = min(i, first.get(window, i))
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - WINDOW + 1) if first[tuple(words[k : k + WINDOW])] < i for j in range(WINDOW)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def test_equals_a_dictionary_of_all_windows(spark):
    rng = random.Random(4)
    some = lambda n: [rng.choice(["é", "b", "word", "x y", "z."]) + str(rng.randrange(30)) for _ in range(n)]
    passage = some(60)
    texts = [" ".join([*some(rng.randrange(40)), *passage[rng.randrange(30) :], *some(5)]) for _ in range(60)]
    texts += [None, "", " \t\n", "a " * 3000, "a " * 50, "\x0b".join(passage[:13]), " ".join(passage[:12]), texts[0], texts[0]]
    rows = [(i * 7 % 71, t) for i, t in enumerate(texts)] + [(5, "a " * 20), (5, "a " * 20)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, repeats int")
    assert sorted(map(tuple, without_repeats(spark, docs).collect())) == _plain(rows)


def test_crowded_passages_travel_alone(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "HOT_SEGMENTS", 1000)
    words = " ".join(f"w{i}" for i in range(30))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("own"), "id", F.lit(f" {words}")).alias("text"))
    found = without_repeats(spark, docs).groupBy("n_words", "n_removed").count().collect()
    assert sorted(map(tuple, found)) == [(31, 0, 1), (31, 30, 2999)]


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert without_repeats(spark, docs.where("false")).count() == 0
    assert [tuple(r) for r in without_repeats(spark, docs).collect()] == [(None, 2, 0, "a b")]
