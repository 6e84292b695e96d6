"""Runs against a brute-force search over all periods, on small made-up texts."""

import random

from leadlens.llm import periodic_runs


def slow_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= 2 * q:
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_all_runs_of_short_texts():
    random.seed(3)
    for letters in (1, 2, 3):
        for n in range(0, 60):
            words = [random.randrange(letters) for _ in range(n)]
            assert periodic_runs.stretch_runs(words) == slow_runs(words), words


def test_documents_equal_brute_force(spark):
    random.seed(4)
    texts = [None, "", " \n", "a " * 400_000, "one two three " * 3, "one two three " * 4 + "one"]
    for _ in range(150):
        words = [random.choice("abcdefgh") for _ in range(random.randrange(90))]
        for _ in range(random.randrange(4)):
            at, q = random.randrange(len(words) + 1), random.randrange(1, 12)
            words[at:at] = (words[at : at + q] or ["é"]) * random.randrange(1, 9)
        texts.append(random.choice([" ", "\t\n", "  "]).join(words))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in periodic_runs.find_runs(docs).collect()}
    assert len(found) == len(texts)
    assert [tuple(r) for r in found[3].runs] == [(0, 400_000, 1)] and found[3].collapsed == "a"
    for i, text in enumerate(texts):
        if i == 3:
            continue
        words = (text or "").split()
        runs = [r for r in slow_runs(words) if r[1] >= periodic_runs.MIN_WORDS]
        assert [tuple(r) for r in found[i].runs] == sorted(runs, key=lambda r: (r[0], r[2])), text
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.find_runs(docs.where("false")).count() == 0
