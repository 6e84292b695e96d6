"""Classes against a comparison of all pairs, on made-up texts with copies and templates."""

import random

from leadlens.llm import near_duplicates


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_recall_against_all_pairs(spark):
    random.seed(8)
    word = lambda: "".join(random.choices("abcdefghij", k=5))
    texts = [None, None, "", "", "one", "one", "three little words"]
    for copies, changes in ((60, 1), (2, 2), (2, 4), (3, 3), (5, 2), (2, 0)) * 6:
        base = [word() for _ in range(200)]
        for _ in range(copies):
            own = list(base)
            for _ in range(changes):
                own[random.randrange(200)] = word()
            texts.append(" ".join(own))
    template = [word() for _ in range(160)]  # pages that share four fifths of their words, yet differ
    texts += [" ".join(template + [word() for _ in range(40)]) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert len(found) == len(texts)

    sets, links = [shingles(t) for t in texts], []
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common >= 0.8 * len(a | sets[j]) and (common or texts[i] == texts[j] is not None):
                links.append((j, i))
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    assert all(top(i) == top(c) for i, c in found.items())
    assert sum(found[a] == found[b] for a, b in links) >= 0.99 * len(links)
    assert near_duplicates.near_duplicates(spark, docs.where("false")).count() == 0


def test_no_link_in_a_large_group_is_lost(spark, monkeypatch):
    """Each made-up page is a near duplicate of one other only, among many that are almost as close."""
    random.seed(5)
    words = lambda n: ["".join(random.choices("abcdefghij", k=6)) for _ in range(n)]
    template = words(435)
    pages = [template + words(19) for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(pages[i % 150] + words(46))) for i in range(300)], "doc_id long, text string")
    for unit in (near_duplicates.UNIT, 40 * near_duplicates.SHORT):  # in one task, and dealt over several
        monkeypatch.setattr(near_duplicates, "UNIT", unit)
        found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark, docs).collect()}
        assert found == {i: i % 150 for i in range(300)}
