"""Distributed ranks and running totals against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadlens.operators.metrics import score_deciles
from leadlens.operators.ranking import global_row_number, group_row_number, running_totals


def test_decile_sizes_1848(spark):
    df = spark.range(1848).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("s"))
    sizes = {r["decile"]: r["count"] for r in score_deciles(df, "s", "k").groupBy("decile").count().collect()}
    assert [sizes[i] for i in range(1, 11)] == [185, 185, 185, 184, 185, 185, 184, 185, 185, 185]


def test_single_row_is_decile_one(spark):
    df = spark.createDataFrame([("a", 3)], "k string, s int")
    assert score_deciles(df, "s", "k").first()["decile"] == 1


def test_global_rank_with_dominant_score(spark):
    # A third of the rows share one score; the tie-break must still split them.
    rnd = random.Random(7)
    rows = [(f"p{i:05d}", 0 if i % 3 == 0 else rnd.randint(1, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, s int").repartition(5)
    got = {r["k"]: r["rn"] for r in global_row_number(df, [F.col("s").desc(), F.col("k")], "rn").collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_group_rank_with_hot_group(spark):
    rows = [("hot", i, (i * 37) % 101) for i in range(2000)] + [(f"g{j}", i, i) for j in range(30) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, seq int, d int")
    got = {(r["g"], r["seq"]): r["n"] for r in group_row_number(df, ["g"], ["d", "seq"], "n").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        mine = sorted([r for r in rows if r[0] == g], key=lambda r: (r[2], r[1]))
        want.update({(g, r[1]): i + 1 for i, r in enumerate(mine)})
    assert got == want


def test_running_totals(spark):
    rows = [(i, (i * 13) % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "o int, v int").repartition(4)
    got = {r["o"]: r["cum_v"] for r in running_totals(df, [F.col("o")], {"v": F.col("v")}).collect()}
    acc, want = 0, {}
    for o, v in rows:
        acc += v
        want[o] = acc
    assert got == want


def test_repartitioning_changes_nothing(spark):
    df = spark.range(400).select(F.col("id").cast("string").alias("k"), (F.col("id") % 5).alias("s"))
    a = {r["k"]: r["decile"] for r in score_deciles(df.repartition(1), "s", "k").collect()}
    b = {r["k"]: r["decile"] for r in score_deciles(df.repartition(7), "s", "k").collect()}
    assert a == b
