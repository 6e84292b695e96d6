"""ROC-AUC, average precision, classification report and gains tables."""

from __future__ import annotations

import random

import pytest

from leadlens.operators.metrics import average_precision, classification_report, decile_lift, roc_auc, score_deciles

EXAMPLE = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]


def test_auc_and_ap_example(spark):
    df = spark.createDataFrame(EXAMPLE, "s double, y int")
    r = roc_auc(df, "s", "y").first()
    assert round(r["roc_auc"], 4) == 0.8333 and (r["positives"], r["negatives"]) == (3, 3)
    assert round(average_precision(df, "s", "y").first()[0], 4) == 0.8056


def test_auc_matches_pair_count(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 20), rnd.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "s int, y int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert roc_auc(df, "s", "y").first()["roc_auc"] == pytest.approx(want, abs=1e-12)


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "s double, y int")
    assert roc_auc(df, "s", "y").first()["roc_auc"] is None


def test_classification_report(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (1, 1), (0, 1)]
    df = spark.createDataFrame(rows, "prediction int, y int")
    rep = {r["label"]: r for r in classification_report(df, "prediction", "y").collect()}
    assert rep["1"]["precision"] == round(2 / 3, 4) and rep["1"]["recall"] == round(2 / 3, 4)
    assert rep["accuracy"]["f1"] == round(4 / 6, 4) and rep["accuracy"]["precision"] is None
    assert rep["weighted avg"]["support"] == 6


def test_gains_table_laws(spark):
    rnd = random.Random(5)
    rows = [(f"k{i}", rnd.random(), 1 if rnd.random() < 0.3 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, s double, y int")
    table = decile_lift(score_deciles(df, "s", "k"), "decile", "s", "y").collect()
    assert [r["decile"] for r in table] == list(range(1, 11))
    assert table[-1]["cum_leads"] == 1000 and table[-1]["cum_capture_rate_pct"] == 100.0
    for a, b in zip(table, table[1:]):
        assert a["min_score"] >= b["max_score"]
