"""Scoring: split sizes, fitted preprocessing and model laws on small tables."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F

from leadlens.operators import explanations
from leadlens.operators import scoring as ops
from leadlens.plans import scoring
from leadlens.session import scratch_path
from leadlens.sources import schemas


def test_median_and_deviation(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x bigint")
    assert ops.exact_median(df, "x") == 2.5
    stats = ops.fit_numeric_stats(df.filter("x is not null"), ("x",))[0]
    assert round(stats.std_pop, 6) == 3.535534 and stats.mean == 4.0


def test_split_sizes_and_repeatability(spark, small_dir):
    feats = scoring.scoring_features(spark, small_dir)
    a = ops.stratified_split(feats)
    rows = a.collect()
    n = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    for c in (0, 1):
        n_c = sum(1 for r in rows if r["converted_flag"] == c)
        t_c = sum(1 for r in test if r["converted_flag"] == c)
        share = math.ceil(0.2 * n) * n_c / n
        assert math.floor(share) <= t_c <= math.ceil(share)
    b = {r["prospect_id"]: r["split"] for r in ops.stratified_split(feats.repartition(3)).collect()}
    assert b == {r["prospect_id"]: r["split"] for r in rows}
    other = {r["prospect_id"]: r["split"] for r in ops.stratified_split(feats, seed=7).collect()}
    assert other != b


def test_encoding_layout(spark, small_dir):
    enc = scoring.category_encoding(spark, small_dir).collect()
    idx = sorted(r["vector_index"] for r in enc)
    assert idx == list(range(3, 3 + len(enc)))
    vec = scoring.assembled_features(spark, small_dir).first()
    assert len(vec["features"]) == 3 + len(enc)
    assert sum(1 for v in vec["features"][3:] if v == 1.0) == 6


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return scoring.fit_models(spark, small_dir, trees=15)


def test_model_laws(spark, fitted):
    imp = fitted.gbt.featureImportances.toArray()
    assert abs(imp.sum() - 1) < 1e-9 and (imp >= 0).all()
    scored = ops.predict_conversion(fitted.gbt, fitted.test_vec)
    p = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0 <= p[0] <= p[1] <= 1
    from leadlens.operators.metrics import roc_auc

    assert roc_auc(scored, "probability", "converted_flag").first()["roc_auc"] > 0.5
    top = ops.feature_importances(fitted.gbt, fitted.layout, spark).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert all(a["importance"] >= b["importance"] for a, b in zip(top, top[1:]))


def test_explanations_add_up_to_the_score(spark, fitted):
    path = scratch_path(spark, "model")
    ops.save_scorer(spark, fitted.gbt, fitted.layout, path)
    model, layout = ops.load_scorer(spark, path)
    assert layout == fitted.layout
    rows = explanations.explain(fitted.features, f"{path}/model", model.treeWeights, layout).collect()
    vectors = ops.assemble_features(fitted.features, layout, as_vector=True)
    scores = {r.prospect_id: r.probability for r in ops.predict_conversion(model, vectors).collect()}
    by_lead = {}
    for r in rows:
        by_lead.setdefault(r.prospect_id, []).append(r)
    assert by_lead.keys() == scores.keys()
    for lead, parts in by_lead.items():
        assert len(parts) == 9
        assert sum(r.contribution for r in parts) == pytest.approx(parts[0].log_odds - parts[0].base_value, abs=1e-9)
        assert parts[0].log_odds == pytest.approx(math.log(scores[lead] / (1 - scores[lead])), abs=1e-6)


def test_shapley_values_equal_all_orders():
    from itertools import permutations

    kept = [0.3, 0.6, 0.5]
    table = explanations._shapley(2.0, kept)
    for pattern in range(8):
        met = [pattern >> i & 1 for i in range(3)]
        worth = lambda present: 2.0 * math.prod(met[i] if i in present else kept[i] for i in range(3))
        for i in range(3):
            gains = [worth(o[: o.index(i) + 1]) - worth(o[: o.index(i)]) for o in permutations(range(3))]
            assert table[pattern, i] == pytest.approx(sum(gains) / 6)


def test_new_leads_are_scored_from_the_stored_files(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ops.train_gbt, "__defaults__", (5, *ops.train_gbt.__defaults__[1:]))
    out = scratch_path(spark, "scores")
    first = scoring.score_new_leads(spark, small_dir, out).collect()
    assert first and all(r.created_date >= scoring.NEW_SINCE for r in first)
    again = scoring.score_leads(spark.newSession(), small_dir, f"{out}/scorer", scoring.NEW_SINCE).collect()
    assert sorted(again) == sorted(first)


def test_replaced_files_lead_to_a_new_fit(spark, small_dir, tmp_path):
    for name in schemas.EXTRACTS:
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = scoring.fit_models(spark, str(tmp_path), trees=2)
    assert scoring.fit_models(spark, str(tmp_path), trees=2) is before
    half = spark.read.parquet(f"{small_dir}/crm_lead_timeline.parquet").limit(200).toPandas()
    half.to_parquet(tmp_path / "crm_lead_timeline.parquet", coerce_timestamps="us")
    after = scoring.fit_models(spark, str(tmp_path), trees=2)
    assert 0 < after.features.count() <= 200 < before.features.count()


def test_training_passes_over_few_parts(spark, monkeypatch):
    """Rows spread over many small partitions are trained on in one part for each core, or more if large."""
    numbers = [F.col("id").cast("double").alias(c) for c in ops.NUMERIC_FEATURES]
    names = [F.lit("a").alias(c) for c in ops.CATEGORICAL_FEATURES]
    key = F.col("id").cast("string").alias("prospect_id")
    rows = spark.range(0, 400, 1, 40).select(key, F.col("id").alias("lead_number"), *numbers, *names, (F.col("id") % 2).cast("int").alias(ops.LABEL), F.lit("train").alias("split"))
    layout = ops.FeatureLayout([ops.NumericStats(c, 0.0, 0.0, 1.0) for c in ops.NUMERIC_FEATURES], [])
    for size, parts in ((500_000, spark.sparkContext.defaultParallelism), (20, 20)):
        monkeypatch.setattr(ops, "ROWS_PER_PART", size, raising=False)
        vectors = scoring.FittedModels(rows, rows, layout, trees=1, seed=1).train_vec
        assert vectors.rdd.getNumPartitions() == parts
        assert vectors.count() == 400


def test_no_task_trains_on_more_than_a_hundred_thousand_rows(spark):
    n = 100_000 * spark.sparkContext.defaultParallelism + 1
    numbers = [F.lit(1.0).alias(c) for c in ops.NUMERIC_FEATURES]
    names = [F.lit("a").alias(c) for c in ops.CATEGORICAL_FEATURES]
    rows = spark.range(n).select(F.col("id").cast("string").alias("prospect_id"), F.col("id").alias("lead_number"), *numbers, *names, F.lit(1).alias(ops.LABEL))
    layout = ops.FeatureLayout([ops.NumericStats(c, 0.0, 0.0, 1.0) for c in ops.NUMERIC_FEATURES], [])
    assert ops.training_vectors(rows, layout).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism + 1


def test_reports_read_stored_leads_and_scores(spark, fitted):
    """Neither the features nor the holdout scores are worked out again for each report."""
    assert len(fitted.train_vec.first()["features"].indices) <= 9
    for stored in (fitted.features, fitted.gbt_holdout, fitted.logistic_holdout):
        assert "UDF" not in stored._jdf.queryExecution().toString() and not stored.inputFiles()
    assert fitted.gbt_holdout.count() == fitted.logistic_holdout.count() == fitted.test_vec.count()


def test_a_fit_cleans_leads_once(spark, small_dir):
    """Features and the list of courses come from one stored copy of the cleaned leads."""
    stored = ops.scoring_features(scoring._stored_leads(spark, small_dir))
    assert not [f for f in stored.inputFiles() if "crm_lead_timeline" in f or "leads_raw" in f]
    plain = scoring.scoring_features(spark, small_dir)
    assert stored.count() == plain.count() > 0
    assert stored.exceptAll(plain).isEmpty()
