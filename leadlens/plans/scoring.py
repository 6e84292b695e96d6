"""Lead-scoring jobs: features, split, fitted preprocessing, both models,
holdout evaluation, published scores and the gains tables.

Fitting is eager and runs many Spark jobs, so reports over the same unchanged files
share one fit.  New or replaced files lead to new features and new models.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import date_from_key, round_half_even
from leadlens.operators import explanations, metrics, scoring
from leadlens.operators.scoring import LABEL
from leadlens.operators.warehouse import Warehouse, loaded_warehouse
from leadlens.plans.load import extracts, loaded, staged
from leadlens.session import checkpoint_root, scratch_path
from leadlens.sources.warehouse_io import export_csv


@dataclass
class FittedModels:
    """One split and its preprocessing; each model is trained when first asked for."""

    features: DataFrame
    split: DataFrame
    layout: scoring.FeatureLayout
    trees: int
    seed: int

    @cached_property
    def train_vec(self) -> DataFrame:
        return scoring.training_vectors(self.split.filter(F.col("split") == "train"), self.layout)

    @cached_property
    def test_vec(self) -> DataFrame:
        return scoring.assemble_features(self.split.filter(F.col("split") == "test"), self.layout, as_vector=True)

    @cached_property
    def logistic(self):
        return scoring.train_logistic(self.train_vec, self.train_vec.count())

    @cached_property
    def gbt(self):
        return scoring.train_gbt(self.train_vec, trees=self.trees, seed=self.seed)

    @cached_property
    def logistic_holdout(self) -> DataFrame:
        """The test leads as the logistic model scores them, stored: reports read them several times."""
        return scoring.predict_conversion(self.logistic, self.test_vec).checkpoint()

    @cached_property
    def gbt_holdout(self) -> DataFrame:
        """The test leads as the boosted model scores them, stored as well."""
        return scoring.predict_conversion(self.gbt, self.test_vec).checkpoint()


#: The last fit, under the state of the files that it learned from.
_LAST: dict[tuple, FittedModels] = {}
LEARNED_FROM = ("leads_raw", "crm_lead_timeline", "channel_mapping", "campaign_master")


def _state(spark: SparkSession, source_dir: str) -> tuple:
    """Names, sizes and times of the files behind the features."""
    paths = [f"{source_dir.rstrip('/')}/{t}.parquet" for t in LEARNED_FROM]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", F.col("modificationTime").cast("string"))
    return tuple(sorted(tuple(r) for r in files.collect()))


def _stored_leads(spark: SparkSession, source_dir: str) -> Warehouse:
    """The loaded warehouse over a stored copy of the staged leads, from which the courses come too.

    Leads are then cleaned once, not again for the list of courses.
    """
    stg = staged(spark, source_dir)
    leads = stg.warehouse.fact_leads.checkpoint()
    courses = leads.select("specialization").distinct()
    tables = stg.warehouse.thunks() | {"fact_leads": leads, "dim_course": courses}
    return loaded_warehouse(replace(stg, warehouse=Warehouse(**tables)))


def scoring_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.scoring_features(loaded(spark, source_dir))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    feats = scoring_features(spark, source_dir)
    return scoring.stratified_split(feats).select("prospect_id", LABEL, "split")


def training_numeric_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, mean, population deviation and scale fitted on all feature rows."""
    feats = scoring_features(spark, source_dir)
    return scoring.numeric_stats_frame(scoring.fit_numeric_stats(feats), spark)


def category_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot layout fitted on all feature rows."""
    return scoring.fit_category_encoding(scoring_features(spark, source_dir))


def assembled_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model vectors of every lead, with preprocessing fitted on all rows."""
    feats = scoring_features(spark, source_dir).cache()
    return scoring.assemble_features(feats, scoring.fit_layout(feats))


def fit_models(
    spark: SparkSession, source_dir: str, trees: int = scoring.GBT_TREES, seed: int = scoring.SEED
) -> FittedModels:
    """Split the leads and fit the preprocessing on the training rows."""
    key = (spark.sparkContext.applicationId, source_dir, _state(spark, source_dir), trees, seed)
    if key not in _LAST:
        checkpoint_root(spark)
        feats = scoring.scoring_features(_stored_leads(spark, source_dir)).checkpoint()  # the split reads them three times
        split = scoring.stratified_split(feats, seed=seed).checkpoint(eager=True)
        layout = scoring.fit_layout(split.filter(F.col("split") == "train"))
        _LAST.clear()
        _LAST[key] = FittedModels(split.drop("split"), split, layout, trees, seed)
    return _LAST[key]


def train_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the logistic baseline, one row per vector slot plus intercept."""
    m = fit_models(spark, source_dir)
    return scoring.logistic_coefficients(m.logistic, m.layout, spark)


def train_gbt(spark: SparkSession, source_dir: str) -> DataFrame:
    """The boosted challenger's trees: weight, node count and depth."""
    return scoring.gbt_trees(fit_models(spark, source_dir).gbt, spark)


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout ROC-AUC and average precision of both models."""
    m = fit_models(spark, source_dir)
    rows = []
    for name, scored in (("logistic_regression", m.logistic_holdout), ("gradient_boosting", m.gbt_holdout)):
        auc = metrics.roc_auc(scored, "probability", LABEL).select("roc_auc")
        ap = metrics.average_precision(scored, "probability", LABEL)
        rows.append(auc.crossJoin(ap).select(F.lit(name).alias("model"), "roc_auc", "average_precision"))
    return rows[0].unionByName(rows[1])


def holdout_decile_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gains table of the boosted model on the holdout rows."""
    m = fit_models(spark, source_dir)
    ranked = metrics.score_deciles(m.gbt_holdout, "probability", "prospect_id")
    return metrics.decile_lift(ranked, "decile", "probability", LABEL)


def top_feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    m = fit_models(spark, source_dir)
    return scoring.feature_importances(m.gbt, m.layout, spark)


def lead_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every lead scored 0-100 by the boosted model, with its score decile."""
    m = fit_models(spark, source_dir)
    vec = scoring.assemble_features(m.features, m.layout, True, "lead_number")
    scored = scoring.predict_conversion(m.gbt, vec, 0.5, "lead_number").select(
        "prospect_id",
        "lead_number",
        LABEL,
        round_half_even(F.col("probability") * 100.0, 2).alias("lead_score"),
    ).checkpoint()  # ranking reads the scores twice
    ranked = metrics.score_deciles(scored, "lead_score", "prospect_id")
    return ranked.select(
        "prospect_id", "lead_number", LABEL, "lead_score", F.col("decile").alias("lead_score_decile")
    )


def holdout_classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the boosted model on the holdout leads."""
    m = fit_models(spark, source_dir)
    return metrics.classification_report(m.gbt_holdout, "prediction", LABEL)


def lead_score_explanations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each feature raises or lowers every lead's score."""
    m = fit_models(spark, source_dir)
    path = scratch_path(spark, "explained_model")
    scoring.save_scorer(spark, m.gbt, m.layout, path)
    return explanations.explain(m.features, f"{path}/model", m.gbt.treeWeights, m.layout)


def train_scorer(spark: SparkSession, source_dir: str, model_dir: str, before: dt.date) -> None:
    """Learn the boosted model and its preprocessing from leads created before a day, and store them."""
    checkpoint_root(spark)
    feats = scoring.scoring_features(_stored_leads(spark, source_dir), "created_date_key")
    known = feats.where(date_from_key("created_date_key") < F.lit(before)).checkpoint()
    layout = scoring.fit_layout(known)
    model = scoring.train_gbt(scoring.training_vectors(known, layout))
    scoring.save_scorer(spark, model, layout, model_dir)


def score_leads(spark: SparkSession, source_dir: str, model_dir: str, since: dt.date) -> DataFrame:
    """Leads created from a day on, scored 0-100 with a stored model."""
    model, layout = scoring.load_scorer(spark, model_dir)
    more = ("lead_number", "created_date_key")
    feats = scoring.scoring_features(loaded(spark, source_dir), "created_date_key")
    new = feats.where(date_from_key("created_date_key") >= F.lit(since))
    scored = scoring.predict_conversion(model, scoring.assemble_features(new, layout, True, *more), 0.5, *more)
    return scored.select(
        "prospect_id", "lead_number", date_from_key("created_date_key").alias("created_date"), LABEL,
        round_half_even(F.col("probability") * 100.0, 2).alias("lead_score"), F.col("prediction").alias("predicted_flag"),
    )


#: Leads created from this day on are scored by what earlier ones taught.
NEW_SINCE = dt.date(2026, 9, 1)


def score_new_leads(spark: SparkSession, source_dir: str, out_dir: str | None = None, since: dt.date = NEW_SINCE) -> DataFrame:
    """Train on earlier leads, store the model, and write the scores of newer ones.

    With a stored model from an earlier run, score_leads alone does the regular job.
    """
    out = out_dir or scratch_path(spark, "new_scores")
    train_scorer(spark, source_dir, f"{out}/scorer", since)
    score_leads(spark, source_dir, f"{out}/scorer", since).write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def population_decile_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    s = lead_scores(spark, source_dir)
    return metrics.decile_lift(s, "lead_score_decile", "lead_score", LABEL)


def run_scoring(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Whole scoring job: fit, evaluate, publish three outputs; returns the scores."""
    scores = lead_scores(spark, source_dir)
    out = out_dir.rstrip("/")
    model_comparison(spark, source_dir).write.mode("overwrite").json(f"{out}/model_comparison")
    export_csv(holdout_decile_lift(spark, source_dir), f"{out}/lead_score_deciles", single_file=True)
    export_csv(top_feature_importances(spark, source_dir), f"{out}/top_feature_importances", single_file=True)
    export_csv(holdout_classification_report(spark, source_dir), f"{out}/holdout_classification_report", single_file=True)
    export_csv(scores, f"{out}/lead_scores")
    return spark.read.schema(
        "prospect_id string, lead_number bigint, converted_flag int, lead_score double, lead_score_decile int"
    ).option("header", True).csv(f"{out}/lead_scores")


# Deterministic-score metrics over the raw web export ------------------------

def _raw_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return extracts(spark, source_dir).leads_raw.select(
        "prospect_id",
        F.coalesce("total_time_spent_on_website", F.lit(0)).cast("bigint").alias("score"),
        F.col("converted").alias("label"),
    )


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_auc(_raw_scores(spark, source_dir), "score", "label")


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.average_precision(_raw_scores(spark, source_dir), "score", "label")


# A lead whose website time is s seconds gets probability s / (s + 600).
HALF_SATURATION_SECONDS = 600


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _raw_scores(spark, source_dir)
    p = F.when(F.col("score") == 0, F.lit(0.0)).otherwise(
        F.col("score") / (F.col("score") + F.lit(HALF_SATURATION_SECONDS))
    )
    pred = s.withColumn("prediction", F.when(p >= 0.5, 1).otherwise(0))
    return metrics.classification_report(pred, "prediction", "label")


def score_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    ranked = metrics.score_deciles(_raw_scores(spark, source_dir), "score", "prospect_id")
    return ranked.select("prospect_id", "score", "score_rank", F.col("decile").cast("int"))


def decile_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    ranked = metrics.score_deciles(_raw_scores(spark, source_dir), "score", "prospect_id")
    return metrics.decile_lift(ranked, "decile", "score", "label")
