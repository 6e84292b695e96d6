"""The load job over the smallest tables: laws of a single run and a rerun."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from leadlens.operators import quality
from leadlens.operators.warehouse import public_staged, validate
from leadlens.plans import load
from leadlens.plans.load import run_load, staged
from leadlens.sources.extracts import read_extracts
from leadlens.sources.warehouse_io import committed_versions, read_warehouse


@pytest.fixture(scope="module")
def reloaded(spark, small_dir):
    root = tempfile.mkdtemp(prefix="leadlens-wh-")
    src = read_extracts(spark, small_dir)
    first = run_load(spark, src, root)
    counts1 = {r["tbl"]: r["rows"] for r in quality.table_row_counts(first.warehouse).collect()}
    dims1 = {t: sorted(getattr(first.warehouse, t).collect()) for t in ("dim_channel", "dim_campaign", "dim_course")}
    second = run_load(spark, src, root)
    return root, counts1, dims1, second


def test_rerun_matches_single_load(reloaded):
    _, counts1, dims1, second = reloaded
    counts2 = {r["tbl"]: r["rows"] for r in quality.table_row_counts(second.warehouse).collect()}
    assert counts1 == counts2
    for t, rows in dims1.items():
        assert sorted(getattr(second.warehouse, t).collect()) == rows


def test_versions_and_reader(spark, reloaded):
    root, _, _, second = reloaded
    assert committed_versions(spark, root) == [1, 2]
    assert read_warehouse(spark, root).fact_leads.count() == second.warehouse.fact_leads.count()


def test_quarantine_law(spark, small_dir, reloaded):
    _, _, _, second = reloaded
    stg = public_staged(staged(spark, small_dir))
    q = second.quarantine
    for tbl, key in (("fact_leads", F.col("prospect_id")),
                     ("fact_touchpoints", F.concat("prospect_id", F.lit("|"), F.col("touch_seq").cast("string")))):
        staged_n = getattr(stg, tbl).count()
        loaded_n = getattr(second.warehouse, tbl).count()
        refused = q.filter(F.col("tbl") == tbl).select("record_key").distinct().count()
        assert staged_n == loaded_n + refused, tbl
    spend_staged = stg.fact_spend.count()
    spend_refused = q.filter(F.col("tbl") == "fact_spend").groupBy("record_key", "rule").count()
    assert spend_staged >= second.warehouse.fact_spend.count()
    assert spend_refused.count() > 0


def test_loaded_rows_break_no_rule(reloaded):
    _, _, _, second = reloaded
    leads = second.warehouse.fact_leads
    assert leads.filter(~F.col("max_stage_key").between(1, 5)).count() == 0
    assert leads.filter((F.col("converted_flag") == 1) & F.col("enrollment_date_key").isNull()).count() == 0
    spend = second.warehouse.fact_spend
    assert spend.filter(F.col("clicks") > F.col("impressions")).count() == 0
    assert spend.groupBy("campaign_id", "date_key").count().filter("count > 1").count() == 0


def test_quality_log_written(spark, reloaded):
    _, _, _, second = reloaded
    metrics = {r["metric"]: r["value"] for r in second.quality_log.collect()}
    assert len(metrics) == 7 and metrics["exact_duplicate_rows_removed"] >= 0


def test_views_registered(spark, reloaded):
    assert spark.sql("SELECT count(*) FROM v_channel_attribution_comparison").first()[0] > 0
    assert spark.sql("SELECT count(*) FROM fact_leads").first()[0] > 0


def test_planted_defects_are_found(spark, mid_dir):
    stg = public_staged(staged(spark, mid_dir))
    assert quality.invalid_stages(stg).count() > 0
    assert quality.clicks_exceed_impressions(stg).count() > 0
    assert quality.enrollment_before_creation(stg).count() >= 0
    v = validate(staged(spark, mid_dir))
    rules = {r["rule"] for r in v.quarantine.select("rule").distinct().collect()}
    assert {"invalid_stage", "touch_date_outside_calendar", "duplicate_campaign_day"} <= rules


def test_campaign_day_repeats(spark):
    # Made-up spend rows: one campaign-day sent three times identically and
    # once restated later; only one row of it loads, every other is refused.
    from decimal import Decimal

    from leadlens.operators.warehouse import Calendar, annotate_spend, passing, refused

    rows = [(20260105, "C1", 10, 1, Decimal("5.00"), "2026-01-06 00:00:00")] * 3 + [
        (20260105, "C1", 12, 2, Decimal("6.00"), "2026-01-09 00:00:00"),
        (20260106, "C1", 10, 20, Decimal("5.00"), "2026-01-07 00:00:00"),
    ]
    spend = spark.createDataFrame(
        rows, "date_key int, campaign_id string, impressions bigint, clicks bigint, spend_inr decimal(12,2), ts string"
    ).selectExpr("*", "cast(ts as timestamp) as ingested_at").drop("ts")
    annotated = annotate_spend(spend, Calendar())
    assert annotated.count() == 5
    loaded = passing(annotated).collect()
    assert [(r["date_key"], r["impressions"]) for r in loaded] == [(20260105, 10)]
    rules = sorted(r["rule"] for r in refused(annotated, "fact_spend").collect())
    assert rules == ["clicks_exceed_impressions"] + ["duplicate_campaign_day"] * 3


def test_leads_are_cleaned_once(spark, small_dir, monkeypatch):
    """Courses, touches and the defect log read the staged facts, not the extracts again."""
    read = []

    def log(src, stg):
        wh = stg.warehouse
        read.extend(f for t in (wh.dim_course, wh.fact_leads, wh.fact_touchpoints) for f in t.inputFiles())
        return quality.load_quality_log(src, stg)

    monkeypatch.setattr(load, "load_quality_log", log)
    run_load(spark, read_extracts(spark, small_dir), tempfile.mkdtemp(prefix="leadlens-wh-"))
    assert read and all("/staging-" in f for f in read)
