"""Removal effects, campaign credit, period totals, header spellings and hot prospects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadlens.operators import attribution, common, journeys, kpis
from leadlens.plans import jobs
from leadlens.plans.load import loaded
from leadlens.session import scratch_path
from leadlens.sources.extracts import LEADS_RAW_REQUIRED, unite_web_exports
from tests.helpers import assert_same_rows
from tests.test_hand_warehouse import wh


def test_removal_effects_of_a_worked_chain():
    # Paths: A wins, A B wins, B is lost.  From the start A follows 2 of 3 times; A wins
    # or goes on to B by halves; B wins half the time.  p = 2/3 * 3/4 + 1/3 * 1/2 = 2/3.
    steps = {(None, "A", 0): 2, ("A", None, 1): 1, ("A", "B", 0): 1, ("B", None, 1): 1, (None, "B", 0): 1, ("B", None, 0): 1}
    effects = attribution.removal_effects(steps)
    # Without A only the last third can win by half, 1/6; without B, A wins by half, 1/3.
    assert effects == pytest.approx({"A": 1 - (1 / 6) / (2 / 3), "B": 1 - (1 / 3) / (2 / 3)})
    assert attribution.removal_effects({(None, "A", 0): 1, ("A", None, 0): 1}) is None


def test_removal_effect_attribution(wh):
    rows = attribution.removal_effect_attribution(wh).collect()
    # Worked from the five journeys: every way to win leads through A, or through O after A.
    assert {r.channel_name for r in rows} == {"A", "B", "O"}
    assert sum(r.credit_share for r in rows) == pytest.approx(1)
    assert sum(r.attributed_enrollments for r in rows) == pytest.approx(3)
    assert sum(r.attributed_revenue for r in rows) == pytest.approx(37000)
    assert max(rows, key=lambda r: r.removal_effect).channel_name == "A"


def test_conversion_paths(wh):
    rows = [(r.path, r.touches, r.enrollments, int(r.revenue_inr)) for r in journeys.conversion_paths(wh).collect()]
    assert rows == [("A", 1, 1, 10000), ("B > A", 2, 1, 12000), ("B > A > O", 3, 1, 15000)]


def test_campaign_credit_adds_up(spark, small_dir):
    wh = loaded(spark, small_dir)
    sums = lambda df: df.agg(*[F.sum(f"{m}_revenue").cast("double") for m in attribution.MODELS]).first()
    per_campaign = attribution.campaign_attribution_comparison(wh)
    assert tuple(sums(per_campaign)) == pytest.approx(tuple(sums(attribution.channel_attribution_comparison(wh))), abs=2)
    assert per_campaign.agg(F.sum("total_spend_inr")).first()[0] == wh.fact_spend.agg(F.sum("spend_inr")).first()[0]


def test_period_rollup(spark, small_dir):
    folder = scratch_path(spark, "reach")
    rows = {(r.grain, r.period_start, r.channel_group): r for r in jobs.kpi_period_rollup(spark, small_dir, folder).collect()}
    touched = loaded(spark, small_dir).fact_touchpoints
    assert rows["total", None, None].touched_prospects == pytest.approx(touched.select("prospect_id").distinct().count(), rel=0.03)
    total = rows["total", None, None]
    for grain in ("day", "week", "month", "total"):
        mine = [r for r in rows.values() if r.grain == grain and r.channel_group]
        for c in ("spend_inr", "leads_generated", "enrollments", "revenue_inr"):
            assert sum(r[c] for r in mine) == total[c]
    # The same touches added again change no count of different prospects.
    again = {(r.grain, r.period_start, r.channel_group): r for r in jobs.kpi_period_rollup(spark, small_dir, folder).collect()}
    assert again == rows


def test_web_exports_with_other_headers(spark):
    names = [*LEADS_RAW_REQUIRED, "what_is_your_current_occupation"]
    one = spark.createDataFrame([("a", 1, "x", 1, "s", 5, "o")], names)
    other = ["Prospect ID", "LeadNumber", "LEAD SOURCE", "converted", "Specialization ", "time_spent_on_website", "Current Occupation"]
    two = spark.createDataFrame([("b", "2", "x", "0", "s", "bad", "o")], other)
    rows = unite_web_exports([one, two]).select(*names, "city").collect()
    assert [tuple(r) for r in rows] == [("a", 1, "x", 1, "s", 5, "o", None), ("b", 2, "x", 0, "s", None, "o", None)]
    with pytest.raises(ValueError, match="lead_source"):
        unite_web_exports([one, two.drop("LEAD SOURCE")])


def test_a_hot_key_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "HOT_KEYS", 2)
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 100 == 1, None).otherwise(F.col("id").cast("string")).alias("k"), "id")
    per_key = rows.where("k is not null").groupBy("k").agg(F.count("*").alias("n")).where("k != '3'")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined = common.join_per_key(rows, per_key, "k", "n")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4000 and max(sizes) < 1000
        assert_same_rows(joined.collect(), rows.join(per_key, "k", "left").select("k", "id", "n").collect())
        assert common.join_per_key(rows, per_key, "k", "n", "inner").count() == rows.join(per_key, "k").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
