"""Four increments against one full load, and what repeats, stops and late leads do."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadlens.operators.warehouse import validate
from leadlens.plans import increments
from leadlens.plans.jobs import QUARTERS
from leadlens.plans.load import extracts, staged
from leadlens.session import scratch_path
from leadlens.sources.warehouse_io import committed_versions
from tests.helpers import as_bag, assert_same_rows


def contents(wh):
    return {t: as_bag(df.collect()) for t, df in wh.as_dict().items()}


def test_increments_equal_one_load(spark, small_dir, monkeypatch):
    """The second increment is stopped before its commit once; the last one is repeated."""
    root, src = scratch_path(spark, "increments"), extracts(spark, small_dir)
    increments.run_increment(spark, src, root, QUARTERS[0])
    before = contents(increments.read_increments(spark, root))
    with monkeypatch.context() as patch:
        patch.setattr(increments, "commit_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            increments.run_increment(spark, src, root, QUARTERS[2])
    assert contents(increments.read_increments(spark, root)) == before

    for until in (QUARTERS[1], None):
        increments.run_increment(spark, src, root, until)
    assert committed_versions(spark, root) == [1, 2, 3]
    wh = increments.read_increments(spark, root)
    after = contents(wh)
    for name in ("dim_channel", "dim_campaign", "dim_course"):
        assert before[name] <= after[name]
    full = validate(staged(spark, small_dir))
    for name in ("fact_leads", "fact_touchpoints", "fact_spend"):
        assert after[name] == as_bag(getattr(full, name).select(*getattr(wh, name).columns).collect())
    assert_same_rows(increments.read_quarantine(spark, root).collect(), full.quarantine.collect(), "quarantine")
    assert increments.run_increment(spark, src, root) is None


def test_touches_wait_for_their_lead(spark, small_dir):
    src = extracts(spark, small_dir)
    at = lambda day: F.lit(dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc))
    one = src.crm_lead_timeline.where("max_stage_reached = 1 and enrollment_date is null and commission_inr is null").limit(1).withColumn("prospect_id", F.lit("late"))
    touch = src.touchpoints.limit(1).withColumns({"prospect_id": F.lit("late"), "touch_seq": F.lit(7), "touch_date": F.lit("2026-01-02")})
    src = dataclasses.replace(
        src,
        crm_lead_timeline=one.withColumns({"lead_created_date": F.lit("2026-01-02"), "ingested_at": at(9)}),
        touchpoints=touch.withColumn("ingested_at", at(3)).unionByName(touch.withColumns({"touch_date": F.lit("2026-01-04"), "ingested_at": at(8)})),
        ad_spend_daily=src.ad_spend_daily.limit(0),
    )
    root = scratch_path(spark, "increments")
    seen = []
    for day in (5, 9, 10):
        increments.run_increment(spark, src, root, dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc))
        seen.append([(r.touch_seq, r.touch_date_key) for r in increments.read_increments(spark, root).fact_touchpoints.collect()])
    assert seen == [[], [], [(7, 20260102)]]
