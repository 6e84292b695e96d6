"""Streaming jobs fed file by file, stopped and restarted, against batch results."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from leadlens.operators.warehouse import channel_members, campaign_members, stage_fact_spend, known_campaign_ids
from leadlens.sources.extracts import read_extracts
from leadlens.streaming import jobs
from tests.helpers import assert_same_rows


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files in ingested_at order, one file per part."""
    ordered = df.withColumn("_b", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingested_at")))
    paths = []
    for b in range(1, parts + 1):
        p = f"{folder}/part{b:02d}"
        ordered.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def src(spark, small_dir):
    return read_extracts(spark, small_dir)


def _members(src):
    return campaign_members(src.campaign_master, channel_members(src.channel_mapping))


def test_touch_ingest_restart(spark, src):
    base = tempfile.mkdtemp(prefix="leadlens-stream-")
    landing = f"{base}/landing"
    _land(src.touchpoints, landing, 3)
    members = _members(src)
    glob = f"{landing}/part*/*.parquet"
    q = jobs.start_touch_ingest(spark, glob, src.channel_mapping, members, f"{base}/t", f"{base}/c", max_files=1)
    q.awaitTermination()
    first = spark.read.parquet(f"{base}/t").count()
    # A restart over the same checkpoint adds nothing.
    jobs.start_touch_ingest(spark, glob, src.channel_mapping, members, f"{base}/t", f"{base}/c", max_files=1).awaitTermination()
    out = spark.read.parquet(f"{base}/t")
    assert out.count() == first
    assert out.select("prospect_id", "touch_seq").distinct().count() == first
    assert first == src.touchpoints.select("prospect_id", "touch_seq").distinct().count()


def test_lead_upsert_matches_batch(spark, src):
    base = tempfile.mkdtemp(prefix="leadlens-stream-")
    landing = f"{base}/landing"
    _land(src.crm_lead_timeline, landing, 3)
    glob = f"{landing}/part*/*.parquet"
    jobs.start_lead_upsert(spark, glob, src.channel_mapping, f"{base}/t", f"{base}/c", max_files=1).awaitTermination()
    streamed = jobs.latest_lead_state(spark, f"{base}/t")
    base2 = tempfile.mkdtemp(prefix="leadlens-stream-")
    jobs.start_lead_upsert(spark, glob, src.channel_mapping, f"{base2}/t", f"{base2}/c").awaitTermination()
    one_batch = jobs.latest_lead_state(spark, f"{base2}/t")
    assert_same_rows(streamed.collect(), one_batch.collect(), "batch split")
    assert streamed.count() == src.crm_lead_timeline.select("prospect_id").distinct().count()


def test_spend_totals_match_batch(spark, src):
    base = tempfile.mkdtemp(prefix="leadlens-stream-")
    landing = f"{base}/landing"
    _land(src.ad_spend_daily, landing, 3)
    members = _members(src)
    glob = f"{landing}/part*/*.parquet"
    jobs.start_spend_daily(spark, glob, members, f"{base}/t", f"{base}/c", max_files=1).awaitTermination()
    got = jobs.latest_spend_totals(spark, f"{base}/t")
    staged = stage_fact_spend(src.ad_spend_daily, known_campaign_ids(members))
    want = (
        staged.join(members.select(F.col("campaign_id"), "channel_name"), "campaign_id")
        .groupBy(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("date"), "channel_name")
        .agg(F.sum("impressions").alias("i"), F.sum("clicks").alias("c"), F.sum("spend_inr").cast("decimal(18,2)").alias("s"))
    )
    assert_same_rows(got.collect(), want.collect(), "spend")
