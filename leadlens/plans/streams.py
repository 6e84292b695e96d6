"""Streaming entry points: run each stream over a landed extract to the end
and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.plans.load import extracts, staged
from leadlens.session import scratch_path
from leadlens.streaming import jobs, matching
from leadlens.streaming.jobs import TOUCH_OUT


def exact_file_glob(path: str) -> str:
    """A glob matching exactly one file path.

    The file stream source lists directories or globs, not single files;
    bracketing the last character keeps the match exact.
    """
    return f"{path[:-1]}[{path[-1]}]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def touchpoint_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    src = extracts(spark, source_dir)
    base = scratch_path(spark, "touch_stream")
    members = staged(spark, source_dir).warehouse.dim_campaign
    _run(jobs.start_touch_ingest(
        spark, exact_file_glob(f"{source_dir.rstrip('/')}/touchpoints.parquet"), src.channel_mapping, members,
        f"{base}/table", f"{base}/checkpoint",
    ))
    return spark.read.schema(TOUCH_OUT).parquet(f"{base}/table")


def lead_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    src = extracts(spark, source_dir)
    base = scratch_path(spark, "lead_stream")
    _run(jobs.start_lead_upsert(
        spark, exact_file_glob(f"{source_dir.rstrip('/')}/crm_lead_timeline.parquet"), src.channel_mapping,
        f"{base}/table", f"{base}/checkpoint",
    ))
    return jobs.latest_lead_state(spark, f"{base}/table")


def spend_stream_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "spend_stream")
    members = staged(spark, source_dir).warehouse.dim_campaign
    _run(jobs.start_spend_daily(
        spark, exact_file_glob(f"{source_dir.rstrip('/')}/ad_spend_daily.parquet"), members,
        f"{base}/table", f"{base}/checkpoint",
    ))
    return jobs.latest_spend_totals(spark, f"{base}/table")


def touch_lead_stream_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Touches matched to the leads created within the next 30 days."""
    target, folder = scratch_path(spark, "touch_lead_match"), source_dir.rstrip("/")
    landed = [exact_file_glob(f"{folder}/{t}.parquet") for t in ("touchpoints", "crm_lead_timeline")]
    _run(matching.start_touch_lead_match(spark, *landed, extracts(spark, source_dir).channel_mapping, target))
    return matching.matched_touches(spark, target)
