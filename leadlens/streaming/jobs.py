"""Streaming ingest of touches, CRM lead states and daily spend.

All three read Parquet files as they land, with fixed schemas, and keep
their progress in a checkpoint folder, so a stopped query restarts where it
left off.  Every late row counts: none of them drops data by watermark.

* Touches: the first-landed row of each (prospect_id, touch_seq) is
  appended once.  Each micro-batch picks its earliest row per key and skips
  keys the target already holds, so a replayed batch adds nothing.
* Lead states: each micro-batch merges into the current-state table and
  writes it as a new committed version; a replay rebuilds the same version
  from the version before it.
* Spend: a streaming aggregation per day and channel; Spark's state store
  makes every row count exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from leadlens.functions import clean_campaign_id, strict_date
from leadlens.operators.cleaning import ChannelMapper, first_touches
from leadlens.operators.common import keep_first
from leadlens.operators.warehouse import _known_campaign, known_campaign_ids
from leadlens.sources import schemas
from leadlens.sources.warehouse_io import commit_version, committed_versions

TOUCH_OUT = "prospect_id string, touch_seq int, touch_date date, channel_name string, campaign_id string, ingested_at timestamp"


def _read_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _existing(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def start_touch_ingest(
    spark: SparkSession,
    landing: str,
    mapping: DataFrame,
    campaigns: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Deduplicating append of landed touches into ``target``.

    ``campaigns`` is the campaign dimension (its campaign_id column); a
    cleaned id outside it becomes NULL.  Orphans are kept.
    """
    mapper = ChannelMapper(mapping)
    known = known_campaign_ids(campaigns)

    def merge(batch: DataFrame, _epoch: int) -> None:
        first = first_touches(batch)
        current = _existing(spark, target, TOUCH_OUT)
        if current is not None:
            first = first.join(current.select("prospect_id", "touch_seq"), ["prospect_id", "touch_seq"], "left_anti")
        mapped = mapper.apply(first, "utm_source").select(
            "prospect_id",
            "touch_seq",
            strict_date("touch_date").alias("touch_date"),
            "channel_name",
            clean_campaign_id("utm_campaign").alias("campaign_id"),
            "ingested_at",
        )
        _known_campaign(mapped, known).select(
            "prospect_id", "touch_seq", "touch_date", "channel_name", "campaign_id", "ingested_at"
        ).write.mode("append").parquet(target)

    writer = _read_stream(spark, landing, schemas.TOUCHPOINTS, max_files).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


LEAD_STATE = (
    "prospect_id string, lead_number bigint, created_date date, channel_name string, campaign_id string, "
    "max_stage_reached int, converted_flag int, enrollment_date date, commission_inr decimal(10,2), "
    "ingested_at timestamp"
)


def latest_lead_state(spark: SparkSession, target: str) -> DataFrame:
    """The newest committed version of the current-state lead table."""
    versions = committed_versions(spark, target)
    if not versions:
        return spark.createDataFrame([], LEAD_STATE)
    return spark.read.schema(LEAD_STATE).parquet(f"{target.rstrip('/')}/v{versions[-1]:06d}")


def start_lead_upsert(
    spark: SparkSession,
    landing: str,
    mapping: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Upsert landed CRM rows into a current-state table, newest state winning."""
    mapper = ChannelMapper(mapping)
    order = ["ingested_at", "max_stage_reached"]

    def merge(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        newest = keep_first(batch, ["prospect_id"], order, latest=True)
        cleaned = mapper.apply(newest, "utm_source").select(
            "prospect_id",
            "lead_number",
            strict_date("lead_created_date").alias("created_date"),
            "channel_name",
            clean_campaign_id("utm_campaign").alias("campaign_id"),
            "max_stage_reached",
            F.when(F.col("max_stage_reached") == 5, 1).otherwise(0).alias("converted_flag"),
            strict_date("enrollment_date").alias("enrollment_date"),
            "commission_inr",
            "ingested_at",
        )
        earlier = [v for v in committed_versions(spark, target) if v < version]
        if earlier:
            base = spark.read.schema(LEAD_STATE).parquet(f"{target.rstrip('/')}/v{earlier[-1]:06d}")
            cleaned = keep_first(base.unionByName(cleaned), ["prospect_id"], order, latest=True)
        cleaned.write.mode("overwrite").parquet(f"{target.rstrip('/')}/v{version:06d}")
        commit_version(spark, target, version)

    writer = _read_stream(spark, landing, schemas.CRM_LEAD_TIMELINE, max_files).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


SPEND_OUT = "date date, channel_name string, impressions bigint, clicks bigint, spend_inr decimal(18,2)"


def latest_spend_totals(spark: SparkSession, target: str) -> DataFrame:
    versions = committed_versions(spark, target)
    if not versions:
        return spark.createDataFrame([], SPEND_OUT)
    return spark.read.schema(SPEND_OUT).parquet(f"{target.rstrip('/')}/v{versions[-1]:06d}")


def start_spend_daily(
    spark: SparkSession,
    landing: str,
    campaigns: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Day-by-channel spend totals over every landed row, repeats included.

    Only rows whose campaign_id exactly names a dimension campaign count.
    The running totals live in Spark's state store; each micro-batch writes
    the complete (small) table as a new committed version.
    """
    camp = F.broadcast(campaigns.select("campaign_id", "channel_name").distinct())
    rows = _read_stream(spark, landing, schemas.AD_SPEND_DAILY, max_files)
    totals = (
        rows.join(camp, "campaign_id", "inner")
        .groupBy(strict_date("date").alias("date"), "channel_name")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("cost_inr").alias("spend_inr"),
        )
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        version = epoch + 1
        batch.select(
            "date", "channel_name", F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"),
            F.col("spend_inr").cast("decimal(18,2)"),
        ).write.mode("overwrite").parquet(f"{target.rstrip('/')}/v{version:06d}")
        commit_version(spark, target, version)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
