"""The regular load: only rows that landed since the last run, into a warehouse that grows.

Every increment appends its own rows and changes none written before.  That is enough
because the first landed row of a lead, touch or campaign-day counts for ever.  A table
folder holds ``version=<n>/status=<status>/bucket=<b>``; statuses are ``loaded``,
``refused`` (with the rules broken) and, for touches alone, ``waiting``: their lead has
not landed yet.  When it does, the increment that brings the lead loads them too.

Buckets are hashes of the prospect id.  Keys are looked up bucket by bucket, so Spark
skips the buckets that a small increment doesn't touch.  An increment counts once its
commit marker is written; a stopped run's rows are never read and are replaced by the
next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.operators.cleaning import ChannelMapper, clean_leads
from leadlens.operators.common import join_per_key
from leadlens.operators.warehouse import (
    RULES,
    Calendar,
    Warehouse,
    annotate_leads,
    annotate_spend,
    campaign_members,
    channel_members,
    dim_channel,
    dim_course,
    dim_date,
    dim_stage,
    judge_touches,
    keyed_touches,
    known_campaign_ids,
    number_campaigns,
    prepare_touches,
    refused,
    stage_fact_leads,
    stage_fact_spend,
)
from leadlens.plans.load import DIMENSION_KEYS, merged_dimensions
from leadlens.session import checkpoint_root
from leadlens.sources import schemas
from leadlens.sources.extracts import Extracts
from leadlens.sources.warehouse_io import begin_version, commit_version, committed_versions, landed_until, write_tables

BUCKETS = 16
#: Columns of each growing table besides version, status and bucket.
TABLES = {name: T.StructType([*schemas.WAREHOUSE[name].fields, T.StructField(RULES, T.ArrayType(T.StringType()))]) for name in schemas.FACTS}
PLACE = [T.StructField("version", T.LongType()), T.StructField("status", T.StringType()), T.StructField("bucket", T.IntegerType())]


def _bucket(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("bucket")


def _folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def stored(spark: SparkSession, root: str, table: str, versions: list[int]) -> DataFrame:
    """The rows that the given increments wrote, whatever their status."""
    schema = T.StructType([*TABLES[table].fields, *PLACE])
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_folder(root, table)).where(F.col("version").isin(versions))


def _append(rows: DataFrame, root: str, table: str, version: int, key: str) -> None:
    """Write one increment's rows; Spark splits a bucket that a hot prospect makes large."""
    placed = rows.select(*[f.name for f in TABLES[table].fields], "status", _bucket(key))
    placed.hint("rebalance", "status", "bucket").write.mode("overwrite").partitionBy("status", "bucket").parquet(f"{_folder(root, table)}/version={version}")


def _status() -> F.Column:
    return F.when(F.size(RULES) > 0, "refused").otherwise("loaded")


def _unseen(rows: DataFrame, before: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys no earlier increment holds, looked up in their own buckets only."""
    return rows.withColumn("bucket", _bucket(keys[0])).join(before.select("bucket", *keys), ["bucket", *keys], "left_anti").select(*rows.columns)


def run_increment(spark: SparkSession, src: Extracts, root: str, until: dt.datetime | None = None, calendar: Calendar = Calendar()) -> int | None:
    """Load the rows landed since the last increment and before ``until``; None takes all.

    Returns the new version, or None when nothing has landed.  Running again with the
    same ``until`` therefore changes nothing.
    """
    checkpoint_root(spark)
    since = landed_until(spark, root)
    landed = lambda t: t.where(F.lit(True) if since is None else F.col("ingested_at") >= F.lit(since)).where(F.lit(True) if until is None else F.col("ingested_at") < F.lit(until))
    crm, touches, spend = (landed(t) for t in (src.crm_lead_timeline, src.touchpoints, src.ad_spend_daily))
    latest = crm.select("ingested_at").unionAll(touches.select("ingested_at")).unionAll(spend.select("ingested_at")).agg(F.max("ingested_at").alias("t")).first()["t"]
    if latest is None:
        return None
    versions = committed_versions(spark, root)
    version, path = begin_version(spark, root)
    mapper = ChannelMapper(src.channel_mapping)
    channels = channel_members(src.channel_mapping)
    members = campaign_members(src.campaign_master, channels)
    known = known_campaign_ids(members)

    leads_before = stored(spark, root, "fact_leads", versions)
    fresh = _unseen(crm, leads_before, ["prospect_id"])
    leads = annotate_leads(stage_fact_leads(clean_leads(fresh, src.leads_raw, mapper), known), calendar)
    _append(leads.withColumn("status", _status()), root, "fact_leads", version, "prospect_id")
    leads_now = stored(spark, root, "fact_leads", [version])

    touches_before = stored(spark, root, "fact_touchpoints", versions)
    fresh = keyed_touches(prepare_touches(_unseen(touches, touches_before, ["prospect_id", "touch_seq"]), mapper, known))
    # Only a lead that lands now can free touches that have waited.
    freed = touches_before.where("status = 'waiting'").join(leads_now.select("bucket", "prospect_id"), ["bucket", "prospect_id"], "left_semi")
    arrived = fresh.unionByName(freed.select(*fresh.columns)).checkpoint()
    verdicts = leads_before.unionByName(leads_now).select("bucket", "prospect_id", (F.col("status") == "refused").alias("_lead_bad"))
    per_lead = arrived.groupBy("prospect_id").agg(F.count("*").alias("_touches")).withColumn("bucket", _bucket("prospect_id"))
    per_lead = per_lead.join(verdicts, ["bucket", "prospect_id"]).select("prospect_id", "_touches", "_lead_bad")
    joined = join_per_key(arrived, per_lead, "prospect_id", "_touches").drop("_touches").withColumn("_waits", F.col("_lead_bad").isNull())
    judged = judge_touches(joined, calendar).withColumn("status", F.when(F.col("_waits"), "waiting").otherwise(_status()))
    _append(judged, root, "fact_touchpoints", version, "prospect_id")

    days = stored(spark, root, "fact_spend", versions).select(F.col("campaign_id").alias("_id"), F.col("date_key").alias("_day")).distinct()
    judged = annotate_spend(stage_fact_spend(spend, known, keep_ingested=True), calendar)
    judged = judged.join(days, (F.col("campaign_id") == F.col("_id")) & F.col("date_key").eqNullSafe(F.col("_day")), "left")
    again = F.col("_id").isNotNull()
    judged = judged.withColumn(RULES, F.when(again, F.array_union(RULES, F.array(F.lit("duplicate_campaign_day")))).otherwise(F.col(RULES)))
    _append(judged.withColumn("status", _status()), root, "fact_spend", version, "campaign_id")

    # Merging numbers new members itself; only the first increment numbers them all.
    courses = leads_now.select("specialization").distinct()
    members = {"dim_channel": channels, "dim_campaign": members, "dim_course": courses} if versions else {
        "dim_channel": dim_channel(src.channel_mapping), "dim_campaign": number_campaigns(members), "dim_course": dim_course(leads_now)
    }
    facts = {t: stored(spark, root, t, [version]) for t in schemas.FACTS}
    new = Warehouse(dim_date=dim_date(spark, calendar), dim_stage=dim_stage(spark), **members, **facts)
    write_tables(merged_dimensions(new, read_increments(spark, root) if versions else None), path)
    commit_version(spark, root, version, until or latest + dt.timedelta(microseconds=1))
    return version


def read_increments(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse after the last committed increment."""
    versions = committed_versions(spark, root)
    path = f"{root.rstrip('/')}/v{versions[-1]:06d}"
    dims = {t: spark.read.schema(schemas.WAREHOUSE[t]).parquet(f"{path}/{t}") for t in DIMENSION_KEYS}
    facts = {t: stored(spark, root, t, versions).where("status = 'loaded'").select(*schemas.WAREHOUSE[t].names) for t in schemas.FACTS}
    return Warehouse(**dims, **facts)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every refused row of all committed increments, once for each rule it breaks."""
    versions = committed_versions(spark, root)
    parts = [refused(stored(spark, root, t, versions).where("status = 'refused'"), t) for t in schemas.FACTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
