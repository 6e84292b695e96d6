"""Streaming match of marketing touches to the leads created soon after them.

Touches and CRM rows arrive as two streams, in any relation to each other.  Each
micro-batch matches its new touches to all leads that are still open and its new leads
to the touches kept before, so every pair appears once whichever side lands first.

Rows that land more than LATE_DAYS after their own date are set aside.  A kept row is
forgotten once no row of the other stream that could match it can still land in time;
the clock is the arrival time up to which both streams have been read.  What is kept is
thus bounded by a few months of rows.  Each batch writes its matches, its late rows and
what it keeps under its own number and then commits, so a restart repeats a batch whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens.functions import strict_date
from leadlens.operators.cleaning import ChannelMapper
from leadlens.operators.common import join_per_key, keep_first
from leadlens.session import remove_folder
from leadlens.sources import schemas
from leadlens.sources.warehouse_io import commit_version, committed_versions

LATE_DAYS = 90
WINDOW_DAYS = 30
TOUCH = "prospect_id string, touch_seq int, day date, utm_source string, utm_campaign string, ingested_at timestamp"
LEAD = "prospect_id string, day date"
CLOCK = "touches timestamp, leads timestamp"
MATCH = "prospect_id string, touch_seq int, touch_date date, lead_created_date date, channel_name string, days_before_lead int"


def _arrivals(spark: SparkSession, touches: str, leads: str, max_files: int | None) -> DataFrame:
    """Both streams as one, a lead having no touch_seq."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    t = spark.readStream.schema(schemas.TOUCHPOINTS).options(**options).parquet(touches)
    c = spark.readStream.schema(schemas.CRM_LEAD_TIMELINE).options(**options).parquet(leads)
    columns = ["prospect_id", "touch_seq", "day", "utm_source", "utm_campaign", "ingested_at", "is_touch"]
    t = t.withColumns({"day": strict_date("touch_date"), "is_touch": F.lit(True)})
    c = c.withColumns({"day": strict_date("lead_created_date"), "is_touch": F.lit(False), "touch_seq": F.lit(None).cast("int")})
    return t.select(columns).unionByName(c.select(columns))


def _pairs(touches: DataFrame, leads: DataFrame) -> DataFrame:
    """Touches with each creation date of their prospect that lies 0 to WINDOW_DAYS days later.

    A prospect's dates travel as one list, so a prospect with endless touches is spread out.
    """
    counts = touches.groupBy("prospect_id").agg(F.count("*").alias("_touches"))
    dates = leads.groupBy("prospect_id").agg(F.collect_set("day").alias("_dates")).join(counts, "prospect_id")
    joined = join_per_key(touches, dates, "prospect_id", "_touches", "inner").withColumn("lead_created_date", F.explode("_dates"))
    distance = F.datediff("lead_created_date", "day")
    return joined.withColumn("days_before_lead", distance).where(distance.between(0, WINDOW_DAYS))


def start_touch_lead_match(
    spark: SparkSession, touches: str, leads: str, mapping: DataFrame, target: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Match landed touches to landed leads into ``target``, which also holds the checkpoint."""
    mapper, target, mine = ChannelMapper(mapping), target.rstrip("/"), set()

    def merge(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        late = F.to_date("ingested_at") > F.date_add("day", LATE_DAYS)
        batch.where(late).write.mode("overwrite").parquet(f"{target}/late/batch={epoch}")
        before = f"{target}/kept/{epoch - 1}"
        read = lambda name, schema: spark.read.schema(schema).parquet(f"{before}/{name}") if epoch else spark.createDataFrame([], schema)
        old_touches, old_leads = read("touches", TOUCH), read("leads", LEAD)

        in_time = batch.where("day is not null").where(~late)
        key = ["prospect_id", "touch_seq", "day"]
        new_touches = keep_first(in_time.where("is_touch").drop("is_touch"), key, ["ingested_at", "utm_source", "utm_campaign"])
        new_touches = new_touches.join(old_touches.select(key), key, "left_anti")
        new_leads = in_time.where(~F.col("is_touch")).select("prospect_id", "day").distinct().join(old_leads, ["prospect_id", "day"], "left_anti")
        matches = _pairs(new_touches, old_leads.unionByName(new_leads)).unionByName(_pairs(old_touches, new_leads))
        mapper.apply(matches, "utm_source").select(
            "prospect_id", "touch_seq", F.col("day").alias("touch_date"), "lead_created_date", "channel_name", "days_before_lead"
        ).write.mode("overwrite").parquet(f"{target}/matches/batch={epoch}")

        seen = batch.agg(*[F.max(F.when(F.col("is_touch") == side, F.col("ingested_at"))).alias(name) for name, side in (("touches", True), ("leads", False))])
        clock = read("clock", CLOCK).unionByName(seen).agg(F.max("touches").alias("touches"), F.max("leads").alias("leads")).first()
        both = min(clock) if None not in tuple(clock) else None
        kept = lambda rows, days: rows if both is None else rows.where(F.date_add("day", days) >= F.to_date(F.lit(both)))
        now = f"{target}/kept/{epoch}"
        spark.createDataFrame([clock], CLOCK).coalesce(1).write.mode("overwrite").parquet(f"{now}/clock")
        kept(old_touches.unionByName(new_touches), WINDOW_DAYS + LATE_DAYS).write.mode("overwrite").parquet(f"{now}/touches")
        kept(old_leads.unionByName(new_leads), LATE_DAYS).write.mode("overwrite").parquet(f"{now}/leads")
        commit_version(spark, target, epoch)
        batch.unpersist()
        # The batch before may be needed again after a stop; older ones of this run may not.
        mine.add(epoch)
        if epoch - 2 in mine:
            remove_folder(spark, f"{target}/kept/{epoch - 2}")

    writer = _arrivals(spark, touches, leads, max_files).writeStream.foreachBatch(merge).option("checkpointLocation", f"{target}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def matched_touches(spark: SparkSession, target: str) -> DataFrame:
    """All matches of committed batches."""
    done = committed_versions(spark, target)
    found = spark.read.schema(f"{MATCH}, batch long").parquet(f"{target.rstrip('/')}/matches")
    return found.where(F.col("batch").isin(done)).drop("batch")
