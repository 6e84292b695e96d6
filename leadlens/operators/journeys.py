"""Journey and campaign preparation: flights, live-campaign shares, touch
renumbering, daily touch grids, engagement z-scores and base commission."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions import date_from_key, decimal_ratio, normalize_source, strict_date
from leadlens.operators.cleaning import first_touches
from leadlens.operators.ranking import group_row_number
from leadlens.operators.warehouse import Warehouse

WINDOW_START = dt.date(2026, 1, 1)
WINDOW_DAYS = 304
DEFAULT_COMMISSION_INR = 12000
Z_CLIP = 2.0


def campaign_flights(plan: DataFrame, start: dt.date = WINDOW_START, days: int = WINDOW_DAYS) -> DataFrame:
    """Flight dates from day offsets; an open end runs to the window's last day."""
    s = F.lit(start)
    return plan.select(
        "campaign_id",
        "campaign_name",
        "platform",
        "objective",
        F.date_add(s, F.col("start_offset_days")).alias("start_date"),
        F.date_add(s, F.coalesce(F.col("end_offset_days"), F.lit(days - 1))).alias("end_date"),
    )


def active_campaign_shares(wh: Warehouse, flights: DataFrame, plan: DataFrame) -> DataFrame:
    """For each paid touch, the campaigns live on its channel and date with their shares.

    Shares are proportional to campaign weight, times quality for converters; the
    shares of one touch sum to 1.  They depend on the touch's channel, day and lead
    outcome alone, so they are worked out once for each of those and then joined.
    """
    paid = wh.dim_channel.filter(F.col("is_paid") == 1).select("channel_name")
    touches = wh.journey_touches().join(paid, "channel_name", "left_semi").select(
        "prospect_id", "touch_seq", "channel_name", "converted_flag", date_from_key("touch_date_key").alias("day")
    )
    live = (
        flights.join(plan.select("campaign_id", "weight", "quality"), "campaign_id")
        .where("start_date <= end_date")
        .select("campaign_id", F.col("platform").alias("channel_name"), "weight", "quality", F.explode(F.sequence("start_date", "end_date")).alias("day"))
        .withColumn("converted_flag", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("w", F.when(F.col("converted_flag") == 1, F.col("weight") * F.col("quality")).otherwise(F.col("weight")))
    )
    total = F.sum("w").over(Window.partitionBy("channel_name", "day", "converted_flag"))
    shares = live.select("channel_name", "day", "converted_flag", "campaign_id", (F.col("w") / total).alias("share"))
    return touches.join(shares, ["channel_name", "day", "converted_flag"]).select("prospect_id", "touch_seq", "campaign_id", "share")


def sequence_touches(touches: DataFrame, window_start: dt.date = WINDOW_START) -> DataFrame:
    """Renumber each prospect's touches 1, 2, ... by date after dropping early ones.

    Orphans stay (there is no lead join).  Ties on a date keep the original
    order.  The numbering is a distributed rank, so a prospect holding a
    large share of all touches is still split across tasks.
    """
    dated = first_touches(touches).select(
        "prospect_id", "touch_seq", strict_date("touch_date").alias("touch_date")
    )
    kept = dated.filter(F.col("touch_date") >= F.lit(window_start))
    return group_row_number(kept, ["prospect_id"], ["touch_date", "touch_seq"], "new_seq").select(
        "prospect_id", "touch_seq", "touch_date", F.col("new_seq").cast("int")
    )


def campaign_daily_touches(wh: Warehouse, flights: DataFrame) -> DataFrame:
    """Touch count for every day of every flight, zero-touch days included."""
    days = flights.select(
        "campaign_id", F.explode(F.sequence("start_date", "end_date")).alias("day")
    )
    counts = (
        wh.fact_touchpoints.filter(F.col("campaign_id").isNotNull() & F.col("touch_date_key").isNotNull())
        .groupBy("campaign_id", date_from_key("touch_date_key").alias("day"))
        .agg(F.count(F.lit(1)).alias("touches"))
    )
    return days.join(counts, ["campaign_id", "day"], "left").select(
        "campaign_id", "day", F.coalesce("touches", F.lit(0)).cast("bigint").alias("touches")
    )


def engagement_zscore(wh: Warehouse, col: str = "time_on_site_sec", clip: float = Z_CLIP) -> DataFrame:
    """Population z-score of a lead measure (NULL as 0), clipped to +-clip."""
    x = F.coalesce(F.col(col), F.lit(0)).cast("double")
    leads = wh.fact_leads.select("prospect_id", x.alias("_x"))
    stats = leads.agg(F.avg("_x").alias("_mean"), F.stddev_pop("_x").alias("_sd"))
    sd = F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd"))
    z = (F.col("_x") - F.col("_mean")) / sd
    return leads.crossJoin(F.broadcast(stats)).select(
        "prospect_id", F.greatest(F.lit(-clip), F.least(F.lit(clip), z)).alias("engagement_z")
    )


def base_commission(wh: Warehouse, rates: DataFrame, default: int = DEFAULT_COMMISSION_INR) -> DataFrame:
    """Rate for each converted lead by its stripped, lower-cased specialization."""
    r = rates.select(F.col("specialization_key").alias("_key"), "rate_inr")
    conv = wh.fact_leads.filter(F.col("converted_flag") == 1).select(
        "prospect_id", "specialization", normalize_source("specialization").alias("_k")
    )
    return conv.join(r, conv["_k"] == r["_key"], "left").select(
        "prospect_id",
        "specialization",
        F.coalesce("rate_inr", F.lit(default)).cast("bigint").alias("base_commission_inr"),
    )


def conversion_paths(wh: Warehouse) -> DataFrame:
    """The channel sequences of converted leads, most enrollments first.

    A path names each touch's channel by ascending touch_seq.  It is one value, so
    one task holds each lead's touches; leads that didn't convert have left by then.
    """
    steps = F.array_sort(F.collect_list(F.struct("touch_seq", "channel_name")))
    per_lead = wh.journey_touches().where("converted_flag = 1").groupBy("prospect_id").agg(
        steps.alias("steps"), F.max("commission").alias("commission")
    )
    return (
        per_lead.select(F.array_join("steps.channel_name", " > ").alias("path"), F.size("steps").alias("touches"), "commission")
        .groupBy("path", "touches")
        .agg(F.count("*").alias("enrollments"), F.sum("commission").cast("decimal(18,2)").alias("revenue_inr"))
        .orderBy(F.desc("enrollments"), "path")
    )


def stage_moves(leads: DataFrame, history: DataFrame) -> DataFrame:
    """Dated moves of loaded leads to stages 2 to 5, each distinct one once.

    Repeats are dropped before the join, which leaves a prospect with endless
    history no more than one row for each stage and day.
    """
    valid = history.where(F.col("stage_reached").between(2, 5)).select(
        "prospect_id", F.col("stage_reached").alias("stage_key"), strict_date("reached_date").alias("moved")
    )
    created = leads.select("prospect_id", "channel_name", date_from_key("created_date_key").alias("created"))
    return valid.where("moved is not null").distinct().join(created, "prospect_id").where("moved >= created")


def funnel_stage_velocity(wh: Warehouse, history: DataFrame, limits: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Days from creation to each stage per source channel, and how many leads took at most so long.

    A lead reaches a stage on its first valid date; stages that were never logged
    aren't inferred.  The exact median counts each number of days, not each lead.
    """
    days = F.datediff(F.min("moved"), F.min("created")).alias("days")
    reached = stage_moves(wh.fact_leads, history).groupBy("channel_name", "prospect_id", "stage_key").agg(days)
    per_stage = reached.groupBy("channel_name", "stage_key").agg(
        F.count("*").alias("reached_leads"),
        decimal_ratio(F.sum("days"), F.count("*"), 1, "decimal(20,0)", "decimal(20,0)").alias("avg_days"),
        F.median("days").alias("median_days"),
        *[F.count_if(F.col("days") <= n).alias(f"within_{n}d") for n in limits],
    )
    rows = wh.fact_leads.groupBy("channel_name").agg(F.count("*").alias("leads")).crossJoin(F.broadcast(wh.dim_stage.where("stage_key > 1")))
    return rows.join(per_stage, ["channel_name", "stage_key"], "left").select(
        "channel_name", "stage_key", "stage_name", "leads", F.coalesce("reached_leads", F.lit(0)).alias("reached_leads"),
        "avg_days", "median_days", *[F.coalesce(f"within_{n}d", F.lit(0)).alias(f"within_{n}d") for n in limits],
    )


def touch_lead_stage(wh: Warehouse, history: DataFrame) -> DataFrame:
    """Every loaded touch with the funnel stage its lead was in on that day.

    The latest move on or before the touch counts, and of one day's moves the highest
    stage.  A lead's moves travel with it as a list of at most one entry for each day,
    so touches meet their lead once and no task sorts a prospect's touches.
    """
    created = wh.fact_leads.select("prospect_id", date_from_key("created_date_key").alias("moved"), F.lit(1).alias("stage_key"))
    moves = stage_moves(wh.fact_leads, history).select("prospect_id", "moved", "stage_key").unionByName(created)
    daily = moves.groupBy("prospect_id", "moved").agg(F.max("stage_key").alias("stage_key"))
    per_lead = daily.groupBy("prospect_id").agg(F.array_sort(F.collect_list(F.struct("moved", "stage_key"))).alias("moves"))
    touched = date_from_key("touch_date_key")
    before = F.filter("moves", lambda m: m["moved"] <= touched)
    return wh.journey_touches(per_lead).withColumn("move", F.get(before, F.size(before) - 1)).select(
        "prospect_id", "touch_seq", "touch_date_key", "channel_name", F.col("move.stage_key").alias("stage_key"), F.col("move.moved").alias("stage_since")
    )
