"""Multi-touch attribution: first-touch, last-touch, linear and 40-20-40
position-based credit, and the channel reports built on it.

First and last mean the lowest and highest touch_seq of a journey, not the
earliest and latest date.  A channel met twice in a journey is credited
twice; there is no lookback window.

Journey lengths come from a per-lead aggregate joined back to the touches,
not from a window over the lead: a placeholder prospect may hold a large
share of all touches.  The aggregate is combined map-side and the join spreads
such a prospect over all tasks.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions import date_from_key, decimal_ratio, round_half_even
from leadlens.operators.common import join_per_key
from leadlens.operators.ranking import with_previous
from leadlens.operators.warehouse import OUTCOME, Warehouse

MODELS = ("ft", "lt", "lin", "pb")
MODEL_LABELS = {"ft": "first_touch", "lt": "last_touch", "lin": "linear", "pb": "position_based"}
WEIGHT = "decimal(7,6)"
# Position-based credit: share of each end and of the middle of a journey.
END_SHARE, MIDDLE_SHARE = "0.4", "0.2"


def _div6(num: F.Column, n: F.Column) -> F.Column:
    """num / n rounded to 6 places half away from zero, as decimal(7,6)."""
    q = num.cast("decimal(10,6)") / n.cast("decimal(20,0)")
    return F.round(q, 6).cast(WEIGHT)


def with_weights(journey_touches: DataFrame) -> DataFrame:
    """Touches that know their journey, with the four credit weights added."""
    seq, n = F.col("touch_seq"), F.col("total_touches")
    first, last = seq == F.col("first_seq"), seq == F.col("last_seq")
    one, zero = F.lit(1).cast(WEIGHT), F.lit(0).cast(WEIGHT)
    pb = (
        F.when(n == 1, one)
        .when(n == 2, F.lit("0.5").cast(WEIGHT))
        .when(first | last, F.lit(END_SHARE).cast(WEIGHT))
        .otherwise(_div6(F.lit(MIDDLE_SHARE), n - 2))
    )
    return journey_touches.select(
        "*",
        F.when(first, one).otherwise(zero).alias("weight_first_touch"),
        F.when(last, one).otherwise(zero).alias("weight_last_touch"),
        _div6(F.lit(1), n).alias("weight_linear"),
        pb.cast(WEIGHT).alias("weight_position_based"),
    )


def touchpoint_weights(wh: Warehouse) -> DataFrame:
    """Every loaded touch with its journey length and four credit weights."""
    return with_weights(wh.journey_touches()).select(
        "prospect_id",
        "touch_seq",
        "touch_date_key",
        "channel_name",
        "campaign_id",
        "total_touches",
        "weight_first_touch",
        "weight_last_touch",
        "weight_linear",
        "weight_position_based",
    )


def channel_spend(wh: Warehouse) -> DataFrame:
    """All-time spend per channel, through each spend row's campaign."""
    camp = wh.dim_campaign.select("campaign_id", "channel_name")
    return (
        wh.fact_spend.join(camp, "campaign_id", "inner")
        .groupBy("channel_name")
        .agg(F.sum("spend_inr").cast("decimal(18,2)").alias("total_spend_inr"))
    )


_WEIGHT_COLS = {
    "ft": "weight_first_touch",
    "lt": "weight_last_touch",
    "lin": "weight_linear",
    "pb": "weight_position_based",
}


def attributed_wide(journey_touches: DataFrame, by: str = "channel_name") -> DataFrame:
    """Per channel (or another touch column), the twelve exact attributed sums in one pass."""
    aggs = []
    for m, col in _WEIGHT_COLS.items():
        wt = F.col(col)
        aggs += [
            F.sum(wt).cast("decimal(38,6)").alias(f"{m}_leads"),
            F.sum(wt * F.col("converted_flag")).cast("decimal(38,6)").alias(f"{m}_enr"),
            F.sum(wt * F.col("commission")).cast("decimal(38,8)").alias(f"{m}_rev"),
        ]
    return with_weights(journey_touches).groupBy(by).agg(*aggs)


def _by_model(wide: DataFrame) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("model"),
                    F.col(f"{m}_leads").alias("attributed_leads"),
                    F.col(f"{m}_enr").alias("attributed_enrollments"),
                    F.col(f"{m}_rev").alias("attributed_revenue"),
                )
                for m in MODELS
            ]
        )
    )
    return wide.select("channel_name", rows.alias("r")).select("channel_name", "r.*")


def attributed_totals(wh: Warehouse) -> DataFrame:
    """Long form of the exact sums: one row per (channel_name, model)."""
    return _by_model(attributed_wide(wh.journey_touches()))


def attribution_lookback(wh: Warehouse, days: int = 30) -> DataFrame:
    """The attributed sums when only touches of the last ``days`` before a lead's creation count.

    Both ends count; a touch after the creation date doesn't.  Journey lengths and
    ends are taken over the touches that count, so each journey's weights sum to 1.
    """
    touched, created = date_from_key("touch_date_key"), date_from_key("created_date_key")
    near = touched.between(F.date_sub(created, days), created)
    touches = wh.touches()
    # Counts by day keep a prospect with countless touches small until its lead is known.
    per_day = touches.groupBy("prospect_id", "touch_date_key").agg(
        F.count("*").alias("n"), F.min("touch_seq").alias("first"), F.max("touch_seq").alias("last")
    )
    per_lead = per_day.join(wh.outcomes(), "prospect_id").where(near).groupBy("prospect_id", *OUTCOME).agg(
        F.sum("n").alias("total_touches"), F.min("first").alias("first_seq"), F.max("last").alias("last_seq")
    )
    return _by_model(attributed_wide(join_per_key(touches, per_lead, "prospect_id", "total_touches", "inner").where(near)))


def _ratios(totals: DataFrame, names: list[str]) -> DataFrame:
    """Named columns, spend and, per model, rounded sums with CAC and ROAS; highest spend first."""
    spend_v = F.col("total_spend_inr")
    cols = [*names, F.coalesce(spend_v, F.lit(0).cast("decimal(18,2)")).alias("total_spend_inr")]
    for m in MODELS:
        enr = F.coalesce(F.col(f"{m}_enr"), F.lit(0).cast("decimal(38,6)"))
        rev = F.coalesce(F.col(f"{m}_rev"), F.lit(0).cast("decimal(38,8)"))
        cac = F.when(spend_v.isNotNull() & (enr != 0), decimal_ratio(spend_v, enr, 2, "decimal(20,2)", "decimal(26,6)"))
        roas = F.when(spend_v > 0, decimal_ratio(rev, spend_v, 3, "decimal(26,8)", "decimal(20,2)"))
        cols += [
            F.round(enr, 2).cast("decimal(18,2)").alias(f"{m}_enrollments"),
            F.round(rev, 2).cast("decimal(18,2)").alias(f"{m}_revenue"),
            cac.alias(f"{m}_cac"),
            roas.alias(f"{m}_roas"),
        ]
    cols.append(F.coalesce(F.col("lt_rev"), F.lit(0).cast("decimal(38,8)")).alias("_lt_rev"))
    return totals.select(*cols).orderBy(F.desc("total_spend_inr"), F.desc("_lt_rev"), names[0]).drop("_lt_rev")


def channel_attribution_comparison(wh: Warehouse, include_untouched: bool = False) -> DataFrame:
    """Per touched channel: spend and, per model, enrollments, revenue, CAC and ROAS.

    CAC and ROAS divide unrounded totals.  With ``include_untouched`` a
    channel with spend but no touch gets a row of zero credit, so no spend
    disappears from the report.
    """
    wide = attributed_wide(wh.journey_touches())
    totals = wide.join(channel_spend(wh), "channel_name", "full_outer" if include_untouched else "left")
    names = ["channel_name", "channel_group", "is_paid"]
    return _ratios(totals.join(wh.dim_channel.select(*names), "channel_name", "left"), names)


def campaign_attribution_comparison(wh: Warehouse) -> DataFrame:
    """The comparison per campaign with a loaded touch or spend row.

    A touch credits its campaign whatever its own channel.  Touches of unknown
    campaigns share one row without a name.
    """
    wide = attributed_wide(wh.journey_touches(), "campaign_id")
    spend = wh.fact_spend.groupBy("campaign_id").agg(F.sum("spend_inr").cast("decimal(18,2)").alias("total_spend_inr"))
    names = ["campaign_id", "campaign_name", "channel_name"]
    return _ratios(wide.join(spend, "campaign_id", "full_outer").join(wh.dim_campaign.select(*names), "campaign_id", "left"), names)


def paid_attribution_summary(comparison: DataFrame) -> DataFrame:
    """Paid channels: spend, four ROAS and four CAC columns, highest spend first."""
    return (
        comparison.filter(F.col("is_paid") == 1)
        .select(
            "channel_name",
            "total_spend_inr",
            *[f"{m}_roas" for m in MODELS],
            *[f"{m}_cac" for m in MODELS],
        )
        .orderBy(F.desc("total_spend_inr"), "channel_name")
    )


def revenue_by_model(comparison: DataFrame) -> DataFrame:
    """Attributed revenue per channel and model in long form."""
    labels = F.create_map(*[F.lit(x) for m in MODELS for x in (f"{m}_revenue", MODEL_LABELS[m])])
    long = comparison.unpivot(["channel_name"], [f"{m}_revenue" for m in MODELS], "model", "revenue")
    return long.select("channel_name", labels[F.col("model")].alias("model"), F.col("revenue").cast("decimal(18,2)"))


def removal_effects(steps: dict[tuple[str | None, str | None, int], int]) -> dict[str, float] | None:
    """Share of conversions lost without each channel, from counts of steps.

    A step is (from, to, converted): no ``from`` means the start of a journey, and no
    ``to`` its end, converted or lost.  Journeys form an absorbing Markov chain: the
    chance of converting solves a linear system over the channels, and a removed channel
    turns each step into it to a loss.  None when no journey converts.
    """
    channels = sorted({c for a, b, _ in steps for c in (a, b) if c is not None})
    at = {c: i + 1 for i, c in enumerate(channels)} | {None: 0}
    moves, wins, leaving = np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    for (a, b, converted), n in steps.items():
        leaving[at[a]] += n
        if b is not None:
            moves[at[a], at[b]] += n
        elif converted:
            wins[at[a]] += n
    if not wins.any():
        return None
    moves, wins = moves / leaving[:, None], wins / leaving

    def converting(allowed: np.ndarray) -> float:
        return float(np.linalg.solve(np.eye(len(at)) - moves * allowed, wins)[0])

    everything = np.ones(len(at))
    p = converting(everything)
    return {c: min(1.0, max(0.0, 1 - converting(np.where(np.arange(len(at)) == at[c], 0, everything)) / p)) for c in channels}


def removal_effect_attribution(wh: Warehouse) -> DataFrame:
    """Credit each channel by the share of enrollments that would be lost without it.

    Spark counts the steps between channels; only that table, one row for each pair of
    channels, reaches the driver.
    """
    touches = wh.journey_touches().select("prospect_id", "touch_seq", "channel_name", "last_seq", "converted_flag")
    steps = with_previous(touches, ["prospect_id", "touch_seq"], ["prospect_id", "channel_name"]).groupBy(
        F.when(F.col("previous_prospect_id") == F.col("prospect_id"), F.col("previous_channel_name")).alias("a"),
        F.col("channel_name").alias("b"), (F.col("touch_seq") == F.col("last_seq")).alias("ends"), "converted_flag",
    ).agg(F.count("*").alias("n")).collect()
    counts: dict = defaultdict(int)
    for r in steps:
        counts[r.a, r.b, 0] += r.n
        if r.ends:
            counts[r.b, None, r.converted_flag] += r.n
    effects = removal_effects(counts)
    rows = list(effects.items()) if effects else [(c, None) for c in sorted({r.b for r in steps})]
    whole = sum(e for _, e in rows) if effects else None
    shares = [(c, e, e / whole if whole else None) for c, e in rows]
    won = wh.journeys().where("converted_flag = 1").agg(F.count("*").alias("leads"), F.sum("commission").cast("double").alias("revenue"))
    table = wh.fact_leads.sparkSession.createDataFrame(shares, "channel_name string, removal_effect double, credit_share double")
    return table.crossJoin(F.broadcast(won)).select(
        "channel_name", "removal_effect", "credit_share",
        (F.col("credit_share") * F.col("leads")).alias("attributed_enrollments"), (F.col("credit_share") * F.col("revenue")).alias("attributed_revenue"),
    )


def converter_credit_summary(wh: Warehouse) -> DataFrame:
    """Converted journeys on channels with spend: simple credit and cost checks.

    Here a journey's length is its largest touch_seq and the first touch is
    touch_seq 1.  Totals are rounded to whole numbers (half to even) before
    they are divided.
    """
    n = F.col("last_seq")
    per = wh.journey_touches().where("converted_flag = 1").groupBy("channel_name").agg(
        F.count_if(F.col("touch_seq") == 1).alias("first_touch_enr"),
        F.count_if(F.col("touch_seq") == n).alias("last_touch_enr"),
        F.sum(F.lit(1.0) / n).alias("_lin"),
        F.sum(F.col("commission").cast("double") / n).alias("_linrev"),
    )
    spend = channel_spend(wh)
    k = per.join(spend, "channel_name", "inner")
    lin = F.rint("_lin")
    linrev = F.rint("_linrev")
    sp = F.rint(F.col("total_spend_inr").cast("double"))
    return k.select(
        "channel_name",
        F.col("first_touch_enr").cast("bigint"),
        F.col("last_touch_enr").cast("bigint"),
        lin.alias("linear_enr"),
        linrev.alias("linear_revenue"),
        sp.alias("spend"),
        F.when(F.col("last_touch_enr") != 0, F.rint(sp / F.col("last_touch_enr"))).alias("cost_per_enr_last"),
        F.when(lin != 0, F.rint(sp / lin)).alias("cost_per_enr_linear"),
        F.when(sp != 0, round_half_even(linrev / sp, 2)).alias("roas_linear"),
    )
