"""Daily channel KPIs, the five-stage funnel, weekly cohorts and their summaries.

Spend and leads are aggregated separately before they meet, so spend is
never multiplied by the number of leads on a day.  Ratios are exact decimal
quotients rounded half away from zero and NULL when the denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions import date_from_key, decimal_ratio
from leadlens.operators.warehouse import Warehouse

MATURITY_DAYS = 60
MONEY = "decimal(18,2)"


def _spend_by_channel_day(wh: Warehouse) -> DataFrame:
    camp = wh.dim_campaign.select("campaign_id", "channel_name")
    return (
        wh.fact_spend.join(camp, "campaign_id", "inner")
        .groupBy("date_key", "channel_name")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("spend_inr").cast(MONEY).alias("spend_inr"),
        )
    )


def _leads_by_channel_day(wh: Warehouse) -> DataFrame:
    return (
        wh.fact_leads.groupBy(F.col("created_date_key").alias("date_key"), "channel_name")
        .agg(
            F.count(F.lit(1)).alias("leads_generated"),
            F.sum("converted_flag").cast("bigint").alias("enrollments"),
            F.sum(F.coalesce("commission_inr", F.lit(0))).cast(MONEY).alias("revenue_inr"),
        )
    )


def daily_channel_kpis(wh: Warehouse) -> DataFrame:
    """One row per day and channel with spend or leads; CPL, CAC and ROAS."""
    both = _spend_by_channel_day(wh).join(
        _leads_by_channel_day(wh), ["date_key", "channel_name"], "full_outer"
    )
    # The calendar has one row per day, so its size is bounded by its span.
    dates = F.broadcast(
        wh.dim_date.select("date_key", "full_date", "week_start_date", "month_start_date")
    )
    chans = wh.dim_channel.select("channel_name", "channel_group", "is_paid")
    zero_money = F.lit(0).cast(MONEY)
    filled = both.select(
        "date_key",
        "channel_name",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("spend_inr", zero_money).alias("spend_inr"),
        F.coalesce("leads_generated", F.lit(0)).cast("bigint").alias("leads_generated"),
        F.coalesce("enrollments", F.lit(0)).cast("bigint").alias("enrollments"),
        F.coalesce("revenue_inr", zero_money).alias("revenue_inr"),
    )
    return (
        filled.join(dates, "date_key", "inner")
        .join(chans, "channel_name", "left")
        .select(
            "date_key",
            "full_date",
            "week_start_date",
            "month_start_date",
            "channel_name",
            "channel_group",
            "is_paid",
            "impressions",
            "clicks",
            "spend_inr",
            "leads_generated",
            "enrollments",
            "revenue_inr",
            decimal_ratio("spend_inr", "leads_generated", 2, den_type="decimal(20,0)").alias("cpl_inr"),
            decimal_ratio("spend_inr", "enrollments", 2, den_type="decimal(20,0)").alias("cac_inr"),
            decimal_ratio("revenue_inr", "spend_inr", 4).alias("roas"),
        )
    )


STAGE_COLS = (
    "stage_1_captured",
    "stage_2_contacted",
    "stage_3_qualified",
    "stage_4_applied",
    "stage_5_enrolled",
)


def _pct(num: str, den: str, places: int = 2) -> F.Column:
    return decimal_ratio(F.col(num) * 100, den, places, num_type="decimal(22,0)", den_type="decimal(20,0)")


def funnel_stage_conversion(wh: Warehouse) -> DataFrame:
    """Leads reaching each stage per channel and specialization, with step rates."""
    stage = F.col("max_stage_key")
    counts = wh.fact_leads.groupBy("channel_name", "specialization").agg(
        *[F.count_if(stage >= i + 1).alias(name) for i, name in enumerate(STAGE_COLS)]
    )
    chans = wh.dim_channel.select("channel_name", "channel_group")
    return counts.join(chans, "channel_name", "left").select(
        "channel_name",
        "channel_group",
        "specialization",
        "stage_1_captured",
        "stage_2_contacted",
        _pct("stage_2_contacted", "stage_1_captured").alias("pct_captured_to_contacted"),
        "stage_3_qualified",
        _pct("stage_3_qualified", "stage_2_contacted").alias("pct_contacted_to_qualified"),
        "stage_4_applied",
        _pct("stage_4_applied", "stage_3_qualified").alias("pct_qualified_to_applied"),
        "stage_5_enrolled",
        _pct("stage_5_enrolled", "stage_4_applied").alias("pct_applied_to_enrolled"),
        _pct("stage_5_enrolled", "stage_1_captured").alias("overall_conversion_rate"),
    )


def weekly_enrollment_cohorts(wh: Warehouse, maturity_days: int = MATURITY_DAYS) -> DataFrame:
    """Creation-week cohorts with conversion, enrollment lag and maturity status.

    Cohorts group by calendar year and Monday week start, so a New Year week
    can split in two.  A cohort has matured when its week start plus
    ``maturity_days`` is on or before the latest creation date.
    """
    leads = wh.fact_leads.select(
        date_from_key("created_date_key").alias("created"),
        date_from_key("enrollment_date_key").alias("enrolled"),
        "converted_flag",
        "commission_inr",
    )
    latest = leads.agg(F.max("created").alias("_latest"))
    lag = F.when(F.col("converted_flag") == 1, F.datediff("enrolled", "created"))
    cohorts = leads.groupBy(
        F.year("created").alias("year_num"),
        F.date_trunc("week", "created").cast("date").alias("week_start_date"),
    ).agg(
        F.count(F.lit(1)).alias("cohort_leads"),
        F.sum("converted_flag").cast("bigint").alias("enrollments"),
        F.sum(lag).alias("_lag_sum"),
        F.count(lag).alias("_lag_n"),
        F.sum(F.coalesce("commission_inr", F.lit(0))).cast(MONEY).alias("cohort_commission_inr"),
    )
    status = F.when(
        F.date_add("week_start_date", maturity_days) <= F.col("_latest"), F.lit("MATURED")
    ).otherwise(F.lit("MATURING"))
    return cohorts.crossJoin(F.broadcast(latest)).select(
        F.col("year_num").cast("int"),
        "week_start_date",
        status.alias("cohort_status"),
        "cohort_leads",
        "enrollments",
        _pct("enrollments", "cohort_leads").alias("conversion_rate_pct"),
        decimal_ratio("_lag_sum", "_lag_n", 1, num_type="decimal(20,0)", den_type="decimal(20,0)").alias(
            "avg_days_to_enroll"
        ),
        "cohort_commission_inr",
        decimal_ratio("cohort_commission_inr", "cohort_leads", 2, den_type="decimal(20,0)").alias(
            "rev_per_lead_inr"
        ),
    )


def funnel_by_channel_group(funnel: DataFrame) -> DataFrame:
    """Stage totals per channel group, largest groups first."""
    sums = funnel.groupBy("channel_group").agg(
        F.sum("stage_1_captured").cast("bigint").alias("total_leads"),
        F.sum("stage_2_contacted").cast("bigint").alias("contacted"),
        F.sum("stage_3_qualified").cast("bigint").alias("qualified"),
        F.sum("stage_4_applied").cast("bigint").alias("applied"),
        F.sum("stage_5_enrolled").cast("bigint").alias("enrolled"),
    )
    return sums.select(
        "*", _pct("enrolled", "total_leads").alias("overall_conversion_pct")
    ).orderBy(F.desc("total_leads"), "channel_group")


def cohort_status_summary(cohorts: DataFrame) -> DataFrame:
    """Matured versus maturing cohorts; lag is the plain mean of weekly means."""
    weekly_lag = F.col("avg_days_to_enroll").cast("decimal(12,1)")
    sums = cohorts.groupBy("cohort_status").agg(
        F.count(F.lit(1)).alias("total_weeks"),
        F.sum("cohort_leads").cast("bigint").alias("total_leads"),
        F.sum("enrollments").cast("bigint").alias("total_enrollments"),
        F.sum(weekly_lag).alias("_lag_sum"),
        F.count(weekly_lag).alias("_lag_n"),
        F.sum("cohort_commission_inr").cast(MONEY).alias("total_commission_inr"),
    )
    return sums.select(
        "cohort_status",
        "total_weeks",
        "total_leads",
        "total_enrollments",
        _pct("total_enrollments", "total_leads").alias("blended_conversion_pct"),
        decimal_ratio("_lag_sum", "_lag_n", 1, num_type="decimal(22,1)", den_type="decimal(20,0)").alias(
            "avg_days_to_enroll"
        ),
        "total_commission_inr",
        decimal_ratio("total_commission_inr", "total_leads", 2, den_type="decimal(20,0)").alias(
            "avg_rev_per_lead"
        ),
    ).orderBy(F.desc("cohort_status"))


def paid_channel_summary(daily: DataFrame) -> DataFrame:
    """All-period totals for paid channels, blended ratios of sums, highest spend first."""
    sums = (
        daily.filter(F.col("is_paid") == 1)
        .groupBy("channel_name", "channel_group")
        .agg(
            F.sum("impressions").cast("bigint").alias("total_impressions"),
            F.sum("clicks").cast("bigint").alias("total_clicks"),
            F.sum("spend_inr").cast(MONEY).alias("total_spend"),
            F.sum("leads_generated").cast("bigint").alias("total_leads"),
            F.sum("enrollments").cast("bigint").alias("total_enrollments"),
            F.sum("revenue_inr").cast(MONEY).alias("total_revenue"),
        )
    )
    return sums.select(
        "*",
        decimal_ratio("total_spend", "total_leads", 2, den_type="decimal(20,0)").alias("blended_cpl"),
        decimal_ratio("total_spend", "total_enrollments", 2, den_type="decimal(20,0)").alias("blended_cac"),
        decimal_ratio("total_revenue", "total_spend", 2).alias("blended_roas"),
    ).orderBy(F.desc("total_spend"), "channel_name")


def channel_mix(wh: Warehouse) -> DataFrame:
    """Leads, enrollments and conversion rate per source channel, most leads first."""
    chans = wh.dim_channel.select("channel_name", "is_paid")
    sums = (
        wh.fact_leads.join(chans, "channel_name", "inner")
        .groupBy("channel_name", "is_paid")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.sum("converted_flag").cast("bigint").alias("enrollments"),
        )
    )
    return sums.select("*", _pct("enrollments", "leads", 1).alias("conv_rate_pct")).orderBy(
        F.desc("leads"), "channel_name"
    )


def headline_totals(daily: DataFrame) -> DataFrame:
    """Total spend, impressions and clicks over all days and channels."""
    return daily.agg(
        F.coalesce(F.sum("spend_inr"), F.lit(0)).cast(MONEY).alias("total_spend_inr"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("total_impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
    )


def business_totals(wh: Warehouse) -> DataFrame:
    """Spend, leads, enrollments, touches and touches per lead in one row."""
    spend = wh.fact_spend.agg(
        F.coalesce(F.sum("spend_inr"), F.lit(0)).cast(MONEY).alias("total_spend_inr")
    )
    leads = wh.fact_leads.agg(
        F.count(F.lit(1)).alias("leads"),
        F.coalesce(F.sum("converted_flag"), F.lit(0)).cast("bigint").alias("enrollments"),
    )
    touches = wh.fact_touchpoints.agg(F.count(F.lit(1)).alias("touches"))
    return spend.crossJoin(leads).crossJoin(touches).select(
        "total_spend_inr",
        "leads",
        "enrollments",
        "touches",
        decimal_ratio("touches", "leads", 2, num_type="decimal(20,0)", den_type="decimal(20,0)").alias(
            "touches_per_lead"
        ),
    )


def kpi_totals_agreement(daily: DataFrame, funnel: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Do the daily, funnel and cohort reports agree on leads, enrollments and revenue?"""
    d = daily.agg(
        F.sum("leads_generated").alias("leads"),
        F.sum("enrollments").alias("enrollments"),
        F.sum("revenue_inr").alias("revenue"),
    )
    f = funnel.agg(
        F.sum("stage_1_captured").alias("leads"),
        F.sum("stage_5_enrolled").alias("enrollments"),
    )
    c = cohorts.agg(
        F.sum("cohort_leads").alias("leads"),
        F.sum("enrollments").alias("enrollments"),
        F.sum("cohort_commission_inr").alias("revenue"),
    )
    one = d.alias("d").crossJoin(f.alias("f")).crossJoin(c.alias("c"))
    money = "decimal(18,2)"

    def measure(name: str, has_funnel: bool) -> F.Column:
        dt_, ct = F.coalesce(F.col(f"d.{name}"), F.lit(0)).cast(money), F.coalesce(F.col(f"c.{name}"), F.lit(0)).cast(money)
        ft = F.coalesce(F.col(f"f.{name}"), F.lit(0)).cast(money) if has_funnel else F.lit(None).cast(money)
        agree = (dt_ == ct) & F.coalesce(ft == dt_, F.lit(True))
        return F.struct(
            F.lit(name).alias("measure"), dt_.alias("daily_total"), ft.alias("funnel_total"),
            ct.alias("cohort_total"), agree.alias("agree"),
        )

    rows = one.select(
        F.explode(F.array(measure("leads", True), measure("enrollments", True), measure("revenue", False))).alias("m")
    )
    return rows.select("m.*")


# HyperLogLog sketches with 2^14 registers err by less than 3% in practice.
SKETCH_BITS = 14


def daily_reach(touches: DataFrame, channels: DataFrame) -> DataFrame:
    """Per day and channel group, a sketch of the different prospects touched.

    Sketches of one day may be added up from several loads: a prospect counts once
    however many of them hold it.
    """
    groups = channels.select("channel_name", "channel_group")
    return touches.join(groups, "channel_name").groupBy(date_from_key("touch_date_key").alias("day"), "channel_group").agg(
        F.hll_sketch_agg("prospect_id", SKETCH_BITS).alias("prospects")
    )


def period_rollup(daily: DataFrame, reach: DataFrame) -> DataFrame:
    """Channel-group figures by day, week, month and in total, and for all groups together.

    ``daily`` is the daily channel report and ``reach`` the stored output of
    daily_reach.  Both have a few rows for each day, whatever the number of touches.
    """
    sums = ["spend_inr", "leads_generated", "enrollments", "revenue_inr"]
    rows = daily.select(F.col("full_date").alias("day"), "channel_group", *sums).unionByName(reach, allowMissingColumns=True)
    grains = {"day": F.col("day"), "week": F.date_trunc("week", "day").cast("date"), "month": F.trunc("day", "month"), "total": F.lit(None).cast("date")}
    period = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), start.alias("period_start")) for g, start in grains.items()]))
    by = ["grain", "period_start", "channel_group"]
    totals = rows.withColumn("_period", period).select("_period.*", "channel_group", *sums, "prospects").groupingSets([by, by[:2]], *by).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums], F.hll_union_agg("prospects").alias("_all")
    )
    return totals.select(
        *by, F.col("spend_inr").cast("decimal(18,2)"), "leads_generated", "enrollments", F.col("revenue_inr").cast("decimal(18,2)"),
        F.coalesce(F.hll_sketch_estimate("_all"), F.lit(0)).cast("bigint").alias("touched_prospects"),
    )
