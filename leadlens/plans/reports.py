"""Report, attribution, quality and journey entry points.

Each function takes a session and the folder holding the raw extracts and
returns a lazy DataFrame over the warehouse the load would write.  For
repeated reporting, run ``plans.load.run_load`` once and call the operators
on ``sources.warehouse_io.read_warehouse`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import approx, attribution, cleaning, journeys, kpis, quality, warehouse
from leadlens.operators.warehouse import public_staged
from leadlens.plans.load import extracts, loaded, staged
from leadlens.sources.extracts import read_stage_history


# Cleaning and staging ------------------------------------------------------

def source_channel_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw utm_source values of leads and touches mapped to channels."""
    src = extracts(spark, source_dir)
    return cleaning.source_channel_lookup(src.crm_lead_timeline, src.touchpoints, src.channel_mapping)


def clean_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean row per CRM prospect."""
    src = extracts(spark, source_dir)
    return cleaning.clean_leads(src.crm_lead_timeline, src.leads_raw, src.channel_mapping)


def conform_leads_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The web lead export under fixed warehouse names and types."""
    return cleaning.conform_leads_raw(extracts(spark, source_dir).leads_raw)


def raw_scoring_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring rows from the raw web export, without a warehouse."""
    return cleaning.raw_scoring_features(extracts(spark, source_dir).leads_raw)


def build_dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged(spark, source_dir).numbered().dim_channel


def build_dim_course(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged(spark, source_dir).numbered().dim_course


def build_dim_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged(spark, source_dir).numbered().dim_campaign


def build_fact_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return public_staged(staged(spark, source_dir)).fact_leads


def build_fact_touchpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    return public_staged(staged(spark, source_dir)).fact_touchpoints


def build_fact_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return public_staged(staged(spark, source_dir)).fact_spend


def load_quality_log(spark: SparkSession, source_dir: str) -> DataFrame:
    src = extracts(spark, source_dir)
    return quality.load_quality_log(src, warehouse.stage_warehouse(src))


def load_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.validate(staged(spark, source_dir)).quarantine


# KPIs, funnel and cohorts ---------------------------------------------------

def daily_channel_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.daily_channel_kpis(loaded(spark, source_dir))


def funnel_stage_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.funnel_stage_conversion(loaded(spark, source_dir))


def weekly_enrollment_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.weekly_enrollment_cohorts(loaded(spark, source_dir))


def funnel_by_channel_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.funnel_by_channel_group(kpis.funnel_stage_conversion(loaded(spark, source_dir)))


def cohort_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.cohort_status_summary(kpis.weekly_enrollment_cohorts(loaded(spark, source_dir)))


def paid_channel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.paid_channel_summary(kpis.daily_channel_kpis(loaded(spark, source_dir)))


def channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.channel_mix(loaded(spark, source_dir))


def headline_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.headline_totals(kpis.daily_channel_kpis(loaded(spark, source_dir)))


def business_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.business_totals(loaded(spark, source_dir))


def kpi_totals_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = loaded(spark, source_dir)
    return kpis.kpi_totals_agreement(
        kpis.daily_channel_kpis(wh), kpis.funnel_stage_conversion(wh), kpis.weekly_enrollment_cohorts(wh)
    )


# Attribution ----------------------------------------------------------------

def touchpoint_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.touchpoint_weights(loaded(spark, source_dir))


def channel_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.channel_spend(loaded(spark, source_dir))


def attributed_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.attributed_totals(loaded(spark, source_dir))


def channel_attribution_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship report: which paid channel earns back its spend under each model."""
    return attribution.channel_attribution_comparison(loaded(spark, source_dir))


def attribution_with_untouched_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.channel_attribution_comparison(loaded(spark, source_dir), include_untouched=True)


def paid_attribution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.paid_attribution_summary(
        attribution.channel_attribution_comparison(loaded(spark, source_dir))
    )


def revenue_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.revenue_by_model(
        attribution.channel_attribution_comparison(loaded(spark, source_dir))
    )


def converter_credit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.converter_credit_summary(loaded(spark, source_dir))


def removal_effect_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit per channel by what would be lost without it."""
    return attribution.removal_effect_attribution(loaded(spark, source_dir))


def attribution_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributed sums over the touches of each lead's last 30 days before creation."""
    return attribution.attribution_lookback(loaded(spark, source_dir))


def campaign_attribution_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribution.campaign_attribution_comparison(loaded(spark, source_dir))


# Data quality -----------------------------------------------------------------

def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_row_counts(loaded(spark, source_dir))


def duplicate_prospects(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_prospects(extracts(spark, source_dir).crm_lead_timeline)


def leads_without_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.leads_without_touches(public_staged(staged(spark, source_dir)))


def unmapped_campaign_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unmapped_campaign_leads(public_staged(staged(spark, source_dir)))


def enrollment_before_creation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.enrollment_before_creation(public_staged(staged(spark, source_dir)))


def invalid_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invalid_stages(public_staged(staged(spark, source_dir)))


def clicks_exceed_impressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.clicks_exceed_impressions(public_staged(staged(spark, source_dir)))


def misordered_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.misordered_journeys(public_staged(staged(spark, source_dir)))


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.constraint_violations(public_staged(staged(spark, source_dir)))


# Journeys and campaigns -------------------------------------------------------

def campaign_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.campaign_flights(extracts(spark, source_dir).campaign_plan)


def active_campaign_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    src = extracts(spark, source_dir)
    wh = loaded(spark, source_dir)
    return journeys.active_campaign_shares(wh, journeys.campaign_flights(src.campaign_plan), src.campaign_plan)


def sequence_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.sequence_touches(extracts(spark, source_dir).touchpoints)


def conversion_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel sequences that led to enrollments."""
    return journeys.conversion_paths(loaded(spark, source_dir))


def funnel_stage_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days to each funnel stage per source channel."""
    return journeys.funnel_stage_velocity(loaded(spark, source_dir), read_stage_history(spark, source_dir))


def touch_lead_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Touches with the stage their lead was in."""
    return journeys.touch_lead_stage(loaded(spark, source_dir), read_stage_history(spark, source_dir))


def campaign_daily_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    src = extracts(spark, source_dir)
    return journeys.campaign_daily_touches(loaded(spark, source_dir), journeys.campaign_flights(src.campaign_plan))


def engagement_zscore(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.engagement_zscore(loaded(spark, source_dir))


def base_commission(spark: SparkSession, source_dir: str) -> DataFrame:
    src = extracts(spark, source_dir)
    return journeys.base_commission(loaded(spark, source_dir), src.commission_rates)


def approx_channel_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_channel_reach(loaded(spark, source_dir).fact_touchpoints)


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    leads = extracts(spark, source_dir).leads_raw.select(
        F.coalesce("total_time_spent_on_website", F.lit(0)).cast("bigint").alias("x")
    )
    return approx.approx_quantiles(leads, "x")
