"""Fixed schemas of the raw extracts and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEADS_RAW = _schema(
    ("prospect_id", S),
    ("lead_number", L),
    ("lead_origin", S),
    ("lead_source", S),
    ("converted", I),
    ("specialization", S),
    ("total_time_spent_on_website", L),
    ("what_is_your_current_occupation", S),
    ("city", S),
    ("total_visits", L),
    ("page_views_per_visit", T.DecimalType(8, 2)),
    ("last_activity", S),
)

CRM_LEAD_TIMELINE = _schema(
    ("prospect_id", S),
    ("lead_number", L),
    ("lead_created_date", S),
    ("utm_source", S),
    ("utm_medium", S),
    ("utm_campaign", S),
    ("max_stage_reached", I),
    ("enrollment_date", S),
    ("commission_inr", T.DecimalType(10, 2)),
    ("ingested_at", TS),
)

CRM_STAGE_HISTORY = _schema(("prospect_id", S), ("stage_reached", I), ("reached_date", S), ("ingested_at", TS))

TOUCHPOINTS = _schema(
    ("prospect_id", S),
    ("touch_seq", I),
    ("touch_date", S),
    ("utm_source", S),
    ("utm_medium", S),
    ("utm_campaign", S),
    ("ingested_at", TS),
)

AD_SPEND_DAILY = _schema(
    ("date", S),
    ("campaign_id", S),
    ("platform", S),
    ("impressions", L),
    ("clicks", L),
    ("cost_inr", T.DecimalType(12, 2)),
    ("ingested_at", TS),
)

CAMPAIGN_MASTER = _schema(
    ("campaign_id", S),
    ("campaign_name", S),
    ("platform", S),
    ("objective", S),
    ("start_date", S),
    ("end_date", S),
)

CAMPAIGN_PLAN = _schema(
    ("campaign_id", S),
    ("campaign_name", S),
    ("platform", S),
    ("objective", S),
    ("start_offset_days", I),
    ("end_offset_days", I),
    ("cpc_inr", T.DoubleType()),
    ("ctr", T.DoubleType()),
    ("ident_rate", T.DoubleType()),
    ("quality", T.DoubleType()),
    ("weight", T.DoubleType()),
)

CHANNEL_MAPPING = _schema(
    ("line_no", I),
    ("source_raw", S),
    ("channel_name", S),
    ("channel_group", S),
    ("utm_medium", S),
    ("is_paid", I),
)

COMMISSION_RATES = _schema(("specialization_key", S), ("rate_inr", L))

EXTRACTS = {
    "leads_raw": LEADS_RAW,
    "crm_lead_timeline": CRM_LEAD_TIMELINE,
    "touchpoints": TOUCHPOINTS,
    "ad_spend_daily": AD_SPEND_DAILY,
    "campaign_master": CAMPAIGN_MASTER,
    "campaign_plan": CAMPAIGN_PLAN,
    "channel_mapping": CHANNEL_MAPPING,
    "commission_rates": COMMISSION_RATES,
}

# Warehouse tables.  Natural keys stand in for surrogate keys in the facts,
# so facts stay independent of dimension numbering.
DIM_DATE = _schema(
    ("date_key", I),
    ("full_date", D),
    ("day_name", S),
    ("is_weekend", I),
    ("week_start_date", D),
    ("month_start_date", D),
    ("month_num", I),
    ("quarter_num", I),
    ("year_num", I),
)
DIM_STAGE = _schema(("stage_key", I), ("stage_name", S))
DIM_CHANNEL = _schema(("channel_key", L), ("channel_name", S), ("channel_group", S), ("is_paid", I))
DIM_CAMPAIGN = _schema(
    ("campaign_key", L),
    ("campaign_id", S),
    ("campaign_name", S),
    ("channel_name", S),
    ("objective", S),
    ("start_date", D),
    ("end_date", D),
)
DIM_COURSE = _schema(("course_key", L), ("specialization", S))
FACT_LEADS = _schema(
    ("prospect_id", S),
    ("lead_number", L),
    ("created_date_key", I),
    ("channel_name", S),
    ("campaign_id", S),
    ("specialization", S),
    ("lead_origin", S),
    ("current_occupation", S),
    ("city", S),
    ("total_visits", L),
    ("time_on_site_sec", L),
    ("page_views_per_visit", T.DecimalType(8, 2)),
    ("last_activity", S),
    ("max_stage_key", I),
    ("converted_flag", I),
    ("enrollment_date_key", I),
    ("commission_inr", T.DecimalType(10, 2)),
)
FACT_TOUCHPOINTS = _schema(
    ("prospect_id", S),
    ("touch_seq", I),
    ("touch_date_key", I),
    ("channel_name", S),
    ("campaign_id", S),
)
FACT_SPEND = _schema(
    ("date_key", I),
    ("campaign_id", S),
    ("impressions", L),
    ("clicks", L),
    ("spend_inr", T.DecimalType(12, 2)),
)

WAREHOUSE = {
    "dim_date": DIM_DATE,
    "dim_stage": DIM_STAGE,
    "dim_channel": DIM_CHANNEL,
    "dim_campaign": DIM_CAMPAIGN,
    "dim_course": DIM_COURSE,
    "fact_leads": FACT_LEADS,
    "fact_touchpoints": FACT_TOUCHPOINTS,
    "fact_spend": FACT_SPEND,
}
DIMENSIONS = ("dim_date", "dim_stage", "dim_channel", "dim_campaign", "dim_course")
FACTS = ("fact_leads", "fact_touchpoints", "fact_spend")
