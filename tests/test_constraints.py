"""A made-up warehouse that breaks every schema rule once, and one that breaks none."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from leadlens.operators.quality import constraint_violations
from leadlens.operators.warehouse import Warehouse
from leadlens.sources import schemas

DAY = dt.date(2026, 1, 5)
GOOD = {
    "dim_date": dict(date_key=20260105, full_date=DAY, day_name="MON", is_weekend=0, week_start_date=DAY, month_start_date=DAY, month_num=1, quarter_num=1, year_num=2026),
    "dim_stage": dict(stage_key=1, stage_name="Lead Captured"),
    "dim_channel": dict(channel_key=1, channel_name="A", channel_group="Paid", is_paid=1),
    "dim_campaign": dict(campaign_key=1, campaign_id="CA", campaign_name="a", channel_name="A", objective=None),
    "dim_course": dict(course_key=1, specialization="Finance"),
    "fact_leads": dict(prospect_id="P", lead_number=1, created_date_key=20260105, channel_name="A", campaign_id="CA", specialization="Finance", max_stage_key=1, converted_flag=0),
    "fact_touchpoints": dict(prospect_id="P", touch_seq=1, touch_date_key=20260105, channel_name="A", campaign_id="CA"),
    "fact_spend": dict(date_key=20260105, campaign_id="CA", impressions=10, clicks=1, spend_inr=Decimal(5)),
}
# Each change breaks one rule in one more row; a fresh key keeps the row apart from the others.
BREACHES = {
    "dim_date": ("date_key", 20270000, [dict(full_date=None), dict(day_name="MONDAY"), dict(day_name=None), dict(is_weekend=2)]),
    "dim_stage": ("stage_key", 50, [dict(stage_name=None), dict(stage_name="s" * 31)]),
    "dim_channel": ("channel_key", 50, [dict(channel_name=None), dict(channel_name="c" * 51), dict(channel_name="B", channel_group="g" * 31), dict(channel_name="C", is_paid=3)]),
    "dim_campaign": ("campaign_key", 50, [dict(campaign_id="x" * 41), dict(campaign_id="d", campaign_name=None), dict(campaign_id="e", objective="o" * 31), dict(campaign_id="f", channel_name="nowhere")]),
    "dim_course": ("course_key", 50, [dict(specialization="s" * 81), dict(specialization=None)]),
    "fact_leads": ("prospect_id", "Q", [
        dict(created_date_key=None), dict(created_date_key=1), dict(lead_origin="o" * 51), dict(city="c" * 61), dict(campaign_id="nowhere"),
        dict(max_stage_key=4), dict(converted_flag=1), dict(commission_inr=Decimal(1)), dict(lead_number=1),
    ]),
    "fact_touchpoints": ("touch_seq", 2, [dict(prospect_id="nobody"), dict(touch_date_key=None), dict(touch_seq=100), dict(channel_name="nowhere")]),
    "fact_spend": ("campaign_id", None, [dict(impressions=-1, clicks=-2), dict(clicks=11)]),
}
EXPECTED = {
    "dim_date": {"null_full_date": 1, "day_name_over_3": 1, "null_day_name": 1, "is_weekend_flag": 1, "duplicate_full_date": 4},
    "dim_stage": {"null_stage_name": 1, "stage_name_over_30": 1},
    "dim_channel": {"null_channel_name": 1, "channel_name_over_50": 1, "channel_group_over_30": 1, "is_paid_flag": 1},
    "dim_campaign": {"campaign_id_over_40": 1, "null_campaign_name": 1, "objective_over_30": 1, "channel_name_not_in_parent": 1},
    "dim_course": {"specialization_over_80": 1, "null_specialization": 1},
    "fact_leads": {
        "null_created_date_key": 1, "created_date_key_not_in_parent": 1, "lead_origin_over_50": 1, "city_over_60": 1, "campaign_id_not_in_parent": 1,
        "max_stage_key_not_in_parent": 1, "conversion_consistency": 2,
    },
    "fact_touchpoints": {"prospect_id_not_in_parent": 1, "null_touch_date_key": 1, "touch_seq_over_2": 1, "channel_name_not_in_parent": 1},
    "fact_spend": {"null_date_key_campaign_id": 2, "non_negative": 1, "clicks_within_impressions": 1, "duplicate_date_key_campaign_id": 2},
}


def violations(spark, rows):
    tables = {t: spark.createDataFrame([tuple(r.get(c) for c in s.names) for r in rows[t]], s) for t, s in schemas.WAREHOUSE.items()}
    found = {t: {} for t in rows}
    for r in constraint_violations(Warehouse(**tables)).where("violations > 0").collect():
        found[r.tbl][r.rule] = r.violations
    return found


def test_every_rule_counts_its_breaches(spark):
    assert violations(spark, {t: [row] for t, row in GOOD.items()}) == {t: {} for t in GOOD}
    rows = {}
    for t, (key, first, changes) in BREACHES.items():
        fresh = lambda i: first if first is None else f"{first}{i}" if isinstance(first, str) else first + i
        rows[t] = [GOOD[t]] + [GOOD[t] | {key: fresh(i)} | change for i, change in enumerate(changes)]
    assert violations(spark, rows) == EXPECTED
