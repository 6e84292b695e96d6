"""Reports over a five-lead warehouse worked out by hand.

Channels A and B are paid, O is not; every lead has one specialization.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from leadlens.operators import attribution, kpis
from leadlens.operators.warehouse import Warehouse, dim_date, dim_stage

LEADS = [
    # prospect, created, channel, stage, enrolled, commission, journey
    ("L1", "2026-01-01", "A", 5, "2026-01-11", 10000, ["A"]),
    ("L2", "2026-01-06", "A", 5, "2026-01-27", 12000, ["B", "A"]),
    ("L3", "2026-01-06", "O", 5, "2026-01-12", 15000, ["B", "A", "O"]),
    ("L4", "2026-03-05", "A", 2, None, None, ["O", "B", "B", "A"]),
    ("L5", "2026-03-06", "O", 1, None, None, ["B", "B", "A", "O", "O"]),
]


def _key(s):
    return None if s is None else int(s.replace("-", ""))


@pytest.fixture(scope="module")
def wh(spark):
    leads = spark.createDataFrame(
        [
            (p, _key(c), ch, "Finance", st, 1 if st == 5 else 0, _key(e),
             None if m is None else Decimal(m))
            for p, c, ch, st, e, m, _ in LEADS
        ],
        "prospect_id string, created_date_key int, channel_name string, specialization string, "
        "max_stage_key int, converted_flag int, enrollment_date_key int, commission_inr decimal(10,2)",
    )
    touches = spark.createDataFrame(
        [(p, i + 1, _key(c), ch, "C" + ch) for p, c, _, _, _, _, j in LEADS for i, ch in enumerate(j)],
        "prospect_id string, touch_seq int, touch_date_key int, channel_name string, campaign_id string",
    )
    spend = spark.createDataFrame(
        [(20260101, "CA", 10, 1, Decimal("2000")), (20260106, "CA", 10, 1, Decimal("3000")),
         (20260102, "CB", 10, 1, Decimal("4000"))],
        "date_key int, campaign_id string, impressions bigint, clicks bigint, spend_inr decimal(12,2)",
    )
    channels = spark.createDataFrame(
        [(1, "A", "Paid", 1), (2, "B", "Paid", 1), (3, "O", "Free", 0)],
        "channel_key bigint, channel_name string, channel_group string, is_paid int",
    )
    campaigns = spark.createDataFrame(
        [(1, "CA", "A"), (2, "CB", "B"), (3, "CO", "O")], "campaign_key bigint, campaign_id string, channel_name string"
    )
    courses = spark.createDataFrame([(1, "Finance")], "course_key bigint, specialization string")
    return Warehouse(
        dim_date=dim_date(spark), dim_stage=dim_stage(spark), dim_channel=channels,
        dim_campaign=campaigns, dim_course=courses, fact_leads=leads,
        fact_touchpoints=touches, fact_spend=spend,
    )


def test_attribution_comparison(wh):
    rows = {r["channel_name"]: r.asDict() for r in attribution.channel_attribution_comparison(wh).collect()}
    expected = {
        "A": [(1, 10000, 5000, 2), (2, 22000, 2500, 4.4), (1.83, 21000, 2727.27, 4.2), (1.7, 19000, 2941.18, 3.8)],
        "B": [(2, 27000, 2000, 6.75), (0, 0, None, 0), (0.83, 11000, 4800, 2.75), (0.9, 12000, 4444.44, 3)],
        "O": [(0, 0, None, None), (1, 15000, None, None), (0.33, 5000, None, None), (0.4, 6000, None, None)],
    }
    for ch, models in expected.items():
        for m, (enr, rev, cac, roas) in zip(("ft", "lt", "lin", "pb"), models):
            r = rows[ch]
            assert float(r[f"{m}_enrollments"]) == enr, (ch, m)
            assert float(r[f"{m}_revenue"]) == rev, (ch, m)
            assert r[f"{m}_cac"] == cac, (ch, m)
            assert r[f"{m}_roas"] == roas, (ch, m)
    order = [r["channel_name"] for r in attribution.channel_attribution_comparison(wh).collect()]
    assert order == ["A", "B", "O"]


def test_weights_sum_to_one(wh):
    w = attribution.touchpoint_weights(wh).collect()
    by_lead = {}
    for r in w:
        by_lead.setdefault(r["prospect_id"], []).append(r)
    for rows in by_lead.values():
        n = len(rows)
        for col in ("weight_first_touch", "weight_last_touch", "weight_linear", "weight_position_based"):
            assert abs(float(sum(r[col] for r in rows)) - 1) <= n * 5e-7


def test_position_weights_with_gaps(spark, wh):
    touches = spark.createDataFrame([("L1", s, 20260101, "A", "CA") for s in (2, 5, 9)], wh.fact_touchpoints.schema)
    gaps = Warehouse(**{**wh.thunks(), "fact_touchpoints": touches})
    got = sorted((r["touch_seq"], float(r["weight_position_based"])) for r in attribution.touchpoint_weights(gaps).collect())
    assert got == [(2, 0.4), (5, 0.2), (9, 0.4)]


def test_daily_kpis(wh):
    rows = {(r["date_key"], r["channel_name"]): r for r in kpis.daily_channel_kpis(wh).collect()}
    assert len(rows) == 6
    b = rows[(20260102, "B")]
    assert b["cpl_inr"] is None and b["cac_inr"] is None and b["roas"] == 0.0
    o = rows[(20260106, "O")]
    assert o["cpl_inr"] == 0.0 and o["cac_inr"] == 0.0 and o["roas"] is None


def test_funnel(wh):
    rows = {r["channel_name"]: r for r in kpis.funnel_stage_conversion(wh).collect()}
    assert "B" not in rows
    a = rows["A"]
    assert [a[c] for c in kpis.STAGE_COLS] == [3, 3, 2, 2, 2] and a["overall_conversion_rate"] == 66.67
    o = rows["O"]
    assert [o[c] for c in kpis.STAGE_COLS] == [2, 1, 1, 1, 1] and o["overall_conversion_rate"] == 50.0


def test_cohorts(wh):
    got = sorted(
        (r["week_start_date"], r["year_num"], r["cohort_status"], r["cohort_leads"], r["enrollments"],
         r["avg_days_to_enroll"], float(r["cohort_commission_inr"]))
        for r in kpis.weekly_enrollment_cohorts(wh).collect()
    )
    assert got == [
        (dt.date(2025, 12, 29), 2026, "MATURED", 1, 1, 10.0, 10000.0),
        (dt.date(2026, 1, 5), 2026, "MATURED", 2, 2, 13.5, 27000.0),
        (dt.date(2026, 3, 2), 2026, "MATURING", 2, 0, None, 0.0),
    ]


def test_untouched_spend_channel(spark, wh):
    extra = Warehouse(**{**wh.thunks(), "fact_spend": wh.fact_spend.unionByName(
        spark.createDataFrame([(20260103, "CZ", 5, 1, Decimal("700"))], wh.fact_spend.schema))})
    extra = Warehouse(**{**extra.thunks(), "dim_campaign": wh.dim_campaign.unionByName(
        spark.createDataFrame([(4, "CZ", "Z")], wh.dim_campaign.schema))})
    base = {r["channel_name"] for r in attribution.channel_attribution_comparison(extra).collect()}
    full = {r["channel_name"]: r for r in attribution.channel_attribution_comparison(extra, include_untouched=True).collect()}
    assert "Z" not in base and "Z" in full
    assert full["Z"]["lt_roas"] == 0.0 and full["Z"]["lt_cac"] is None
