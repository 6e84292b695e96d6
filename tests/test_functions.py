"""Column helpers on hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from leadlens.functions import (
    clean_campaign_id,
    clean_specialization,
    date_key,
    decimal_ratio,
    normalize_source,
    round_half_even,
    strict_date,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_normalize_source_strips_unicode_space(spark):
    got = _one(spark, [" Seeker", "SEEKER\t", "seeker\n", " seeker ", "Ｓeeker"], normalize_source("v"))
    assert got[:4] == ["seeker"] * 4
    assert got[4] == "ｓeeker"  # full-width letters are not folded


def test_strict_date_and_key(spark):
    got = _one(spark, ["2026-01-02", "2026-02-30", "junk", "2026/03/04", "", None, " 2026-01-02"],
               date_key(strict_date("v")))
    assert got == [20260102, None, None, None, None, None, None]


def test_clean_campaign_id(spark):
    got = _one(spark, [None, "", "   ", "(none)", " SK-1 ", "sk-1"], clean_campaign_id("v"))
    assert got == ["(unmapped)", "(unmapped)", "(unmapped)", "(none)", "SK-1", "sk-1"]


def test_clean_specialization(spark):
    got = _one(spark, ["Select", "nan", "", None, "select", " Finance "], clean_specialization("v"))
    assert got == ["Unspecified"] * 4 + ["select", "Finance"]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125, 1.005, 2.675)], "a double, b double, c double")
    r = df.select(round_half_even("a", 2), round_half_even("b", 2), round_half_even("c", 2)).first()
    assert tuple(r) == (0.12, 1.0, 2.68)  # as numpy.round gives
    d = spark.createDataFrame([(Decimal("20999.995"), Decimal("1"))], "n decimal(20,3), d decimal(20,0)")
    assert d.select(decimal_ratio("n", "d", 2, "decimal(20,3)", "decimal(20,0)")).first()[0] == 21000.0
    z = spark.createDataFrame([(Decimal("5"), 0)], "n decimal(20,2), d bigint")
    assert z.select(decimal_ratio("n", "d", 2)).first()[0] is None


def test_dates_are_real_days(spark):
    got = _one(spark, ["2024-02-29", "2026-02-29"], strict_date("v"))
    assert got == [dt.date(2024, 2, 29), None]
    assert F is not None
