"""Channel mapping and lead cleaning edge cases on small hand-made tables."""

from __future__ import annotations

import pytest

from leadlens.operators.cleaning import clean_leads, map_channel, source_channel_lookup

MAPPING = [
    (1, "Seeker", "Seeker Ads", "Paid Search", "cpc", 1),
    (2, "seeker", "Seeker Ads", "Search", "cpc", 1),
    (3, "MixedOnly", "Mixed", "Other", "x", 0),
    (4, "other", "Other", "Other", "other", 0),
    (5, " direct ", "Direct Mail", "Offline", "mail", 0),
    (6, "direct", "Direct", "Direct", "none", 0),
]
SCHEMA = "line_no int, source_raw string, channel_name string, channel_group string, utm_medium string, is_paid int"


@pytest.fixture(scope="module")
def mapping(spark):
    return spark.createDataFrame(MAPPING, SCHEMA)


def _map(spark, mapping, values, **kw):
    df = spark.createDataFrame([(v,) for v in values], "src string")
    return [r["channel_name"] for r in map_channel(df, "src", mapping, **kw).collect()]


def test_spellings_map_to_one_channel(spark, mapping):
    assert _map(spark, mapping, ["SEEKER", " seeker", "seeker\t", "Seeker "]) == ["Seeker Ads"] * 4


def test_unmapped_and_null_fall_to_other(spark, mapping):
    assert sorted(_map(spark, mapping, ["nowhere", None])) == ["Other", "Other"]


def test_mixed_case_key(spark, mapping):
    assert _map(spark, mapping, ["mixedonly"]) == ["Mixed"]
    assert _map(spark, mapping, ["mixedonly"], normalize_keys=False) == ["Other"]


def test_colliding_keys_do_not_multiply_rows(spark, mapping):
    # ' direct ' and 'direct' collide once normalised; the smaller line_no wins.
    assert _map(spark, mapping, ["direct", "Direct"]) == ["Direct Mail", "Direct Mail"]


def test_missing_other_row_fails(spark):
    m = spark.createDataFrame([(1, "a", "A", "G", "m", 0)], SCHEMA)
    with pytest.raises(ValueError):
        _map(spark, m, ["a"])


def test_lookup_keeps_every_raw_value(spark, mapping):
    crm = spark.createDataFrame([("Seeker",), (None,), (" seeker",)], "utm_source string")
    tp = spark.createDataFrame([("Seeker",), ("zzz",)], "utm_source string")
    rows = source_channel_lookup(crm, tp, mapping).collect()
    assert sorted((r["utm_source"] or "<null>") for r in rows) == sorted(["<null>", " seeker", "Seeker", "zzz"])


def test_clean_leads_first_row_and_attributes(spark, mapping):
    # Made-up CRM rows: P1 is re-sent later with a moved-on stage; P2 has no web row.
    crm = spark.createDataFrame(
        [
            ("P1", 1, "2026-01-05", "seeker", "cpc", " SK-1 ", 2, None, None, "2026-01-05 10:00:00"),
            ("P1", 1, "2026-01-05", "seeker", "cpc", "SK-1", 5, "2026-02-01", 100.0, "2026-02-02 10:00:00"),
            ("P1", 1, "2026-01-05", "seeker", "cpc", " SK-1 ", 2, None, None, "2026-01-05 10:00:00"),
            ("P2", 2, "2026-02-30", None, "none", None, 1, None, None, "2026-01-06 10:00:00"),
        ],
        "prospect_id string, lead_number bigint, lead_created_date string, utm_source string, utm_medium string, "
        "utm_campaign string, max_stage_reached int, enrollment_date string, commission_inr double, ingested_at string",
    ).selectExpr("*", "cast(ingested_at as timestamp) as ts").drop("ingested_at").withColumnRenamed("ts", "ingested_at")
    crm = crm.withColumn("commission_inr", crm["commission_inr"].cast("decimal(10,2)"))
    web = spark.createDataFrame(
        [("P1", 1, "Web", "seeker", 1, " Select ", 300, None, "City", 3, None, "Email")],
        "prospect_id string, lead_number bigint, lead_origin string, lead_source string, converted int, "
        "specialization string, total_time_spent_on_website bigint, what_is_your_current_occupation string, "
        "city string, total_visits bigint, page_views_per_visit decimal(8,2), last_activity string",
    )
    rows = {r["prospect_id"]: r for r in clean_leads(crm, web, mapping).collect()}
    assert len(rows) == 2
    p1, p2 = rows["P1"], rows["P2"]
    assert p1["max_stage_reached"] == 2 and p1["campaign_id"] == "SK-1" and p1["specialization"] == "Unspecified"
    assert p1["time_on_site_sec"] == 300 and p1["channel_name"] == "Seeker Ads"
    assert p2["created_date"] is None and p2["campaign_id"] == "(unmapped)" and p2["channel_name"] == "Other"
    assert p2["time_on_site_sec"] == 0 and p2["city"] is None and p2["specialization"] == "Unspecified"
