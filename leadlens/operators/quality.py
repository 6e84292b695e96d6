"""Data-quality checks over the staged warehouse and the load's defect log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions import is_blank, clean_campaign_id
from leadlens.operators.cleaning import first_touches, map_channel
from leadlens.operators.warehouse import StagedWarehouse, Warehouse
from leadlens.sources.extracts import Extracts
from leadlens.sources import schemas

WAREHOUSE_TABLES = tuple(schemas.WAREHOUSE)


def table_row_counts(wh: Warehouse) -> DataFrame:
    """One (tbl, rows) row per warehouse table, zero included."""
    parts = [
        getattr(wh, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("tbl"), "rows")
        for t in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_prospects(crm: DataFrame) -> DataFrame:
    """Prospect ids with more than one CRM row."""
    return (
        crm.groupBy("prospect_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def leads_without_touches(wh: Warehouse) -> DataFrame:
    """Staged leads with no staged touch."""
    return wh.fact_leads.select("prospect_id").join(
        wh.fact_touchpoints.select("prospect_id"), "prospect_id", "left_anti"
    )


def unmapped_campaign_leads(wh: Warehouse) -> DataFrame:
    """Count of staged leads on the '(unmapped)' campaign member."""
    return wh.fact_leads.agg(F.count_if(F.col("campaign_id") == "(unmapped)").alias("leads"))


def enrollment_before_creation(wh: Warehouse) -> DataFrame:
    """Converted leads enrolled before they were created (same day is valid)."""
    return wh.fact_leads.filter(
        (F.col("converted_flag") == 1) & (F.col("enrollment_date_key") < F.col("created_date_key"))
    ).select("prospect_id", "created_date_key", "enrollment_date_key")


def invalid_stages(wh: Warehouse) -> DataFrame:
    """Leads whose stage is not a dim_stage member."""
    stages = F.broadcast(wh.dim_stage.select(F.col("stage_key").alias("max_stage_key")))
    return wh.fact_leads.select("prospect_id", "max_stage_key").join(
        stages, "max_stage_key", "left_anti"
    ).select("prospect_id", "max_stage_key")


def clicks_exceed_impressions(wh: Warehouse) -> DataFrame:
    """Spend rows with more clicks than impressions, repeats included."""
    return wh.fact_spend.filter(F.col("clicks") > F.col("impressions")).select(
        "date_key", "campaign_id", "impressions", "clicks", "spend_inr"
    )


def misordered_journeys(wh: Warehouse) -> DataFrame:
    """Leads whose sequence-1 touch is later than their earliest touch.

    One aggregate per lead gives both dates, so no window is needed.
    """
    dated = wh.fact_touchpoints.filter(F.col("touch_date_key").isNotNull())
    per = dated.groupBy("prospect_id").agg(
        F.min(F.when(F.col("touch_seq") == 1, F.col("touch_date_key"))).alias("first_touch_date_key"),
        F.min("touch_date_key").alias("earliest_date_key"),
    )
    return per.filter(F.col("first_touch_date_key") > F.col("earliest_date_key"))


def _count_rows(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def quality_checks(crm: DataFrame, staged: Warehouse) -> DataFrame:
    """One violation count per check, zero counts included."""
    parts = [
        _count_rows("duplicate_prospects", duplicate_prospects(crm)),
        _count_rows("leads_without_touches", leads_without_touches(staged)),
        _count_rows("enrollment_before_creation", enrollment_before_creation(staged)),
        _count_rows("invalid_stages", invalid_stages(staged)),
        _count_rows("clicks_exceed_impressions", clicks_exceed_impressions(staged)),
        _count_rows("misordered_journeys", misordered_journeys(staged)),
        unmapped_campaign_leads(staged).select(
            F.lit("unmapped_campaign_leads").alias("check_name"), F.col("leads").alias("violations")
        ),
        _count_rows("leads_total", staged.fact_leads),
        _count_rows("touches_total", staged.fact_touchpoints),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_quality_log(src: Extracts, staged: StagedWarehouse) -> DataFrame:
    """The load's seven defect counts as (metric, value) rows."""
    crm = src.crm_lead_timeline
    distinct = crm.distinct()
    mapped = map_channel(distinct, "utm_source", src.channel_mapping)
    known = staged.warehouse.dim_campaign.select(F.col("campaign_id").alias("_cid")).distinct()
    cleaned = mapped.withColumn("_camp", clean_campaign_id("utm_campaign")).join(
        known, F.col("_camp") == F.col("_cid"), "left"
    )
    blank = is_blank("utm_campaign")
    crm_counts = cleaned.agg(
        F.count_if(blank).alias("utm_campaign_blank_filled"),
        F.count_if(blank & (F.col("is_paid") == 1)).alias("paid_leads_with_missing_campaign"),
        F.count_if(F.col("_cid").isNull()).alias("leads_unknown_campaign"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    raw_n = crm.agg(F.count(F.lit(1)).alias("_raw"))
    pairs = src.touchpoints.select("prospect_id", "touch_seq").distinct()
    leads = staged.warehouse.fact_leads.select("prospect_id")
    touch_counts = pairs.join(leads, "prospect_id", "left_anti").agg(
        F.count(F.lit(1)).alias("touchpoints_orphaned_prospect_id")
    )
    pair_n = pairs.agg(F.count(F.lit(1)).alias("_pairs"))
    touch_n = src.touchpoints.agg(F.count(F.lit(1)).alias("_touch_rows"))
    spend_n = src.ad_spend_daily.agg(F.count(F.lit(1)).alias("_spend_rows"))
    staged_spend_n = staged.warehouse.fact_spend.agg(F.count(F.lit(1)).alias("_staged_spend"))
    one = (
        crm_counts.crossJoin(raw_n).crossJoin(touch_counts).crossJoin(pair_n)
        .crossJoin(touch_n).crossJoin(spend_n).crossJoin(staged_spend_n)
    )
    metrics = {
        "exact_duplicate_rows_removed": F.col("_raw") - F.col("_distinct"),
        "paid_leads_with_missing_campaign": F.col("paid_leads_with_missing_campaign"),
        "utm_campaign_blank_filled": F.col("utm_campaign_blank_filled"),
        "leads_unknown_campaign": F.col("leads_unknown_campaign"),
        "touchpoints_duplicate_rows_removed": F.col("_touch_rows") - F.col("_pairs"),
        "touchpoints_orphaned_prospect_id": F.col("touchpoints_orphaned_prospect_id"),
        "spend_rows_unknown_campaign": F.col("_spend_rows") - F.col("_staged_spend"),
    }
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("metric"), v.cast("bigint").alias("value"))
                for k, v in metrics.items()
            ]
        )
    )
    return one.select(rows.alias("m")).select("m.*")


def reconcile_counts(observed: DataFrame, expected: DataFrame) -> DataFrame:
    """Observed versus expected defect counts, one row per metric of either side."""
    o = observed.select("metric", F.col("value").alias("observed"))
    e = expected.select("metric", F.col("value").alias("expected"))
    return o.join(e, "metric", "full_outer").select(
        "metric",
        F.col("observed").cast("bigint"),
        F.col("expected").cast("bigint"),
        F.col("observed").eqNullSafe(F.col("expected")).alias("matches"),
    )


# Most characters of the warehouse schema's text columns, and most digits of its
# shorter numbers.
WIDTH_LIMITS = {
    "dim_date": {"day_name": 3},
    "dim_stage": {"stage_name": 30},
    "dim_channel": {"channel_name": 50, "channel_group": 30},
    "dim_campaign": {"campaign_id": 40, "campaign_name": 120, "objective": 30},
    "dim_course": {"specialization": 80},
    "fact_leads": {
        "prospect_id": 60,
        "lead_origin": 50,
        "current_occupation": 60,
        "city": 60,
        "last_activity": 80,
    },
    "fact_touchpoints": {"touch_seq": 2},
    "fact_spend": {"impressions": 12, "clicks": 12},
}


def _dup_key_count(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
    )


def _orphan_count(child: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
    keys = parent.select(F.col(pcol).alias("_k")).distinct()
    return (
        child.filter(F.col(col).isNotNull())
        .join(keys, F.col(col) == F.col("_k"), "left_anti")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def constraint_violations(wh: Warehouse) -> DataFrame:
    """Violations of the warehouse's key, foreign-key, check, not-null and width rules.

    One row per (tbl, rule_type, rule) with its violation count.  As in SQL,
    a NULL foreign key or an unknown check result passes.
    """
    parts: list[DataFrame] = []

    def add(tbl: str, kind: str, rule: str, counted: DataFrame) -> None:
        parts.append(
            counted.select(
                F.lit(tbl).alias("tbl"), F.lit(kind).alias("rule_type"), F.lit(rule).alias("rule"),
                F.col("violations").cast("bigint"),
            )
        )

    # Row rules of one table are counted together in a single scan.
    row_rules: dict[str, list[tuple[str, str, F.Column]]] = {}

    def row_rule(tbl: str, kind: str, rule: str, df: DataFrame, cond: F.Column) -> None:
        row_rules.setdefault(tbl, []).append((kind, rule, F.coalesce(cond, F.lit(False))))

    primary = {
        "dim_date": ["date_key"], "dim_stage": ["stage_key"], "dim_channel": ["channel_key"],
        "dim_campaign": ["campaign_key"], "dim_course": ["course_key"],
        "fact_leads": ["prospect_id"], "fact_touchpoints": ["prospect_id", "touch_seq"],
        "fact_spend": ["date_key", "campaign_id"],
    }
    unique = {
        "dim_date": ["full_date"], "dim_channel": ["channel_name"], "dim_campaign": ["campaign_id"],
        "dim_course": ["specialization"],
    }
    for tbl, keys in primary.items():
        df = getattr(wh, tbl)
        add(tbl, "primary_key", "duplicate_" + "_".join(keys), _dup_key_count(df, keys))
        null_cond = None
        for k in keys:
            c = F.col(k).isNull()
            null_cond = c if null_cond is None else (null_cond | c)
        row_rule(tbl, "not_null", "null_" + "_".join(keys), df, null_cond)
    for tbl, keys in unique.items():
        df = getattr(wh, tbl).filter(F.col(keys[0]).isNotNull())
        add(tbl, "unique_key", "duplicate_" + "_".join(keys), _dup_key_count(df, keys))
    leads, touches, spend = wh.fact_leads, wh.fact_touchpoints, wh.fact_spend
    fks = [
        ("fact_leads", leads, "created_date_key", wh.dim_date, "date_key"),
        ("fact_leads", leads, "enrollment_date_key", wh.dim_date, "date_key"),
        ("fact_leads", leads, "channel_name", wh.dim_channel, "channel_name"),
        ("fact_leads", leads, "campaign_id", wh.dim_campaign, "campaign_id"),
        ("fact_leads", leads, "specialization", wh.dim_course, "specialization"),
        ("fact_leads", leads, "max_stage_key", wh.dim_stage, "stage_key"),
        ("fact_touchpoints", touches, "prospect_id", leads, "prospect_id"),
        ("fact_touchpoints", touches, "touch_date_key", wh.dim_date, "date_key"),
        ("fact_touchpoints", touches, "channel_name", wh.dim_channel, "channel_name"),
        ("fact_touchpoints", touches, "campaign_id", wh.dim_campaign, "campaign_id"),
        ("fact_spend", spend, "date_key", wh.dim_date, "date_key"),
        ("fact_spend", spend, "campaign_id", wh.dim_campaign, "campaign_id"),
        ("dim_campaign", wh.dim_campaign, "channel_name", wh.dim_channel, "channel_name"),
    ]
    for tbl, child, col, parent, pcol in fks:
        add(tbl, "foreign_key", f"{col}_not_in_parent", _orphan_count(child, col, parent, pcol))
    stage, enr, com = F.col("max_stage_key"), F.col("enrollment_date_key"), F.col("commission_inr")
    row_rule("dim_date", "check", "is_weekend_flag", wh.dim_date, ~F.col("is_weekend").isin(0, 1))
    row_rule("dim_channel", "check", "is_paid_flag", wh.dim_channel, ~F.col("is_paid").isin(0, 1))
    row_rule("fact_leads", "check", "converted_flag", leads, ~F.col("converted_flag").isin(0, 1))
    flag = F.col("converted_flag")
    enrolled = (flag == 1) & enr.isNotNull() & (stage == 5) & com.isNotNull()
    still_open = (flag == 0) & enr.isNull() & (stage < 5) & com.isNull()
    row_rule("fact_leads", "check", "conversion_consistency", leads, ~(enrolled | still_open))
    row_rule(
        "fact_spend", "check", "non_negative", spend,
        (F.col("impressions") < 0) | (F.col("clicks") < 0) | (F.col("spend_inr") < 0),
    )
    row_rule("fact_spend", "check", "clicks_within_impressions", spend, F.col("clicks") > F.col("impressions"))
    not_null = {
        "dim_date": [
            "full_date", "day_name", "is_weekend", "week_start_date", "month_start_date", "month_num", "quarter_num", "year_num"
        ],
        "dim_stage": ["stage_name"],
        "fact_leads": ["created_date_key", "channel_name", "max_stage_key", "converted_flag"],
        "fact_touchpoints": ["touch_date_key", "channel_name"],
        "fact_spend": ["impressions", "clicks", "spend_inr"],
        "dim_campaign": ["campaign_id", "campaign_name", "channel_name"],
        "dim_channel": ["channel_name", "channel_group", "is_paid"],
        "dim_course": ["specialization"],
    }
    for tbl, cols in not_null.items():
        df = getattr(wh, tbl)
        for c in cols:
            row_rule(tbl, "not_null", f"null_{c}", df, F.col(c).isNull())
    for tbl, limits in WIDTH_LIMITS.items():
        df = getattr(wh, tbl)
        for c, width in limits.items():
            row_rule(tbl, "width", f"{c}_over_{width}", df, F.length(F.abs(c).cast("string") if df.schema[c].dataType.typeName() != "string" else F.col(c)) > width)
    for tbl, rules in row_rules.items():
        counts = getattr(wh, tbl).agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        rows = F.explode(
            F.array(
                *[
                    F.struct(F.lit(kind).alias("rule_type"), F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations"))
                    for i, (kind, rule, _) in enumerate(rules)
                ]
            )
        )
        parts.append(
            counts.select(rows.alias("x")).select(
                F.lit(tbl).alias("tbl"), "x.rule_type", "x.rule", F.col("x.violations").cast("bigint").alias("violations")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
