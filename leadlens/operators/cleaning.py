"""Cleaning of the raw extracts: channel mapping, campaign ids, dates,
specializations and first-row-per-key deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions import (
    clean_campaign_id,
    clean_specialization,
    normalize_source,
    strict_date,
)
from leadlens.operators.common import keep_first

OTHER_KEY = "other"
MAPPED = ("channel_name", "channel_group", "is_paid", "utm_medium")


def mapping_rules(mapping: DataFrame, normalize_keys: bool = True) -> DataFrame:
    """One rule per lookup key: ``key, channel_name, channel_group, is_paid, utm_medium``.

    Keys are normalised like the sources (strip, lower-case) unless
    ``normalize_keys`` is off; among keys that become equal the row with the
    smallest line_no wins, so the lookup can never multiply rows.
    """
    key = normalize_source("source_raw") if normalize_keys else F.col("source_raw")
    rules = mapping.select(key.alias("key"), "line_no", *MAPPED)
    return keep_first(rules, ["key"], ["line_no"]).drop("line_no")


class ChannelMapper:
    """Maps raw source text to channels with one rule per normalised key.

    The rules and the 'other' fallback are resolved once; the rules are a
    small configuration table, checked and broadcast to every task.
    """

    def __init__(self, mapping: DataFrame, normalize_keys: bool = True, max_rules: int = 10_000):
        self.normalize_keys = normalize_keys
        rules = mapping_rules(mapping, normalize_keys).select("key", *MAPPED)
        # One read resolves the size check and the fallback row; a rule set
        # that fits is re-created as a local table and broadcast.
        rows = rules.limit(max_rules + 1).collect()
        small = len(rows) <= max_rules
        others = [r for r in rows if r["key"] == OTHER_KEY] if small else rules.filter(
            F.col("key") == OTHER_KEY
        ).limit(1).collect()
        if not others:
            raise ValueError("channel mapping has no 'other' row to fall back on")
        self.other = others[0].asDict()
        if small:
            rules = mapping.sparkSession.createDataFrame(rows, rules.schema)
        renamed = rules.select(
            F.col("key").alias("_map_key"), *[F.col(c).alias(f"_map_{c}") for c in MAPPED]
        )
        self.rules = F.broadcast(renamed) if small else renamed

    def apply(self, df: DataFrame, source_col: str, null_as: str | None = None) -> DataFrame:
        """Add channel_name, channel_group, is_paid and mapped_medium.

        An unmapped or NULL source takes the 'other' rule's values; with
        ``null_as`` a NULL source is first read as that text.  No row is
        dropped or repeated.
        """
        src = F.col(source_col)
        if null_as is not None:
            src = F.coalesce(src, F.lit(null_as))
        probe = normalize_source(src) if self.normalize_keys else src
        joined = df.withColumn("_probe", probe).join(
            self.rules, F.col("_probe") == F.col("_map_key"), "left"
        )
        out_names = {"channel_name": "channel_name", "channel_group": "channel_group",
                     "is_paid": "is_paid", "utm_medium": "mapped_medium"}
        return joined.select(
            *[F.col(f"`{c}`") for c in df.columns],
            *[
                F.coalesce(F.col(f"_map_{c}"), F.lit(self.other[c])).alias(out_names[c])
                for c in MAPPED
            ],
        )


def map_channel(
    df: DataFrame,
    source_col: str,
    mapping: DataFrame | ChannelMapper,
    normalize_keys: bool = True,
    null_as: str | None = None,
) -> DataFrame:
    """Add channel columns for a raw source column (see ChannelMapper.apply)."""
    mapper = mapping if isinstance(mapping, ChannelMapper) else ChannelMapper(mapping, normalize_keys)
    return mapper.apply(df, source_col, null_as)


def source_channel_lookup(
    crm: DataFrame, touches: DataFrame, mapping: DataFrame | ChannelMapper, normalize_keys: bool = True
) -> DataFrame:
    """Every distinct raw utm_source of leads and touches, NULL included, with its channel."""
    sources = (
        crm.select("utm_source").union(touches.select("utm_source")).distinct()
    )
    mapped = map_channel(sources, "utm_source", mapping, normalize_keys)
    return mapped.select(
        "utm_source", "channel_name", "channel_group", "is_paid",
        F.col("mapped_medium").alias("utm_medium"),
    )


def conform_leads_raw(leads_raw: DataFrame) -> DataFrame:
    """The web lead export under warehouse names, NULL-safe time on site."""
    return leads_raw.select(
        "prospect_id",
        "lead_number",
        "lead_source",
        "converted",
        "specialization",
        F.coalesce("total_time_spent_on_website", F.lit(0)).cast("bigint").alias("time_on_site_sec"),
        "lead_origin",
        F.col("what_is_your_current_occupation").alias("current_occupation"),
        "city",
        "total_visits",
        "page_views_per_visit",
        "last_activity",
    )


def first_crm_rows(crm: DataFrame) -> DataFrame:
    """One CRM row per prospect: the earliest landed, lower stage on ties."""
    return keep_first(crm, ["prospect_id"], ["ingested_at", "max_stage_reached"])


def clean_leads(
    crm: DataFrame,
    leads_raw: DataFrame,
    mapping: DataFrame | ChannelMapper,
    normalize_keys: bool = True,
) -> DataFrame:
    """One clean row per CRM prospect with channel, campaign, dates and web attributes.

    Exact repeats need no separate pass: keeping the first row per prospect
    already collapses them.  Attributes come from the web export by exact
    prospect_id and are NULL when the prospect has no row there.  Dates are parsed
    ahead of that choice, once a row: later steps name them many times.
    """
    days = {"_created": strict_date("lead_created_date"), "_enrolled": strict_date("enrollment_date")}
    first = first_crm_rows(crm.withColumns(days))
    mapped = map_channel(first, "utm_source", mapping, normalize_keys)
    attrs = conform_leads_raw(leads_raw).select(
        F.col("prospect_id").alias("_pid"),
        F.col("specialization").alias("_spec"),
        F.col("time_on_site_sec").alias("_tos"),
        "lead_origin",
        "current_occupation",
        "city",
        "total_visits",
        "page_views_per_visit",
        "last_activity",
    )
    joined = mapped.join(attrs, mapped["prospect_id"] == attrs["_pid"], "left")
    return joined.select(
        "prospect_id",
        "lead_number",
        F.col("_created").alias("created_date"),
        "channel_name",
        F.col("is_paid").cast("int").alias("is_paid"),
        clean_campaign_id("utm_campaign").alias("campaign_id"),
        "max_stage_reached",
        F.col("_enrolled").alias("enrollment_date"),
        "commission_inr",
        clean_specialization("_spec").alias("specialization"),
        "lead_origin",
        "current_occupation",
        "city",
        "total_visits",
        F.coalesce("_tos", F.lit(0)).cast("bigint").alias("time_on_site_sec"),
        "page_views_per_visit",
        "last_activity",
    )


def first_touches(touches: DataFrame) -> DataFrame:
    """One row per (prospect_id, touch_seq): earliest landed, then smallest
    source and campaign, NULLs first."""
    return keep_first(
        touches, ["prospect_id", "touch_seq"], ["ingested_at", "utm_source", "utm_campaign"]
    )


NUMERIC_FEATURES = ("total_visits", "time_on_site_sec", "page_views_per_visit")
CATEGORICAL_FEATURES = (
    "lead_origin",
    "current_occupation",
    "city",
    "last_activity",
    "channel_name",
    "specialization",
)
UNKNOWN = "Unknown"


def raw_scoring_features(leads_raw: DataFrame) -> DataFrame:
    """Score-ready rows straight from the web export, without a warehouse.

    Numbers default to 0 and categories to 'Unknown'; the raw lead_source
    text stands in for the channel.
    """
    conf = conform_leads_raw(leads_raw).withColumnRenamed("lead_source", "channel_name")
    return conf.select(
        "prospect_id",
        "lead_number",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in CATEGORICAL_FEATURES],
        F.col("converted").alias("converted_flag"),
    )
