"""Star-schema build: five dimensions, three staged facts, row-rule
validation with a quarantine, and the insert-only dimension merge.

Facts carry natural keys (prospect_id, channel_name, campaign_id,
specialization, yyyyMMdd date keys) so they never depend on how a
dimension happened to be numbered.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import clean_campaign_id, date_key, strict_date
from leadlens.functions.text import NO_CAMPAIGN, UNMAPPED_CAMPAIGN
from leadlens.operators.cleaning import (
    ChannelMapper,
    clean_leads,
    first_touches,
    map_channel,
)
from leadlens.operators.common import join_per_key, keep_first
from leadlens.operators.ranking import global_row_number
from leadlens.sources import schemas
from leadlens.sources.extracts import Extracts

# The reporting calendar: every day of 2026 (the lead window plus the
# enrollment lag).
CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_DAYS = 365
# Funnel stages in order.
STAGE_NAMES = ("Lead Captured", "Contacted", "Qualified", "Applied", "Enrolled")
OTHER_CHANNEL = "Other"
# Extra campaign members for leads without a usable campaign id.
SPECIAL_CAMPAIGNS = (
    (UNMAPPED_CAMPAIGN, "Unmapped / missing campaign"),
    (NO_CAMPAIGN, "Not a paid touch"),
)


@dataclass(frozen=True)
class Calendar:
    """A run of consecutive days; dim_date holds exactly these days."""

    start: dt.date = CALENDAR_START
    days: int = CALENDAR_DAYS

    @property
    def first_key(self) -> int:
        return int(self.start.strftime("%Y%m%d"))

    @property
    def last_key(self) -> int:
        return int((self.start + dt.timedelta(days=self.days - 1)).strftime("%Y%m%d"))

    def contains(self, key_col) -> F.Column:
        """True when a date key is a calendar day (False for NULL)."""
        k = F.col(key_col) if isinstance(key_col, str) else key_col
        return F.coalesce(k.between(self.first_key, self.last_key), F.lit(False))


def dim_date(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """One row per calendar day with English day name, weekend flag, Monday
    week start, month start, month, quarter and year."""
    d = F.date_add(F.lit(calendar.start), F.col("id").cast("int"))
    days = spark.range(calendar.days).select(d.alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.upper(F.date_format("full_date", "EEE")).alias("day_name"),
        F.when(F.dayofweek("full_date").isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.date_trunc("week", "full_date").cast("date").alias("week_start_date"),
        F.trunc("full_date", "month").alias("month_start_date"),
        F.month("full_date").alias("month_num"),
        F.quarter("full_date").alias("quarter_num"),
        F.year("full_date").alias("year_num"),
    )


def dim_stage(spark: SparkSession, names: tuple[str, ...] = STAGE_NAMES) -> DataFrame:
    """Stages 1..n in funnel order."""
    arr = F.array(*[F.lit(n) for n in names])
    return spark.range(1).select(F.posexplode(arr).alias("pos", "stage_name")).select(
        (F.col("pos") + 1).cast("int").alias("stage_key"), "stage_name"
    )


def _numbered_by(df: DataFrame, natural_key: str, key_col: str, start: int = 0) -> DataFrame:
    """Surrogate keys start+1.. in ascending code-point order of the natural key."""
    ranked = global_row_number(df, [natural_key], "_rn")
    return ranked.select(
        (F.col("_rn") + F.lit(start)).cast("bigint").alias(key_col),
        *[c for c in df.columns],
    )


def channel_members(mapping: DataFrame) -> DataFrame:
    """One row per exact channel name; group and paid flag from its first mapping row."""
    return keep_first(
        mapping.select("channel_name", "line_no", "channel_group", "is_paid"),
        ["channel_name"],
        ["line_no"],
    ).drop("line_no")


def dim_channel(mapping: DataFrame) -> DataFrame:
    """Channel members numbered 1..n in code-point order of channel_name."""
    return _numbered_by(channel_members(mapping), "channel_name", "channel_key").select(
        "channel_key", "channel_name", "channel_group", F.col("is_paid").cast("int")
    )


def dim_course(clean: DataFrame) -> DataFrame:
    """Distinct cleaned specializations."""
    specs = clean.select("specialization").distinct()
    return _numbered_by(specs, "specialization", "course_key")


class DimensionError(ValueError):
    """A dimension cannot be built from its inputs."""


def campaign_members(master: DataFrame, channels: DataFrame) -> DataFrame:
    """Campaign master resolved to channels, plus '(unmapped)' and '(none)' on 'Other'.

    Fails when a platform names no channel exactly, or when there is no
    'Other' channel to hold the two extra members.  Not yet numbered.
    """
    names = channels.select("channel_name")
    unknown = master.join(names, master["platform"] == names["channel_name"], "left_anti")
    findings = (
        unknown.select(F.lit("platform").alias("kind"), F.col("platform").alias("value")).distinct().limit(20)
        .unionByName(
            channels.filter(F.col("channel_name") == OTHER_CHANNEL)
            .select(F.lit("other").alias("kind"), F.col("channel_name").alias("value")).limit(1)
        )
        .collect()
    )
    bad = sorted(r["value"] for r in findings if r["kind"] == "platform")
    if bad:
        raise DimensionError(f"campaign platforms with no channel: {bad}")
    if not any(r["kind"] == "other" for r in findings):
        raise DimensionError("channel 'Other' is missing")
    spark = master.sparkSession
    extra = spark.createDataFrame(
        [(cid, name, OTHER_CHANNEL) for cid, name in SPECIAL_CAMPAIGNS],
        "campaign_id string, campaign_name string, channel_name string",
    ).select(
        "campaign_id", "campaign_name", "channel_name",
        F.lit(None).cast("string").alias("objective"),
        F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
    )
    base = master.select(
        "campaign_id",
        "campaign_name",
        F.col("platform").alias("channel_name"),
        "objective",
        strict_date("start_date").alias("start_date"),
        strict_date("end_date").alias("end_date"),
    )
    return base.unionByName(extra)


def dim_campaign(master: DataFrame, channels: DataFrame) -> DataFrame:
    """Campaign members numbered 1..n in code-point order of campaign_id."""
    return number_campaigns(campaign_members(master, channels))


def number_campaigns(members: DataFrame) -> DataFrame:
    return _numbered_by(members, "campaign_id", "campaign_key")


def merge_dimension(
    existing: DataFrame, incoming: DataFrame, natural_key: str, key_col: str
) -> DataFrame:
    """Insert-only merge: existing rows never change; new natural keys get
    max(existing key) + their rank by natural key.  Merging twice adds nothing."""
    top = existing.agg(F.max(key_col).alias("m")).collect()[0]["m"] or 0
    new = incoming.join(existing.select(natural_key), natural_key, "left_anti").drop(key_col)
    keyed = _numbered_by(new, natural_key, key_col, start=int(top))
    return existing.unionByName(keyed.select(*existing.columns))


def known_campaign_ids(campaigns: DataFrame) -> DataFrame:
    """The distinct campaign ids of a dimension as ``_known_id``."""
    return campaigns.select(F.col("campaign_id").alias("_known_id")).distinct()


def _known_campaign(df: DataFrame, known: DataFrame, col: str = "campaign_id") -> DataFrame:
    """Replace a campaign id by NULL unless it is exactly a dimension member."""
    joined = df.join(known, df[col] == known["_known_id"], "left")
    return joined.withColumn(col, F.col("_known_id")).drop("_known_id")


def stage_fact_leads(clean: DataFrame, known: DataFrame) -> DataFrame:
    """Clean leads with date keys, known campaign and conversion flag; nothing dropped.

    ``known`` is the output of known_campaign_ids.
    """
    keyed = _known_campaign(clean, known)
    return keyed.select(
        "prospect_id",
        "lead_number",
        date_key("created_date").alias("created_date_key"),
        "channel_name",
        "campaign_id",
        "specialization",
        "lead_origin",
        "current_occupation",
        "city",
        "total_visits",
        "time_on_site_sec",
        "page_views_per_visit",
        "last_activity",
        F.col("max_stage_reached").alias("max_stage_key"),
        F.when(F.col("max_stage_reached") == 5, 1).otherwise(0).alias("converted_flag"),
        date_key("enrollment_date").alias("enrollment_date_key"),
        "commission_inr",
    )


def prepare_touches(
    touches: DataFrame, mapping: DataFrame | ChannelMapper, known: DataFrame
) -> DataFrame:
    """Deduplicated touches with channel, known campaign and date; orphans kept."""
    first = first_touches(touches.withColumn("_day", strict_date("touch_date")))
    mapped = map_channel(first, "utm_source", mapping)
    cleaned = mapped.select(
        "prospect_id",
        "touch_seq",
        F.col("_day").alias("touch_date"),
        "channel_name",
        clean_campaign_id("utm_campaign").alias("campaign_id"),
        "ingested_at",
    )
    return _known_campaign(cleaned, known)


def keyed_touches(prepared: DataFrame) -> DataFrame:
    """Prepared touches under the columns of the touch fact; orphans kept."""
    return prepared.select(
        "prospect_id",
        "touch_seq",
        date_key("touch_date").alias("touch_date_key"),
        "channel_name",
        "campaign_id",
    )


def stage_fact_touchpoints(prepared: DataFrame, staged_leads: DataFrame) -> DataFrame:
    """Prepared touches of staged leads only; sequence numbers kept as sent."""
    return keyed_touches(prepared).join(staged_leads.select("prospect_id"), "prospect_id", "left_semi")


def stage_fact_spend(spend: DataFrame, known: DataFrame, keep_ingested: bool = False) -> DataFrame:
    """Spend rows of known campaigns (exact id match), repeats kept."""
    rows = spend.join(known, spend["campaign_id"] == known["_known_id"], "left_semi")
    cols = [
        date_key(strict_date("date")).alias("date_key"),
        "campaign_id",
        "impressions",
        "clicks",
        F.col("cost_inr").alias("spend_inr"),
    ]
    if keep_ingested:
        cols.append("ingested_at")
    return rows.select(*cols)


def journey_meta(touches: DataFrame) -> DataFrame:
    """Per lead: total_touches, first_seq and last_seq."""
    return touches.groupBy("prospect_id").agg(
        F.count(F.lit(1)).alias("total_touches"),
        F.min("touch_seq").alias("first_seq"),
        F.max("touch_seq").alias("last_seq"),
    )


OUTCOME = ("created_date_key", "converted_flag", "commission")


class Warehouse:
    """The eight warehouse tables.

    A table may be given as a DataFrame or as a function building it; a
    built table is kept, so a report only pays for the tables it reads.

    ``journey_source`` may name touches that fact_touchpoints selects from by
    its leads.  Reports that need each touch with its lead then join them once.
    """

    TABLES = (
        "dim_date",
        "dim_stage",
        "dim_channel",
        "dim_campaign",
        "dim_course",
        "fact_leads",
        "fact_touchpoints",
        "fact_spend",
    )

    def __init__(self, journey_source=None, **tables):
        self._journey_source = journey_source
        missing = set(self.TABLES) - set(tables)
        if missing:
            raise TypeError(f"missing warehouse tables: {sorted(missing)}")
        self._given = dict(tables)
        self._built: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in Warehouse.TABLES:
            raise AttributeError(name)
        if name not in self._built:
            v = self._given[name]
            self._built[name] = v if isinstance(v, DataFrame) else v()
        return self._built[name]

    def journeys(self) -> DataFrame:
        """Each loaded lead that has touches: journey length, ends and outcome."""
        return journey_meta(self.touches()).join(self.outcomes(), "prospect_id", "inner")

    def outcomes(self) -> DataFrame:
        """Each loaded lead's creation day, conversion flag and commission (0 if it has none)."""
        commission = F.coalesce("commission_inr", F.lit(0).cast("decimal(10,2)")).alias("commission")
        return self.fact_leads.select("prospect_id", "created_date_key", "converted_flag", commission)

    def journey_touches(self, per_lead: DataFrame | None = None) -> DataFrame:
        """Loaded touches with their lead's journey, by one join that no hot prospect can stall.

        ``per_lead`` brings further columns for prospects it holds.
        """
        leads = self.journeys()
        if per_lead is not None:
            leads = leads.join(per_lead, "prospect_id", "left")
        return join_per_key(self.touches(), leads, "prospect_id", "total_touches", "inner")

    def touches(self) -> DataFrame:
        """Touches of which those with a loaded lead are the touch fact."""
        return self.fact_touchpoints if self._journey_source is None else self._journey_source()

    def thunks(self) -> dict:
        """The tables as given, without building any."""
        return {t: (self._built.get(t) or self._given[t]) for t in self.TABLES}

    def as_dict(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in self.TABLES}


@dataclass(frozen=True)
class StagedWarehouse:
    """Dimensions and facts before the row rules; spend keeps ingested_at.

    ``warehouse`` holds dimension members under their natural keys only,
    which is all the reports need; ``numbered()`` adds surrogate keys.
    """

    warehouse: Warehouse
    clean_leads: DataFrame
    prepared_touches: DataFrame
    calendar: Calendar
    mapping: DataFrame

    def numbered(self) -> Warehouse:
        """The staged tables with dimensions numbered 1..n by natural key."""
        wh = self.warehouse
        return Warehouse(
            **{
                **wh.thunks(),
                "dim_channel": lambda: dim_channel(self.mapping),
                "dim_campaign": lambda: number_campaigns(wh.dim_campaign),
                "dim_course": lambda: _numbered_by(wh.dim_course, "specialization", "course_key"),
            }
        )


def stage_warehouse(src: Extracts, calendar: Calendar = Calendar()) -> StagedWarehouse:
    """Clean the extracts and build all dimensions and staged facts.

    Campaign membership is checked at once (a bad platform fails the job
    here).  Dimensions are kept under natural keys; surrogate numbering
    runs only when numbered tables are asked for.
    """
    spark = src.crm_lead_timeline.sparkSession
    mapper = ChannelMapper(src.channel_mapping)
    clean = clean_leads(src.crm_lead_timeline, src.leads_raw, mapper)
    channels = channel_members(src.channel_mapping)
    members = campaign_members(src.campaign_master, channels)
    known = known_campaign_ids(members)
    leads = stage_fact_leads(clean, known)
    prepared = prepare_touches(src.touchpoints, mapper, known)
    wh = Warehouse(
        dim_date=lambda: dim_date(spark, calendar),
        dim_stage=lambda: dim_stage(spark),
        dim_channel=channels,
        dim_campaign=members,
        dim_course=lambda: clean.select("specialization").distinct(),
        fact_leads=leads,
        fact_touchpoints=lambda: stage_fact_touchpoints(prepared, leads),
        fact_spend=lambda: stage_fact_spend(src.ad_spend_daily, known, keep_ingested=True),
    )
    return StagedWarehouse(wh, clean, prepared, calendar, src.channel_mapping)


def _failed(rules: list[tuple[str, F.Column]]) -> F.Column:
    """Array of the names of the rules a row breaks (empty when it passes)."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def lead_rules(calendar: Calendar) -> list[tuple[str, F.Column]]:
    stage = F.col("max_stage_key")
    has_enr = F.col("enrollment_date_key").isNotNull()
    has_com = F.col("commission_inr").isNotNull()
    return [
        ("created_date_missing", F.col("created_date_key").isNull()),
        (
            "created_date_outside_calendar",
            F.col("created_date_key").isNotNull() & ~calendar.contains("created_date_key"),
        ),
        (
            "enrollment_date_outside_calendar",
            has_enr & ~calendar.contains("enrollment_date_key"),
        ),
        ("invalid_stage", ~stage.between(1, 5)),
        (
            "enrollment_rule",
            F.when(stage == 5, ~(has_enr & has_com)).otherwise(has_enr | has_com),
        ),
    ]


def touch_rules(calendar: Calendar) -> list[tuple[str, F.Column]]:
    return [
        ("lead_quarantined", F.col("_lead_bad")),
        ("touch_date_missing", F.col("touch_date_key").isNull()),
        (
            "touch_date_outside_calendar",
            F.col("touch_date_key").isNotNull() & ~calendar.contains("touch_date_key"),
        ),
    ]


def spend_rules(calendar: Calendar) -> list[tuple[str, F.Column]]:
    return [
        (
            "negative_measure",
            (F.col("impressions") < 0) | (F.col("clicks") < 0) | (F.col("spend_inr") < 0),
        ),
        ("clicks_exceed_impressions", F.col("clicks") > F.col("impressions")),
        ("spend_date_outside_calendar", ~calendar.contains("date_key")),
        ("duplicate_campaign_day", F.col("_day_rank") > 1),
    ]


@dataclass(frozen=True)
class ValidatedFacts:
    """Facts split into loaded rows and refused rows with rule names."""

    fact_leads: DataFrame
    fact_touchpoints: DataFrame
    fact_spend: DataFrame
    quarantine: DataFrame


RULES = "_rules"


def annotate_leads(leads: DataFrame, cal: Calendar) -> DataFrame:
    """Staged leads with the array of lead rules each breaks."""
    return leads.withColumn(RULES, _failed(lead_rules(cal)))


def annotate_touches(touches: DataFrame, annotated_leads: DataFrame, cal: Calendar) -> DataFrame:
    """Touches of staged leads with their rules; a touch of a refused lead is refused too."""
    flags = annotated_leads.select(
        F.col("prospect_id").alias("_lpid"), (F.size(RULES) > 0).alias("_lead_bad")
    )
    joined = touches.join(flags, touches["prospect_id"] == flags["_lpid"], "inner").drop("_lpid")
    return judge_touches(joined, cal)


def judge_touches(touches: DataFrame, cal: Calendar) -> DataFrame:
    """Touches with their rules; ``_lead_bad`` tells whether the lead was refused."""
    return touches.withColumn(RULES, _failed(touch_rules(cal))).drop("_lead_bad")


def annotate_spend(spend: DataFrame, cal: Calendar) -> DataFrame:
    """Staged spend with its rules; only the earliest-landed row of a campaign-day loads.

    Built from aggregates alone, so a campaign-day sent many times (even a
    large share of all rows) is reduced map-side instead of sorted in one
    task: identical rows collapse to a count, the earliest distinct row per
    campaign-day is a minimum, and the rows are then re-expanded so every
    repeat is still refused once.
    """
    cols = spend.columns
    keys = ["campaign_id", "date_key"]
    order = ["ingested_at", "impressions", "clicks", "spend_inr"]
    copies = spend.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    firsts = copies.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(
        F.min(F.struct(*order)).alias("_first")
    )
    j = copies.join(firsts, [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys], "inner").select(
        *cols, "_copies", "_first"
    )
    is_first = F.struct(*order) == F.col("_first")
    kept = j.filter(is_first).select(*cols, F.lit(1).alias("_day_rank"))
    repeats = F.when(is_first, F.col("_copies") - 1).otherwise(F.col("_copies"))
    dups = j.select(*cols, F.explode(F.array_repeat(F.lit(2), repeats.cast("int"))).alias("_day_rank"))
    ranked = kept.unionByName(dups)
    return ranked.withColumn(RULES, _failed(spend_rules(cal))).drop("_day_rank")


def passing(annotated: DataFrame) -> DataFrame:
    """Rows that break no rule, without the rule column or internal columns."""
    cols = [c for c in annotated.columns if c not in (RULES, "ingested_at")]
    return annotated.filter(F.size(RULES) == 0).select(*cols)


RECORD_KEYS = {
    "fact_leads": lambda: F.col("prospect_id"),
    "fact_touchpoints": lambda: F.concat(
        F.col("prospect_id"), F.lit("|"), F.col("touch_seq").cast("string")
    ),
    "fact_spend": lambda: F.concat(
        F.col("campaign_id"), F.lit("|"), F.coalesce(F.col("date_key").cast("string"), F.lit(""))
    ),
}


def refused(annotated: DataFrame, tbl: str) -> DataFrame:
    """One (tbl, record_key, rule) row per broken rule."""
    return annotated.filter(F.size(RULES) > 0).select(
        F.lit(tbl).alias("tbl"), RECORD_KEYS[tbl]().alias("record_key"), F.explode(RULES).alias("rule")
    )


def validate(staged: StagedWarehouse) -> ValidatedFacts:
    """Apply the row rules lazily; every refused row is kept with each rule it breaks."""
    wh, cal = staged.warehouse, staged.calendar
    leads = annotate_leads(wh.fact_leads, cal)
    touches = annotate_touches(wh.fact_touchpoints, leads, cal)
    spend = annotate_spend(wh.fact_spend, cal)
    quarantine = (
        refused(leads, "fact_leads")
        .unionByName(refused(touches, "fact_touchpoints"))
        .unionByName(refused(spend, "fact_spend"))
    )
    return ValidatedFacts(passing(leads), passing(touches), passing(spend), quarantine)


def loaded_warehouse(staged: StagedWarehouse) -> Warehouse:
    """The warehouse as the load writes it: dimensions plus loaded facts.

    A touch loads when its date is a calendar day and its lead loads; the lead
    is looked up once, together with its journey.
    """
    wh, cal = staged.warehouse, staged.calendar
    touches = lambda: keyed_touches(staged.prepared_touches).where(cal.contains("touch_date_key"))
    dims = {t: v for t, v in wh.thunks().items() if t.startswith("dim_")}
    loaded = Warehouse(
        **dims,
        journey_source=touches,
        fact_leads=lambda: passing(annotate_leads(wh.fact_leads, cal)),
        fact_touchpoints=lambda: loaded.journey_touches().select(*schemas.FACT_TOUCHPOINTS.names),
        fact_spend=lambda: passing(annotate_spend(wh.fact_spend, cal)),
    )
    return loaded


def public_staged(staged: StagedWarehouse) -> Warehouse:
    """Staged tables with internal columns removed and numbered dimensions."""
    wh = staged.numbered()
    given = wh.thunks()
    return Warehouse(**{**given, "fact_spend": lambda: wh.fact_spend.drop("ingested_at")})
