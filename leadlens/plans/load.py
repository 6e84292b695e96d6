"""The load job: extracts to a validated, versioned star schema."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators.kpis import daily_channel_kpis, funnel_stage_conversion, weekly_enrollment_cohorts
from leadlens.operators.attribution import channel_attribution_comparison, touchpoint_weights
from leadlens.operators.quality import load_quality_log
from leadlens.operators.warehouse import (
    Calendar,
    annotate_leads,
    annotate_spend,
    annotate_touches,
    keyed_touches,
    passing,
    refused,
    StagedWarehouse,
    Warehouse,
    loaded_warehouse,
    merge_dimension,
    stage_warehouse,
)
from leadlens.session import remove_folder, scratch_path
from leadlens.sources.extracts import Extracts, read_extracts
from leadlens.sources.warehouse_io import (
    begin_version,
    commit_version,
    committed_versions,
    read_warehouse,
    register_views,
    write_quality_log,
    write_tables,
)

FACT_NAMES = ("fact_leads", "fact_touchpoints", "fact_spend")

# Natural and surrogate key of each dimension merged insert-only on reload.
DIMENSION_KEYS = {
    "dim_date": ("date_key", None),
    "dim_stage": ("stage_key", None),
    "dim_channel": ("channel_name", "channel_key"),
    "dim_campaign": ("campaign_id", "campaign_key"),
    "dim_course": ("specialization", "course_key"),
}


def extracts(spark: SparkSession, source_dir: str) -> Extracts:
    return read_extracts(spark, source_dir)


def staged(spark: SparkSession, source_dir: str) -> StagedWarehouse:
    return stage_warehouse(extracts(spark, source_dir))


def loaded(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse exactly as the load would write it, as lazy DataFrames."""
    return loaded_warehouse(staged(spark, source_dir))


def merged_dimensions(new: Warehouse, existing: Warehouse | None) -> dict[str, DataFrame]:
    out = {}
    for name, (natural, surrogate) in DIMENSION_KEYS.items():
        incoming = getattr(new, name)
        if existing is None:
            out[name] = incoming
        elif surrogate is None:
            old = getattr(existing, name)
            out[name] = old.unionByName(incoming.join(old.select(natural), natural, "left_anti"))
        else:
            out[name] = merge_dimension(getattr(existing, name), incoming, natural, surrogate)
    return out


@dataclass(frozen=True)
class LoadResult:
    version: int
    path: str
    warehouse: Warehouse
    quarantine: DataFrame
    quality_log: DataFrame


def run_load(
    spark: SparkSession,
    src: Extracts,
    root: str,
    calendar: Calendar = Calendar(),
) -> LoadResult:
    """Clean, build, validate, quarantine and write one new warehouse version.

    Dimensions merge insert-only into the newest committed version, facts
    are replaced, refused rows go to ``quarantine`` with their rule names,
    and the defect counts are written as JSON beside the tables.  The
    version is committed last, so a stopped run leaves nothing readers see.
    """
    stg = stage_warehouse(src, calendar)
    existing = read_warehouse(spark, root) if committed_versions(spark, root) else None
    n, path = begin_version(spark, root)
    staging = scratch_path(spark, "staging")
    # Each staged fact is computed once, with its rule verdicts, and read back;
    # the loaded rows, the quarantine, the courses and the log come from that copy.
    swh = stg.warehouse
    write_tables({"fact_leads": annotate_leads(swh.fact_leads, calendar)}, staging)
    leads_a = spark.read.parquet(f"{staging}/fact_leads")
    write_tables(
        {
            "fact_touchpoints": annotate_touches(keyed_touches(stg.prepared_touches), leads_a, calendar),
            "fact_spend": annotate_spend(swh.fact_spend, calendar),
        },
        staging,
    )
    annotated = {t: spark.read.parquet(f"{staging}/{t}") for t in FACT_NAMES}
    courses = leads_a.select("specialization").distinct()
    stg = replace(stg, warehouse=Warehouse(**{**swh.thunks(), **annotated, "dim_course": courses}))
    write_tables(
        {
            **merged_dimensions(stg.numbered(), existing),
            **{t: passing(annotated[t]) for t in FACT_NAMES},
        },
        path,
    )
    quarantine = refused(annotated["fact_leads"], "fact_leads")
    for t in FACT_NAMES[1:]:
        quarantine = quarantine.unionByName(refused(annotated[t], t))
    write_tables({"quarantine": quarantine}, path)
    write_quality_log(load_quality_log(src, stg), f"{path}/load_quality_log")
    commit_version(spark, root, n)
    remove_folder(spark, staging)
    wh = read_warehouse(spark, root)
    register_views(spark, wh, report_views(wh))
    quarantine = spark.read.parquet(f"{path}/quarantine")
    log = spark.read.schema("metric string, value long").json(f"{path}/load_quality_log")
    return LoadResult(n, path, wh, quarantine, log)


def report_views(wh: Warehouse) -> dict[str, DataFrame]:
    """The five report views exposed to SQL after a load."""
    return {
        "v_daily_channel_kpis": daily_channel_kpis(wh),
        "v_funnel_stage_conversion": funnel_stage_conversion(wh),
        "v_cohort_lead_to_enrollment": weekly_enrollment_cohorts(wh),
        "v_touchpoint_weights": touchpoint_weights(wh),
        "v_channel_attribution_comparison": channel_attribution_comparison(wh),
    }
