"""Whole jobs as entry points taking (spark, source_dir).

Each run writes under a fresh folder below the session's checkpoint root
(the shared folder named by spark.checkpoint.dir) and returns what it wrote,
read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import attribution, kpis, quality
from leadlens.operators.warehouse import public_staged
from leadlens.plans import scoring as scoring_jobs
from leadlens.plans.increments import read_increments, run_increment
from leadlens.plans.load import extracts, loaded, run_load, staged
from leadlens.session import scratch_path
from leadlens.sources.warehouse_io import export_csv


def warehouse_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the extracts into a new warehouse version; returns the loaded lead fact."""
    root = root or scratch_path(spark, "warehouse")
    return run_load(spark, extracts(spark, source_dir), root).warehouse.fact_leads


def warehouse_reload(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load twice into one warehouse; row counts after the second run."""
    root = root or scratch_path(spark, "warehouse")
    src = extracts(spark, source_dir)
    run_load(spark, src, root)
    second = run_load(spark, src, root)
    return quality.table_row_counts(second.warehouse)


#: Starts of the quarters that separate the increments of a year's backlog.
QUARTERS = tuple(dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (4, 7, 10))


def warehouse_incremental_load(
    spark: SparkSession, source_dir: str, root: str | None = None, cuts: tuple[dt.datetime, ...] = QUARTERS
) -> DataFrame:
    """Load what landed before each cut, then the rest; returns the touch fact after the last increment."""
    root = root or scratch_path(spark, "warehouse")
    for until in (*cuts, None):
        run_increment(spark, extracts(spark, source_dir), root, until)
    return read_increments(spark, root).fact_touchpoints


def quality_checks_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the defect checks over the staged warehouse and store the counts."""
    out = out_dir or scratch_path(spark, "quality")
    src = extracts(spark, source_dir)
    checks = quality.quality_checks(src.crm_lead_timeline, public_staged(staged(spark, source_dir)))
    checks.coalesce(1).write.mode("overwrite").parquet(f"{out}/quality_checks")
    return spark.read.parquet(f"{out}/quality_checks")


def kpi_period_rollup(spark: SparkSession, source_dir: str, reach_dir: str | None = None) -> DataFrame:
    """Channel-group figures by day, week, month and in total.

    Each day's reach is added to ``reach_dir`` as small sketches.  Later runs combine
    them without reading old touches, so they need to add new touches only.
    """
    reach_dir = reach_dir or scratch_path(spark, "daily_reach")
    wh = loaded(spark, source_dir)
    kpis.daily_reach(wh.fact_touchpoints, wh.dim_channel).write.mode("append").parquet(reach_dir)
    return kpis.period_rollup(kpis.daily_channel_kpis(wh), spark.read.parquet(reach_dir))


REPORTS = (
    "daily_channel_kpis",
    "funnel_stage_conversion",
    "weekly_enrollment_cohorts",
    "channel_attribution_comparison",
)


def report_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four reports and three scoring extracts as CSV; returns a manifest."""
    out = (out_dir or scratch_path(spark, "exports")).rstrip("/")
    root = scratch_path(spark, "warehouse")
    wh = run_load(spark, extracts(spark, source_dir), root).warehouse
    reports = {
        "daily_channel_kpis": kpis.daily_channel_kpis(wh),
        "funnel_stage_conversion": kpis.funnel_stage_conversion(wh),
        "weekly_enrollment_cohorts": kpis.weekly_enrollment_cohorts(wh),
        "channel_attribution_comparison": attribution.channel_attribution_comparison(wh),
    }
    headers = {}
    for name, df in reports.items():
        written = export_csv(df, f"{out}/{name}", single_file=True)
        headers[name] = ",".join(written.columns)
    scoring_jobs.run_scoring(spark, source_dir, f"{out}/_scoring")
    for name in ("lead_score_deciles", "top_feature_importances", "lead_scores"):
        df = spark.read.option("header", True).csv(f"{out}/_scoring/{name}")
        headers[name] = ",".join(df.columns)
    counts = []
    for name, header in headers.items():
        folder = f"{out}/_scoring/{name}" if name not in reports else f"{out}/{name}"
        counts.append(
            spark.read.option("header", True).csv(folder).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("extract"), "row_count", F.lit(header).alias("header"))
        )
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return manifest


def lead_scoring_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, evaluate and publish; returns the scored leads as written."""
    out = out_dir or scratch_path(spark, "scoring")
    return scoring_jobs.run_scoring(spark, source_dir, out)
