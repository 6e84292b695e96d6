"""Writing and reading the warehouse, report exports and SQL views.

A warehouse folder holds numbered versions.  Each run writes a complete new
version next to the old ones and then records a commit marker; readers take
the newest committed version.  A run therefore never overwrites a path it
reads, and a run stopped half way leaves only an uncommitted folder that
the next run ignores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from leadlens.operators.warehouse import Warehouse
from leadlens.sources import schemas

COMMITS = "_commits"


def _version_name(n: int) -> str:
    return f"v{n:06d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed versions under a warehouse root, ascending."""
    try:
        marks = spark.read.schema("version long").json(f"{root.rstrip('/')}/{COMMITS}/*")
        return sorted(int(r["version"]) for r in marks.select("version").distinct().collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def landed_until(spark: SparkSession, root: str) -> dt.datetime | None:
    """Up to when the committed versions have taken in landed rows; None before the first."""
    if not committed_versions(spark, root):
        return None
    marks = spark.read.schema("until timestamp").json(f"{root.rstrip('/')}/{COMMITS}/*")
    return marks.agg(F.max("until").alias("until")).first()["until"]


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{_version_name(versions[-1])}" if versions else None


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The eight tables of the newest committed version."""
    path = latest_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed warehouse under {root}")
    return Warehouse(**{t: spark.read.schema(s).parquet(f"{path}/{t}") for t, s in schemas.WAREHOUSE.items()})


def begin_version(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number and path for the next version of a warehouse root."""
    versions = committed_versions(spark, root)
    n = (versions[-1] + 1) if versions else 1
    return n, f"{root.rstrip('/')}/{_version_name(n)}"


def write_tables(tables: dict[str, DataFrame], path: str) -> None:
    """Write each table as Parquet under ``path/<name>`` (replacing that folder)."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")


def commit_version(spark: SparkSession, root: str, n: int, until: dt.datetime | None = None) -> None:
    """Record version ``n`` as complete, and up to when it has taken in landed rows."""
    mark = [F.lit(n).cast("long").alias("version"), F.lit(until).cast("timestamp").alias("until")]
    spark.range(1).select(*mark).coalesce(1).write.mode(
        "overwrite"
    ).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{root.rstrip('/')}/{COMMITS}/{_version_name(n)}")


def write_quality_log(log: DataFrame, path: str) -> None:
    """Store (metric, value) defect counts as JSON."""
    log.coalesce(1).write.mode("overwrite").json(path)


def read_quality_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("metric string, value long").json(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a headered CSV folder with lower-case column names; returns what was written.

    ``single_file`` is for small reports only: it funnels the rows through
    one task.
    """
    out = df.toDF(*[c.lower() for c in df.columns])
    if single_file:
        out = out.coalesce(1)
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("overwrite").options(**exact).csv(path)
    return out


def register_views(spark: SparkSession, wh: Warehouse, reports: dict[str, DataFrame] | None = None) -> list[str]:
    """Expose the warehouse tables and report views to ad-hoc SQL."""
    names = []
    for name, df in wh.as_dict().items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, df in (reports or {}).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
