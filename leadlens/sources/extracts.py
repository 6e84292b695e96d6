"""Reading raw extracts with fixed schemas and conforming their headers."""

from __future__ import annotations

import re
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.sources import schemas

# Text the source systems send for a missing value in CSV extracts.  '(none)'
# and 'none' are real values here and are kept.
CSV_NULL_TOKENS = ("", "NULL", "null", "NA", "N/A", "NaN", "nan", "None")

# Other spellings of raw export headers, and the columns they name.
HEADER_ALIASES = {
    "current_occupation": "what_is_your_current_occupation",
    "time_spent_on_website": "total_time_spent_on_website",
}


def header_key(name: str) -> str:
    """What headers are compared by: letter case, spaces and underscores don't matter."""
    return re.sub(r"[\s_]+", "", name.lower())


def conform_columns(
    df: DataFrame,
    schema: T.StructType,
    required: tuple[str, ...] = (),
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """Match headers loosely, fail on missing required ones, NULL-fill the rest.

    If several headers name one column, its own spelling goes before an alias.
    Every output column is cast to its schema type with ``try_cast`` so bad
    text becomes NULL instead of failing the job.
    """
    raw = {}
    for name in df.columns:
        raw.setdefault(header_key(name), name)
    spellings = {f.name: [header_key(f.name)] for f in schema.fields}
    for alias, name in (aliases or {}).items():
        spellings[name].append(header_key(alias))
    by_name = {name: next((raw[k] for k in keys if k in raw), None) for name, keys in spellings.items()}
    missing = [c for c in required if by_name[c] is None]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    out = []
    for f in schema.fields:
        if by_name[f.name] is not None:
            src = F.col(f"`{by_name[f.name]}`")
            src_type = df.schema[by_name[f.name]].dataType
            expr = src if src_type == f.dataType else src.try_cast(f.dataType)
        else:
            expr = F.lit(None).cast(f.dataType)
        out.append(expr.alias(f.name))
    return df.select(*out)


def read_extract(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    required: tuple[str, ...] = (),
    aliases: dict[str, str] | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read one raw extract (Parquet or headered CSV) into a fixed schema.

    CSV is read as text with quoted commas and the NULL tokens above, then
    cast.  With ``missing_ok`` an absent or empty input gives an empty table.
    """
    try:
        if fmt == "csv":
            raw = (
                spark.read.option("header", True)
                .option("escape", '"')
                .option("multiLine", True)
                .option("inferSchema", False)
                .option("mode", "PERMISSIVE")
                .csv(path)
            )
            raw = raw.select(
                *[
                    F.when(F.col(f"`{c}`").isin(*CSV_NULL_TOKENS), None)
                    .otherwise(F.col(f"`{c}`"))
                    .alias(c)
                    for c in raw.columns
                ]
            )
        else:
            raw = spark.read.format(fmt).load(path)
    except Exception as exc:
        if missing_ok and ("PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)):
            return spark.createDataFrame([], schema)
        raise
    return conform_columns(raw, schema, required, aliases)


@dataclass(frozen=True)
class Extracts:
    """The raw inputs of one load."""

    leads_raw: DataFrame
    crm_lead_timeline: DataFrame
    touchpoints: DataFrame
    ad_spend_daily: DataFrame
    campaign_master: DataFrame
    campaign_plan: DataFrame
    channel_mapping: DataFrame
    commission_rates: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


LEADS_RAW_REQUIRED = (
    "prospect_id",
    "lead_number",
    "lead_source",
    "converted",
    "specialization",
    "total_time_spent_on_website",
)


def unite_web_exports(exports: list[DataFrame]) -> DataFrame:
    """Web lead exports that spell their headers differently, as one table of raw leads.

    An export may lack optional columns; one without a required column fails the job.
    """
    united = [conform_columns(e, schemas.LEADS_RAW, LEADS_RAW_REQUIRED, HEADER_ALIASES) for e in exports]
    return reduce(DataFrame.unionByName, united)


def read_stage_history(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """The CRM's log of moves between funnel stages."""
    return read_extract(spark, f"{base_dir.rstrip('/')}/crm_stage_history.{fmt}", schemas.CRM_STAGE_HISTORY, fmt)


def read_extracts(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> Extracts:
    """Read all eight extracts from ``base_dir/<name>.<fmt>``."""
    tables = {}
    for name, schema in schemas.EXTRACTS.items():
        suffix = "parquet" if fmt == "parquet" else fmt
        required = LEADS_RAW_REQUIRED if name == "leads_raw" else ()
        aliases = HEADER_ALIASES if name == "leads_raw" else None
        tables[name] = read_extract(
            spark, f"{base_dir.rstrip('/')}/{name}.{suffix}", schema, fmt, required, aliases
        )
    return Extracts(**tables)
