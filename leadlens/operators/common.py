"""Building blocks shared by the operators: joins that survive hot keys and
skew-safe keep-first deduplication.

Joins to dimensions carry no broadcast hint: Spark broadcasts a side once it knows
that the side is under ``spark.sql.autoBroadcastJoinThreshold``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with the most rows, joined by broadcast.  Any other key then holds less
# than one row in HOT_KEYS, so no shuffle partition outgrows the rest.
HOT_KEYS = 100


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str, how: str = "left") -> DataFrame:
    """Join a large table to a table with one row per key, even if one key holds most rows.

    ``count`` names the column of ``per_key`` telling how many rows hold the key.
    The keys with the highest counts are broadcast, always HOT_KEYS rows at most;
    their rows are spread over all partitions and the others meet in a shuffle
    join.  Rows without a match get NULLs, or go if ``how`` is "inner".
    """
    values = [c for c in per_key.columns if c != key]
    packed = per_key.select(F.col(key).alias("_key"), F.struct(*values).alias("_values"), F.col(count).alias("_count"))
    hot = packed.orderBy(F.desc("_count"), "_key").limit(HOT_KEYS).select(F.col("_key").alias("_hot_key"), F.col("_values").alias("_hot"))
    settled = F.col("_hot").isNotNull() | F.col(key).isNull()
    spread = F.when(settled, F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)) + 1).otherwise(F.lit(0).cast("long"))
    rest = packed.select(F.struct(F.col("_key").alias("key"), F.lit(0).cast("long").alias("part")).alias("_rest_key"), F.col("_values").alias("_rest"))
    joined = (
        rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
        .withColumn("_row_key", F.struct(F.col(key).alias("key"), spread.alias("part")))
        .join(rest, F.col("_row_key") == F.col("_rest_key"), "left")
        .withColumn("_found", F.coalesce("_hot", "_rest"))
    )
    if how == "inner":
        joined = joined.where(F.col("_found").isNotNull())
    return joined.select(*rows.columns, *[F.col(f"_found.`{c}`").alias(c) for c in values])


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    latest: bool = False,
) -> DataFrame:
    """Keep one row per key: the first by ``order`` (or the last with ``latest``).

    Remaining ties are broken by the other columns, so the result is
    deterministic.  The choice is an aggregate over a struct, which Spark
    combines map-side; a key holding a large share of the rows is reduced
    in every task before the shuffle instead of landing whole in one task.
    NULLs sort first.
    """
    named = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str)}  # these are packed once only
    rest = [c for c in df.columns if c not in keys and c not in named]
    packed = F.struct(
        *[_as_col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(f"`{c}`") for c in rest],
    )
    pick = F.max(packed) if latest else F.min(packed)
    agg = df.groupBy(*keys).agg(pick.alias("_kept"))
    return agg.select(
        *[F.col(c) if c in keys else F.col(f"_kept.`{named.get(c, c)}`").alias(c) for c in df.columns]
    )
