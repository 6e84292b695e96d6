"""Approximate aggregates for very large data: reach and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps every channel well
# inside a 5% error.
REACH_RSD = 0.01
# percentile_approx accuracy: rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_channel_reach(touches: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Approximate distinct prospects per channel."""
    return touches.groupBy("channel_name").agg(
        F.approx_count_distinct("prospect_id", rsd).cast("bigint").alias("prospects_approx")
    )


def approx_quantiles(
    df: DataFrame, col: str, qs: tuple[float, ...] = DECILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate cut points of ``col`` at each probability in ``qs``."""
    arr = F.percentile_approx(F.col(col), list(qs), accuracy)
    one = df.agg(arr.alias("_v"))
    probs = F.array(*[F.lit(q) for q in qs])
    return one.select(F.explode(F.arrays_zip(probs.alias("q"), F.col("_v").alias("value"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.value").alias("value")
    )
