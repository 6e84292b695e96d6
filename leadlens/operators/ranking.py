"""Global ranks, running totals and deciles without single-task windows.

A window with ``orderBy`` and no ``partitionBy`` moves the whole table into
one task.  These helpers instead range-partition on the full sort key
(including its tie-break, so a dominant score is still split), number rows
inside each range, and add the sizes of the earlier ranges.  The per-range
table has one row per partition, so broadcasting it is bounded.

The numbered table is checkpointed to the session's checkpoint folder, so
the counts and the positions always come from the same partitioning, and a
lost executor never reshuffles rows into different ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.session import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _numbered(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [_as_col(o) for o in order]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    part = F.spark_partition_id()
    pos = F.monotonically_increasing_id() - part.cast("long") * F.lit(1 << _POS_BITS)
    numbered = ranged.withColumn("_rk_part", part).withColumn("_rk_pos", pos)
    return numbered.checkpoint(eager=True)


def _offsets(numbered: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per-partition totals turned into exclusive prefix sums (tiny table)."""
    sizes = numbered.groupBy("_rk_part").agg(
        F.count(F.lit(1)).alias("_rk_n"), *[F.sum(v).alias(f"_rk_s_{k}") for k, v in sums.items()]
    )
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    cols = [
        F.col("_rk_part"),
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_off_n"),
        F.sum("_rk_n").over(whole).alias("_rk_total_n"),
    ]
    for k in sums:
        cols.append(F.coalesce(F.sum(f"_rk_s_{k}").over(before), F.lit(0)).alias(f"_rk_off_{k}"))
    return sizes.select(*cols)


def global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_number",
    total_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """1-based position of each row in a total order.

    ``order`` must be a total order (end it with a unique column) for the
    result to be repeatable.  With ``total_name`` the row count is added too.
    """
    numbered = _numbered(df, order, partitions)
    offsets = F.broadcast(_offsets(numbered, {}))
    out = numbered.join(offsets, "_rk_part").withColumn(
        name, F.col("_rk_off_n") + F.col("_rk_pos") + F.lit(1)
    )
    if total_name:
        out = out.withColumn(total_name, F.col("_rk_total_n"))
    return out.drop("_rk_part", "_rk_pos", "_rk_off_n", "_rk_total_n")


def group_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """1-based position within each group, safe when one group is huge.

    A global number over (group, order) minus the group's first number; the
    group minimum is an aggregate that Spark combines map-side.
    """
    ranked = global_row_number(df, [*group, *order], "_rk_g", partitions=partitions)
    starts = ranked.groupBy(*group).agg(F.min("_rk_g").alias("_rk_g0"))
    return (
        ranked.join(starts, list(group), "inner")
        .withColumn(name, F.col("_rk_g") - F.col("_rk_g0") + F.lit(1))
        .drop("_rk_g", "_rk_g0")
    )


def with_previous(
    df: DataFrame, order: Sequence[Column | str], cols: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Add ``previous_<col>``: the values of the row before in a total order, NULL for the first.

    The first row of each range takes them from a table with one row per range.
    """
    numbered = _numbered(df, order, partitions)
    row = F.struct(*cols)
    last = numbered.groupBy("_rk_part").agg(F.max_by(row, "_rk_pos").alias("_rk_last"))
    before = F.broadcast(last.select("_rk_part", F.lag("_rk_last").over(Window.orderBy("_rk_part")).alias("_rk_before")))
    inside = F.lag(row).over(Window.partitionBy("_rk_part").orderBy("_rk_pos"))
    previous = F.when(F.col("_rk_pos") == 0, F.col("_rk_before")).otherwise(inside)
    out = numbered.join(before, "_rk_part").withColumn("_rk_previous", previous)
    return out.select(*df.columns, *[F.col(f"_rk_previous.{c}").alias(f"previous_{c}") for c in cols])


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: dict[str, Column | str],
    partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sums ``cum_<name>`` in a total order.

    Sums inside a range use a window partitioned by the range, then the
    totals of earlier ranges are added from the tiny offsets table.
    """
    sums_c = {k: _as_col(v) for k, v in sums.items()}
    numbered = _numbered(df, order, partitions)
    for k, v in sums_c.items():
        numbered = numbered.withColumn(f"_rk_v_{k}", v)
    offsets = F.broadcast(_offsets(numbered, {k: F.col(f"_rk_v_{k}") for k in sums_c}))
    local = Window.partitionBy("_rk_part").orderBy("_rk_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = numbered.join(offsets, "_rk_part")
    for k in sums_c:
        out = out.withColumn(f"cum_{k}", F.col(f"_rk_off_{k}") + F.sum(f"_rk_v_{k}").over(local))
    drop = ["_rk_part", "_rk_pos", "_rk_off_n", "_rk_total_n"]
    drop += [f"_rk_off_{k}" for k in sums_c] + [f"_rk_v_{k}" for k in sums_c]
    return out.drop(*drop)


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact below 2^53."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def decile_of_rank(rank: Column | str, n: Column | str, buckets: int = 10) -> Column:
    """max(1, ceil(buckets * (r - 1) / (n - 1))) in integer arithmetic; 1 when n = 1.

    Unlike equal-count tiling this spreads the short buckets through the
    range: 1,848 rows give sizes 185, 185, 185, 184, 185, 185, 184, 185, 185, 185.
    """
    r, total = _as_col(rank).cast("long"), _as_col(n).cast("long")
    num = F.lit(buckets).cast("long") * (r - 1)
    den = total - 1
    ceil_div = _int_div(num + den - 1, F.greatest(den, F.lit(1)))
    return F.when(den <= 0, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div)).cast("int")
