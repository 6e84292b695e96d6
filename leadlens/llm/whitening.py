"""Whitening of embeddings with a covariance weighted by how often each vector occurs.

Entries are put on a grid of 1/1024, so equal vectors can be grouped exactly.  Each
distinct vector enters the covariance once, with its count as weight, and is whitened
once; the result is joined back to all rows that hold it.  Sums are whole numbers,
and vectors are centred before they are multiplied, so large offsets cost no digits.

A row whose vector is null, or holds null, NaN or infinite entries, takes no part.
Repeated rows each count.  Vectors of different length are whitened apart, each
length as a table of its own; an empty vector has no components and gives no row.  A
component without variance (fewer vectors than dimensions, or only one) has a null
``whitened`` and no share in ``identity_error``.  Columns other than the id and the
vector are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.common import join_per_key
from leadlens.session import scratch_path

#: Steps of the grid per unit, and the offset that keeps usual entries positive.
STEPS, OFFSET = 1024, 100_000
#: Eigenvalues under this share of the largest one count as no variance.
NO_VARIANCE = 1e-12


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its entries are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(finite(c), F.lit(False))), F.lit(False))


def on_grid(vector: Column) -> Column:
    """Entries as whole steps of the grid."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(OFFSET).cast("long"))


def _by_length(batch: pa.RecordBatch, dtype):
    """For each original length in the batch: its vectors as a matrix, their weights and row numbers."""
    lengths, weights = batch.column("length").to_numpy(), batch.column("weight").to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        entries = batch.column("vector").take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        yield length, entries.reshape(len(at), -1).astype(dtype, copy=False), weights[at], at


def _centred(x: np.ndarray, n: int, total: list) -> np.ndarray:
    """``n`` times the vectors minus the sum of all, in the vectors' own number type."""
    return x * n - np.array(total, x.dtype)


def _added(dtype, centre: dict | None):
    """A task that adds up weighted vectors or, with ``centre``, the products of their centred entries."""

    def run(batches):
        counts, totals = defaultdict(int), {}
        for batch in batches:
            for length, x, weight, _ in _by_length(batch, dtype):
                counts[length] += int(weight.sum())
                if centre is None:
                    part = weight.astype(dtype) @ x
                else:
                    y = _centred(x, *centre[length]) / centre[length][0]
                    part = ((y * weight[:, None]).T @ y).ravel()
                totals[length] = totals[length] + part if length in totals else part
        kind = pa.int64() if centre is None and dtype == np.int64 else pa.float64()
        arrays = [pa.array(list(totals), pa.int32()), pa.array([counts[d] for d in totals], pa.int64()), pa.array([t.tolist() for t in totals.values()], pa.list_(kind))]
        yield pa.RecordBatch.from_arrays(arrays, ["length", "n", "totals"])

    return run


def _totals(table: DataFrame, dtype, centre: dict | None = None) -> dict[int, tuple[int, list]]:
    """Total weight and added entries of each vector length; Spark adds up what the tasks found."""
    whole = centre is None and dtype == np.int64
    parts = table.select("length", "vector", "weight").mapInArrow(_added(dtype, centre), f"length int, n long, totals array<{'long' if whole else 'double'}>")
    value = F.col("value").cast("decimal(38,0)") if whole else F.col("value")
    entries = parts.select("length", "n", F.posexplode("totals").alias("at", "value"))
    rows = entries.groupBy("length", "at").agg(F.sum("n").alias("n"), F.sum(value).alias("total")).collect()
    found: dict[int, tuple[int, list]] = {}
    for r in sorted(rows, key=lambda r: (r.length, r.at)):
        found.setdefault(r.length, (r.n, []))[1].append(int(r.total) if whole else r.total)
    return found


def weighted_covariance(table: DataFrame, dtype=np.float64) -> tuple[dict[int, tuple[int, list]], dict[int, np.ndarray]]:
    """Weight and sum, and the covariance with the weight as divisor, of the vectors of each length.

    ``table`` has rows of (length, vector, weight).  Only matrices of the size of one
    covariance reach the driver.
    """
    sums = _totals(table, dtype)
    products = _totals(table, dtype, sums)
    return sums, {d: np.array(p).reshape(len(sums[d][1]), -1) / n for d, (n, p) in products.items()}


def _whitener(models: dict):
    def run(batches):
        for batch in batches:
            for length, x, weight, at in _by_length(batch, np.int64):
                n, total, axes, scale = models[length]
                y = _centred(x, n, total)
                # Whole-number arithmetic wraps, so a result that fits is exact.
                too_large = (y.astype(np.float64) ** 2).sum(1) >= 2.0**63 * (1 - 1e-9)
                z = np.divide((y / n) @ axes, scale, out=np.zeros((len(y), len(scale))), where=scale > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(at)), pa.array(np.full(len(at), length, np.int32)), pa.array(weight), pa.array((y * y).sum(1), mask=too_large), pa.array(z.tolist(), pa.list_(pa.float64()))],
                    ["key", "length", "weight", "deviation", "vector"],
                )

    return run


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The leading whitened components of every usable vector, one row for each.

    Columns: the id, ``component`` from 1 by falling variance, ``n`` vectors in the
    fit, ``deviation`` (squared distance of n times the vector from the sum of all, null
    beyond 63 bits), ``whitened``, ``explained`` share of the variance, and
    ``identity_error``, the largest entry by which the whitened vectors' covariance,
    measured over all of them, differs from the identity.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(key).alias("id"), on_grid(F.col(vector)).alias("vector"))
    rows = rows.withColumn("key", F.unhex(F.sha2(F.array_join("vector", ",").cast("binary"), 256)))
    folder = scratch_path(spark, "whitening")
    rows.groupBy("key", "vector").agg(F.count("*").alias("weight")).withColumn("length", F.size("vector")).write.parquet(os.path.join(folder, "distinct"))
    distinct = spark.read.parquet(os.path.join(folder, "distinct"))

    sums, covariances = weighted_covariance(distinct, np.int64)
    models, shares = {}, {}
    for length, covariance in covariances.items():
        variances, axes = np.linalg.eigh(covariance)
        variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
        variances = np.where(variances > NO_VARIANCE * variances[0], np.maximum(variances, 0), 0)
        models[length] = (*sums[length], axes, np.sqrt(variances))
        shares[length] = variances / max(np.trace(covariance), np.finfo(float).tiny)

    distinct.mapInArrow(_whitener(models), "key binary, length int, weight long, deviation long, vector array<double>").write.parquet(os.path.join(folder, "whitened"))
    whitened = spark.read.parquet(os.path.join(folder, "whitened"))
    report = []
    for length, measured in weighted_covariance(whitened)[1].items():
        varied = shares[length] > 0
        error = float(np.abs(measured - np.eye(len(varied)))[np.ix_(varied, varied)].max(initial=0))
        report += [(length, i + 1, sums[length][0], float(share), error) for i, share in enumerate(shares[length])]
    fit = spark.createDataFrame(report, "length int, component int, n long, explained double, identity_error double")

    found = join_per_key(rows.select("id", "key"), whitened, "key", "weight", "inner")
    found = found.select("id", "length", "deviation", F.posexplode("vector").alias("at", "whitened")).withColumn("component", F.col("at") + 1)
    return found.join(F.broadcast(fit), ["length", "component"]).select(
        F.col("id").alias(key), "component", "n", "deviation", F.when(F.col("explained") > 0, F.col("whitened")).alias("whitened"), "explained", "identity_error"
    )
