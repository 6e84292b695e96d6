"""Exact nearest neighbours by a block matrix join of quantised vectors.

Blocks of queries, bounded in size, meet every tile of candidates.  The product
of int8 codes gives each distance with a proven error bound; only pairs whose
lower bound reaches the best found so far are measured again in double precision.
Each task keeps a short list per query and Spark merges the lists.

Vectors that are null, zero or hold a null or non-finite component take no part,
and vectors of different length never meet.  Equal distances go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 4096
FOUND = "query_id long, vec_id long, score double"


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes in -127..127, their scale, each vector's length and that of its rounding error."""
    scale = np.abs(x).max(1) / 127
    codes = np.rint(x / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(x, axis=1), np.linalg.norm(x - codes * scale[:, None], axis=1)


def _usable(vectors: list) -> np.ndarray:
    return np.array([v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for v in vectors], bool)


def _search(block, k: int):
    def run(batches):
        query_ids, queries = block.value
        coded = {d: _quantised(q) for d, (_, q) in queries.items()}
        best = {q: [] for q in query_ids}
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                rows = batch.slice(first, 4096)
                vectors, ids = rows.column("embedding").to_pylist(), rows.column("vec_id").to_numpy()
                ok = _usable(vectors)
                sizes = np.array([len(v) if u else 0 for v, u in zip(vectors, ok, strict=True)])
                for d in set(sizes[ok].tolist()) & queries.keys():
                    at = np.flatnonzero(sizes == d)
                    x, own = np.array([vectors[i] for i in at], np.float64), ids[at]
                    codes, scale, norm, error = _quantised(x)
                    q_ids, q = queries[d]
                    q_codes, q_scale, q_norm, q_error = coded[d]
                    # Sums of products of codes are whole numbers that doubles hold exactly.
                    dots = (q_codes.astype(np.float64) @ codes.T.astype(np.float64)) * q_scale[:, None] * scale
                    slack = q_error[:, None] * (norm + error) + q_norm[:, None] * error
                    square = q_norm[:, None] ** 2 + norm**2 - 2 * dots
                    low, high = square - 2 * slack * (1 + 1e-9) - 1e-9 * (q_norm[:, None] ** 2 + norm**2), square + 2 * slack
                    for i, query in enumerate(q_ids.tolist()):
                        others = own != query
                        n = int(others.sum())
                        limit = np.partition(high[i][others], k - 1)[k - 1] if n > k else np.inf
                        if len(best[query]) == k:
                            limit = min(limit, best[query][-1][0] ** 2)
                        near = np.flatnonzero(others & (low[i] <= limit * (1 + 1e-9)))
                        exact = np.sqrt(((x[near] - q[i]) ** 2).sum(1))
                        best[query] = sorted(best[query] + list(zip(exact.tolist(), own[near].tolist(), strict=True)))[:k]
        found = [(q, v, s) for q, rows in best.items() for s, v in rows]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    return run


def nearest(spark: SparkSession, queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query, from rank 1: query_id, rank, vec_id, score."""
    queries, vectors = (t.select(F.col("vec_id").cast("long"), "embedding") for t in (queries, vectors))
    blocks = max(1, -(-2 * queries.count() // QUERIES_PER_BLOCK))
    found = None
    for i in range(blocks):
        rows = [r for r in queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).collect()]
        rows = [r for r, ok in zip(rows, _usable([r.embedding for r in rows]), strict=True) if ok]
        sized = {d: [r for r in rows if len(r.embedding) == d] for d in {len(r.embedding) for r in rows}}
        block = spark.sparkContext.broadcast(
            ([r.vec_id for r in rows], {d: (np.array([r.vec_id for r in x]), np.array([r.embedding for r in x], np.float64)) for d, x in sized.items()})
        )
        part = vectors.mapInArrow(_search(block, k), FOUND)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
