"""Exact Shapley values of boosted trees, one for each feature of a lead.

A leaf is reached when every condition on its path holds.  If a feature is absent, its
conditions hold with the share of training rows that took the path's turns.  A leaf's
value is then a product with one factor for each feature on its path, at most four
here, so its Shapley values follow from the few subsets of those features.  They only
depend on which features' conditions hold: a table with one row for each such pattern
is worked out once, and a lead looks up one row for each leaf.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.cleaning import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from leadlens.operators.scoring import KEY, LABEL, FeatureLayout, assemble_features

FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


@dataclass(frozen=True)
class Leaf:
    """A leaf's turns as (feature, vector slot, threshold, goes left), and its table of values.

    Row b of ``values`` holds for leads that meet the conditions of exactly those
    features in ``features`` whose bits are set in b.
    """

    turns: list[tuple[int, int, float, bool]]
    features: list[int]
    values: np.ndarray


def _shapley(value: float, kept: list[float]) -> np.ndarray:
    """For each pattern of met conditions, every feature's share in one leaf's value."""
    m = len(kept)
    table = np.zeros((1 << m, m))
    for pattern in range(1 << m):
        met = [float(pattern >> i & 1) for i in range(m)]
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for size in range(m):
                weight = factorial(size) * factorial(m - size - 1) / factorial(m)
                for present in combinations(others, size):
                    rest = np.prod([met[j] if j in present else kept[j] for j in others])
                    table[pattern, i] += weight * rest * (met[i] - kept[i])
    return value * table


def read_leaves(spark: SparkSession, model_path: str, tree_weights: list[float], layout: FeatureLayout) -> tuple[list[list[Leaf]], float]:
    """The leaves of each tree of a stored boosted model, and the expected log-odds without any feature."""
    slot_feature = {i: FEATURES.index(s.feature) for i, s in enumerate(layout.stats)}
    slot_feature |= {index: FEATURES.index(feature) for feature, _, index, _ in layout.encoding}
    trees: dict[int, dict] = {}
    for r in spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*").collect():
        trees.setdefault(r.treeID, {})[r.id] = r
    leaves, base = [], 0.0

    def walk(nodes, at, weight, turns, kept):
        nonlocal base
        node = nodes[at]
        if node.leftChild < 0:
            value = 2 * weight * node.prediction  # Spark's log-odds are twice the trees' sum
            base += value * float(np.prod(list(kept.values())))
            if kept:
                leaves[-1].append(Leaf(turns, list(kept), _shapley(value, list(kept.values()))))
            return
        slot = node.split.featureIndex
        feature = slot_feature[slot]
        for child, left in ((node.leftChild, True), (node.rightChild, False)):
            share = nodes[child].rawCount / node.rawCount
            turn = (feature, slot, node.split.leftCategoriesOrThreshold[0], left)
            walk(nodes, child, weight, [*turns, turn], kept | {feature: kept.get(feature, 1.0) * share})

    for tree, nodes in sorted(trees.items()):
        leaves.append([])
        walk(nodes, 0, tree_weights[tree], [], {})
    return leaves, base


def contributions(x: np.ndarray, trees: list[list[Leaf]]) -> np.ndarray:
    """Shapley values of all features for each row of model vectors.

    Rows that take the same turns everywhere in a tree share its values, worked out once.
    """
    out = np.zeros((len(x), len(FEATURES)))
    columns = np.ascontiguousarray(x.T)
    for leaves in trees:
        turns = {(slot, threshold) for leaf in leaves for _, slot, threshold, _ in leaf.turns}
        bit = {turn: i for i, turn in enumerate(sorted(turns))}
        code = np.zeros(len(x), np.int64)
        for (slot, threshold), i in bit.items():
            code |= (columns[slot] <= threshold).astype(np.int64) << i
        codes, row = np.unique(code, return_inverse=True)
        values = np.zeros((len(codes), len(FEATURES)))
        for leaf in leaves:
            met = {f: np.ones(len(codes), bool) for f in leaf.features}
            for feature, slot, threshold, left in leaf.turns:
                met[feature] &= (codes >> bit[slot, threshold] & 1) == left
            pattern = np.zeros(len(codes), np.int64)
            for i, feature in enumerate(leaf.features):
                pattern |= met[feature].astype(np.int64) << i
            values[:, leaf.features] += leaf.values[pattern]
        out += values[row]
    return out


def explain(features: DataFrame, model_path: str, tree_weights: list[float], layout: FeatureLayout) -> DataFrame:
    """One row per lead and feature: its contribution to the lead's log-odds of converting.

    ``base_value`` is the log-odds expected without knowing any feature; a lead's nine
    contributions add up to its ``log_odds`` minus that.
    """
    spark = features.sparkSession
    leaves, base = read_leaves(spark, model_path, tree_weights, layout)
    shared = spark.sparkContext.broadcast(leaves)

    def run(batches):
        for batch in batches:
            vectors = batch.column("features")
            values = contributions(vectors.flatten().to_numpy().reshape(batch.num_rows, -1), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(KEY), pa.array(values.tolist(), pa.list_(pa.float64()))], [KEY, "parts"])

    parts = assemble_features(features, layout).drop(LABEL).mapInArrow(run, f"{KEY} string, parts array<double>")
    total = F.aggregate("parts", F.lit(0.0), lambda a, b: a + b)
    named = F.posexplode("parts").alias("at", "contribution")
    names = F.array(*map(F.lit, FEATURES))
    return parts.select(KEY, (total + base).alias("log_odds"), named).select(
        KEY, names[F.col("at")].alias("feature"), "contribution", F.lit(base).alias("base_value"), "log_odds"
    )
