"""Conversion-propensity scoring with MLlib.

Preprocessing is fitted with SQL aggregates on the training rows only:
exact medians for missing numbers, population mean and deviation for
scaling, and a code-point-ordered one-hot layout for the categories.  Only
these statistics and the fitted models reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.operators.cleaning import CATEGORICAL_FEATURES, NUMERIC_FEATURES, UNKNOWN
from leadlens.operators.ranking import global_row_number, running_totals
from leadlens.operators.warehouse import Warehouse

TEST_FRACTION = 0.2
SEED = 42
LABEL = "converted_flag"
KEY = "prospect_id"


def scoring_features(wh: Warehouse, *more: str) -> DataFrame:
    """Loaded leads with their channel and course: ids, nine features, label and ``more`` lead columns."""
    chans = wh.dim_channel.select("channel_name")
    courses = wh.dim_course.select("specialization")
    leads = wh.fact_leads.join(chans, "channel_name", "left_semi").join(
        courses, "specialization", "left_semi"
    )
    return leads.select(
        "prospect_id", "lead_number", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL, *more
    )


def stratified_split(
    df: DataFrame, label: str = LABEL, key: str = KEY, test_size: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Adds ``split`` = 'test' or 'train', keeping class proportions.

    ceil(test_size * n) rows are tested; each class gets the floor or the
    ceiling of its proportional share (largest remainder).  Inside a class
    leads are ordered by a seeded hash of the key alone, so the split does
    not depend on row order or partitioning.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    frac = Fraction(str(test_size))
    total_test = -(-frac.numerator * n // frac.denominator)
    labels = sorted(counts, key=lambda v: (v is None, v))
    quota = {c: total_test * counts[c] // n for c in labels} if n else {}
    spare = total_test - sum(quota.values())
    by_rem = sorted(labels, key=lambda c: (-(total_test * counts[c] % n), str(c)))
    for c in by_rem[:spare]:
        quota[c] += 1
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = global_row_number(hashed, [F.col(label), F.col("_h"), F.col(key)], "_r")
    offset = 0
    start_expr, quota_expr = F.lit(0), F.lit(0)
    for c in labels:
        start_expr = F.when(F.col(label) == F.lit(c), F.lit(offset)).otherwise(start_expr)
        quota_expr = F.when(F.col(label) == F.lit(c), F.lit(quota[c])).otherwise(quota_expr)
        offset += counts[c]
    in_class = F.col("_r") - start_expr
    return ranked.withColumn(
        "split", F.when(in_class <= quota_expr, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_r")


def exact_median(df: DataFrame, col: str) -> float | None:
    """Median of the non-NULL values (mean of the middle two for an even count).

    Counted per distinct value, then located with distributed running totals.
    """
    per = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    cum = running_totals(per, [F.col("_v").asc()], {"c": F.col("_c")})
    n_row = per.agg(F.sum("_c").alias("n")).collect()[0]["n"]
    if not n_row:
        return None
    lo, hi = (n_row + 1) // 2, n_row // 2 + 1
    picked = cum.filter(
        ((F.col("cum_c") - F.col("_c") < lo) & (F.col("cum_c") >= lo))
        | ((F.col("cum_c") - F.col("_c") < hi) & (F.col("cum_c") >= hi))
    ).select("_v", "cum_c", "_c").collect()

    def at(pos: int) -> float:
        for r in picked:
            if r["cum_c"] - r["_c"] < pos <= r["cum_c"]:
                return r["_v"]
        raise ValueError("median position not found")

    return (at(lo) + at(hi)) / 2.0


@dataclass(frozen=True)
class NumericStats:
    feature: str
    median: float | None
    mean: float
    std_pop: float

    @property
    def scale(self) -> float:
        return self.std_pop if self.std_pop else 1.0


def fit_numeric_stats(train: DataFrame, cols: tuple[str, ...] = NUMERIC_FEATURES) -> list[NumericStats]:
    """Median, then mean and population deviation after median imputation."""
    medians = {c: exact_median(train, c) for c in cols}
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c] if medians[c] is not None else 0.0)) for c in cols]
    aggs = []
    for c, f in zip(cols, filled):
        aggs += [F.avg(f).alias(f"{c}__mean"), F.stddev_pop(f).alias(f"{c}__sd")]
    row = train.agg(*aggs).collect()[0]
    return [
        NumericStats(c, medians[c], float(row[f"{c}__mean"] or 0.0), float(row[f"{c}__sd"] or 0.0))
        for c in cols
    ]


def numeric_stats_frame(stats: list[NumericStats], spark) -> DataFrame:
    return spark.createDataFrame(
        [(s.feature, s.median, s.mean, s.std_pop, s.scale) for s in stats],
        "feature string, median double, mean double, std_pop double, scale double",
    )


def fit_category_encoding(train: DataFrame, cols: tuple[str, ...] = CATEGORICAL_FEATURES) -> DataFrame:
    """One row per (feature, category): slot in code-point order and vector index."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("category")) for c in cols])
    stacked = train.select(F.explode(pairs).alias("p")).select("p.*").distinct()
    order = {c: i for i, c in enumerate(cols)}
    feat_pos = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(order[c]))])
    ranked = global_row_number(
        stacked.withColumn("_fp", feat_pos[F.col("feature")]),
        [F.col("_fp"), F.col("category")],
        "_r",
    )
    firsts = ranked.groupBy("feature").agg(F.min("_r").alias("_r0"))
    return ranked.join(F.broadcast(firsts), "feature").select(
        "feature",
        "category",
        (F.col("_r") - F.col("_r0")).cast("int").alias("slot"),
        (F.col("_r") - 1 + len(NUMERIC_FEATURES)).cast("int").alias("vector_index"),
        F.concat(F.col("feature"), F.lit("_"), F.col("category")).alias("slot_name"),
    )


@dataclass(frozen=True)
class FeatureLayout:
    """Everything needed to turn a feature row into a model vector."""

    stats: list[NumericStats]
    encoding: list[tuple[str, str, int, str]]  # feature, category, vector_index, slot_name

    @property
    def size(self) -> int:
        return len(self.stats) + len(self.encoding)

    @property
    def names(self) -> list[str]:
        names = [s.feature for s in self.stats] + [""] * len(self.encoding)
        for _, _, idx, name in self.encoding:
            names[idx] = name
        return names


def fit_layout(train: DataFrame) -> FeatureLayout:
    stats = fit_numeric_stats(train)
    enc = fit_category_encoding(train).select("feature", "category", "vector_index", "slot_name").collect()
    return FeatureLayout(stats, [(r[0], r[1], r[2], r[3]) for r in enc])


def assemble_features(df: DataFrame, layout: FeatureLayout, as_vector: bool = False, *more: str) -> DataFrame:
    """Standardised numerics, then one indicator per fitted category; ``more`` columns stay.

    A value unseen in fitting sets no indicator.  The vector is built from
    JVM expressions only.
    """
    slots: list[F.Column] = []
    for s in layout.stats:
        med = s.median if s.median is not None else 0.0
        v = F.coalesce(F.col(s.feature).cast("double"), F.lit(med))
        slots.append((v - F.lit(s.mean)) / F.lit(s.scale))
    cat_cols = {c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in CATEGORICAL_FEATURES}
    for feature, category, _idx, _name in sorted(layout.encoding, key=lambda e: e[2]):
        slots.append(F.when(cat_cols[feature] == F.lit(category), F.lit(1.0)).otherwise(F.lit(0.0)))
    arr = F.array(*slots)
    feats = array_to_vector(arr) if as_vector else arr
    return df.select(KEY, feats.alias("features"), LABEL, *more)


#: Rows in each stored part of the training vectors, at most about.  Boosting holds about
#: a kilobyte for each row and pass.
ROWS_PER_PART = 100_000


def training_vectors(train: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Model vectors of the training rows, stored in as few equal parts as keep all cores busy.

    Boosting passes over them several times for each tree, with one task for each part.
    Vectors are stored sparse: all but nine slots of a lead are zero.
    """
    parts = max(train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // ROWS_PER_PART))
    order = [KEY, "lead_number"]
    dealt = train.repartition(parts, *order).sortWithinPartitions(*order)
    vectors = assemble_features(dealt, layout, as_vector=True).withColumnRenamed("features", "slots")
    sized = VectorSizeHint(inputCol="slots", size=layout.size, handleInvalid="optimistic").transform(vectors)
    sparse = VectorAssembler(inputCols=["slots"], outputCol="features", handleInvalid="keep").transform(sized)
    return sparse.select(KEY, "features", LABEL).checkpoint(eager=True)


def save_scorer(spark, model, layout: FeatureLayout, path: str) -> None:
    """Store a boosted model with everything that turns a lead into its vector."""
    model.write().overwrite().save(f"{path}/model")
    numeric_stats_frame(layout.stats, spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/numbers")
    encoding = spark.createDataFrame(layout.encoding, "feature string, category string, vector_index int, slot_name string")
    encoding.coalesce(1).write.mode("overwrite").parquet(f"{path}/categories")


def load_scorer(spark, path: str) -> tuple[GBTClassificationModel, FeatureLayout]:
    """A model and its feature layout from what save_scorer stored."""
    stats = {r.feature: NumericStats(r.feature, r.median, r["mean"], r.std_pop) for r in spark.read.parquet(f"{path}/numbers").collect()}
    encoding = sorted((tuple(r) for r in spark.read.parquet(f"{path}/categories").collect()), key=lambda e: e[2])
    return GBTClassificationModel.load(f"{path}/model"), FeatureLayout([stats[c] for c in NUMERIC_FEATURES], encoding)


def train_logistic(train_vec: DataFrame, n_train: int, max_iter: int = 1000):
    """L2 logistic regression with the penalty of C = 1 on summed log-loss."""
    lr = LogisticRegression(
        featuresCol="features", labelCol=LABEL, maxIter=max_iter,
        regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, tol=1e-8,
    )
    return lr.fit(train_vec.withColumn(LABEL, F.col(LABEL).cast("double")))


GBT_TREES, GBT_RATE, GBT_DEPTH = 150, 0.08, 4


def train_gbt(train_vec: DataFrame, trees: int = GBT_TREES, rate: float = GBT_RATE,
              depth: int = GBT_DEPTH, seed: int = SEED):
    """Gradient-boosted trees challenger."""
    gbt = GBTClassifier(
        featuresCol="features", labelCol=LABEL, maxIter=trees, stepSize=rate,
        maxDepth=depth, seed=seed,
    )
    return gbt.fit(train_vec.withColumn(LABEL, F.col(LABEL).cast("double")))


def predict_conversion(model, vec: DataFrame, threshold: float = 0.5, *more: str) -> DataFrame:
    """Positive-class probability and the thresholded class (>= threshold)."""
    scored = model.transform(vec)
    p = vector_to_array("probability")[1]
    return scored.select(
        KEY, LABEL, p.alias("probability"),
        F.when(p >= threshold, 1).otherwise(0).alias("prediction"), *more,
    )


def logistic_coefficients(model, layout: FeatureLayout, spark) -> DataFrame:
    coefs = model.coefficients.toArray().tolist()
    rows = [(name, float(c)) for name, c in zip(layout.names, coefs)]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def feature_importances(model, layout: FeatureLayout, spark, k: int = 10) -> DataFrame:
    """Top-k normalised impurity importances, ties by feature name."""
    imp = model.featureImportances.toArray().tolist()
    pairs = sorted(zip(layout.names, imp), key=lambda x: (-x[1], x[0]))[:k]
    return spark.createDataFrame(
        [(i + 1, name, float(v)) for i, (name, v) in enumerate(pairs)],
        "rank int, feature string, importance double",
    )


def gbt_trees(model, spark) -> DataFrame:
    """One row per fitted tree: weight, node count and depth."""
    rows = [
        (i, float(w), int(t.numNodes), int(t.depth))
        for i, (w, t) in enumerate(zip(model.treeWeights, model.trees))
    ]
    return spark.createDataFrame(rows, "tree int, weight double, num_nodes int, depth int")
