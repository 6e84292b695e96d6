"""Exact ranking metrics of a score against a 0/1 label.

Rows are first counted per distinct score (an aggregate Spark combines
map-side), then running totals over the ordered scores give ROC-AUC with
ties counting half and non-interpolated average precision.  Neither needs a
single-task window or a sort of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions import round_half_even
from leadlens.operators.ranking import decile_of_rank, global_row_number, running_totals


def _per_score(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) != 1).alias("_neg"),
    )


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: roc_auc (NULL when a class is empty), positives, negatives."""
    per = _per_score(df, score, label)
    cum = running_totals(per, [F.col("_s").asc()], {"neg": F.col("_neg")})
    below = F.col("cum_neg") - F.col("_neg")
    agg = cum.agg(
        F.sum(F.col("_pos") * (below.cast("double") + F.col("_neg") * 0.5)).alias("_u"),
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return agg.select(
        F.when(pairs > 0, F.col("_u") / pairs).alias("roc_auc"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
    )


def average_precision(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row: sum over distinct scores (descending) of recall step times precision."""
    per = _per_score(df, score, label).withColumn("_rows", F.col("_pos") + F.col("_neg"))
    cum = running_totals(per, [F.col("_s").desc()], {"pos": F.col("_pos"), "rows": F.col("_rows")})
    agg = cum.agg(
        F.sum(F.col("_pos").cast("double") * F.col("cum_pos") / F.col("cum_rows")).alias("_num"),
        F.sum("_pos").alias("_p"),
    )
    return agg.select(F.when(F.col("_p") > 0, F.col("_num") / F.col("_p")).alias("average_precision"))


def classification_report(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and averages.

    Values are rounded to 4 places half to even.
    """
    y, p = F.col(label), F.col(prediction)
    c = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def prf(tp: str, fp: str, fn: str) -> tuple[F.Column, F.Column, F.Column]:
        tpc, fpc, fnc = F.col(tp).cast("double"), F.col(fp).cast("double"), F.col(fn).cast("double")
        prec = F.when(tpc + fpc > 0, tpc / (tpc + fpc)).otherwise(F.lit(0.0))
        rec = F.when(tpc + fnc > 0, tpc / (tpc + fnc)).otherwise(F.lit(0.0))
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        return prec, rec, f1

    p1, r1, f1_1 = prf("tp", "fp", "fn")
    p0, r0, f1_0 = prf("tn", "fn", "fp")
    s1 = (F.col("tp") + F.col("fn")).cast("bigint")
    s0 = (F.col("tn") + F.col("fp")).cast("bigint")
    n = s0 + s1
    acc = F.when(n > 0, (F.col("tp") + F.col("tn")).cast("double") / n).otherwise(F.lit(0.0))

    def wavg(a: F.Column, b: F.Column) -> F.Column:
        return F.when(n > 0, (a * s0 + b * s1) / n).otherwise(F.lit(0.0))

    def r4(v: F.Column | None) -> F.Column:
        return F.lit(None).cast("double") if v is None else round_half_even(v, 4)

    def row(lbl: str, pr, rc, f, sup) -> F.Column:
        return F.struct(
            F.lit(lbl).alias("label"),
            r4(pr).alias("precision"),
            r4(rc).alias("recall"),
            r4(f).alias("f1"),
            sup.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", None, None, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), n),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")


def score_deciles(
    df: DataFrame, score: str, tiebreak: str, buckets: int = 10
) -> DataFrame:
    """Adds score_rank (1 = highest score, ties by ``tiebreak`` ascending) and decile."""
    ranked = global_row_number(
        df, [F.col(score).desc(), F.col(tiebreak).asc()], "score_rank", total_name="_n"
    )
    return ranked.withColumn("decile", decile_of_rank("score_rank", "_n", buckets)).drop("_n")


def decile_lift(df: DataFrame, decile: str, score: str, label: str) -> DataFrame:
    """Gains table per decile: counts, score range, rate, cumulative capture and lift.

    Rounding is half to even; lift divides the rounded decile rate by the
    unrounded overall rate.  The running sums run over at most ten rows.
    """
    from pyspark.sql import Window

    per = df.groupBy(F.col(decile).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col(label) == 1).alias("conversions"),
        F.min(F.col(score).cast("double")).alias("min_score"),
        F.max(F.col(score).cast("double")).alias("max_score"),
    )
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(1))
    rate = round_half_even(100.0 * F.col("conversions") / F.col("leads"), 2)
    total_conv = F.sum("conversions").over(whole)
    total_leads = F.sum("leads").over(whole)
    overall = 100.0 * total_conv / total_leads
    return per.select(
        "decile",
        F.col("leads").cast("bigint"),
        F.col("conversions").cast("bigint"),
        "min_score",
        "max_score",
        rate.alias("conversion_rate_pct"),
        F.sum("leads").over(upto).cast("bigint").alias("cum_leads"),
        F.sum("conversions").over(upto).cast("bigint").alias("cum_conversions"),
        F.when(
            total_conv > 0, round_half_even(100.0 * F.sum("conversions").over(upto) / total_conv, 2)
        ).alias("cum_capture_rate_pct"),
        F.when(overall > 0, round_half_even(rate / overall, 2)).alias("decile_lift"),
    ).orderBy("decile")
