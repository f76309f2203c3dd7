"""Evaluation of binary predictions over a (label, prediction, score) frame: confusion
counts, threshold metrics, exact ROC-AUC with half credit for ties, average precision,
ROC and precision-recall curves and the per-class report.

Rank-based metrics first count positives and negatives per distinct score (a partial
aggregate), then take running sums over those counts with the range-bucketed running
totals of `functions.stats`, so no step orders all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from ..functions.stats import running_totals
from ..session import materialize


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp (actual in rows, predicted in columns); all four always present."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and specificity of class 1; 0 for a zero denominator."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        safe_ratio(tn, tn + fp).alias("specificity"))


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return metrics_from_counts(confusion_matrix(df, label, prediction))


def score_counts(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score."""
    y = F.col(label)
    counts = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg"))
    return materialize(counts)


def _class_totals(counts: DataFrame):
    totals = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
    return totals.select("P").scalar(), totals.select("N").scalar()


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve: (positive-negative pairs with the positive scored
    higher + half the tied pairs) / (P * N); 0.5 when a class is absent."""
    counts = score_counts(df, label, score)
    run = running_totals(counts, "s", ["neg"], descending=False)
    P, N = _class_totals(counts)
    pairs = F.sum(F.col("pos").cast("double") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg")))
    return run.agg(pairs.alias("_u")).select(
        F.when((P > 0) & (N > 0), F.col("_u") / (P.cast("double") * N)).otherwise(0.5).alias("roc_auc"))


def _descending_points(df: DataFrame, label: str, score: str) -> tuple[DataFrame, object, object]:
    counts = score_counts(df, label, score).withColumn("one", F.lit(1))
    run = running_totals(counts, "s", ["pos", "neg", "one"], descending=True)
    P, N = _class_totals(counts)
    return run.select(F.col("s").alias("threshold"), F.col("cum_pos").alias("TP"), F.col("cum_neg").alias("FP"),
                      F.col("cum_one").alias("idx"), "pos"), P, N


def average_precision(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Sum over distinct thresholds (descending) of the recall increment times precision;
    0.5 when there are no positives."""
    pts, P, _ = _descending_points(df, label, score)
    ap = F.sum(F.col("pos") * (F.col("TP") / (F.col("TP") + F.col("FP"))))
    return pts.agg(ap.alias("_ap")).select(
        F.when(P > 0, F.col("_ap") / P).otherwise(0.5).alias("average_precision"))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score", thin: bool = True) -> DataFrame:
    """(point, threshold, fpr, tpr) per distinct threshold in descending order, starting at
    (+inf, 0, 0); interior points on a straight segment are dropped.

    Neighbours are found by equi-joins on the running position instead of lag/lead over a
    global window, so the step stays partitioned."""
    pts, P, N = _descending_points(df, label, score)
    pts = pts.select("threshold", "TP", "FP", "idx")
    if thin:
        prev = pts.select((F.col("idx") + 1).alias("idx"), F.col("TP").alias("TP_prev"), F.col("FP").alias("FP_prev"))
        nxt = pts.select((F.col("idx") - 1).alias("idx"), F.col("TP").alias("TP_next"), F.col("FP").alias("FP_next"))
        joined = pts.join(prev, "idx", "left").join(nxt, "idx", "left")
        straight = ((F.col("TP") - F.col("TP_prev")) == (F.col("TP_next") - F.col("TP"))) & (
            (F.col("FP") - F.col("FP_prev")) == (F.col("FP_next") - F.col("FP")))
        pts = joined.where(F.col("TP_prev").isNull() | F.col("TP_next").isNull() | ~straight).select(
            "threshold", "TP", "FP")
    numbered = running_totals(pts.withColumn("one", F.lit(1)), "threshold", ["one"], descending=True)
    curve = numbered.select(F.col("cum_one").cast("int").alias("point"), "threshold",
                            safe_ratio("FP", N).alias("fpr"), safe_ratio("TP", P).alias("tpr"))
    origin = df.sparkSession.range(1).select(F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
                                             F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def pr_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(point, threshold, precision, recall) per distinct threshold, numbered by threshold
    ascending from 0, plus the end point (NULL, 1, 0) last."""
    pts, P, _ = _descending_points(df, label, score)
    m = pts.select(F.max("idx")).scalar()
    curve = pts.select((m - F.col("idx")).cast("int").alias("point"), "threshold",
                       (F.col("TP") / (F.col("TP") + F.col("FP"))).alias("precision"),
                       safe_ratio("TP", P).alias("recall"))
    end = df.sparkSession.range(1).select(
        F.coalesce(m, F.lit(0)).cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return curve.unionByName(end)


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    c = confusion_matrix(df, label, prediction)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1, f1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), safe_ratio(2 * tn, 2 * tn + fn + fp)
    s0, s1 = tn + fp, fn + tp
    acc = safe_ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), s.cast("bigint").alias("support"))

    def weighted(a, b):
        return safe_ratio(a * s0 + b * s1, n)

    rows = [
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    ]
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
