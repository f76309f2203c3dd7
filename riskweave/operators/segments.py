"""Customer segmentation and proxy-label operators: per-segment summaries and profiles,
three cluster risk scores, the label from the riskiest segment, rebalancing, group
comparison with a rank test, histograms, box statistics and the labelling report.

Input is one row per customer with a segment id and recency / frequency / monetary
columns. Per-segment results have one row per segment (k rows), so the few windows here
run over k rows only; global maxima and totals are scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import MONEY, round_cents
from ..functions.stats import exact_quantiles, group_quantiles, histogram, running_totals
from ..session import materialize

RFM = ("recency", "frequency", "monetary")


def _mean(c):
    """Exact mean: decimal sum over count, independent of row order."""
    return (F.sum(F.col(c).cast(MONEY)).cast("double") / F.count(c)).cast("double")


def rfm_long(df: DataFrame, group: str, metrics: Sequence[str] = RFM) -> DataFrame:
    """(group, metric, value) rows for the listed metric columns."""
    return df.select(group, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_m")) \
        .select(group, "_m.metric", "_m.value")


def cluster_summary(df: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Size, percent, mean recency, mean frequency and median monetary per non-empty segment."""
    total = df.select(F.count(F.lit(1))).scalar()
    medians = group_quantiles(df, [cluster], "monetary", [0.5])
    means = df.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"), _mean("recency").alias("mean_recency"),
                                    _mean("frequency").alias("mean_frequency"))
    return means.join(medians.withColumnRenamed(cluster, "_c"), F.col(cluster).eqNullSafe(F.col("_c")), "left").select(
        F.col(cluster).cast("int").alias("cluster"), "size", (100.0 * F.col("size") / total).alias("percent"),
        "mean_recency", "mean_frequency", F.col("q")[0].alias("median_monetary"))


def cluster_profile(df: DataFrame, cluster: str = "cluster", metrics: Sequence[str] = RFM) -> DataFrame:
    """Mean, sample std, min and max of each metric per segment, rounded to cents."""
    long = rfm_long(df, cluster, metrics)
    return long.groupBy(cluster, "metric").agg(
        round_cents(_mean("value")).alias("mean"),
        round_cents(F.stddev_samp("value")).alias("std"),
        round_cents(F.min("value")).alias("min"),
        round_cents(F.max("value")).alias("max"),
    ).select(F.col(cluster).cast("int").alias("cluster"), "metric", "mean", "std", "min", "max")


def _rank(score: str = "risk_score", cluster: str = "cluster"):
    return F.row_number().over(Window.orderBy(F.desc(score), F.asc(cluster))).cast("int")


def cluster_risk_ratio(df: DataFrame, clusters: Sequence[int] = (0, 1, 2), weights=(0.5, 0.3, 0.2),
                       cluster: str = "cluster") -> DataFrame:
    """0.5 meanR/maxR + 0.3 (1 - meanF/maxF) + 0.2 (1 - medianM/maxM), clamped to [0, 1];
    maxima over all customers, a term 0 unless its maximum is positive, empty segments 0."""
    wr, wf, wm = weights
    mx = df.agg(F.max("recency").alias("r"), F.max("frequency").alias("f"), F.max("monetary").alias("m"))
    max_r, max_f, max_m = (mx.select(c).scalar() for c in ("r", "f", "m"))
    summary = cluster_summary(df, cluster)

    def term(w, value, top, inverse):
        ratio = value / top
        return F.when(top > 0, F.lit(w) * ((1 - ratio) if inverse else ratio)).otherwise(0.0)

    raw = (term(wr, F.col("mean_recency"), max_r, False) + term(wf, F.col("mean_frequency"), max_f, True)
           + term(wm, F.col("median_monetary"), max_m, True))
    scored = summary.select("cluster", F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)).alias("risk_score"))
    ids = df.sparkSession.createDataFrame([(int(c),) for c in clusters], "cluster int")
    allc = ids.join(scored, "cluster", "full").select("cluster", F.coalesce("risk_score", F.lit(0.0)).alias("risk_score"))
    return allc.select("cluster", "risk_score", _rank().alias("rank"))


def cluster_risk_zscore(df: DataFrame, weights=(0.4, -0.3, -0.3), cluster: str = "cluster") -> DataFrame:
    """Segment means z-scored across segments (unweighted, sample deviation, 0 when
    undefined); score = 0.4 zR - 0.3 zF - 0.3 zM; `defined` is false when all three
    deviations are 0 or undefined."""
    means = df.groupBy(cluster).agg(*[_mean(m).alias(f"m_{m}") for m in RFM])
    everything = Window.partitionBy(F.lit(1))
    z = {}
    sds = []
    for m in RFM:
        sd = F.stddev_samp(f"m_{m}").over(everything)
        sds.append(sd)
        z[m] = F.coalesce(F.when(sd > 0, (F.col(f"m_{m}") - F.avg(f"m_{m}").over(everything)) / sd), F.lit(0.0))
    defined = F.coalesce(sds[0] > 0, F.lit(False)) | F.coalesce(sds[1] > 0, F.lit(False)) | F.coalesce(sds[2] > 0, F.lit(False))
    scored = means.select(F.col(cluster).cast("int").alias("cluster"), z["recency"].alias("z_recency"),
                          z["frequency"].alias("z_frequency"), z["monetary"].alias("z_monetary"),
                          defined.alias("defined"))
    wr, wf, wm = weights
    scored = scored.withColumn("risk_score", wr * F.col("z_recency") + wf * F.col("z_frequency") + wm * F.col("z_monetary"))
    return scored.select("cluster", "z_recency", "z_frequency", "z_monetary", "risk_score", _rank().alias("rank"),
                         "defined")


def cluster_risk_recency(df: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Segment score = mean recency of its members."""
    scored = df.groupBy(cluster).agg(_mean("recency").alias("risk_score")).select(
        F.col(cluster).cast("int").alias("cluster"), "risk_score")
    return scored.select("cluster", "risk_score", _rank().alias("rank"))


def chosen_cluster(scores: DataFrame):
    """The top-scoring segment, ties to the lowest id, as a scalar subquery."""
    return scores.orderBy(F.desc("risk_score"), F.asc("cluster")).limit(1).select("cluster").scalar()


def label_from_cluster(df: DataFrame, scores: DataFrame, cluster: str = "cluster") -> DataFrame:
    """is_high_risk = 1 for every customer of the top-scoring segment."""
    top = chosen_cluster(scores)
    return df.withColumn("is_high_risk", F.when(F.col(cluster) == top, 1).otherwise(0).cast("int"))


def rebalance_label(df: DataFrame, label: str = "is_high_risk", cluster: str = "cluster",
                    above: float = 0.6, q: float = 0.6) -> tuple[DataFrame, DataFrame]:
    """When more than `above` of customers are flagged, keep the flag only where
    c = (R/maxR + 1 - F/maxF) / 2 (maxima within the flagged segment) reaches its q-quantile.

    Returns (customers with c and the new label, one-row report of the flagged share
    before and after and whether rebalancing happened)."""
    flagged = F.col(label) == 1
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(flagged).alias("k"),
                   F.max(F.when(flagged, F.col("recency"))).alias("mr"),
                   F.max(F.when(flagged, F.col("frequency"))).alias("mf"))
    n, k, mr, mf = (stats.select(c).scalar() for c in ("n", "k", "mr", "mf"))
    share = k / n
    ratio_r = F.when(mr > 0, F.col("recency") / mr).otherwise(0.0)
    ratio_f = F.when(mf > 0, F.col("frequency") / mf).otherwise(0.0)
    with_c = df.withColumn("c", F.when(flagged, (ratio_r + 1 - ratio_f) / 2))
    threshold = F.lit(exact_quantiles(with_c, ["c"], [q])["c"][0]).cast("double")
    active = share > above
    out = with_c.withColumn(label, F.when(active, F.when(flagged & (F.col("c") >= threshold), 1).otherwise(0))
                            .otherwise(F.col(label)).cast("int"))
    after = out.select(F.count_if(F.col(label) == 1)).scalar()
    report = df.sparkSession.range(1).select(active.alias("rebalanced"), share.cast("double").alias("share_before"),
                                             (after / n).cast("double").alias("share_after"))
    return out, report


def compare_groups(df: DataFrame, label: str = "is_high_risk", metrics: Sequence[str] = RFM) -> DataFrame:
    """Customers, mean, sample std and median of each metric per label value, rounded."""
    long = rfm_long(df, label, metrics)
    medians = group_quantiles(long, [label, "metric"], "value", [0.5]).toDF("_l", "_m", "q")
    spread = long.groupBy(label, "metric").agg(
        F.count(F.lit(1)).alias("customers"),
        round_cents(_mean("value")).alias("mean"),
        round_cents(F.stddev_samp("value")).alias("std"))
    return spread.join(medians, F.col(label).eqNullSafe(F.col("_l")) & (F.col("metric") == F.col("_m")), "left").select(
        F.col(label).cast("int").alias(label), "metric", "customers", "mean", "std", round_cents(F.col("q")[0]).alias("median"))


def mann_whitney(df: DataFrame, label: str = "is_high_risk", metrics: Sequence[str] = RFM,
                 alpha: float = 0.05) -> DataFrame:
    """Two-sided Mann-Whitney U test of each metric, label 1 against the rest, with mid-ranks
    for ties, tie-corrected variance and continuity correction (normal approximation).

    Values are counted per (metric, value); mid-ranks come from running counts per metric."""
    long = rfm_long(df, label, metrics).where(F.col("value").isNotNull())
    counts = materialize(long.groupBy("metric", "value").agg(
        F.count_if(F.col(label) == 1).alias("n1v"), F.count(F.lit(1)).alias("t")))
    ranked = running_totals(counts, "value", ["t"], partition_cols=["metric"])
    mid_rank = F.col("cum_t") - F.col("t") + (F.col("t") + 1) / 2.0
    agg = ranked.groupBy("metric").agg(
        F.sum(F.col("n1v") * mid_rank).alias("R1"),
        F.sum("n1v").alias("n1"),
        F.sum("t").alias("n"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties"))
    n1, n = F.col("n1").cast("double"), F.col("n").cast("double")
    n2 = n - n1
    u = F.col("R1") - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12.0 * ((n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    ok = (var > 0) & (n1 > 0) & (n2 > 0)
    z = F.when(ok, (F.abs(u - n1 * n2 / 2) - 0.5) / F.sqrt(var))
    out = agg.select("metric", F.col("n1").cast("bigint").alias("n1"), n2.cast("bigint").alias("n2"),
                     u.alias("u"), z.alias("z"))
    out = out.withColumn("p_value", F.least(F.lit(1.0), _two_sided_p(F.col("z"))))
    return out.withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


def _two_sided_p(z):
    from ..functions.normal import two_sided_normal_p
    return two_sided_normal_p(z)


def cluster_histograms(df: DataFrame, value: str = "monetary", cluster: str = "cluster", bins: int = 20) -> DataFrame:
    """Per segment equal-width histogram of `value` over that segment's own range."""
    h = histogram(df, value, [cluster], bins=bins)
    return h.select(F.col(cluster).cast("int").alias("cluster"), "bin", "lower", "upper", "count")


def box_stats(df: DataFrame, cluster: str = "cluster", metrics: Sequence[str] = RFM, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within k IQR) and outlier counts per group
    ('all' and each segment) and metric."""
    long = rfm_long(df, cluster, metrics).where(F.col("value").isNotNull())
    long = long.select(F.explode(F.array(F.lit("all"), F.col(cluster).cast("string"))).alias("group"), "metric", "value")
    q = group_quantiles(long, ["group", "metric"], "value", [0.25, 0.5, 0.75], "_q").select(
        "group", "metric", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumns({"_lo": F.col("q1") - k * (F.col("q3") - F.col("q1")),
                       "_hi": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    v = F.col("value")
    inside = v.between(F.col("_lo"), F.col("_hi"))
    stats = long.join(F.broadcast(q.select("group", "metric", "_lo", "_hi")), ["group", "metric"]).groupBy(
        "group", "metric").agg(
        F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    return q.join(stats, ["group", "metric"]).select("group", "metric", "q1", "median", "q3", "whisker_low",
                                                     "whisker_high", "outliers")


def target_summary(df: DataFrame, scores: DataFrame, clusters: Sequence[int] = (0, 1, 2),
                   feature_names: Sequence[str] = RFM, label: str = "is_high_risk", cluster: str = "cluster") -> DataFrame:
    """One-row labelling report: totals, flagged count and percent, chosen segment,
    per-segment score, size and percent, feature names and label balance."""
    spark = df.sparkSession
    total = df.select(F.count(F.lit(1))).scalar()
    flagged = df.select(F.count_if(F.col(label) == 1)).scalar()
    sizes = df.groupBy(F.col(cluster).cast("int").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    ids = spark.createDataFrame([(int(c),) for c in clusters], "cluster int")
    per = (ids.join(scores.select("cluster", F.col("risk_score").alias("score")), "cluster", "left")
           .join(sizes, "cluster", "left")
           .select("cluster", F.coalesce("score", F.lit(0.0)).alias("score"),
                   F.coalesce("size", F.lit(0)).cast("bigint").alias("size")))
    per = per.select(F.struct("cluster", "score", "size",
                              F.coalesce(F.try_divide(100.0 * F.col("size"), total), F.lit(0.0)).alias("percent")).alias("e"))
    clusters_arr = per.agg(F.sort_array(F.collect_list("e")).alias("clusters")).select("clusters").scalar()
    bal = (spark.createDataFrame([(0,), (1,)], "label int")
           .join(df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("count")), "label", "left")
           .select(F.struct("label", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")).alias("e")))
    balance = bal.agg(F.sort_array(F.collect_list("e")).alias("b")).select("b").scalar()
    return spark.range(1).select(
        total.cast("bigint").alias("total_customers"),
        flagged.cast("bigint").alias("high_risk_count"),
        F.coalesce(F.try_divide(100.0 * flagged, total), F.lit(0.0)).alias("high_risk_pct"),
        chosen_cluster(scores).cast("int").alias("chosen_cluster"),
        clusters_arr.cast(T.ArrayType(T.StructType([
            T.StructField("cluster", T.IntegerType()), T.StructField("score", T.DoubleType()),
            T.StructField("size", T.LongType()), T.StructField("percent", T.DoubleType())]))).alias("clusters"),
        F.array(*[F.lit(n) for n in feature_names]).alias("feature_names"),
        balance.alias("label_balance"))
