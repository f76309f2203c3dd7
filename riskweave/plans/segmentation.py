"""Segmentation jobs: clustering features, k-means segments and the k sweep, and the
end-to-end proxy-label recipes that turn the least engaged segment into `is_high_risk`.

Recipes:
  capped   - refreshed recency, frequency, log of IQR-capped monetary; risk-ratio score;
             rebalanced when the flagged segment holds more than 60% of customers.
  raw      - standardized net RFM; the segment with the highest mean recency is flagged.
  log      - recency, log frequency, log net monetary; z-scored segment means.
  merchant - the log recipe on the merchant card feed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import clustering as clu
from ..operators import customers as cust
from ..operators import labels as lab
from ..operators import segments as seg
from ..operators import transforms as tf
from ..session import materialize, run_dir, use_utc
from ..sources.files import write_report, write_table
from ..sources.tables import read_merchant_payments
from .customers import customer_rfm_monthly, payments

SCALED = ["recency_scaled", "frequency_scaled", "monetary_scaled"]


def scaled_features(rfm: DataFrame, recipe: str, key: str = "CustomerId") -> DataFrame:
    """The three standardized clustering features of a recipe, named *_scaled. `rfm` is read
    by several fitted statistics, so pass a materialized table."""
    if recipe == "capped":
        capped = tf.cap_upper_iqr(rfm, "monetary", k=1.5, out="_m_capped")
        staged = capped.select(key, F.col("recency").cast("double").alias("recency_scaled"),
                               F.col("frequency").cast("double").alias("frequency_scaled"),
                               tf.log1p_or_null("_m_capped").alias("monetary_scaled"))
        staged, _ = tf.impute_median(staged, SCALED)
        out, _ = tf.standardize(staged, SCALED)
        return out
    if recipe == "raw":
        staged = rfm.select(key, *[F.col(c).cast("double").alias(f"{c}_scaled") for c in ("recency", "frequency", "monetary")])
        out, _ = tf.standardize(staged, SCALED)
        return out
    if recipe == "log":
        staged = rfm.select(key, F.col("recency").cast("double").alias("recency_scaled"),
                            tf.log1p_or_null("frequency").alias("frequency_scaled"),
                            tf.log1p_or_null("monetary").alias("monetary_scaled"))
        out, _ = tf.standardize(staged, SCALED)
        return tf.fill_zero(out, SCALED)
    raise ValueError(f"unknown recipe {recipe!r}")


def refreshed_rfm(tx: DataFrame) -> DataFrame:
    """Customer features with recency refreshed against (latest time + 30 days), 180 default."""
    return cust.customer_features(tx).withColumn("recency", cust.refreshed_recency("recency", offset_days=30, default=180))


def cluster_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled refreshed recency, frequency and log capped monetary per customer."""
    rfm = materialize(refreshed_rfm(payments(spark, base_dir)))
    return scaled_features(rfm, "capped").select("CustomerId", *SCALED)


def kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three k-means segments (best of ten seeded restarts) with each customer's distance to
    its centre; centres and inertia of the kept restart are written beside."""
    points = cluster_features(spark, base_dir)
    result = clu.kmeans_best(points, SCALED, k=3, restarts=10, seed=42)
    report = spark.createDataFrame([(i, c, result.inertia, result.seed) for i, c in enumerate(result.centres)],
                                   "cluster int, centre array<double>, inertia double, seed int")
    write_table(report, run_dir(spark, "kmeans_segments") + "/centres")
    return result.assignments


def kmeans_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inertia and exact silhouette for k = 2..10 (ten restarts each) with the elbow and
    best-silhouette suggestions."""
    points = cluster_features(spark, base_dir)
    vectors = clu._vectors(points, SCALED, "CustomerId")
    rows = []
    for k, result in clu.kmeans_of_sizes(vectors, range(2, 11), restarts=10, seed=42).items():
        joined = points.join(result.assignments.select("CustomerId", "cluster"), "CustomerId")
        sil = clu.silhouette(joined, SCALED, "cluster").first()["silhouette"]
        rows.append((k, result.inertia, sil))
    drops = {k: rows[i][1] - rows[i + 1][1] for i, (k, _, _) in enumerate(rows[:-1])}
    elbow = max(drops, key=lambda k: (drops[k], -k))
    best = max((r for r in rows if r[0] >= 3), key=lambda r: (r[2], -r[0]))[0]
    vectors.unpersist()
    return spark.createDataFrame([(k, i, s, k == elbow, k == best) for k, i, s in rows],
                                 "k int, inertia double, silhouette double, is_elbow boolean, is_best_silhouette boolean")


def _segment(rfm: DataFrame, recipe: str, restarts: int) -> DataFrame:
    rfm = materialize(rfm)
    points = scaled_features(rfm, recipe)
    result = clu.kmeans_best(points, SCALED, k=3, restarts=restarts, seed=42)
    return rfm.join(result.assignments.select("CustomerId", "cluster"), "CustomerId")


OUTPUT = ["CustomerId", "recency", "frequency", "monetary", "cluster", "is_high_risk"]


LEAST_CUSTOMERS = 10  # fewer are not clustered


def _capped_labels(rfm: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labels of the capped recipe for one row per customer, and the cluster scores behind them."""
    write_table(_segment(rfm, "capped", restarts=10), out_dir + "/segmented")
    segmented = rfm.sparkSession.read.parquet(out_dir + "/segmented")
    scores = seg.cluster_risk_ratio(segmented)
    rebalanced, _ = seg.rebalance_label(seg.label_from_cluster(segmented, scores))
    write_table(rebalanced.select(*OUTPUT), out_dir + "/target_variable")
    return rfm.sparkSession.read.parquet(out_dir + "/target_variable"), scores


def proxy_target_capped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped recipe end to end; writes target_variable, the JSON labelling report and the
    per-cluster summary."""
    tx = payments(spark, base_dir)
    rfm = materialize(refreshed_rfm(tx).select("CustomerId", "recency", "frequency", "monetary"))
    n = rfm.count()
    if n < LEAST_CUSTOMERS:
        raise ValueError(f"need at least {LEAST_CUSTOMERS} customers to derive a proxy label, got {n}")
    out_dir = run_dir(spark, "proxy_target_capped")
    result, scores = _capped_labels(rfm, out_dir)
    write_report(seg.target_summary(result, scores), out_dir + "/report")
    write_table(seg.cluster_summary(result), out_dir + "/cluster_summary")
    return result


def label_changes(labels: DataFrame) -> DataFrame:
    """Customers that keep or change their label from one month end to the next.

    `labels` has month_end, CustomerId and is_high_risk. In the first month nothing is compared."""
    before = F.lag("is_high_risk").over(Window.partitionBy("CustomerId").orderBy("month_end"))
    pair = labels.select("month_end", "is_high_risk", before.alias("before"))
    now, then = F.col("is_high_risk") == 1, F.col("before") == 1
    counts = pair.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(now).alias("high_risk"), F.count("before").alias("compared"),
        F.count_if(now & then).alias("stayed_high"), F.count_if(now & ~then).alias("turned_high"),
        F.count_if(~now & then).alias("turned_low"))
    return counts.withColumn("agreement", 1 - F.try_divide(F.col("turned_high") + F.col("turned_low"), F.col("compared")))


def proxy_label_stability(spark: SparkSession, base_dir: str, parallelism: int = 4) -> DataFrame:
    """Relabel all customers at every month end by the capped recipe and count who changes side; the
    labels are written, one folder a month end. Month ends with too few customers are left out."""
    monthly = materialize(customer_rfm_monthly(spark, base_dir).withColumn(
        "recency", cust.refreshed_recency("recency", offset_days=30, default=180)))
    ends = [r.month_end for r in monthly.groupBy("month_end").count().where(F.col("count") >= LEAST_CUSTOMERS)
            .orderBy("month_end").collect()]
    out_dir = run_dir(spark, "proxy_label_stability")

    def label(end):
        result, _ = _capped_labels(monthly.where(F.col("month_end") == end).drop("month_end"), f"{out_dir}/steps/{end}")
        write_table(result, f"{out_dir}/labels/month_end={end}")

    # month ends do not depend on each other; a few at a time keep the cluster busy
    with ThreadPoolExecutor(parallelism) as pool:
        list(pool.map(label, ends))
    if not ends:
        return label_changes(spark.createDataFrame([], "month_end date, CustomerId string, is_high_risk int"))
    return label_changes(spark.read.parquet(f"{out_dir}/labels"))


def _log_recipe_labels(spark: SparkSession, rfm: DataFrame, out_dir: str) -> DataFrame:
    segmented = _segment(rfm, "log", restarts=20)
    write_table(segmented, out_dir + "/segmented")
    segmented = spark.read.parquet(out_dir + "/segmented")
    z = seg.cluster_risk_zscore(segmented)
    if z.where("defined").limit(1).count() > 0:
        scores = z
    else:
        scores = seg.cluster_risk_recency(segmented)
    write_table(scores.orderBy(F.desc("risk_score"), "cluster"), out_dir + "/cluster_scores")
    result = seg.label_from_cluster(segmented, scores).select(*OUTPUT)
    write_table(result, out_dir + "/labelled_customers")
    return spark.read.parquet(out_dir + "/labelled_customers")


def proxy_target_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log recipe end to end; writes the labelled customers, the cluster scores in
    descending order, and the group comparison and rank test."""
    rfm = cust.rfm(payments(spark, base_dir), offset_days=1, dated_only=True)
    out_dir = run_dir(spark, "proxy_target_log")
    result = _log_recipe_labels(spark, rfm, out_dir)
    write_table(seg.compare_groups(result), out_dir + "/compare_groups")
    write_table(seg.mann_whitney(result), out_dir + "/mann_whitney")
    return result


def proxy_target_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw recipe end to end; writes the labelled payments and the cluster profile."""
    tx = payments(spark, base_dir)
    rfm = cust.rfm(tx, offset_days=1, dated_only=True)
    out_dir = run_dir(spark, "proxy_target_raw")
    segmented = _segment(rfm, "raw", restarts=10)
    write_table(segmented, out_dir + "/segmented")
    segmented = spark.read.parquet(out_dir + "/segmented")
    result = seg.label_from_cluster(segmented, seg.cluster_risk_recency(segmented)).select(*OUTPUT)
    write_table(result, out_dir + "/labelled_customers")
    result = spark.read.parquet(out_dir + "/labelled_customers")
    write_table(lab.label_transactions(tx.drop("t", "amt"), result.select("CustomerId", "is_high_risk")),
                out_dir + "/labelled_payments")
    write_table(seg.cluster_profile(result), out_dir + "/cluster_profile")
    return result


def proxy_target_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log recipe on the merchant card feed (CustomerId, TransactionDate, TransactionAmount);
    writes the labelled customers and the customer summary of the feed."""
    use_utc(spark)
    tx = read_merchant_payments(spark, base_dir)
    rfm = cust.rfm(tx, "CustomerId", "TransactionDate", "TransactionAmount", offset_days=1, dated_only=True)
    out_dir = run_dir(spark, "proxy_target_merchant")
    result = _log_recipe_labels(spark, rfm, out_dir)
    write_table(cust.customer_summary(tx, "CustomerId", "TransactionDate", "TransactionAmount"),
                out_dir + "/customer_summary")
    return result
