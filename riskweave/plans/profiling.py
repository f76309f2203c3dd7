"""Profiling jobs over the raw feeds: the exploratory report of the payments export and its
sections (overview, statistics, missing values, correlations, outliers, distributions,
volumes, fraud rate, customer activity, duplicates and per-table summaries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..functions.stats import histogram
from ..operators import profile as ops
from ..operators.customers import transaction_counts
from ..operators.transforms import log1p_or_null
from ..session import run_dir, use_utc
from ..sources.files import write_table
from ..sources.tables import PAYMENT_IDS, PAYMENT_NUMERIC, read_definitions, read_merchant_payments, read_payments, read_requests
from .customers import payments as typed
from .sql_common import TYPED_PAYMENTS

PAYMENT_COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode",
                   "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value",
                   "TransactionStartTime", "PricingStrategy", "FraudResult"]
STRING_COLUMNS = [c for c in PAYMENT_COLUMNS if c not in PAYMENT_NUMERIC and c != "Amount"]


def _nan_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "Amount" else c


def column_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of the three feeds with type, filled count, role hints and definitions.
    Also writes a five-row preview of each table, ordered by its first column."""
    tables = {
        "payments": read_payments(spark, base_dir),
        "merchant_payments": read_merchant_payments(spark, base_dir),
        "risk_requests": read_requests(spark, base_dir),
    }
    out = run_dir(spark, "column_overview")
    for name, df in tables.items():
        write_table(ops.preview(df), f"{out}/preview_{name}")
    defs = read_definitions(spark, base_dir)
    return ops.union_all([ops.column_overview(df, name, defs if name == "payments" else None)
                          for name, df in tables.items()])


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the numeric payments columns."""
    return ops.describe(read_payments(spark, base_dir), PAYMENT_NUMERIC)


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(x) AS count, (sum(CAST(x AS DECIMAL(38,6)))::DOUBLE / count(x)) AS mean,
  stddev_samp(x) AS std, min(x)::DOUBLE AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
  quantile_cont(x, 0.75) AS q75, max(x)::DOUBLE AS max FROM (SELECT {_nan_sql(c)}::DOUBLE AS x FROM payments)"""
    for c in PAYMENT_NUMERIC)


def cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-null values of every payments column."""
    return ops.cardinality(read_payments(spark, base_dir))


CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_nan_sql(c)}) AS distinct_count FROM payments"
    for c in PAYMENT_COLUMNS)


def approx_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimates of the identifier columns (1% relative standard deviation)."""
    return ops.approx_cardinality(read_payments(spark, base_dir), PAYMENT_IDS, rsd=0.01)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value frequencies of the text columns: all values up to 20 distinct, else the top 10."""
    return ops.value_counts(read_payments(spark, base_dir), STRING_COLUMNS, top=10, all_up_to=20)


VALUE_COUNTS_SQL = "SELECT column_name, value, count, rank, share FROM (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, value, count, CAST(rank AS INTEGER) AS rank,
      count / (SELECT count(*) FROM payments) AS share, nd FROM (
      SELECT {c} AS value, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, {c}) AS rank,
        count(*) OVER () AS nd
      FROM payments WHERE {c} IS NOT NULL GROUP BY {c})"""
    for c in STRING_COLUMNS) + ") WHERE nd <= 20 OR rank <= 10"


def missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count and percent per payments column with gaps, plus the overall share."""
    return ops.missing_report(read_payments(spark, base_dir))


MISSING_REPORT_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_nan_sql(c)} IS NULL) AS missing_count FROM payments"
    for c in PAYMENT_COLUMNS) + """), n AS (SELECT count(*) AS rows FROM payments)
SELECT column_name, missing_count, 100.0 * missing_count / rows AS missing_pct FROM m, n WHERE missing_count > 0
UNION ALL SELECT '*', sum(missing_count)::BIGINT, 100.0 * sum(missing_count) / (any_value(rows) * 16) FROM m, n"""


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric payments columns."""
    return ops.correlation_matrix(read_payments(spark, base_dir), PAYMENT_NUMERIC)


def outlier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """IQR fences and values outside them for Amount and Value."""
    return ops.outlier_report(read_payments(spark, base_dir), ["Amount", "Value"], k=1.5)


OUTLIER_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM payments WHERE {_nan_sql(c)} < q1 - 1.5 * (q3 - q1) OR {_nan_sql(c)} > q3 + 1.5 * (q3 - q1)) AS outliers,
  100.0 * (SELECT count(*) FROM payments WHERE {_nan_sql(c)} < q1 - 1.5 * (q3 - q1) OR {_nan_sql(c)} > q3 + 1.5 * (q3 - q1))
    / (SELECT count({_nan_sql(c)}) FROM payments) AS outlier_pct
FROM (SELECT quantile_cont({_nan_sql(c)}, 0.25)::DOUBLE AS q1, quantile_cont({_nan_sql(c)}, 0.75)::DOUBLE AS q3 FROM payments)"""
                                        for c in ["Amount", "Value"])


def amount_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty equal-width bins over the range of payment amounts."""
    df = read_payments(spark, base_dir).select(nan_to_null("Amount").alias("Amount"))
    return histogram(df, "Amount", bins=50)


def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments per UTC calendar date; days without payments are absent."""
    tx = typed(spark, base_dir)
    return tx.where(F.col("t").isNotNull()).groupBy(F.to_date("t").alias("date")).agg(
        F.count(F.lit(1)).alias("transaction_count"))


DAILY_VOLUME_SQL = "WITH " + TYPED_PAYMENTS + """
SELECT CAST(t AS DATE) AS date, count(*) AS transaction_count FROM p WHERE t IS NOT NULL GROUP BY 1"""


def hourly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments per UTC hour of day, in hour order."""
    tx = typed(spark, base_dir)
    return tx.where(F.col("t").isNotNull()).groupBy(F.hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("transaction_count")).orderBy("hour")


HOURLY_VOLUME_SQL = "WITH " + TYPED_PAYMENTS + """
SELECT CAST(hour(t) AS INTEGER) AS hour, count(*) AS transaction_count FROM p WHERE t IS NOT NULL GROUP BY 1"""


def filtered_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifty-bin histograms of each numeric column without its IQR outliers."""
    return ops.filtered_histograms(read_payments(spark, base_dir), PAYMENT_NUMERIC, bins=50)


def activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of payments per customer, raw and as ln(1 + n)."""
    counts = transaction_counts(read_payments(spark, base_dir))
    scaled = counts.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("scale"), F.col("transaction_count").cast("double").alias("x")),
        F.struct(F.lit("log").alias("scale"), log1p_or_null("transaction_count").alias("x")))).alias("s")).select("s.*")
    return histogram(scaled, "x", ["scale"], bins=50, count_name="customers")


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud and non-fraud payment counts and percents, both classes always reported."""
    return ops.class_distribution(read_payments(spark, base_dir), "FraudResult", classes=(0, 1))


CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT FraudResult AS class, count(*) AS count FROM payments WHERE FraudResult IS NOT NULL GROUP BY 1),
k AS (SELECT * FROM (VALUES (0), (1)) v(class) UNION SELECT class FROM c)
SELECT k.class::BIGINT AS class, coalesce(c.count, 0) AS count,
  coalesce(100.0 * coalesce(c.count, 0) / nullif((SELECT count(*) FROM payments WHERE FraudResult IS NOT NULL), 0), 0.0) AS percent
FROM k LEFT JOIN c USING (class)"""


def activity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median, sample std, min and max of payments per customer."""
    return ops.activity_stats(transaction_counts(read_payments(spark, base_dir)))


ACTIVITY_STATS_SQL = """
SELECT count(*) AS customers, sum(n) / count(n) AS mean, quantile_cont(n, 0.5)::DOUBLE AS median,
  stddev_samp(n) AS std, min(n) AS min, max(n) AS max
FROM (SELECT CustomerId, count(*) AS n FROM payments GROUP BY 1)"""


def quality_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, missing cells and exact duplicate rows of the payments export."""
    return ops.quality_check(read_payments(spark, base_dir))


QUALITY_CHECK_SQL = f"""
SELECT count(*) AS rows,
  ({' + '.join(f"count(*) FILTER (WHERE {_nan_sql(c)} IS NULL)" for c in PAYMENT_COLUMNS)}) AS missing_cells,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS duplicate_rows
FROM payments"""


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per raw table."""
    use_utc(spark)
    pay = read_payments(spark, base_dir)
    mer = read_merchant_payments(spark, base_dir)
    req = read_requests(spark, base_dir)
    defs = read_definitions(spark, base_dir)
    from ..functions.columns import parse_event_time
    return ops.union_all([
        ops.table_summary(pay, "payments", parse_event_time("TransactionStartTime"), "CustomerId", "FraudResult"),
        ops.table_summary(mer, "merchant_payments", F.col("TransactionDate"), "CustomerId"),
        ops.table_summary(req, "risk_requests", F.col("received_at")),
        ops.table_summary(defs, "variable_definitions"),
    ])


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles of amounts from a mergeable sketch with rank error at most 1/10,000 of n."""
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    df = read_payments(spark, base_dir)
    q = df.agg(F.percentile_approx(nan_to_null("Amount"), probs, 10_000).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value")))
                    .alias("z")).select(F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def eda_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploratory profile of the payments export, end to end: every section is written
    as its own table under the output folder; returns one row per section with its size."""
    out = run_dir(spark, "eda_report")
    sections = {
        "column_overview": column_overview, "describe_numeric": describe_numeric, "cardinality": cardinality,
        "value_counts": value_counts, "missing_report": missing_report, "correlation_matrix": correlation_matrix,
        "outlier_report": outlier_report, "amount_histogram": amount_histogram,
        "filtered_histograms": filtered_histograms, "daily_volume": daily_volume, "hourly_volume": hourly_volume,
        "class_distribution": class_distribution, "activity_stats": activity_stats,
        "activity_histogram": activity_histogram, "top_customers": None, "quality_check": quality_check,
        "dataset_summary": dataset_summary,
    }
    from ..operators.customers import top_customers
    rows = []
    for name, job in sections.items():
        df = top_customers(read_payments(spark, base_dir), k=5) if job is None else job(spark, base_dir)
        path = f"{out}/{name}"
        write_table(df, path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "section string, rows bigint, path string")


def _pair_sql(a: str, b: str) -> str:
    xa, xb = _nan_sql(a), _nan_sql(b)
    both = f"({xa}) IS NOT NULL AND ({xb}) IS NOT NULL"
    value = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({xa}, {xb})))"
    return f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
  CASE WHEN stddev_samp({xa}) FILTER (WHERE {both}) > 0 AND stddev_samp({xb}) FILTER (WHERE {both}) > 0
       THEN {value} END AS correlation FROM payments"""


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_pair_sql(a, b) for a in PAYMENT_NUMERIC for b in PAYMENT_NUMERIC)

DATASET_SUMMARY_SQL = "WITH " + TYPED_PAYMENTS + f"""
SELECT 'payments' AS table_name, count(*) AS rows, 16 AS columns,
  CAST(({' + '.join(f"(CASE WHEN count(*) FILTER (WHERE {_nan_sql(c)} IS NULL) > 0 THEN 1 ELSE 0 END)" for c in PAYMENT_COLUMNS)}) AS INTEGER) AS columns_with_missing,
  min(t) AS first_time, max(t) AS last_time, count(DISTINCT CustomerId) AS distinct_customers,
  100.0 * sum(FraudResult) / count(*) AS fraud_pct FROM p
UNION ALL
SELECT 'merchant_payments', count(*), 6,
  CAST(({' + '.join(f"(CASE WHEN count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c == 'TransactionAmount' else ''}) > 0 THEN 1 ELSE 0 END)" for c in ['TransactionId', 'CustomerId', 'TransactionDate', 'TransactionAmount', 'TransactionType', 'MerchantCategory'])}) AS INTEGER),
  min(TransactionDate)::TIMESTAMP, max(TransactionDate)::TIMESTAMP, count(DISTINCT CustomerId), NULL FROM merchant_payments
UNION ALL
SELECT 'risk_requests', count(*), 3,
  CAST(({' + '.join(f"(CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END)" for c in ['request_id', 'received_at', 'payload'])}) AS INTEGER),
  min(received_at)::TIMESTAMP, max(received_at)::TIMESTAMP, NULL, NULL FROM risk_requests
UNION ALL
SELECT 'variable_definitions', count(*), 2,
  CAST(((CASE WHEN count(*) FILTER (WHERE column_name IS NULL) > 0 THEN 1 ELSE 0 END)
      + (CASE WHEN count(*) FILTER (WHERE definition IS NULL) > 0 THEN 1 ELSE 0 END)) AS INTEGER),
  NULL, NULL, NULL, NULL FROM variable_definitions"""
