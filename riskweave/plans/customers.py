"""Customer-level jobs over the payments export: RFM variants, amount and date statistics,
most common categories, counts and the customer-feature build.

Each job takes (spark, base_dir), reads the raw feeds under base_dir with declared
schemas and returns a lazy DataFrame; jobs with outputs write them under the session's
shared output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY
from ..functions.columns import whole_days as whole_days_between
from ..operators import customers as ops
from ..operators.transforms import transaction_features, typed_payments
from ..session import run_dir, use_utc
from ..sources.files import read_exact_csv, write_exact_csv, write_features, write_table
from ..sources.tables import PAYMENT_CATEGORIES, SCHEMAS, read_merchant_payments, read_payments
from .sql_common import CUSTOMER_FEATURES, TYPED_PAYMENTS, cents, whole_days


def payments(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return typed_payments(read_payments(spark, base_dir))


def rfm_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency against (latest time + 1 day), row count and net monetary per customer."""
    return ops.rfm(payments(spark, base_dir), offset_days=1)


RFM_NET_SQL = "WITH " + TYPED_PAYMENTS + f"""
SELECT CustomerId,
  {whole_days('max(t)', "((SELECT max(t) FROM p) + INTERVAL 1 DAY)")} AS recency,
  count(*) AS frequency,
  coalesce(sum(CAST(amt AS DECIMAL(38,6))), 0)::DOUBLE AS monetary
FROM p GROUP BY CustomerId"""


def customer_features_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.customer_features(payments(spark, base_dir))


def refresh_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer recency recomputed against (latest time + 30 days); 180 without a time."""
    tx = payments(spark, base_dir)
    return ops.customer_features(tx).select("CustomerId", F.col("recency").alias("previous_recency"),
                                            ops.refreshed_recency("recency", offset_days=30, default=180).alias("recency"))


REFRESH_RECENCY_SQL = "WITH " + CUSTOMER_FEATURES + f"""
SELECT CustomerId, recency AS previous_recency,
  coalesce({whole_days('(SELECT max(t) FROM p p2 WHERE p2.CustomerId = cf.CustomerId)',
                       "((SELECT max(t) FROM p) + INTERVAL 30 DAY)")}, 180) AS recency
FROM cf"""


def amount_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer amount count, sum, mean, sample std, min, max, median, rounded to cents."""
    return ops.amount_stats(payments(spark, base_dir))


AMOUNT_STATS_SQL = "WITH " + TYPED_PAYMENTS + f"""
SELECT CustomerId, count(amt) AS amount_count,
  {cents('coalesce(sum(CAST(amt AS DECIMAL(38,6))), 0)::DOUBLE')} AS amount_sum,
  {cents('sum(CAST(amt AS DECIMAL(38,6)))::DOUBLE / count(amt)')} AS amount_mean,
  {cents('stddev_samp(amt)')} AS amount_std,
  {cents('min(amt)')} AS amount_min,
  {cents('max(amt)')} AS amount_max,
  {cents('quantile_cont(amt, 0.5)')} AS amount_median
FROM p GROUP BY CustomerId"""


def date_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer first and last time, dated count, days since last and days per payment."""
    return ops.date_stats(payments(spark, base_dir))


DATE_STATS_SQL = "WITH " + TYPED_PAYMENTS + f"""
SELECT CustomerId, min(t) AS date_min, max(t) AS date_max, count(t) AS date_count,
  {whole_days('max(t)', '(SELECT max(t) FROM p)')} AS days_since_last_transaction,
  {whole_days('min(t)', 'max(t)')} / count(t) AS transaction_frequency_days
FROM p GROUP BY CustomerId"""


def most_common_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer most frequent currency, provider, product, category and channel."""
    return ops.most_common(payments(spark, base_dir), cols=PAYMENT_CATEGORIES)


def _mode_sql(c: str) -> str:
    return f"""m_{c} AS (
  SELECT CustomerId, {c} AS v FROM (
    SELECT CustomerId, {c}, row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, {c}) AS rn
    FROM payments WHERE {c} IS NOT NULL GROUP BY CustomerId, {c}) WHERE rn = 1)"""


MOST_COMMON_CATEGORIES_SQL = (
    "WITH " + ",\n".join(_mode_sql(c) for c in PAYMENT_CATEGORIES)
    + ",\nk AS (SELECT DISTINCT CustomerId FROM payments)\nSELECT k.CustomerId, "
    + ", ".join(f"m_{c}.v AS most_common_{c}" for c in PAYMENT_CATEGORIES)
    + "\nFROM k " + " ".join(f"LEFT JOIN m_{c} USING (CustomerId)" for c in PAYMENT_CATEGORIES)
)


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer summary of the merchant card feed."""
    use_utc(spark)
    return ops.customer_summary(read_merchant_payments(spark, base_dir), "CustomerId", "TransactionDate",
                                "TransactionAmount")


CUSTOMER_SUMMARY_SQL = f"""
WITH m AS (SELECT CustomerId, TransactionDate,
  CASE WHEN isnan(TransactionAmount) THEN NULL ELSE TransactionAmount END AS a FROM merchant_payments)
SELECT CustomerId, min(TransactionDate) AS TransactionDate_min, max(TransactionDate) AS TransactionDate_max,
  count(TransactionDate) AS TransactionDate_count,
  {cents('coalesce(sum(CAST(a AS DECIMAL(38,6))), 0)::DOUBLE')} AS TransactionAmount_sum,
  {cents('sum(CAST(a AS DECIMAL(38,6)))::DOUBLE / count(a)')} AS TransactionAmount_mean,
  {cents('stddev_samp(a)')} AS TransactionAmount_std,
  {cents('min(a)')} AS TransactionAmount_min,
  {cents('max(a)')} AS TransactionAmount_max
FROM m GROUP BY CustomerId"""


def transaction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment rows per customer."""
    return ops.transaction_counts(read_payments(spark, base_dir))


TRANSACTION_COUNTS_SQL = "SELECT CustomerId, count(*) AS transaction_count FROM payments GROUP BY CustomerId"


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five customers with the most payment rows."""
    return ops.top_customers(read_payments(spark, base_dir), k=5)


TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, CustomerId) AS INTEGER) AS rank,
  CustomerId, transaction_count
FROM (SELECT CustomerId, count(*) AS transaction_count FROM payments GROUP BY CustomerId)
ORDER BY transaction_count DESC, CustomerId LIMIT 5"""


def build_customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer RFM features from all payments, written as the customer_features table,
    with the per-transaction feature matrix and its ordered names beside it."""
    raw = read_payments(spark, base_dir)
    tx = payments(spark, base_dir)
    features = ops.customer_features(tx)
    out = run_dir(spark, "customer_features")
    write_table(features, out + "/table")
    matrix, names, _ = transaction_features(raw)
    write_features(matrix, names, out + "/transaction_features")
    return spark.read.parquet(out + "/table")


BUILD_CUSTOMER_FEATURES_SQL = "WITH " + TYPED_PAYMENTS + f"""
SELECT CustomerId,
  {whole_days('max(t)', '(SELECT max(t) FROM p)')} AS recency,
  count(*) AS frequency,
  coalesce(sum(CAST(CASE WHEN amt > 0 THEN amt END AS DECIMAL(38,6))), 0)::DOUBLE AS monetary,
  sum(CAST(amt AS DECIMAL(38,6)))::DOUBLE / count(amt) AS avg_amount,
  coalesce(stddev_samp(amt), 0.0) AS std_amount,
  max(amt) AS max_amount, min(amt) AS min_amount,
  count(*) AS transaction_count,
  coalesce(sum(CAST(amt AS DECIMAL(38,6))), 0)::DOUBLE AS total_amount
FROM p GROUP BY CustomerId"""


def payments_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export all payments as CSV and load them back, so that jobs can start from CSV."""
    path = run_dir(spark, "payments_csv")
    write_exact_csv(read_payments(spark, base_dir), path)
    return read_exact_csv(spark, path, SCHEMAS["payments"])


def rfm_monthly(df: DataFrame, key: str = "CustomerId", time: str = "t", amount: str = "amt") -> DataFrame:
    """Recency, frequency and monetary value of each customer at every month end from their first row on.

    Rows are summed per customer and month first; the running totals then go over months only."""
    dated = df.where(F.col(time).isNotNull())
    monthly = dated.groupBy(key, F.trunc(time, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col(amount) > 0, F.col(amount)).cast(MONEY)).alias("m"), F.max(time).alias("latest"))
    last = dated.select(F.trunc(F.max(time), "month")).scalar()
    months = monthly.groupBy(key).agg(F.min("month").alias("first")).select(
        key, F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy(key).orderBy("month")
    end = F.add_months("month", 1)
    return months.join(monthly, [key, "month"], "left").select(
        F.last_day("month").alias("month_end"), key, whole_days_between(F.max("latest").over(so_far), end.cast("timestamp")).alias("recency"),
        F.sum("n").over(so_far).alias("frequency"), F.coalesce(F.sum("m").over(so_far).cast("double"), F.lit(0.0)).alias("monetary"))


def customer_rfm_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each customer's activity stood at every month end."""
    use_utc(spark)
    return rfm_monthly(payments(spark, base_dir))


CUSTOMER_RFM_MONTHLY_SQL = f"WITH {TYPED_PAYMENTS}" + """,
d AS (SELECT CustomerId, t, amt FROM p WHERE t IS NOT NULL),
e AS (SELECT unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS e FROM d)
SELECT CAST(e - INTERVAL 1 DAY AS DATE) AS month_end, CustomerId,
  CAST(floor((epoch_us(CAST(e AS TIMESTAMP)) - epoch_us(max(t))) / 86400000000) AS BIGINT) AS recency, count(*) AS frequency,
  coalesce(CAST(sum(CAST(amt AS DECIMAL(38, 6))) FILTER (WHERE amt > 0) AS DOUBLE), 0.0) AS monetary
FROM e JOIN d ON t < e GROUP BY e, CustomerId"""


def customer_behaviour_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenure, payment gaps and favourite category and provider of each customer; repeated deliveries count once."""
    use_utc(spark)
    once = payments(spark, base_dir).select("TransactionId", "CustomerId", "t", "ProductCategory", "ProviderId").distinct()
    return ops.behaviour_features(once)


CUSTOMER_BEHAVIOUR_FEATURES_SQL = f"WITH {TYPED_PAYMENTS}" + r""",
o AS (SELECT DISTINCT TransactionId, CustomerId, t, lower(regexp_replace(ProductCategory, '^\s+|\s+$', '', 'g')) AS category, ProviderId FROM p),
g AS (SELECT CustomerId, t, (epoch(t) - epoch(lag(t) OVER (PARTITION BY CustomerId ORDER BY t))) / 86400.0 AS gap FROM o WHERE t IS NOT NULL),
d AS (SELECT CustomerId, CAST(floor((epoch(max(t)) - epoch(min(t))) / 86400) AS BIGINT) AS tenure_days, count(DISTINCT CAST(t AS DATE)) AS active_days,
        avg(gap) AS mean_gap_days, stddev_samp(gap) AS std_gap_days, max(gap) AS max_gap_days FROM g GROUP BY CustomerId),
c AS (SELECT CustomerId, category, ProviderId, count(*) AS n FROM o WHERE category IS NOT NULL AND ProviderId IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY n DESC, category, ProviderId) AS place,
        count(*) OVER (PARTITION BY CustomerId) AS pairs FROM c)
SELECT k.CustomerId, tenure_days, coalesce(active_days, 0) AS active_days, mean_gap_days, std_gap_days, max_gap_days,
  coalesce(pairs, 0) AS pairs, category AS top_category, ProviderId AS top_provider
FROM (SELECT DISTINCT CustomerId FROM p) k LEFT JOIN d USING (CustomerId) LEFT JOIN (SELECT * FROM r WHERE place = 1) r USING (CustomerId)"""
