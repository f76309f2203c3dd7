"""Cleaning and feature jobs over the payments export: typing, quarantine of bad rows,
imputation, capping, clipping, scaling, encoding, the customer profile and the
amount-quantile label.

Learned steps save their fitted models beside their output so new rows are transformed
with exactly the statistics learned here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, parse_event_time, round_cents
from ..functions.stats import exact_quantiles
from ..operators import customers as cust
from ..operators import transforms as tf
from ..session import materialize, output_dir, run_dir, use_utc
from ..sources.files import save_model, write_features, write_table
from ..sources.tables import PAYMENT_CATEGORIES, read_definitions, read_merchant_payments, read_payments
from .customers import payments as typed
from .sql_common import CUSTOMER_FEATURES, TYPED_PAYMENTS, cents, whole_days

TEXT_COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode",
                "ProviderId", "ProductId", "ProductCategory", "ChannelId"]
NUMERIC_FILL = ["Amount", "Value", "CountryCode", "PricingStrategy", "FraudResult"]
PROFILE_NUMERIC = ["amount_count", "amount_sum", "amount_mean", "amount_std", "amount_min", "amount_max",
                   "amount_median", "date_count", "days_since_last_transaction", "transaction_frequency_days"]
ALL_COLUMNS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode",
               "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value",
               "TransactionStartTime", "PricingStrategy", "FraudResult"]


def coerce_payment_types(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Typed start time and amount with parse flags; strict mode fails on a bad time."""
    use_utc(spark)
    df = tf.coerce_types(read_payments(spark, base_dir), strict=strict)
    return df.select("TransactionId", "TransactionStartTime", "Amount", "time_ok", "amount_ok")


COERCE_PAYMENT_TYPES_SQL = "WITH " + TYPED_PAYMENTS + """
SELECT TransactionId, t AS TransactionStartTime, amt AS Amount, t IS NOT NULL AS time_ok, amt IS NOT NULL AS amount_ok
FROM p"""


def transaction_time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour, day, month, year, date and Monday-based weekday of each payment, in UTC."""
    parts = tf.time_parts(typed(spark, base_dir), "t")
    return parts.select("TransactionId", "transaction_hour", "transaction_day", "transaction_month",
                        "transaction_year", "transaction_date", "weekday")


TRANSACTION_TIME_PARTS_SQL = "WITH " + TYPED_PAYMENTS + """
SELECT TransactionId, CAST(hour(t) AS INTEGER) AS transaction_hour, CAST(day(t) AS INTEGER) AS transaction_day,
  CAST(month(t) AS INTEGER) AS transaction_month, CAST(year(t) AS INTEGER) AS transaction_year,
  CAST(t AS DATE) AS transaction_date, CAST(isodow(t) - 1 AS INTEGER) AS weekday
FROM p"""


def log_amount_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(1 + frequency) and ln(1 + net monetary) per customer; undefined logs stay NULL."""
    rfm = cust.rfm(typed(spark, base_dir), offset_days=1)
    return rfm.select("CustomerId", tf.log1p_or_null("frequency").alias("frequency_log"),
                      tf.log1p_or_null("monetary").alias("monetary_log"))


LOG_AMOUNT_FEATURES_SQL = "WITH " + TYPED_PAYMENTS + """,
r AS (SELECT CustomerId, count(*) AS f, coalesce(sum(CAST(amt AS DECIMAL(38,6))), 0)::DOUBLE AS m FROM p GROUP BY 1)
SELECT CustomerId, ln(1 + f) AS frequency_log, CASE WHEN m > -1 THEN ln(1 + m) END AS monetary_log FROM r"""


def iqr_filter_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose amount lies within the interquartile fences (both ends included)."""
    df = read_payments(spark, base_dir).select("TransactionId", "CustomerId", "Amount")
    return tf.iqr_filter(df, "Amount", k=1.5)


IQR_FILTER_AMOUNTS_SQL = """
WITH a AS (SELECT TransactionId, CustomerId, Amount, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS x FROM payments),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM a)
SELECT TransactionId, CustomerId, Amount FROM a, q
WHERE x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""


def impute_median_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount and Value with gaps filled by their medians; the fitted model is saved."""
    df = read_payments(spark, base_dir).select("TransactionId", "Amount", "Value")
    model = tf.MedianImputer(inputCols=["Amount", "Value"]).fit(df)
    save_model(_pipeline_of(model), output_dir(spark, "impute_median_amounts") + "/model")
    return model.transform(df).select("TransactionId", "Amount", F.col("Value").cast("double"))


IMPUTE_MEDIAN_AMOUNTS_SQL = """
WITH a AS (SELECT TransactionId, CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS am, Value::DOUBLE AS v FROM payments)
SELECT TransactionId, coalesce(am, (SELECT quantile_cont(am, 0.5) FROM a)) AS Amount,
  coalesce(v, (SELECT quantile_cont(v, 0.5) FROM a)) AS Value FROM a"""


def impute_mode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider, category and channel gaps filled by each column's mode; the model is saved."""
    cols = ["ProviderId", "ProductCategory", "ChannelId"]
    df = read_payments(spark, base_dir).select("TransactionId", *cols)
    model = tf.ModeImputer(inputCols=cols).fit(df)
    save_model(_pipeline_of(model), output_dir(spark, "impute_mode_categories") + "/model")
    return model.transform(df)


def _mode_of(c: str, source: str = "payments") -> str:
    return f"(SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


IMPUTE_MODE_CATEGORIES_SQL = "SELECT TransactionId, " + ", ".join(
    f"coalesce({c}, {_mode_of(c)}) AS {c}" for c in ["ProviderId", "ProductCategory", "ChannelId"]) + " FROM payments"


def impute_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment gap filled by column type; writes the per-column fill report."""
    use_utc(spark)
    df = read_payments(spark, base_dir).withColumn("TransactionStartTime", parse_event_time("TransactionStartTime"))
    filled, report = tf.impute_by_type(df, TEXT_COLUMNS, NUMERIC_FILL, ["TransactionStartTime"])
    write_table(report, run_dir(spark, "impute_by_type") + "/report")
    casts = {"Value": "double", "Amount": "double", "CountryCode": "bigint", "PricingStrategy": "bigint",
             "FraudResult": "bigint"}
    return filled.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in ALL_COLUMNS])


def _text_fill_sql(c: str, source: str = "p") -> str:
    share = f"(SELECT count(*) FILTER (WHERE {c} IS NULL) * 1.0 / count(*) FROM {source})"
    return f"coalesce({c}, CASE WHEN {share} < 0.1 THEN {_mode_of(c, source)} ELSE 'Unknown' END)"


IMPUTE_BY_TYPE_SQL = "WITH " + TYPED_PAYMENTS + ", q AS (SELECT " + ", ".join(
    f"quantile_cont({'amt' if c == 'Amount' else c}, 0.5) AS m_{c}" for c in NUMERIC_FILL) + ", max(t) AS mt FROM p)\nSELECT " + ", ".join(
    (_text_fill_sql(c) + f" AS {c}") if c in TEXT_COLUMNS else
    ("coalesce(t, mt, TIMESTAMP '2023-01-01 00:00:00') AS TransactionStartTime" if c == "TransactionStartTime" else
     (f"coalesce({'amt' if c == 'Amount' else c}::DOUBLE, m_{c})::DOUBLE AS {c}" if c in ("Amount", "Value") else
      f"coalesce({c}::DOUBLE, m_{c})::BIGINT AS {c}"))
    for c in ALL_COLUMNS) + " FROM p, q"


def cap_monetary_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer monetary value capped at the upper IQR fence."""
    features = cust.customer_features(typed(spark, base_dir))
    return tf.cap_upper_iqr(features.select("CustomerId", "monetary"), "monetary", k=1.5)


CAP_MONETARY_IQR_SQL = "WITH " + CUSTOMER_FEATURES + """,
q AS (SELECT quantile_cont(monetary, 0.75) + 1.5 * (quantile_cont(monetary, 0.75) - quantile_cont(monetary, 0.25)) AS hi FROM cf)
SELECT CustomerId, monetary, CASE WHEN monetary > hi THEN hi ELSE monetary END AS monetary_capped FROM cf, q"""


def standardize_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency and monetary standardized by population deviation; model saved."""
    features = cust.customer_features(typed(spark, base_dir)).select("CustomerId", "recency", "frequency", "monetary")
    out, model = tf.standardize(features, ["recency", "frequency", "monetary"], suffix="_z")
    save_model(_pipeline_of(model), output_dir(spark, "standardize_rfm") + "/model")
    return out.select("CustomerId", "recency_z", "frequency_z", "monetary_z")


STANDARDIZE_RFM_SQL = "WITH " + CUSTOMER_FEATURES + ", s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in ["recency", "frequency", "monetary"]) + """ FROM cf)
SELECT CustomerId, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}_z"
    for c in ["recency", "frequency", "monetary"]) + " FROM cf, s"


def one_hot_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment type and merchant category as 0/1 arrays, values learned from first-half rows;
    the fitted value lists are written in order."""
    use_utc(spark)
    df = read_merchant_payments(spark, base_dir)
    fit_rows = df.where(F.col("TransactionDate") < F.lit("2024-07-01 00:00:00").cast("timestamp"))
    model = tf.CategoryEncoder(inputCols=["TransactionType", "MerchantCategory"], as_array=True).fit(fit_rows)
    out = run_dir(spark, "one_hot_categories")
    cats = model.categories()
    spark.createDataFrame([(c, i, v) for c in cats for i, v in enumerate(cats[c])],
                          "column_name string, position int, value string").write.mode("overwrite").parquet(out + "/values")
    save_model(_pipeline_of(model), out + "/model")
    return model.transform(df).select("TransactionId", F.col("TransactionType_onehot").alias("type_onehot"),
                                      F.col("MerchantCategory_onehot").alias("category_onehot"))


def sorted_out_payments(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Payments with a valid time and amount, and the quarantine of the rest with a reason. Both are written,
    with their counts."""
    use_utc(spark)
    amount_ok = nan_to_null("Amount").isNotNull()
    staged = read_payments(spark, base_dir).withColumn("_t", parse_event_time("TransactionStartTime"))
    valid = staged.where(F.col("_t").isNotNull() & amount_ok).withColumn("TransactionStartTime", F.col("_t")).drop("_t")
    quarantine = staged.where(F.col("_t").isNull() | ~amount_ok).withColumn(
        "reason", F.when(F.col("_t").isNull(), "bad_time").otherwise("bad_amount")).drop("_t")
    out = run_dir(spark, "ingest_payments")
    rows = {}
    for name, frame in (("clean", valid), ("quarantine", quarantine)):
        write_table(frame, f"{out}/{name}")
        rows[name] = spark.read.schema(frame.schema).parquet(f"{out}/{name}").count()
    counts = spark.createDataFrame([(sum(rows.values()), rows["clean"], rows["quarantine"])],
                                   "read bigint, valid bigint, quarantined bigint")
    write_table(counts, out + "/counts")
    return spark.read.parquet(out + "/clean").select(*ALL_COLUMNS), spark.read.parquet(out + "/quarantine")


def ingest_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with a valid time and amount, typed; the rest goes to a quarantine with a reason."""
    return sorted_out_payments(spark, base_dir)[0]


INGEST_PAYMENTS_SQL = "WITH " + TYPED_PAYMENTS + "\nSELECT " + ", ".join(
    "t AS TransactionStartTime" if c == "TransactionStartTime" else c for c in ALL_COLUMNS) + \
    " FROM p WHERE t IS NOT NULL AND amt IS NOT NULL"


def transaction_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment as a numeric feature array; names and fitted model written beside."""
    matrix, names, model = tf.transaction_features(read_payments(spark, base_dir))
    out = run_dir(spark, "transaction_feature_matrix")
    write_features(matrix, names, out)
    save_model(model, out + "/model")
    return spark.read.parquet(out + "/matrix")


def cleaned_payments(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Payments with t parsed, then Amount/Value medians, text modes or 'Unknown' and the
    latest time filled in; returns (filled frame, fill report)."""
    use_utc(spark)
    df = read_payments(spark, base_dir).withColumns({
        "TransactionStartTime": parse_event_time("TransactionStartTime"), "Amount": nan_to_null("Amount")})
    return tf.impute_by_type(df, TEXT_COLUMNS, ["Amount", "Value"], ["TransactionStartTime"])


def customer_profile_unclipped(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    filled, report = cleaned_payments(spark, base_dir)
    profile = cust.customer_profile(filled, "CustomerId", "TransactionStartTime", "Amount",
                                    category_cols=PAYMENT_CATEGORIES, std_default=0.0)
    return materialize(profile.withColumns({c: F.col(c).cast("double") for c in PROFILE_NUMERIC})), report


def build_customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned per-customer profile with 1st/99th percentile clipping, written as
    processed_data with its fill and clip reports."""
    out = run_dir(spark, "customer_profile")
    defs = read_definitions(spark, base_dir)
    write_table(defs, out + "/data_dictionary")
    profile, fill_report = customer_profile_unclipped(spark, base_dir)
    clipped, clip_report = tf.winsorize(profile, PROFILE_NUMERIC, 0.01, 0.99)
    write_table(fill_report, out + "/fill_report")
    write_table(clip_report, out + "/clip_report")
    write_table(clipped, out + "/processed_data")
    return spark.read.parquet(out + "/processed_data")


def winsorize_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """1st/99th percentile clip bounds of the profile's numeric columns and values outside."""
    profile, _ = customer_profile_unclipped(spark, base_dir)
    return tf.winsorize(profile, PROFILE_NUMERIC, 0.01, 0.99)[1]


def label_by_amount_quantile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's total amount and high-risk label."""
    return labelled_customers(spark, base_dir).select("CustomerId", "amount_sum", "is_high_risk")


def labelled_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile with its label: customers flagged when their (clipped) amount_sum is strictly above its 75th
    percentile; the labelled profile is written as processed_data_complete."""
    profile = build_customer_profile(spark, base_dir)
    labelled = labelled_profile(profile)
    out = run_dir(spark, "customer_profile")
    write_table(labelled, out + "/processed_data_complete")
    complete = spark.read.parquet(out + "/processed_data_complete")
    write_table(complete.groupBy("is_high_risk").count(), out + "/label_counts")
    return complete


def labelled_profile(profile: DataFrame, col: str = "amount_sum", q: float = 0.75) -> DataFrame:
    threshold = F.lit(exact_quantiles(profile, [col], [q])[col][0]).cast("double")
    return profile.withColumn("is_high_risk", F.when(F.col(col) > threshold, 1).otherwise(0).cast("int"))


def _pipeline_of(*stages):
    from pyspark.ml import PipelineModel
    return PipelineModel(stages=list(stages))


def _clip_sql(c: str) -> str:
    return (f"greatest(least({c}, (SELECT quantile_cont({c}, 0.99) FROM g)), "
            f"(SELECT quantile_cont({c}, 0.01) FROM g)) AS {c}")


def profile_sql() -> str:
    """Reference SQL of the clipped customer profile."""
    fills = ", ".join(_text_fill_sql(c, "p") + f" AS {c}" for c in TEXT_COLUMNS)
    amount_parts = [
        ("amount_count", "count(a)::DOUBLE"),
        ("amount_sum", cents("coalesce(sum(CAST(a AS DECIMAL(38,6))), 0)::DOUBLE")),
        ("amount_mean", cents("sum(CAST(a AS DECIMAL(38,6)))::DOUBLE / count(a)")),
        ("amount_std", cents("coalesce(stddev_samp(a), 0.0)")),
        ("amount_min", cents("min(a)")),
        ("amount_max", cents("max(a)")),
        ("amount_median", cents("quantile_cont(a, 0.5)")),
    ]
    mode_ctes = ",\n".join(f"""m_{c} AS (SELECT CustomerId, {c} AS v FROM (
    SELECT CustomerId, {c}, row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, {c}) AS rn
    FROM f WHERE {c} IS NOT NULL GROUP BY CustomerId, {c}) WHERE rn = 1)""" for c in PAYMENT_CATEGORIES)
    return "WITH " + TYPED_PAYMENTS + f""",
f AS (SELECT {fills}, coalesce(amt, (SELECT quantile_cont(amt, 0.5) FROM p)) AS a,
        coalesce(t, (SELECT max(t) FROM p), TIMESTAMP '2023-01-01 00:00:00') AS tt FROM p),
g AS (SELECT CustomerId, {', '.join(f'{e} AS {n}' for n, e in amount_parts)},
        min(tt) AS date_min, max(tt) AS date_max, count(tt)::DOUBLE AS date_count,
        {whole_days('max(tt)', '(SELECT max(tt) FROM f)')}::DOUBLE AS days_since_last_transaction,
        {whole_days('min(tt)', 'max(tt)')} / count(tt) AS transaction_frequency_days
      FROM f GROUP BY CustomerId),
{mode_ctes}
SELECT CustomerId, {', '.join(_clip_sql(c) for c in PROFILE_NUMERIC[:7])}, date_min, date_max,
  {', '.join(_clip_sql(c) for c in PROFILE_NUMERIC[7:])},
  {', '.join(f'm_{c}.v AS most_common_{c}' for c in PAYMENT_CATEGORIES)}
FROM g {' '.join(f'LEFT JOIN m_{c} USING (CustomerId)' for c in PAYMENT_CATEGORIES)}"""


BUILD_CUSTOMER_PROFILE_SQL = profile_sql()

LABEL_BY_AMOUNT_QUANTILE_SQL = "WITH prof AS (" + BUILD_CUSTOMER_PROFILE_SQL + """)
SELECT CustomerId, amount_sum,
  CAST(CASE WHEN amount_sum > (SELECT quantile_cont(amount_sum, 0.75) FROM prof) THEN 1 ELSE 0 END AS INTEGER) AS is_high_risk
FROM prof"""
