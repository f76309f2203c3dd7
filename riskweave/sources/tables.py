"""Declared schemas and readers for the raw feeds of the credit-risk workload.

Reading with a declared schema (never an inferred one) keeps column types stable across
files and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("BatchId", T.StringType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("SubscriptionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.LongType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.LongType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.LongType()),
    T.StructField("FraudResult", T.LongType()),
])

MERCHANT_PAYMENTS_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("TransactionDate", T.TimestampType()),
    T.StructField("TransactionAmount", T.DoubleType()),
    T.StructField("TransactionType", T.StringType()),
    T.StructField("MerchantCategory", T.StringType()),
])

RISK_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

REQUEST_OUTCOMES_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("defaulted", T.LongType()),
])

VARIABLE_DEFINITIONS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("definition", T.StringType()),
])

SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "merchant_payments": MERCHANT_PAYMENTS_SCHEMA,
    "risk_requests": RISK_REQUESTS_SCHEMA,
    "request_outcomes": REQUEST_OUTCOMES_SCHEMA,
    "variable_definitions": VARIABLE_DEFINITIONS_SCHEMA,
}

# Column groups of the payments export.
PAYMENT_NUMERIC = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]
PAYMENT_TEXT = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode",
                "ProviderId", "ProductId", "ProductCategory", "ChannelId", "TransactionStartTime"]
PAYMENT_CATEGORIES = ["CurrencyCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId"]
PAYMENT_IDS = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw feed under `base_dir`, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payments")


def read_merchant_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "merchant_payments")


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "risk_requests")


def read_definitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "variable_definitions")
