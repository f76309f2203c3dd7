"""The nightly rebuild of all tables from the day's payments, published together."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir, run_dir, table_tag
from ..sources.files import write_table
from ..sources.published import publish, read_published
from ..sources.tables import table_path
from .cleaning import build_customer_profile, sorted_out_payments
from .customers import build_customer_features
from .modelling import score_customers
from .segmentation import proxy_target_capped


def refreshed_place(spark: SparkSession, base_dir: str) -> str:
    """Where readers find the tables made from the payments at this place; the same in every run."""
    return output_dir(spark, "published", table_tag(spark, table_path(base_dir, "payments"), state_too=False))


def table_path_of(frame: DataFrame) -> str:
    """The folder that a frame read from one written table comes from."""
    return unquote(frame.inputFiles()[0]).rsplit("/", 1)[0]


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild cleaned and quarantined payments, customer features, profile, risk label and scores, and publish
    them together. Returns the rows and customers of each published table.

    A run that fails, or whose payments are replaced meanwhile, publishes nothing."""
    source = table_path(base_dir, "payments")
    before = table_tag(spark, source)
    clean, quarantined = sorted_out_payments(spark, base_dir)
    profile = build_customer_profile(spark, base_dir)
    scores = run_dir(spark, "nightly_refresh") + "/customer_scores"
    write_table(score_customers(spark, base_dir, profile), scores)
    tables = {
        "clean_payments": clean, "quarantined_payments": quarantined,
        "customer_features": build_customer_features(spark, base_dir), "processed_data": profile,
        "target_variable": proxy_target_capped(spark, base_dir), "customer_scores": spark.read.parquet(scores)}
    if table_tag(spark, source) != before:
        raise RuntimeError(f"{source} changed during the run; nothing was published")
    place = refreshed_place(spark, base_dir)
    version = publish(spark, place, {name: table_path_of(frame) for name, frame in tables.items()})
    counts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.count_distinct("CustomerId").alias("customers"))
              for name, t in read_published(spark, place, version).items()]
    return reduce(DataFrame.unionAll, counts)
