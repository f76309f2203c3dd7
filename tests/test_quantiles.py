"""Quantiles of groups from running counts against numpy."""

import random

import numpy as np
from pyspark.sql import functions as F

from riskweave.functions.stats import exact_quantiles, group_quantiles
from riskweave.operators.customers import amount_stats
from riskweave.plans.customers import payments


def test_group_quantiles_equal_numpy(spark):
    pick, rows = random.Random(2), []
    for group, size in (("a", 1), ("b", 2), ("c", 997), (None, 40), ("only nulls", 0)):
        rows += [(group, 1, round(pick.gauss(0, 5), pick.choice([0, 2]))) for _ in range(size)] + [(group, 1, None)]
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r.q for r in group_quantiles(spark.createDataFrame(rows, "g string, k int, v double"), ["g", "k"], "v", probs).collect()}
    assert set(got) == {"a", "b", "c", None}
    for group, found in got.items():
        np.testing.assert_allclose(found, np.quantile([v for g, _, v in rows if g == group and v is not None], probs), rtol=1e-12)


def test_medians_of_large_customers_equal_those_of_small_ones(spark, sf_small, data_root):
    for folder in (sf_small, data_root + "/odd"):
        tx = payments(spark, folder).select("CustomerId", "amt")
        tx = tx.unionByName(tx.limit(50).withColumn("CustomerId", F.lit(None).cast("string"))).persist()
        plain = {r.CustomerId: r.m for r in tx.groupBy("CustomerId").agg(F.median("amt").alias("m")).collect()}
        for large in (0, 5, 1_000_000):
            got = {r.CustomerId: r.amount_median for r in amount_stats(tx, large=large).collect()}
            assert got.keys() == plain.keys()
            assert all(got[k] == m or abs(got[k] - m) <= 0.005 + 1e-9 for k, m in plain.items())
        tx.unpersist()


def test_quantiles_of_columns_equal_numpy(spark):
    rows = spark.range(60_000).select(F.randn(3).alias("a"), F.when(F.col("id") % 3 > 0, F.floor(F.rand(4) * 5)).alias("b"),
                                      F.lit(float("nan")).alias("c")).persist()
    probs = [0.0, 0.01, 0.5, 0.75, 1.0]
    got, data = exact_quantiles(rows, ["a", "b", "c"], probs), rows.toPandas()
    for name in ("a", "b"):
        np.testing.assert_allclose(got[name], np.quantile(data[name].dropna(), probs), rtol=1e-12)
    assert got["c"] == [None] * len(probs)
    # a sketch as rough as this one is still exact
    assert exact_quantiles(rows, ["a", "b", "c"], probs, accuracy=3) == got
    rows.unpersist()
