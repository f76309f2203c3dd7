"""Edge cases of the operators on small frames built here (made-up rows, not real data)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskweave.functions.columns import round_cents, whole_days
from riskweave.operators import customers as cust
from riskweave.operators import metrics as met
from riskweave.operators import segments as seg
from riskweave.operators import transforms as tf


def test_recency_floors_elapsed_days(spark):
    # last payment at 23:00, snapshot 01:00 the next day: 0 whole days
    df = spark.createDataFrame([("c1", dt.datetime(2024, 3, 1, 23, 0)), ("c2", dt.datetime(2024, 3, 2, 1, 0))],
                               "CustomerId string, t timestamp")
    out = {r.CustomerId: r.recency for r in cust.customer_features(df.withColumn("amt", F.lit(1.0))).collect()}
    assert out == {"c1": 0, "c2": 0}
    neg = spark.range(1).select(whole_days(F.lit(dt.datetime(2024, 1, 2, 1)), F.lit(dt.datetime(2024, 1, 1, 2))).alias("d"))
    assert neg.first().d == -1


def test_single_negative_amount(spark):
    df = spark.createDataFrame([("c", dt.datetime(2024, 1, 1), -50.0)], "CustomerId string, t timestamp, amt double")
    a1 = cust.customer_features(df).first()
    assert a1.monetary == 0.0 and a1.std_amount == 0.0 and a1.total_amount == -50.0
    a2 = cust.rfm(df).first()
    assert a2.monetary == -50.0 and a2.recency == 1
    logs = tf.log_features(cust.rfm(df), ["monetary"]).first()
    assert logs.monetary_log is None


def test_quantiles_cap_and_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = tf.iqr_bounds(df, "x").first()
    assert (q.q1, q.q3) == (1.75, 4.75)
    assert df.select(F.median("x")).first()[0] == 2.5
    capped = [r.x_capped for r in tf.cap_upper_iqr(df, "x").orderBy(F.asc_nulls_last("x")).collect()]
    assert capped == [1.0, 2.0, 3.0, 9.25, None]
    scaled, model = tf.standardize(df, ["x"])
    assert math.isclose(model._state()["x"]["std"], 3.5355339059327378)
    assert scaled.where(F.col("x").isNull()).count() == 1


def test_mode_ties_and_unknown_fill(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "c string")
    _, model = tf.impute_mode(df, ["c"])
    assert model._state()["c"] == "a"
    filled, report = tf.impute_by_type(df, ["c"], [], [])
    assert sorted(r.c for r in filled.collect()) == ["Unknown"] * 3 + ["a", "a", "b", "b"]
    assert report.first().rule == "unknown"


def test_one_hot_unseen_value_gives_zeros(spark):
    fit = spark.createDataFrame([("a",), ("b",)], "c string")
    model = tf.CategoryEncoder(inputCols=["c"], as_array=True).fit(fit)
    new = spark.createDataFrame([("z",), ("b",), (None,)], "c string")
    got = [r.c_onehot for r in model.transform(new).collect()]
    assert got == [[0, 0], [0, 1], [0, 0]]


def test_cent_rounding_halves_to_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.665,), (2.675,)], "x double")
    assert [r.r for r in df.select(round_cents("x").alias("r")).collect()] == [0.12, 1.01, 2.66, 2.68]


def scored(spark, labels, scores, preds=None):
    preds = preds or [1 if s > 0.5 else 0 for s in scores]
    return spark.createDataFrame(list(zip(labels, preds, [float(s) for s in scores])),
                                 "label int, prediction int, score double")


def test_auc_and_average_precision_small(spark):
    df = scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert met.roc_auc(df).first().roc_auc == 0.75
    assert round(met.average_precision(df).first().average_precision, 4) == 0.8333


def test_single_class_metrics(spark):
    df = scored(spark, [0, 0, 0], [0.1, 0.2, 0.3], [0, 0, 0])
    m = met.binary_metrics(df).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == (1.0, 0.0, 0.0, 0.0)
    assert met.roc_auc(df).first().roc_auc == 0.5
    cm = met.confusion_matrix(df).first()
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (3, 0, 0, 0)


def test_probability_exactly_half_is_not_flagged(spark):
    df = scored(spark, [1], [0.5])
    assert df.first().prediction == 0


def test_auc_swap_law_and_brute_force(spark):
    import random
    rng = random.Random(7)
    labels = [rng.randint(0, 1) for _ in range(300)]
    scores = [round(rng.random(), 2) for _ in range(300)]
    auc = met.roc_auc(scored(spark, labels, scores)).first().roc_auc
    flipped = met.roc_auc(scored(spark, labels, [1 - s for s in scores])).first().roc_auc
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(auc, brute) and math.isclose(flipped, 1 - brute)


def test_roc_curve_thinning(spark):
    df = scored(spark, [1, 1, 0, 1, 0, 0], [0.9, 0.8, 0.7, 0.6, 0.5, 0.4])
    pts = met.roc_curve(df).orderBy("point").collect()
    assert pts[0].threshold == math.inf and pts[0].fpr == 0 and pts[0].tpr == 0
    coords = [(p.fpr, p.tpr) for p in pts]
    # (0.9 -> 0.8) is on the straight segment from the first point, so 0.9 stays (first), 0.8 stays (turn)
    assert coords[-1] == (1.0, 1.0)
    for a, b, c in zip(coords, coords[1:], coords[2:]):
        assert (b[0] - a[0], b[1] - a[1]) != (c[0] - b[0], c[1] - b[1]) or a == coords[0]


def test_pr_curve_end_point(spark):
    df = scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    pts = met.pr_curve(df).orderBy("point").collect()
    assert pts[-1].threshold is None and pts[-1].precision == 1.0 and pts[-1].recall == 0.0
    assert [p.threshold for p in pts[:-1]] == [0.1, 0.35, 0.4, 0.8]


def test_mann_whitney_known_values(spark):
    high = [1, 2, 2, 5]
    low = [2, 3, 6, 7, 8]
    rows = [(1, float(v), 0.0, 0.0) for v in high] + [(0, float(v), 0.0, 0.0) for v in low]
    df = spark.createDataFrame(rows, "is_high_risk int, recency double, frequency double, monetary double")
    r = seg.mann_whitney(df, metrics=["recency"]).first()
    assert r.u == 3.0 and round(r.z, 4) == 1.6194 and round(r.p_value, 4) == 0.1054 and not r.significant


def test_rebalance_only_above_share(spark):
    def frame(flagged, total):
        rows = [(f"c{i}", 2 if i < flagged else 0, float(i + 1), float(total - i), 1 if i < flagged else 0)
                for i in range(total)]
        return spark.createDataFrame(rows, "CustomerId string, cluster int, recency double, frequency double, "
                                           "is_high_risk int")

    same, rep = seg.rebalance_label(frame(60, 100))
    assert same.where("is_high_risk = 1").count() == 60 and not rep.first().rebalanced
    changed, rep = seg.rebalance_label(frame(61, 100))
    assert rep.first().rebalanced and changed.where("is_high_risk = 1").count() < 61
    assert changed.where("cluster <> 2 AND is_high_risk = 1").count() == 0
