"""Laws of splitting, weighting, fitting, clustering and validation on frames built here
(made-up rows, not real data)."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskweave.operators import requests as req
from riskweave.operators import training as trn


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(42)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] + 0.5 * rng.normal(size=200) > 0.6).astype(int)
    rows = [(f"CustomerId_{i}", float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "CustomerId string, f1 double, f2 double, f3 double, is_high_risk int")


def test_split_sizes_shares_and_partition_invariance(labelled):
    split = trn.stratified_split(labelled)
    n = labelled.count()
    test = split.where("split = 'test'")
    assert test.count() == math.ceil(0.2 * n)
    for c, size in [(r.is_high_risk, r["count"]) for r in labelled.groupBy("is_high_risk").count().collect()]:
        assert abs(test.where(F.col("is_high_risk") == c).count() - 0.2 * size) < 1
    again = trn.stratified_split(labelled.repartition(7))
    a = {r.CustomerId for r in test.collect()}
    b = {r.CustomerId for r in again.where("split = 'test'").collect()}
    assert a == b
    other_seed = {r.CustomerId for r in trn.stratified_split(labelled, seed=7).where("split = 'test'").collect()}
    assert other_seed != a


def test_folds_balanced_within_class(labelled):
    folds = trn.stratified_folds(labelled, folds=3)
    for c in (0, 1):
        sizes = [r["count"] for r in folds.where(F.col("is_high_risk") == c).groupBy("fold").count().collect()]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_class_weights_balance(labelled):
    w = trn.class_weights(labelled).collect()
    n = labelled.count()
    for r in w:
        assert math.isclose(r["count"] * r.weight, n / len(w))


def _objective(beta, b0, x, y, w, C):
    z = x @ beta + b0
    loss = np.sum(w * (np.logaddexp(0, z) - y * z))
    return loss + beta @ beta / (2 * C)


def test_logistic_regression_reaches_penalised_minimum(labelled):
    model = trn.fit_preset(labelled, ["f1", "f2", "f3"], "is_high_risk", "logistic_regression")
    lr = model.stages[-1]
    pdf = labelled.toPandas()
    x = pdf[["f1", "f2", "f3"]].to_numpy()
    y = pdf.is_high_risk.to_numpy()
    n, counts = len(y), np.bincount(y)
    w = n / (2 * counts[y])
    beta, b0 = np.zeros(3), 0.0
    for _ in range(50):  # Newton steps on the same objective
        z = x @ beta + b0
        p = 1 / (1 + np.exp(-z))
        g = np.r_[x.T @ (w * (p - y)) + beta, np.sum(w * (p - y))]
        h = np.zeros((4, 4))
        xa = np.c_[x, np.ones(n)]
        h = xa.T @ (xa * (w * p * (1 - p))[:, None]) + np.diag([1, 1, 1, 0])
        step = np.linalg.solve(h, g)
        beta, b0 = beta - step[:3], b0 - step[3]
    best = _objective(beta, b0, x, y, w, 1.0)
    got = _objective(np.array(lr.coefficients.toArray()), lr.intercept, x, y, w, 1.0)
    assert got <= best * (1 + 1e-4)
    scored = trn.score(model, labelled, keep=["is_high_risk"])
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_random_points_distinct_and_seeded():
    grid = trn.PRESETS["random_forest"].grid
    a, b = trn.random_points(grid, 10, 42), trn.random_points(grid, 10, 42)
    assert a == b and len({json.dumps(p, sort_keys=True) for p in a}) == 10
    assert all(p in trn.grid_points(grid) for p in a)
    assert len(trn.grid_points(grid)) == 540


def test_leaderboard_and_best_model(spark):
    runs = spark.createDataFrame([(1, "m1", "grid", 0.5, 0.5, 0.5, 0.5, 0.7), (2, "m2", "grid", None, 0.1, 0.1, 0.1, 0.7),
                                  (3, "m3", "grid", 0.9, 0.9, 0.9, 0.9, None)],
                                 "run_order long, model string, search string, accuracy double, precision double, "
                                 "recall double, f1 double, roc_auc double")
    board = trn.leaderboard(runs).orderBy("rank").collect()
    assert [r.model for r in board] == ["m1", "m2", "m3"] and board[1].accuracy == 0.0
    assert trn.best_model(runs).first().model == "m1"
    with pytest.raises(ValueError):
        trn.best_model(runs.where("model = 'm3'"), "roc_auc")


# made-up request bodies covering every validation rule
REQUESTS = [
    (1, '{"amount_count": 4, "amount_sum": 10.5, "amount_mean": 2.6, "amount_std": 1, "amount_min": 1, "amount_max": 4, '
        '"amount_median": 2, "most_common_CurrencyCode": 1, "most_common_ProviderId": 3.0, "most_common_ProductId": "7", '
        '"most_common_ProductCategory": 2, "most_common_ChannelId": 1, "note": "ignored"}', []),
    (2, '{"amount_count": "30.0", "amount_sum": " 5 ", "amount_mean": "n/a", "amount_std": "", "amount_min": "12,5", '
        '"amount_max": true, "amount_median": null, "most_common_CurrencyCode": 1.5, "most_common_ProviderId": "3.0", '
        '"most_common_ProductId": false, "most_common_ProductCategory": "x"}',
     ["amount_mean:type", "amount_std:type", "amount_min:type", "amount_max:type", "amount_median:missing",
      "most_common_CurrencyCode:type", "most_common_ProviderId:type", "most_common_ProductId:type",
      "most_common_ProductCategory:type", "most_common_ChannelId:missing"]),
    (3, '{"amount_count": 4, "amount_sum": 1', ["payload:invalid"]),
    (4, None, ["payload:invalid"]),
    (5, '[1, 2]', ["payload:invalid"]),
]


def test_request_validation_rules(spark):
    import datetime as dt
    df = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), p) for i, p, _ in REQUESTS],
                               "request_id bigint, received_at timestamp, payload string")
    got = {r.request_id: r for r in req.validate_requests(df).collect()}
    for i, _, errors in REQUESTS:
        assert got[i].errors == errors, (i, got[i].errors)
        assert got[i].valid == (not errors)
    assert got[1].most_common_ProviderId == 3 and got[1].most_common_ProductId == 7 and got[1].amount_count == 4.0
    assert got[2].amount_count == 30.0 and got[2].amount_sum == 5.0 and got[2].amount_mean is None
    assert got[3].amount_count is None


def test_unknown_fields_and_boundless_numbers(spark):
    # made-up request bodies: an unknown field sent twice, and numbers too large for a double
    body = {f: 1 for f in req.REQUEST_FIELDS}
    fine = json.dumps(body)[:-1] + ', "note": "a", "note": "b"}'
    text, number = (json.dumps({**body, "amount_sum": 0}).replace('"amount_sum": 0', f'"amount_sum": {v}') for v in ('"1e999"', "1e999"))
    rows = [(i, p) for i, p in enumerate([fine, text, number])]
    got = {r.request_id: r for r in req.validate_requests(spark.createDataFrame(rows, "request_id long, payload string"),
                                                          keep=["request_id"]).collect()}
    assert got[0].valid and got[0].amount_sum == 1
    assert got[1].errors == got[2].errors == ["amount_sum:type"] and got[1].amount_sum is got[2].amount_sum is None


def test_rows_of_a_fold_are_prepared_once_for_all_points(spark, monkeypatch):
    fits, fit = [], trn.MedianImputer._fit
    monkeypatch.setattr(trn.MedianImputer, "_fit", lambda self, df: fits.append(1) or fit(self, df))
    rows = spark.range(90).selectExpr("id as CustomerId", "cast(id % 2 as int) as is_high_risk", "double(id % 2 * 3 + id % 5) as a")
    points = [{"n_estimators": 1}, {"n_estimators": 2}]
    results, best, _ = trn.cross_validate(rows, ["a"], "is_high_risk", "random_forest", points, folds=2)
    assert best in points and all(0 <= r.mean_cv_roc_auc <= 1 for r in results.collect())
    assert len(fits) == 2 + 1  # one a fold, and one for the model fitted on all rows
