"""The race of grid points against a cross-validation of all of them (customers made up for the test)."""

import random

from riskweave.operators import training as trn

FEATURES = ["a", "b", "c"]


def test_the_winner_of_the_race_is_about_as_good_as_the_best_point(spark):
    pick = random.Random(3)
    rows = []
    for i in range(400):
        a, b, c = (pick.gauss(0, 1) for _ in range(3))
        rows.append((f"c{i}", a, b, None if i % 20 == 0 else c, int(a * b + 0.4 * c + pick.gauss(0, 0.4) > 0.3)))
    train = spark.createDataFrame(rows, "CustomerId string, a double, b double, c double, label int").coalesce(1)
    points = trn.grid_points({"n_estimators": [20, 40], "max_depth": [1, 3, 6], "min_samples_leaf": [1, 40]})
    last = trn.race(train, FEATURES, "label", "random_forest", points, finalists=2, keep=0.4, least_rows=60)
    assert len(last) == 2 and all(p in points for p in last)
    scores = {tuple(sorted(r.params.items())): r.mean_cv_roc_auc
              for r in trn.cross_validate(train, FEATURES, "label", "random_forest", points)[0].collect()}
    found = [scores[tuple(sorted((k, str(v)) for k, v in p.items()))] for p in last]
    assert max(found) >= max(scores.values()) - 0.01
    assert trn.race(train, FEATURES, "label", "random_forest", points, finalists=2, keep=0.4, least_rows=60) == last


def test_few_points_need_no_race(spark):
    points = [{"C": 1}, {"C": 10}]
    assert trn.race(None, FEATURES, "label", "logistic_regression", points) == points
    assert trn.race(None, FEATURES, "label", "logistic_regression", []) == []
