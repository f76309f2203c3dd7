"""Default model of requests against a plain Newton solution, and its backtest against all pairs."""

import numpy as np
import pandas as pd
import pytest

from riskweave.operators.requests import REQUEST_FIELDS
from riskweave.plans import outcomes
from riskweave.plans.scoring import validate_requests


def known(reports, before=None):
    reports = reports[reports.reported_at < before] if before else reports
    last = reports.sort_values(["reported_at", "report_id"]).drop_duplicates("request_id", keep="last")
    return last.set_index("request_id").defaulted


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    requests = validate_requests(spark, sf_mid).where("valid").toPandas().drop_duplicates("request_id").set_index("request_id")
    reports = spark.read.parquet(f"{sf_mid}/request_outcomes.parquet").toPandas()
    scores = outcomes.score_requests_with_model(spark, sf_mid).toPandas().set_index("request_id")
    return requests, reports, scores


def test_scores_are_those_of_the_penalised_minimum(tables):
    requests, reports, scores = tables
    assert set(scores.index) == set(requests.index) and scores.index.is_unique
    y = known(reports, outcomes.SINCE).dropna()
    y = y[y.index.isin(requests.index)]
    x = requests[REQUEST_FIELDS].astype(float)
    train = x.loc[y.index]
    x = np.c_[((x - train.mean()) / train.std(ddof=0)).fillna(0.0), np.ones(len(x))]
    rows = requests.index.get_indexer(y.index)
    b, penalty = np.zeros(13), np.diag([1.0] * 12 + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[rows] @ b))
        b -= np.linalg.solve((x[rows].T * (p * (1 - p))) @ x[rows] + penalty, x[rows].T @ (p - y.to_numpy(float)) + penalty @ b)
    want = pd.Series(1 / (1 + np.exp(-x @ b)), requests.index)
    assert (scores.risk_probability - want).abs().max() < 1e-4
    assert ((scores.risk_probability > 0.5) == (scores.risk_label == 1)).all()


def test_backtest_counts_later_outcomes(spark, sf_mid, tables):
    requests, reports, scores = tables
    later = scores[scores.received_at >= outcomes.SINCE].join(known(reports).rename("y"))
    months = later.received_at.dt.to_period("M").dt.start_time.dt.date
    got = {r.month: r for r in outcomes.backtest_request_scores(spark, sf_mid).collect()}
    assert set(got) == set(months)
    for month, rows in later.groupby(months):
        row, decided = got[month], rows.dropna(subset="y")
        assert (row.requests, row.decided, row.defaults) == (len(rows), len(decided), decided.y.sum())
        if not len(decided):
            assert row.default_rate is None and row.mean_probability is None and row.roc_auc is None
            continue
        bad, good = (decided.risk_probability[decided.y == k].to_numpy() for k in (1, 0))
        gap = bad[:, None] - good
        assert row.roc_auc == pytest.approx(((gap > 0) + (gap == 0) / 2).mean() if gap.size else 0.5)
        assert row.mean_probability == pytest.approx(decided.risk_probability.mean())


def test_latest_report_counts_and_one_class_is_refused(spark):
    # reports and requests made up for the test
    reports = spark.sql("""SELECT * FROM VALUES (1L, 7L, TIMESTAMP '2024-03-01', NULL), (2L, 7L, TIMESTAMP '2024-04-01', 1L),
        (3L, 7L, TIMESTAMP '2024-04-01', 0L), (4L, 8L, TIMESTAMP '2024-09-01', 1L) AS t(report_id, request_id, reported_at, defaulted)""")
    assert {tuple(r) for r in outcomes.latest_outcomes(reports).collect()} == {(7, 0), (8, 1)}
    early = outcomes.latest_outcomes(reports, outcomes.SINCE)
    assert [tuple(r) for r in early.collect()] == [(7, 0)]
    requests = spark.createDataFrame([(7, *[1.0] * 12)], "request_id long, " + ", ".join(f"{f} double" for f in REQUEST_FIELDS))
    with pytest.raises(ValueError, match="with and without default"):
        outcomes.fit_default_model(requests, early)
