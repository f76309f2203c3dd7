"""Encoded categories, clip bounds and clustering features against pandas and numpy."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskweave.plans import cleaning, customers, segmentation
from riskweave.sources.tables import read_merchant_payments


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_one_hot_categories(spark, folder):
    got = Counter((r.TransactionId, tuple(r.type_onehot), tuple(r.category_onehot)) for r in cleaning.one_hot_categories(spark, folder).collect())
    rows = read_merchant_payments(spark, folder).selectExpr(
        "TransactionId", "TransactionType", "MerchantCategory", "coalesce(TransactionDate < '2024-07-01', false) AS early").collect()
    kinds, shops = (sorted({r[c] for r in rows if r.early and r[c] is not None}) for c in (1, 2))
    assert got == Counter((r[0], tuple(int(k == r[1]) for k in kinds), tuple(int(s == r[2]) for s in shops)) for r in rows)


def test_winsorize_profile(spark, folder):
    profile = cleaning.customer_profile_unclipped(spark, folder)[0].toPandas()
    got = {r.column_name: r for r in cleaning.winsorize_profile(spark, folder).collect()}
    assert sorted(got, key=lambda c: got[c].position) == cleaning.PROFILE_NUMERIC
    for name, row in got.items():
        values = profile[name].dropna().to_numpy(dtype=float)
        low, high = np.percentile(values, [1, 99])
        assert (row.lower, row.upper) == pytest.approx((low, high), rel=1e-9, abs=1e-9)
        assert row.outside == ((values < row.lower) | (values > row.upper)).sum()
        assert row.outside_pct == pytest.approx(100 * row.outside / len(profile))


def test_cluster_features(spark, folder):
    made = customers.customer_features_of(spark, folder).select("CustomerId", "frequency", "monetary").toPandas()
    recency = customers.refresh_recency(spark, folder).select("CustomerId", "recency").toPandas()
    want = pd.merge(made, recency, on="CustomerId").set_index("CustomerId")
    q1, q3 = np.percentile(want.monetary, [25, 75])
    want["monetary"] = np.log1p(np.minimum(want.monetary, q3 + 1.5 * (q3 - q1)))
    spread = want.std(ddof=0)
    want = (want - want.mean()) / spread.where(spread > 0, 1)
    got = segmentation.cluster_features(spark, folder).toPandas().set_index("CustomerId")
    assert len(got) == len(want)
    for name in ("recency", "frequency", "monetary"):
        assert np.allclose(got[f"{name}_scaled"], want[name].reindex(got.index), rtol=1e-9, atol=1e-9)
