"""Laws of the end-to-end proxy-label recipes on the smallest tables."""

import pytest
from pyspark.sql import functions as F

from riskweave.plans import segmentation as seg


@pytest.mark.parametrize("job", [seg.proxy_target_capped, seg.proxy_target_raw, seg.proxy_target_log,
                                 seg.proxy_target_merchant], ids=lambda j: j.__name__)
def test_labels_come_from_one_segment(spark, sf_small, job):
    out = job(spark, sf_small).toPandas()
    assert out.CustomerId.is_unique
    assert sorted(out.cluster.unique()) == [0, 1, 2]
    flagged = out[out.is_high_risk == 1]
    assert len(flagged) > 0 and flagged.cluster.nunique() == 1
    assert set(out.is_high_risk.unique()) <= {0, 1}


def test_raw_recipe_flags_highest_mean_recency(spark, sf_small):
    out = seg.proxy_target_raw(spark, sf_small).toPandas()
    means = out.groupby("cluster").recency.mean()
    top = means[means == means.max()].index.min()
    assert set(out[out.is_high_risk == 1].cluster) == {top}
    assert (out[out.cluster == top].is_high_risk == 1).all()
