import json

import numpy as np
import pytest

from riskweave.operators.requests import REQUEST_FIELDS, field_drift, validate_requests
from riskweave.plans.scoring import request_field_drift, validate_requests as stored_requests
from riskweave.session import use_utc


def distance(new, old):
    if not len(new) or not len(old):
        return None
    at = np.union1d(new, old)
    return max(abs(np.searchsorted(np.sort(new), at, "right") / len(new) - np.searchsorted(np.sort(old), at, "right") / len(old)))


def test_drift_is_the_largest_gap_of_the_distributions(spark, sf_small):
    got = {(r.month, r.field): r for r in request_field_drift(spark, sf_small).collect()}
    requests = stored_requests(spark, sf_small).toPandas().drop_duplicates("request_id")
    requests = requests[requests.errors.map(lambda e: "payload:invalid" not in e)]
    late = requests.received_at >= "2024-09-01"
    months = requests.received_at.dt.to_period("M").dt.start_time.dt.date
    assert len(got) == 12 * months[late].nunique()
    for (month, field), row in got.items():
        new = requests[late & (months == month)]
        assert (row.requests, row.errors) == (len(new), new[field].isna().sum())
        assert row.ks_distance == pytest.approx(distance(new[field].dropna().astype(float), requests[~late][field].dropna().astype(float)))


def test_sides_without_values_have_no_distance(spark):
    use_utc(spark)
    # request bodies made up for the test
    body = dict.fromkeys(REQUEST_FIELDS, 1)
    rows = [(1, "2024-08-31 23:59:59", json.dumps(body | {"amount_sum": "n/a"})), (2, "2024-09-01 00:00:00", json.dumps(body | {"amount_min": None})),
            (3, "2024-09-02 00:00:00", "[]"), (4, "2024-09-03 00:00:00", None)]
    requests = spark.createDataFrame(rows, "request_id long, received_at string, payload string")
    requests = requests.withColumn("received_at", requests.received_at.cast("timestamp"))
    got = {r.field: r for r in field_drift(validate_requests(requests), "2024-09-01 00:00:00").collect()}
    assert len(got) == 12 and all(r.requests == 1 for r in got.values())
    assert got["amount_sum"].ks_distance is None and got["amount_min"].ks_distance is None
    assert got["amount_min"].errors == 1 and got["amount_max"].ks_distance == 0
    assert field_drift(validate_requests(requests.limit(0)), "2024-09-01 00:00:00").count() == 0
