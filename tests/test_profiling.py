import math

import pandas as pd
import pytest
from riskweave.plans import profiling as jobs
from oracle import assert_same, duck

CASES = [
    (jobs.describe_numeric, jobs.DESCRIBE_NUMERIC_SQL),
    (jobs.cardinality, jobs.CARDINALITY_SQL),
    (jobs.value_counts, jobs.VALUE_COUNTS_SQL),
    (jobs.missing_report, jobs.MISSING_REPORT_SQL),
    (jobs.correlation_matrix, jobs.CORRELATION_MATRIX_SQL),
    (jobs.outlier_report, jobs.OUTLIER_REPORT_SQL),
    (jobs.daily_volume, jobs.DAILY_VOLUME_SQL),
    (jobs.hourly_volume, jobs.HOURLY_VOLUME_SQL),
    (jobs.class_distribution, jobs.CLASS_DISTRIBUTION_SQL),
    (jobs.activity_stats, jobs.ACTIVITY_STATS_SQL),
    (jobs.quality_check, jobs.QUALITY_CHECK_SQL),
    (jobs.dataset_summary, jobs.DATASET_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql, rel=1e-7)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    base = data_root + "/odd"
    assert_same(job(spark, base), base, sql, rel=1e-7)


def brute_histogram(values, bins=50):
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    counts = [0] * bins
    for x in values:
        placed = False
        for i in range(bins):
            upper = lo + (i + 1) * w
            if lo + i * w <= x < upper or (i == bins - 1 and x == hi):
                counts[i] += 1
                placed = True
                break
        assert placed
    return counts


def test_amount_histogram_matches_definition(spark, sf_mid):
    got = jobs.amount_histogram(spark, sf_mid).orderBy("bin").toPandas()
    amounts = duck(sf_mid, "SELECT Amount FROM payments WHERE Amount IS NOT NULL AND NOT isnan(Amount)")["Amount"].tolist()
    assert got["count"].tolist() == brute_histogram(amounts)
    assert got["bin"].tolist() == list(range(50))


def test_activity_histogram_sums_to_customers(spark, sf_mid):
    got = jobs.activity_histogram(spark, sf_mid).toPandas()
    n = duck(sf_mid, "SELECT count(DISTINCT CustomerId) AS n FROM payments")["n"][0]
    for scale in ("raw", "log"):
        part = got[got.scale == scale].sort_values("bin")
        assert part.customers.sum() == n and len(part) == 50
    counts = duck(sf_mid, "SELECT count(*) AS n FROM payments GROUP BY CustomerId")["n"].tolist()
    raw = got[got.scale == "raw"].sort_values("bin").customers.tolist()
    assert raw == brute_histogram([float(c) for c in counts])
    log = got[got.scale == "log"].sort_values("bin").customers.tolist()
    assert log == brute_histogram([math.log1p(c) for c in counts])


def test_filtered_histograms_keep_fenced_values(spark, sf_mid):
    got = jobs.filtered_histograms(spark, sf_mid).toPandas()
    pay = duck(sf_mid, "SELECT * FROM payments")
    for c in ["Amount", "Value", "PricingStrategy"]:
        x = pay[c].astype(float).dropna()
        q1, q3 = x.quantile(0.25), x.quantile(0.75)
        kept = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))].tolist()
        part = got[got.column_name == c].sort_values("bin")
        assert part["count"].tolist() == brute_histogram(kept)
        assert math.isclose(part["median"].iloc[0], x.median())
        assert math.isclose(part["mean"].iloc[0], x.mean(), rel_tol=1e-9)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    got = jobs.approx_amount_quantiles(spark, sf_mid).orderBy("p").toPandas()
    x = duck(sf_mid, "SELECT Amount FROM payments WHERE NOT isnan(Amount)")["Amount"].dropna()
    n = len(x)
    prev = -math.inf
    for p, v in zip(got.p, got.value):
        assert (x == v).any()
        assert (x < v).sum() <= (p + 0.001) * n and (x <= v).sum() >= (p - 0.001) * n
        assert v >= prev
        prev = v


def test_approx_cardinality_within_five_percent(spark, sf_mid):
    got = jobs.approx_cardinality(spark, sf_mid).toPandas().set_index("column_name")["estimate"]
    exact = jobs.cardinality(spark, sf_mid).toPandas().set_index("column_name")["distinct_count"]
    for c in got.index:
        assert abs(got[c] - exact[c]) <= 0.05 * exact[c]


def test_column_overview(spark, sf_mid):
    got = jobs.column_overview(spark, sf_mid).toPandas()
    assert len(got) == 16 + 6 + 3
    pay = got[got.table_name == "payments"].set_index("column_name")
    assert pay.loc["Amount", "non_null"] == duck(sf_mid, "SELECT count(*) n FROM payments WHERE NOT isnan(Amount)")["n"][0]
    assert pay.loc["CustomerId", "key_hint"] and pay.loc["TransactionStartTime", "time_hint"]
    assert pay.loc["Value", "amount_hint"] and not pay.loc["Value", "key_hint"]
    assert " | " in pay.loc["TransactionStartTime", "definition"]
    assert got[got.table_name != "payments"].definition.isna().all()
    assert pay.position.tolist() == list(range(16))
