import pytest

from riskweave.plans import customers as jobs
from oracle import assert_same

CASES = [
    (jobs.rfm_net, jobs.RFM_NET_SQL),
    (jobs.refresh_recency, jobs.REFRESH_RECENCY_SQL),
    (jobs.amount_stats, jobs.AMOUNT_STATS_SQL),
    (jobs.date_stats, jobs.DATE_STATS_SQL),
    (jobs.most_common_categories, jobs.MOST_COMMON_CATEGORIES_SQL),
    (jobs.customer_summary, jobs.CUSTOMER_SUMMARY_SQL),
    (jobs.transaction_counts, jobs.TRANSACTION_COUNTS_SQL),
    (jobs.top_customers, jobs.TOP_CUSTOMERS_SQL),
    (jobs.customer_rfm_monthly, jobs.CUSTOMER_RFM_MONTHLY_SQL),
    (jobs.customer_behaviour_features, jobs.CUSTOMER_BEHAVIOUR_FEATURES_SQL),
    (jobs.build_customer_features, jobs.BUILD_CUSTOMER_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[-2:-1], ids=[c[0].__name__ for c in CASES[:4] + CASES[-2:-1]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    base = data_root + "/odd"
    assert_same(job(spark, base), base, sql)
