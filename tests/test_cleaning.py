import pytest
from pyspark.sql import functions as F

from riskweave.operators import training as trn
from riskweave.plans import cleaning as jobs
from oracle import assert_same, duck

CASES = [
    (jobs.coerce_payment_types, jobs.COERCE_PAYMENT_TYPES_SQL),
    (jobs.transaction_time_parts, jobs.TRANSACTION_TIME_PARTS_SQL),
    (jobs.log_amount_features, jobs.LOG_AMOUNT_FEATURES_SQL),
    (jobs.iqr_filter_amounts, jobs.IQR_FILTER_AMOUNTS_SQL),
    (jobs.impute_median_amounts, jobs.IMPUTE_MEDIAN_AMOUNTS_SQL),
    (jobs.impute_mode_categories, jobs.IMPUTE_MODE_CATEGORIES_SQL),
    (jobs.impute_by_type, jobs.IMPUTE_BY_TYPE_SQL),
    (jobs.cap_monetary_iqr, jobs.CAP_MONETARY_IQR_SQL),
    (jobs.standardize_rfm, jobs.STANDARDIZE_RFM_SQL),
    (jobs.ingest_payments, jobs.INGEST_PAYMENTS_SQL),
    (jobs.build_customer_profile, jobs.BUILD_CUSTOMER_PROFILE_SQL),
    (jobs.label_by_amount_quantile, jobs.LABEL_BY_AMOUNT_QUANTILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql, rel=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    base = data_root + "/odd"
    assert_same(job(spark, base), base, sql, rel=1e-9)


def test_new_models_score_after_ingestion(spark, sf_small):
    jobs.ingest_payments(spark, sf_small)
    rows = spark.range(60).selectExpr("id as CustomerId", "cast(id % 2 as int) as is_high_risk", "double(id % 2 * 3 + id % 5) as a")
    model = trn.fit_preset(rows, ["a"], "is_high_risk", "logistic_regression")
    assert trn.score(model, rows).distinct().count() == 60
