from pyspark.sql import functions as F

from riskweave.operators import training as trn
from riskweave.plans import modelling
from riskweave.plans.cleaning import build_customer_profile
from riskweave.sources.files import save_model
from riskweave.sources.tables import read_payments


def test_every_customer_is_scored_by_the_saved_model(spark, sf_small, monkeypatch):
    profile = build_customer_profile(spark, sf_small).withColumn(modelling.LABEL, (F.col("amount_mean") > 3000).cast("int"))
    model = trn.fit_preset(profile, modelling.PROXY_FEATURES, modelling.LABEL, "logistic_regression", balanced=False)
    save_model(model, modelling.proxy_model_path(spark, sf_small))
    monkeypatch.setattr(modelling, "train_proxy_models", None)  # a saved model is never trained again
    rows = modelling.score_customers(spark, sf_small).collect()
    customers = {r[0] for r in read_payments(spark, sf_small).select("CustomerId").distinct().collect()}
    assert len(rows) == len(customers) and {r.CustomerId for r in rows} == customers
    assert all(0 <= r.risk_probability <= 1 and r.risk_label == (r.risk_probability > 0.5) for r in rows)
    assert sorted(rows) == sorted(modelling.score_customers(spark, sf_small).collect())


def test_the_profile_is_built_once_when_there_is_no_model(spark, sf_small, tmp_path, monkeypatch):
    profile = build_customer_profile(spark, sf_small).withColumn(modelling.LABEL, (F.col("amount_mean") > 3000).cast("int"))
    path, built = str(tmp_path / "model"), []

    def train(_spark, _base_dir, given=None):
        data = given or modelling.build_customer_profile(spark, sf_small)
        data = data.withColumn(modelling.LABEL, (F.col("amount_mean") > 3000).cast("int"))
        save_model(trn.fit_preset(data, modelling.PROXY_FEATURES, modelling.LABEL, "logistic_regression", balanced=False), path)

    monkeypatch.setattr(modelling, "proxy_model_path", lambda *_: path)
    monkeypatch.setattr(modelling, "train_proxy_models", train)
    monkeypatch.setattr(modelling, "build_customer_profile", lambda *_: built.append(1) or profile)
    assert modelling.score_customers(spark, sf_small).count() == profile.count()
    assert len(built) == 1
