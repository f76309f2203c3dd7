import pytest

from riskweave.operators import training as trn
from riskweave.plans import modelling, refresh
from riskweave.plans.cleaning import build_customer_profile
from riskweave.sources.files import save_model
from riskweave.sources.published import expired_versions, publish, read_published
from riskweave.sources.tables import read_payments


def test_readers_find_whole_versions_and_keep_what_they_opened(spark, tmp_path):
    place = str(tmp_path / "place")

    def written(run, n):
        paths = {name: f"{tmp_path}/{run}/{name}" for name in ("a", "b")}
        for path in paths.values():
            spark.range(n).write.parquet(path)
        return paths

    with pytest.raises(FileNotFoundError):
        read_published(spark, place)
    first = publish(spark, place, written("one", 3))
    opened = read_published(spark, place)
    with pytest.raises(Exception):
        publish(spark, place, {"a": f"{tmp_path}/one/a", "b": f"{tmp_path}/missing"})
    assert {n: t.count() for n, t in read_published(spark, place).items()} == {"a": 3, "b": 3}
    publish(spark, place, written("two", 5))
    assert {n: t.count() for n, t in read_published(spark, place).items()} == {"a": 5, "b": 5}
    assert {n: t.count() for n, t in opened.items()} == {"a": 3, "b": 3}
    assert expired_versions(spark, place).count() == 0
    assert {(r.version, r.table_name) for r in expired_versions(spark, place, 0).collect()} == {(first, "a"), (first, "b")}


def test_refresh_publishes_six_tables_of_the_same_payments(spark, sf_small, monkeypatch):
    profile = build_customer_profile(spark, sf_small).withColumn(modelling.LABEL, (modelling.F.col("amount_mean") > 3000).cast("int"))
    save_model(trn.fit_preset(profile, modelling.PROXY_FEATURES, modelling.LABEL, "logistic_regression", balanced=False),
               modelling.proxy_model_path(spark, sf_small))
    rows = {r.table_name: r for r in refresh.nightly_refresh(spark, sf_small).collect()}
    payments = read_payments(spark, sf_small)
    customers = payments.select("CustomerId").distinct().count()
    assert rows["clean_payments"].rows + rows["quarantined_payments"].rows == payments.count()
    for name in ("customer_features", "processed_data", "target_variable", "customer_scores"):
        assert rows[name].rows == rows[name].customers == customers
    assert len(rows) == 6

    monkeypatch.setattr(refresh, "proxy_target_capped", lambda *_: 1 / 0)
    found = {n: refresh.table_path_of(t) for n, t in read_published(spark, refresh.refreshed_place(spark, sf_small)).items()}
    with pytest.raises(ZeroDivisionError):
        refresh.nightly_refresh(spark, sf_small)
    assert found == {n: refresh.table_path_of(t) for n, t in read_published(spark, refresh.refreshed_place(spark, sf_small)).items()}
