"""Frames and models outlive later calls; exports and odd requests keep every value."""

import json
import shutil

import pytest
from pyspark.sql import functions as F

from riskweave.functions.columns import parse_event_time
from riskweave.functions.stats import exact_quantiles
from riskweave.operators import requests as req
from riskweave.operators import segments as seg
from riskweave.operators import training as trn
from riskweave.plans import cleaning, modelling
from riskweave.sources.files import read_exact_csv, write_exact_csv
from riskweave.streaming import score_stream


def test_earlier_results_stay_readable(spark, sf_small):
    first = cleaning.build_customer_profile(spark, sf_small)
    rows = first.count()
    cleaning.build_customer_profile(spark, sf_small)
    assert len(first.collect()) == rows


def test_csv_export_restores_every_value(spark, tmp_path):
    # made-up texts with everything that CSV readers stumble over
    texts = [None, "", " a ", '"q"', "a,b", "back\\slash", "\\n", "\\N", "two\nlines", "cr\r\nlf", "é漢", "NULL", "\\bn", '\\"', "\t"]
    rows = [(t, x, n) for t, x, n in zip(texts, [0.1 + 0.2, None, float("nan"), 1e-300, -0.0] * 3, [None, 1, 2**62] * 5)]
    frame = spark.createDataFrame(rows, "text string, x double, n long")
    write_exact_csv(frame.select("n", "text", "x"), str(tmp_path / "csv"))
    got = read_exact_csv(spark, str(tmp_path / "csv"), frame.schema)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, rows))
    with pytest.raises(ValueError, match="missing_one"):
        read_exact_csv(spark, str(tmp_path / "csv"), frame.withColumn("missing_one", F.lit(1)).schema)


def test_quantiles_from_counts_equal_percentiles(spark):
    frame = spark.range(997).select((F.col("id") * 37 % 101 / 7).alias("a"), F.when(F.col("id") % 3 == 0, F.lit(float("nan"))).otherwise(
        F.col("id").cast("double")).alias("b"), F.lit(None).cast("double").alias("c"))
    probs = [0.0, 0.01, 0.25, 0.5, 0.77, 1.0]
    got = exact_quantiles(frame, ["a", "b", "c"], probs)
    want = frame.select(F.percentile("a", probs), F.percentile(F.nanvl("b", F.lit(None).cast("double")), probs)).first()
    assert got == {"a": pytest.approx(want[0]), "b": pytest.approx(want[1]), "c": [None] * 6}


def test_odd_request_values_are_type_errors_or_read(spark):
    # made-up request bodies
    body = {**dict.fromkeys(req.NUMBER_FIELDS, 1.5), **dict.fromkeys(req.CODE_FIELDS, 3)}
    long = json.dumps(body | {"most_common_ProductId": "99999999999999999999"})
    tab = json.dumps(body | {"amount_sum": "\t30.0\n"})
    rows = {r.request_id: r for r in req.validate_requests(spark.createDataFrame([(1, long), (2, tab)], "request_id long, payload string"),
                                                           keep=["request_id"]).collect()}
    assert rows[1].errors == ["most_common_ProductId:type"]
    assert rows[2].valid and rows[2].amount_sum == 30.0


def test_times_with_a_trailing_newline_are_no_times(spark):
    times = spark.createDataFrame([("2024-01-02T03:04:05Z",), ("2024-01-02T03:04:05Z\n",), ("2024-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time("t")).collect()] == [False, True, True]


def test_rank_test_of_a_single_customer_is_null(spark):
    one = spark.createDataFrame([(1.0, 2.0, 3.0, 1)], "recency double, frequency double, monetary double, is_high_risk int")
    assert all(r.z is None and not r.significant for r in seg.mann_whitney(one).collect())


def test_share_of_features_is_rounded_down():
    preset = trn.PRESETS["boosted_colsample"]
    assert trn.whole_features(preset.build(preset.default, 1.0), 9).getFeatureSubsetStrategy() == "7"


def test_stream_reads_all_files_of_a_folder_table(spark, sf_small, tmp_path):
    table = spark.read.parquet(f"{sf_small}/risk_requests.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "risk_requests.parquet"))
    for other in ("payments", "variable_definitions"):
        shutil.copy(f"{sf_small}/{other}.parquet", tmp_path / f"{other}.parquet")
    valid = req.validate_requests(table).where("valid").select("request_id").distinct().count()
    assert valid > 0
    assert score_stream.score_requests_stream(spark, str(tmp_path)).count() == valid


def test_a_failing_model_does_not_stop_the_others(spark, tmp_path):
    rows = [(f"c{i}", i % 2, float(i % 2 * 3 + i % 5), float(i % 7)) for i in range(120)]
    data = spark.createDataFrame(rows, "CustomerId string, is_high_risk int, a double, b double")
    grids = {"logistic_regression": {"C": [0.1, 1]}, "random_forest": {"n_estimators": [-1]}}
    got = {r.model: r for r in modelling.train_and_choose(data, ["a", "b"], str(tmp_path / "out"), grids).collect()}
    assert got["logistic_regression"].chosen and got["logistic_regression"].test_roc_auc > 0.5
    assert got["random_forest"].error and got["random_forest"].cv_roc_auc is None
    assert (tmp_path / "out/models/chosen/metadata").exists() and (tmp_path / "out/leaderboard").exists()
    with pytest.raises(ValueError, match="nothere"):
        modelling.train_and_choose(data, ["a", "nothere"], str(tmp_path / "out"), grids)
