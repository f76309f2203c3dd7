"""Typing, filling and choosing columns, and reading back what the sinks write (rows made up for the test)."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql import types as T

from riskweave.operators.transforms import coerce_types, fill_zero, select_features
from riskweave.sources.files import read_csv, write_csv, write_features, write_report


def test_strict_typing_names_the_bad_time(spark):
    good = spark.createDataFrame([("2024-01-02T03:04:05Z", 1.0), (None, math.nan)], "TransactionStartTime string, Amount double")
    rows = coerce_types(good, strict=True).collect()
    assert [(r.time_ok, r.amount_ok) for r in rows] == [(True, True), (False, False)]
    bad = good.unionByName(spark.createDataFrame([("soon", 1.0)], good.schema))
    assert coerce_types(bad).where("not time_ok").count() == 2
    with pytest.raises(Exception, match="soon"):
        coerce_types(bad, strict=True).collect()


def test_gaps_become_zero(spark):
    rows = spark.createDataFrame([(1.5, None), (math.nan, 2.0)], "a double, b double")
    assert [tuple(r) for r in fill_zero(rows, ["a", "b"]).collect()] == [(1.5, 0.0), (0.0, 2.0)]


def test_features_are_the_numbers_without_label_and_exclusions(spark):
    rows = spark.createDataFrame([("c1", 1, 2.0, 3.0, 1)], "id string, n int, x double, secret double, label int")
    features, chosen = select_features(rows, "label", key="id", exclude=["secret"])
    assert features == ["n", "x"] and chosen.columns == ["id", "n", "x", "label"]


def test_written_files_read_back(spark, tmp_path):
    rows = spark.createDataFrame([("c1", 1.5, "x"), ("c2", None, "N/A")], "id string, amount double, note string")
    write_csv(rows, f"{tmp_path}/csv", columns=["id", "note", "no such column"])
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("note", T.StringType())])
    assert {tuple(r) for r in read_csv(spark, f"{tmp_path}/csv", schema).collect()} == {("c1", "x"), ("c2", None)}
    write_features(rows.select("id", "amount"), ["amount"], f"{tmp_path}/features")
    assert spark.read.parquet(f"{tmp_path}/features/matrix").count() == 2
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/features/names").collect()] == [(0, "amount")]
    write_report(rows.where("id = 'c1'"), f"{tmp_path}/report")
    report, = Path(f"{tmp_path}/report").glob("*.json")
    assert json.loads(report.read_text()) == {"id": "c1", "amount": 1.5, "note": "x"}
