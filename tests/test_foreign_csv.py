import math

import pytest

from riskweave.operators import training as trn
from riskweave.sources.foreign_csv import load_csv

SCHEMA = "id bigint, name string, amount double"


def schema_of(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_typed_rows_and_quarantine(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    # made-up records: quotes, line breaks, gaps, cut and overlong records, words in number columns
    (folder / "a.csv").write_text(
        'amount,extra,name,id\n'
        '1.5,x," Ann, ""A""\nB ",1\n'
        'n/a,,,2.0\n'
        ',,"",\n'
        '2.5,x\n'
        '2.5,x,Bob,3,more\n'
        'many,x,"Bob, B",4\n'
        '1,x,Bob,4.5\n'
        '12d,x,Bob,5\n'
        '1.5,x," Ann, ""A""\nB ",1\n')
    (folder / "b.csv").write_text("amount,extra,name,id\n-1E3,,z,9223372036854775807\n")
    good, bad, counts = load_csv(spark, str(folder), schema_of(spark), str(tmp_path / "out"))
    rows = sorted((tuple(r) for r in good.collect()), key=str)
    ann = (1, ' Ann, "A"\nB ', 1.5)
    assert math.isnan(next(r for r in rows if r[0] == 2)[2])
    assert [r for r in rows if r[0] != 2] == sorted([ann, ann, (None, None, None), (2**63 - 1, "z", -1000.0)], key=str)
    assert {r.record: r.reason for r in bad.collect()} == {
        "2.5,x": "number of fields", "2.5,x,Bob,3,more": "number of fields", 'many,x,"Bob, B",4': "no double in amount",
        "1,x,Bob,4.5": "no bigint in id", "12d,x,Bob,5": "no double in amount"}
    assert counts == {"read": 10, "good": 5, "quarantined": 5}


def test_missing_columns_are_named_and_empty_files_give_no_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    with pytest.raises(ValueError, match="amount"):
        load_csv(spark, str(tmp_path / "a.csv"), schema_of(spark), str(tmp_path / "none"))
    (tmp_path / "b.csv").write_text("id,name,amount\n")
    good, bad, counts = load_csv(spark, str(tmp_path / "b.csv"), schema_of(spark), str(tmp_path / "out"))
    assert good.count() == bad.count() == counts["read"] == 0


def test_files_with_another_header_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,amount\n1,x,2\n")
    (tmp_path / "b.csv").write_text("name,id,amount\n1,2,3\n")
    with pytest.raises(Exception, match="(?i)header"):
        load_csv(spark, str(tmp_path), schema_of(spark), str(tmp_path / "out"))


def test_new_models_score_after_files_were_loaded(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,amount\n1,x,2\n")
    load_csv(spark, str(tmp_path / "a.csv"), schema_of(spark), str(tmp_path / "out"))
    rows = spark.range(60).selectExpr("id as CustomerId", "cast(id % 2 as int) as is_high_risk", "double(id % 2 * 3 + id % 5) as a")
    model = trn.fit_preset(rows, ["a"], "is_high_risk", "random_forest", {"n_estimators": 2})
    assert trn.score(model, rows).distinct().count() == 60
