"""Scoring jobs for stored requests: validation, the request model and batch scoring.

The request model takes the twelve request fields: seven amount statistics and five
integer category codes. It is trained on the customer profile with the clustered
high-risk label, which no request field restates; the profile's most common categories are turned into the same codes (the number in identifiers such as
ProviderId_4, else the position among the sorted values), and saved as one pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import requests as req
from ..operators import training as trn
from ..operators.transforms import CodeMapper
from ..session import materialize, output_dir, path_exists, run_dir, use_utc
from ..sources.files import load_model, save_model, write_table
from ..sources.tables import read_requests
from .cleaning import build_customer_profile
from .modelling import KEY, LABEL, dataset_tag
from .segmentation import proxy_target_capped


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored request with its validity, error list and typed fields."""
    use_utc(spark)
    return req.validate_requests(read_requests(spark, base_dir))


def request_field_drift(spark: SparkSession, base_dir: str, since: str = "2024-09-01 00:00:00") -> DataFrame:
    """Monthly drift of the request fields against the requests received before a time."""
    use_utc(spark)
    return req.field_drift(req.validate_requests(read_requests(spark, base_dir).distinct()), since)


def request_model_path(spark: SparkSession, base_dir: str) -> str:
    return output_dir(spark, "models", dataset_tag(spark, base_dir), "request_model")


def train_request_model(spark: SparkSession, base_dir: str) -> str:
    """Fit the request classifier (balanced 100-tree forest) on the training customers and
    save it; returns its path."""
    labels = proxy_target_capped(spark, base_dir).select(KEY, LABEL)
    labelled = materialize(build_customer_profile(spark, base_dir).join(labels, KEY))
    train = trn.stratified_split(labelled, KEY, LABEL, test_size=0.2, seed=trn.SEED).where("split = 'train'")
    codes = CodeMapper(inputCols=req.CODE_FIELDS).fit(train)
    coded = codes.transform(train)
    model = trn.fit_preset(coded, req.REQUEST_FIELDS, LABEL, "random_forest")
    path = request_model_path(spark, base_dir)
    save_model(model, path)
    return path


def ensure_request_model(spark: SparkSession, base_dir: str) -> str:
    path = request_model_path(spark, base_dir)
    if not path_exists(spark, path + "/metadata"):
        train_request_model(spark, base_dir)
    return path


def score_valid(model, valid: DataFrame) -> DataFrame:
    """risk_probability = class-1 probability; risk_label = 1 only when strictly above 0.5."""
    scored = trn.score(model, valid, "request_id", keep=["received_at"])
    return scored.select("request_id", "received_at", F.col("probability").alias("risk_probability"),
                         F.col("prediction").alias("risk_label"))


def score_requests_batch(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Validate all stored requests, score each distinct valid request once with the saved
    model, and write the results and the rejects with their errors."""
    path = model_path or ensure_request_model(spark, base_dir)
    model = load_model(path)
    checked = materialize(validate_requests(spark, base_dir))  # each body is parsed only once
    valid = checked.where("valid").dropDuplicates(["request_id"])
    out = run_dir(spark, "score_requests_batch")
    write_table(checked.where(~F.col("valid")).select("request_id", "received_at", "errors"), out + "/rejects")
    write_table(score_valid(model, valid), out + "/results")
    return spark.read.parquet(out + "/results")
