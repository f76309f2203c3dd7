"""Default risk of scoring requests, learned from what became of earlier ones.

Requests are joined with the lending side's latest report on each. A logistic model trained on
the outcomes known at a cut-off time scores all requests, and a backtest compares
its scores with the outcomes that arrived later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import running_totals
from ..operators.requests import REQUEST_FIELDS, validate_requests
from ..operators.transforms import Standardizer, assemble
from ..session import materialize, output_dir, path_exists, run_dir, table_tag, use_utc
from ..sources.files import load_model, save_model, write_table
from ..sources.tables import read_requests, read_table, table_path
from .scoring import score_valid

MODEL_NAME = "request_default"
SINCE = "2024-09-01 00:00:00"  # outcomes reported before this time (UTC) are learned from


def latest_outcomes(reports: DataFrame, before: str | None = None) -> DataFrame:
    """What the latest report on each request says (ties: the highest report id): request_id and
    defaulted, null while undecided. With `before`, as it was known at that time."""
    if before:
        reports = reports.where(F.col("reported_at") < F.lit(before).cast("timestamp"))
    return (reports.groupBy("request_id").agg(F.max(F.struct("reported_at", "report_id", "defaulted")).alias("last"))
            .select("request_id", "last.defaulted"))


def distinct_valid(checked: DataFrame) -> DataFrame:
    """Each valid request once, however often it was delivered."""
    return checked.where("valid").drop("valid", "errors").dropDuplicates(["request_id"])


def checked_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored requests with their typed fields, kept so that each body is parsed only once."""
    return materialize(validate_requests(read_requests(spark, base_dir)))


def fit_default_model(requests: DataFrame, outcomes: DataFrame):
    """Logistic regression with an L2 penalty of |b|^2 / 2 on the summed log-loss, over standardized
    fields. Only decided requests count; a missing class is an error."""
    train = materialize(requests.join(outcomes.where("defaulted in (0, 1)"), "request_id"))
    counts = {r.defaulted: r["count"] for r in train.groupBy("defaulted").count().collect()}
    if len(counts) < 2:
        raise ValueError(f"training needs requests with and without default, got {counts or 'none'}")
    return Pipeline(stages=[
        Standardizer(inputCols=REQUEST_FIELDS), assemble(REQUEST_FIELDS),
        LogisticRegression(featuresCol="features", labelCol="defaulted", regParam=1.0 / sum(counts.values()),
                           standardization=False, maxIter=100, tol=1e-7)]).fit(train)


def default_model_path(spark: SparkSession, base_dir: str) -> str:
    tags = [table_tag(spark, table_path(base_dir, t)) for t in ("risk_requests", "request_outcomes")]
    return output_dir(spark, "models", "-".join(tags), MODEL_NAME)


def train_default_model(spark: SparkSession, base_dir: str) -> str:
    """Fit the model on the outcomes known at the cut-off, save it with its scaling, return its path."""
    requests = distinct_valid(checked_requests(spark, base_dir))
    model = fit_default_model(requests, latest_outcomes(read_table(spark, base_dir, "request_outcomes"), before=SINCE))
    path = default_model_path(spark, base_dir)
    save_model(model, path)
    return path


def score_requests_with_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the named default model, save it, and score every distinct valid request with the
    saved copy. Invalid requests are written to a rejects table with their errors."""
    use_utc(spark)
    model = load_model(train_default_model(spark, base_dir))
    checked = checked_requests(spark, base_dir)
    out = run_dir(spark, "score_requests_with_model")
    write_table(checked.where("not valid").select("request_id", "received_at", "errors"), out + "/rejects")
    write_table(score_valid(model, distinct_valid(checked)).select(
        "request_id", "received_at", F.lit(MODEL_NAME).alias("model_name"), "risk_probability", "risk_label"), out + "/results")
    return spark.read.parquet(out + "/results")


def monthly_backtest(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Scores against outcomes by month of receipt (UTC).

    Returns month, requests, decided, defaults, default_rate, mean_probability and roc_auc (ties count half,
    0.5 with one class only); the last three are null for a month without a decided request."""
    known = F.when(F.col("defaulted").isin(0, 1), F.col("defaulted"))
    counts = materialize(
        materialize(scored).join(outcomes, "request_id", "left")
        .groupBy(F.trunc("received_at", "month").alias("month"), F.col("risk_probability").alias("score"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(known == 1).alias("pos"), F.count_if(known == 0).alias("neg")))
    run = running_totals(counts, "score", ["neg"], partition_cols=["month"])
    decided, defaults = F.sum(F.col("pos") + F.col("neg")), F.sum("pos")
    months = run.groupBy("month").agg(
        F.sum("n").alias("requests"), decided.alias("decided"), defaults.alias("defaults"),
        F.sum(F.col("score") * (F.col("pos") + F.col("neg"))).alias("total"),
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2)).alias("won"))
    pairs = F.col("defaults") * (F.col("decided") - F.col("defaults"))
    return months.select(
        "month", "requests", "decided", "defaults", F.try_divide("defaults", "decided").alias("default_rate"),
        F.try_divide("total", "decided").alias("mean_probability"),
        F.when(F.col("decided") > 0, F.coalesce(F.try_divide("won", pairs), F.lit(0.5))).alias("roc_auc"))


def backtest_request_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the default model's scores foretold the outcomes of requests received since its training."""
    use_utc(spark)
    path = default_model_path(spark, base_dir)
    if not path_exists(spark, path + "/metadata"):
        train_default_model(spark, base_dir)
    requests = distinct_valid(checked_requests(spark, base_dir)).where(
        F.col("received_at") >= F.lit(SINCE).cast("timestamp"))
    return monthly_backtest(score_valid(load_model(path), requests), latest_outcomes(read_table(spark, base_dir, "request_outcomes")))
