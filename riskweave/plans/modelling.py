"""Modelling jobs on the labelled customer profile: split, class weights, the classifier
presets, cross-validated searches, the full training run with its runs table,
leaderboard and chosen model, the quick two-model run, evaluation of a saved model and
the save/load round trip.

The labelled profile is the amount-quantile label over the cleaned customer profile.
Its label is defined by amount_sum, so amount_sum is never a feature.
"""

from __future__ import annotations

import datetime as dt
import os
import traceback

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as met
from ..operators import training as trn
from ..operators.transforms import MedianImputer, Standardizer, assemble
from ..session import materialize, output_dir, path_exists, run_dir, table_tag
from ..sources.files import load_model, save_model, write_report, write_table
from ..sources.tables import table_path
from .cleaning import build_customer_profile, labelled_customers
from .segmentation import proxy_target_capped

LABEL = "is_high_risk"
KEY = "CustomerId"
FEATURES = ["amount_count", "amount_mean", "amount_std", "amount_min", "amount_max", "amount_median", "date_count",
            "days_since_last_transaction", "transaction_frequency_days"]
DEFAULT_MODELS = ["logistic_regression", "random_forest", "boosted_colsample", "boosted_balanced"]


def dataset_tag(spark: SparkSession, base_dir: str) -> str:
    """Short tag of the stored payments, so models trained on different data do not mix."""
    return table_tag(spark, table_path(base_dir, "payments"))


def labelled_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile with is_high_risk, rebuilt from the payments and read back from storage."""
    return labelled_customers(spark, base_dir)


def training_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled profile with its stratified train/test assignment, written once
    for the payments as they are and read back, so every model sees the same rows."""
    path = output_dir(spark, "splits", dataset_tag(spark, base_dir))
    if not path_exists(spark, path + "/split/_SUCCESS"):
        split = trn.stratified_split(labelled_profile(spark, base_dir), KEY, LABEL, test_size=0.2, seed=trn.SEED)
        write_table(split, path + "/split")
        write_table(trn.split_report(spark.read.parquet(path + "/split"), LABEL), path + "/report")
    return spark.read.parquet(path + "/split")


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with their label and 'train' / 'test' side; sizes per side are written."""
    return training_split(spark, base_dir).select(KEY, F.col(LABEL).cast("int"), "split")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights of the labelled customers."""
    return trn.class_weights(labelled_profile(spark, base_dir), LABEL)


def _sides(spark, base_dir):
    split = training_split(spark, base_dir)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def test_metrics(scored: DataFrame) -> dict:
    """Accuracy, precision, recall, F1 and exact ROC-AUC of scored test rows (one small row)."""
    frame = scored.select(F.col(LABEL).alias("label"), "prediction", F.col("probability").alias("score"))
    m = met.binary_metrics(frame).withColumn("roc_auc", met.roc_auc(frame).select("roc_auc").scalar()).first()
    return {k: float(m[k]) for k in ("accuracy", "precision", "recall", "f1", "roc_auc")}


RUN_SCHEMA = ("model string, search string, params map<string,string>, cv_roc_auc double, test_accuracy double, "
              "test_precision double, test_recall double, test_f1 double, test_roc_auc double, error string")


def record_run(spark: SparkSession, base_dir: str, model: str, search: str, params: dict, metrics: dict | None,
               cv: float | None = None, error: str | None = None) -> None:
    """One row of the runs table, stored under runs/<model>/<search>, replacing an earlier run."""
    m = metrics or {}
    row = (model, search, {k: str(v) for k, v in params.items()}, cv, m.get("accuracy"), m.get("precision"),
           m.get("recall"), m.get("f1"), m.get("roc_auc"), error)
    path = output_dir(spark, "runs", dataset_tag(spark, base_dir), f"model={model}", f"search={search}")
    spark.createDataFrame([row], RUN_SCHEMA).drop("model", "search").coalesce(1).write.mode("overwrite").parquet(path)


def _fit_score(spark, base_dir, preset, params=None, balanced=None, search="none"):
    train, test = _sides(spark, base_dir)
    model = trn.fit_preset(train, FEATURES, LABEL, preset, params, balanced)
    scored = trn.score(model, test, KEY, keep=[LABEL])
    merged = {**trn.PRESETS[preset].default, **(params or {})}
    record_run(spark, base_dir, preset, search, merged, test_metrics(scored))
    return scored.select(KEY, "probability", "prediction")


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced L2 logistic regression (C = 1) fitted on train, scoring the test customers."""
    return _fit_score(spark, base_dir, "logistic_regression")


def decision_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced depth-10 Gini tree, scoring the test customers."""
    return _fit_score(spark, base_dir, "decision_tree")


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced 100-tree forest, depth 10, scoring the test customers."""
    return _fit_score(spark, base_dir, "random_forest")


def gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted boosted trees (100 rounds, rate 0.1, depth 5), scoring the test customers."""
    return _fit_score(spark, base_dir, "gradient_boosting")


def boosted_colsample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees considering 80% of features per split, scoring the test customers."""
    return _fit_score(spark, base_dir, "boosted_colsample")


def boosted_balanced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted boosted trees, scoring the test customers."""
    return _fit_score(spark, base_dir, "boosted_balanced")


FOREST_SEARCH_GRID = {"n_estimators": [50, 100], "max_depth": [5, 10]}


def _search(spark, base_dir, points, search):
    train, _ = _sides(spark, base_dir)
    results, best, refit = trn.cross_validate(train, FEATURES, LABEL, "random_forest", points, KEY, folds=3)
    save_model(refit, output_dir(spark, "models", dataset_tag(spark, base_dir), f"random_forest_{search}_search"))
    return results


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest parameters by stratified 3-fold ROC-AUC over a 4-point grid; best refitted and saved."""
    return _search(spark, base_dir, trn.grid_points(FOREST_SEARCH_GRID), "grid")


def random_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest parameters from 10 seeded points of the full 540-point grid; best refitted and saved."""
    return _search(spark, base_dir, trn.random_points(trn.PRESETS["random_forest"].grid, 10, trn.SEED), "random")


def train_all_models(spark: SparkSession, base_dir: str, models=tuple(DEFAULT_MODELS)) -> DataFrame:
    """Every default model with a search of its whole grid and one of 10 random points. The points race each other
    on growing parts of the training rows; the last few are compared by 3-fold cross-validated ROC-AUC, and the winner is refitted
    and measured on the test rows. A failed run is
    recorded with its error and the rest continue. Writes the runs table, every refit
    model, the leaderboard and the chosen (best test ROC-AUC) model."""
    train, test = _sides(spark, base_dir)
    train = train.checkpoint(eager=True).persist()
    tag = dataset_tag(spark, base_dir)
    rows = []
    for name in models:
        preset = trn.PRESETS[name]
        for search, points in (("grid", trn.grid_points(preset.grid)),
                               ("random", trn.random_points(preset.grid, 10, trn.SEED))):
            try:
                last = trn.race(train, FEATURES, LABEL, name, points, KEY)
                results, best, refit = trn.cross_validate(train, FEATURES, LABEL, name, last, KEY, folds=3)
                cv = results.where("rank = 1").first()["mean_cv_roc_auc"]
                metrics = test_metrics(trn.score(refit, test, KEY, keep=[LABEL]))
                save_model(refit, output_dir(spark, "models", tag, f"{name}_{search}"))
                rows.append((name, search, {k: str(v) for k, v in best.items()}, cv, metrics["accuracy"],
                             metrics["precision"], metrics["recall"], metrics["f1"], metrics["roc_auc"], None))
            except Exception as exc:  # a failed fit is recorded, the others still run
                rows.append((name, search, {}, None, None, None, None, None, None,
                             f"{type(exc).__name__}: {exc}\n{traceback.format_exc(limit=2)}"))
    train.unpersist()
    runs = spark.createDataFrame(rows, RUN_SCHEMA)
    out = run_dir(spark, "train_all_models")
    write_table(runs, out + "/runs")
    runs = spark.read.parquet(out + "/runs")
    ordered = runs.withColumn("run_order", F.monotonically_increasing_id())
    named = ordered.select("run_order", "model", "search", *[F.col(f"test_{m}").alias(m) for m in
                                                             ("accuracy", "precision", "recall", "f1", "roc_auc")])
    write_table(trn.leaderboard(named), out + "/leaderboard")
    try:
        best = trn.best_model(named).first()
        chosen = load_model(output_dir(spark, "models", tag, f"{best['model']}_{best['search']}"))
        save_model(chosen, output_dir(spark, "models", tag, "chosen"))
    except ValueError:
        pass
    return runs


PROXY_FEATURES = ["amount_mean", "amount_std", "amount_min", "amount_max", "amount_median", "transaction_frequency_days"]
PROXY_GRIDS = {"logistic_regression": {"C": [0.01, 0.1, 1, 10]},
               "random_forest": {"n_estimators": [50, 100], "max_depth": [5, 10]}}


def train_and_choose(data: DataFrame, features: list[str], out: str, grids: dict[str, dict]) -> DataFrame:
    """Search one short grid per model by cross-validation and mark the model with the best score.

    Writes the runs, the leaderboard, the refit models and the chosen one under ``out``. A model
    that fails is reported with its error and the others still run; if all fail, so does the job.
    """
    missing = [c for c in [KEY, LABEL, *features] if c not in data.columns]
    if missing:
        raise ValueError(f"training needs the missing columns {', '.join(missing)}")
    spark = data.sparkSession
    write_table(trn.stratified_split(data, KEY, LABEL, test_size=0.2, seed=trn.SEED), out + "/split")
    split = spark.read.parquet(out + "/split")
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    rows = []
    for name, grid in grids.items():
        try:
            points, best, refit = trn.cross_validate(train, features, LABEL, name, trn.grid_points(grid), KEY, folds=3)
            write_table(points, f"{out}/runs/model={name}")
            save_model(refit, f"{out}/models/{name}")
            m = test_metrics(trn.score(refit, test, KEY, keep=[LABEL]))
            rows.append([name, {k: str(v) for k, v in best.items()}, points.where("rank = 1").first()["mean_cv_roc_auc"],
                         m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"], False, None])
        except Exception as error:
            rows.append([name, {}, *[None] * 6, False, f"{type(error).__name__}: {error}"])
    fitted = [r for r in rows if r[2] is not None]
    if not fitted:
        raise RuntimeError("no model could be trained: " + "; ".join(r[-1] for r in rows))
    best = max(fitted, key=lambda r: r[2])
    best[-2] = True
    save_model(load_model(f"{out}/models/{best[0]}"), f"{out}/models/chosen")
    result = spark.createDataFrame([tuple(r) for r in rows], (
        "model string, params map<string,string>, cv_roc_auc double, test_accuracy double, test_precision double, "
        "test_recall double, test_f1 double, test_roc_auc double, chosen boolean, error string"))
    board = result.select(F.monotonically_increasing_id().alias("run_order"), "model", F.lit("grid").alias("search"), *[
        F.col(f"test_{m}").alias(m) for m in ("accuracy", "precision", "recall", "f1", "roc_auc")])
    write_table(trn.leaderboard(board), out + "/leaderboard")
    return result


def train_proxy_models(spark: SparkSession, base_dir: str, profile: DataFrame | None = None) -> DataFrame:
    """Compare two classifiers on the clustered high-risk label and save the better one. Columns that
    restate what the label was made from are no features. A profile already built from these payments is not built again."""
    labels = proxy_target_capped(spark, base_dir).select(KEY, LABEL)
    data = (profile or build_customer_profile(spark, base_dir)).join(labels, KEY)
    out = run_dir(spark, "proxy_models")
    result = train_and_choose(data, PROXY_FEATURES, out, PROXY_GRIDS)
    save_model(load_model(f"{out}/models/chosen"), proxy_model_path(spark, base_dir))
    return result


def proxy_model_path(spark: SparkSession, base_dir: str) -> str:
    """Where the chosen model for the payments at this place lies, whatever payments have come since."""
    return output_dir(spark, "models", table_tag(spark, table_path(base_dir, "payments"), state_too=False), "proxy_chosen")


def score_customers(spark: SparkSession, base_dir: str, profile: DataFrame | None = None) -> DataFrame:
    """Default risk of every customer in the payments as they are now, by the saved model that
    train_proxy_models chose; it is trained only if there is none. The scores table is replaced.
    A profile already built from these payments is not built again."""
    path = proxy_model_path(spark, base_dir)
    profile = profile or build_customer_profile(spark, base_dir)
    if not path_exists(spark, path + "/metadata"):
        train_proxy_models(spark, base_dir, profile)
    scored = trn.score(load_model(path), profile, KEY)
    # the result stays readable when a later call replaces the table
    scores = materialize(scored.select(KEY, F.col("probability").alias("risk_probability"), F.col("prediction").alias("risk_label")))
    write_table(scores, output_dir(spark, "customer_scores", table_tag(spark, table_path(base_dir, "payments"), state_too=False)))
    return scores


def _quick_models(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = _sides(spark, base_dir)
    tag = dataset_tag(spark, base_dir)
    rows = []
    for name, preset, params in (
            ("logistic_regression", "logistic_regression", {"C": 1.0, "penalty": "l2", "max_iter": 1000}),
            ("random_forest", "random_forest", {"n_estimators": 100, "max_depth": None, "min_samples_split": 2,
                                                "max_features": "sqrt"})):
        model = trn.fit_preset(train, FEATURES, LABEL, preset, params, balanced=False)
        save_model(model, output_dir(spark, "models", tag, f"quick_{name}"))
        metrics = test_metrics(trn.score(model, test, KEY, keep=[LABEL]))
        record_run(spark, base_dir, name, "quick", params, metrics)
        rows.append((name, metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1"],
                     metrics["roc_auc"]))
        if name == "random_forest":
            save_model(model, output_dir(spark, "models", tag, "chosen"))
    return spark.createDataFrame(rows, "model string, test_accuracy double, test_precision double, "
                                       "test_recall double, test_f1 double, test_roc_auc double")


def train_quick_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Untuned, unweighted logistic regression and 100-tree forest on the labelled profile;
    both are saved and the forest becomes the chosen model."""
    return _quick_models(spark, base_dir)


def chosen_model_path(spark: SparkSession, base_dir: str) -> str:
    return output_dir(spark, "models", dataset_tag(spark, base_dir), "chosen")


def evaluate_saved_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Load a saved model (the chosen one by default, trained first if there is none), score
    the held-out customers and write the JSON report and both curve tables."""
    path = model_path or chosen_model_path(spark, base_dir)
    if not path_exists(spark, path + "/metadata"):
        _quick_models(spark, base_dir)
    model = load_model(path)
    # models lie in a folder named like the split they were trained with
    own = output_dir(spark, "splits", path.rstrip("/").split("/")[-2], "split")
    test = spark.read.parquet(own).where("split = 'test'") if path_exists(spark, own) else _sides(spark, base_dir)[1]
    scored = trn.score(model, test, KEY, keep=[LABEL]).select(
        F.col(LABEL).alias("label"), "prediction", F.col("probability").alias("score")).persist()
    counts = met.confusion_matrix(scored)
    metrics = met.metrics_from_counts(counts)
    report = met.classification_report(scored).select(F.struct(
        F.col("row").alias("label"), "precision", "recall", "f1", "support").alias("r"))
    report_arr = report.agg(F.collect_list("r").alias("report")).select("report").scalar()
    name = os.path.basename(path.rstrip("/"))
    out = counts.select(
        F.lit(name).alias("model_name"), F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("evaluated_at"),
        "tn", "fp", "fn", "tp",
        *[metrics.select(c).scalar().alias(c) for c in ("accuracy", "precision", "recall", "f1", "specificity")],
        met.roc_auc(scored).select("roc_auc").scalar().alias("roc_auc"),
        met.average_precision(scored).select("average_precision").scalar().alias("average_precision"),
        report_arr.alias("report"))
    target = run_dir(spark, "evaluation")
    write_table(out, target + "/summary")
    result = spark.read.parquet(target + "/summary")
    write_report(result, target + "/report")
    write_table(met.roc_curve(scored), target + "/roc_curve")
    write_table(met.pr_curve(scored), target + "/pr_curve")
    scored.unpersist()
    return result


ROUND_TRIP_CATEGORIES = ["most_common_ProviderId", "most_common_ProductCategory", "most_common_ChannelId"]


def model_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 10-tree forest with imputation, scaling and one-hot encoding in one saved pipeline;
    the reloaded copy must score every test row identically."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    train, test = _sides(spark, base_dir)
    indexed = [f"{c}_index" for c in ROUND_TRIP_CATEGORIES]
    onehot = [f"{c}_onehot" for c in ROUND_TRIP_CATEGORIES]
    pipe = Pipeline(stages=[
        MedianImputer(inputCols=FEATURES), Standardizer(inputCols=FEATURES),
        StringIndexer(inputCols=ROUND_TRIP_CATEGORIES, outputCols=indexed, stringOrderType="alphabetAsc",
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=False, handleInvalid="keep"),
        assemble(FEATURES + onehot),
        RandomForestClassifier(numTrees=10, seed=trn.SEED, labelCol=LABEL, featuresCol="features")])
    model = pipe.fit(train)
    path = output_dir(spark, "models", dataset_tag(spark, base_dir), "round_trip")
    save_model(model, path)
    reloaded = load_model(path)
    prob = vector_to_array("probability")[1]
    before = model.transform(test).select(KEY, prob.alias("probability_before"), F.col("prediction").alias("_pb"))
    after = reloaded.transform(test).select(KEY, prob.alias("probability_after"), F.col("prediction").alias("_pa"))
    joined = before.join(after, KEY)
    return joined.select(KEY, "probability_before", "probability_after",
                         ((F.col("probability_before") == F.col("probability_after")) & (F.col("_pb") == F.col("_pa")))
                         .alias("same"))
