"""Training, tuning and model selection on MLlib.

* stratified_split / stratified_folds: exact-size, class-preserving and reproducible
  assignment from a seeded hash of the key. Ranks within a class come from the
  range-bucketed running totals, so no window holds a whole class in one task.
* Estimator presets express the classifier settings on MLlib; every preset is a
  Pipeline (median fill -> vector assembly -> classifier) so the saved model carries its
  preprocessing.
* grid_search / random_search cross-validate over the stratified fold column with an
  exact ROC-AUC evaluator; a fold's rows are prepared once, and its fits run in parallel driver threads.
* leaderboard / best_model rank recorded runs.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import running_totals
from ..session import materialize
from .transforms import MedianImputer, assemble

SEED = 42
UNLIMITED_DEPTH = 30  # deepest tree MLlib accepts; stands for "no depth limit"


# ------------------------------------------------------------------ splitting


def _class_quotas(counts: dict, total_share: float) -> dict:
    """Per-class test sizes: ceil(share * n) shared by largest remainder, ties to class 1."""
    n = sum(counts.values())
    target = math.ceil(total_share * n - 1e-9)
    exact = {c: target * m / n for c, m in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = target - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), -int(c)))
    for c in order[:left]:
        quota[c] += 1
    return quota


def _rank_in_class(df: DataFrame, key: str, label: str, seed: int, salt: str) -> DataFrame:
    """1-based rank of each row within its class by a seeded hash of the key."""
    h = F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(key).cast("string"))
    staged = df.withColumn("_h", h).withColumn("_one", F.lit(1))
    out = running_totals(staged, "_h", ["_one"], prefix="_rank", partition_cols=[label])
    return out.withColumnRenamed("_rank_one", "_rank").drop("_one")


def stratified_split(df: DataFrame, key: str = "CustomerId", label: str = "is_high_risk", test_size: float = 0.2,
                     seed: int = SEED) -> DataFrame:
    """Adds split = 'test' for exactly ceil(test_size * n) rows, shared between classes by
    class size, chosen by a seeded hash (the same whatever the partitioning), else 'train'."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    quota = _class_quotas(counts, test_size)
    ranked = _rank_in_class(df, key, label, seed, "split")
    limit = F.create_map(*[x for c, q in quota.items() for x in (F.lit(c), F.lit(q))])
    return ranked.withColumn("split", F.when(F.col("_rank") <= limit[F.col(label)], "test").otherwise("train")) \
        .drop("_h", "_rank")


def split_report(split: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """Rows per side and class."""
    return split.groupBy("split", label).count().orderBy("split", label)


def stratified_folds(df: DataFrame, key: str = "CustomerId", label: str = "is_high_risk", folds: int = 3,
                     seed: int = SEED) -> DataFrame:
    """Adds fold = (rank within class by a seeded hash) mod folds: per class, fold sizes differ by at most 1."""
    ranked = _rank_in_class(df, key, label, seed, "folds")
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(folds)).cast("int")).drop("_h", "_rank")


def class_weights(df: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """Balanced weights n / (classes * count) per present class."""
    counts = df.groupBy(F.col(label).cast("int").alias("class")).agg(F.count(F.lit(1)).alias("count"))
    n = df.select(F.count(F.lit(1))).scalar()
    c = counts.select(F.count(F.lit(1))).scalar()
    return counts.select("class", "count", (n / (c * F.col("count"))).cast("double").alias("weight"))


def with_weights(df: DataFrame, label: str = "is_high_risk", weight: str = "weight") -> DataFrame:
    """Row weights of the balanced scheme (class counts are a tiny broadcast table)."""
    w = class_weights(df, label).select(F.col("class").alias(label), F.col("weight").alias(weight))
    return df.join(F.broadcast(w), label)


# ------------------------------------------------------------------ presets


@dataclass
class Preset:
    name: str
    build: callable  # (params dict, weighted) -> MLlib classifier
    default: dict
    grid: dict = field(default_factory=dict)
    weighted: bool = False


def _min_instances(params: dict) -> int:
    split = int(params.get("min_samples_split", 2))
    leaf = int(params.get("min_samples_leaf", 1))
    return max(leaf, math.ceil(split / 2))


def _depth(v) -> int:
    return UNLIMITED_DEPTH if v in (None, "None", -1) else min(int(v), UNLIMITED_DEPTH)


def _logistic(params: dict, sum_w: float):
    C = float(params.get("C", 1.0))
    l1 = params.get("penalty", "l2") == "l1"
    return LogisticRegression(maxIter=int(params.get("max_iter", 1000)), regParam=1.0 / (C * sum_w),
                              elasticNetParam=1.0 if l1 else 0.0, standardization=False, tol=1e-7,
                              family="binomial")


def _tree(params: dict, _sum_w: float):
    return DecisionTreeClassifier(maxDepth=_depth(params.get("max_depth", 10)), minInstancesPerNode=_min_instances(params),
                                  impurity=params.get("criterion", "gini"), seed=SEED, maxBins=64)


def _forest(params: dict, _sum_w: float):
    return RandomForestClassifier(numTrees=int(params.get("n_estimators", 100)), maxDepth=_depth(params.get("max_depth", 10)),
                                  minInstancesPerNode=_min_instances(params),
                                  featureSubsetStrategy={"sqrt": "sqrt", "log2": "log2", None: "all", "None": "all",
                                                         "all": "all"}[params.get("max_features", "sqrt")],
                                  bootstrap=True, seed=SEED, maxBins=64)


def _boosted(params: dict, _sum_w: float, colsample=None, min_child=None):
    strategy = "all"
    cs = params.get("colsample_bytree", colsample)
    if cs is not None and float(cs) < 1.0:
        strategy = str(float(cs))
    depth = _depth(params.get("max_depth", 5))
    leaves = params.get("num_leaves")
    if leaves is not None:
        depth = min(depth, max(1, math.ceil(math.log2(int(leaves)))))
    child = params.get("min_child_weight", min_child)
    return GBTClassifier(maxIter=int(params.get("n_estimators", 100)), stepSize=float(params.get("learning_rate", 0.1)),
                         maxDepth=depth, subsamplingRate=float(params.get("subsample", 1.0)),
                         minInstancesPerNode=max(_min_instances(params), int(child or 1)),
                         featureSubsetStrategy=strategy, lossType="logistic", seed=SEED, maxBins=64)


PRESETS = {
    "logistic_regression": Preset(
        "logistic_regression", _logistic, {"C": 1.0, "penalty": "l2", "max_iter": 1000},
        {"C": [0.001, 0.01, 0.1, 1, 10, 100], "penalty": ["l1", "l2"], "solver": ["liblinear", "saga"]}, weighted=True),
    "decision_tree": Preset(
        "decision_tree", _tree, {"max_depth": 10, "min_samples_split": 5, "criterion": "gini"},
        {"max_depth": [3, 5, 7, 10, 15, 20, None], "min_samples_split": [2, 5, 10, 20], "min_samples_leaf": [1, 2, 4, 8],
         "criterion": ["gini", "entropy"]}, weighted=True),
    "random_forest": Preset(
        "random_forest", _forest, {"n_estimators": 100, "max_depth": 10, "min_samples_split": 5, "max_features": "sqrt"},
        {"n_estimators": [50, 100, 200, 300], "max_depth": [5, 10, 15, 20, None], "min_samples_split": [2, 5, 10],
         "min_samples_leaf": [1, 2, 4], "max_features": ["sqrt", "log2", "all"]}, weighted=True),
    "gradient_boosting": Preset(
        "gradient_boosting", _boosted, {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 5},
        {"n_estimators": [50, 100, 200], "learning_rate": [0.001, 0.01, 0.1, 0.2], "max_depth": [3, 4, 5, 6, 7],
         "min_samples_split": [2, 5, 10], "subsample": [0.8, 0.9, 1.0]}),
    "boosted_colsample": Preset(
        "boosted_colsample", lambda p, s: _boosted(p, s, colsample=0.8, min_child=1),
        {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 5},
        {"n_estimators": [50, 100, 200], "learning_rate": [0.001, 0.01, 0.1, 0.2], "max_depth": [3, 4, 5, 6, 7],
         "min_child_weight": [1, 3, 5], "subsample": [0.8, 0.9, 1.0], "colsample_bytree": [0.8, 0.9, 1.0]}),
    "boosted_balanced": Preset(
        "boosted_balanced", lambda p, s: _boosted(p, s), {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 5,
                                                           "num_leaves": 31},
        {"n_estimators": [50, 100, 200], "learning_rate": [0.001, 0.01, 0.1, 0.2], "max_depth": [3, 4, 5, 6, 7, None],
         "num_leaves": [31, 50, 100, 150], "subsample": [0.8, 0.9, 1.0], "colsample_bytree": [0.8, 0.9, 1.0]},
        weighted=True),
}


def grid_points(grid: dict) -> list[dict]:
    """Every point of a grid, in grid order (last parameter varying fastest)."""
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def random_points(grid: dict, n_iter: int = 10, seed: int = SEED) -> list[dict]:
    """n_iter distinct grid points, a seeded choice without replacement."""
    points = grid_points(grid)
    rng = random.Random(seed)
    return [points[i] for i in rng.sample(range(len(points)), min(n_iter, len(points)))]


def pipeline_for(estimator, features: Sequence[str], label: str, weight: str | None) -> Pipeline:
    estimator = estimator.setFeaturesCol("features").setLabelCol(label)
    if weight is not None and estimator.hasParam("weightCol"):
        estimator = estimator.setWeightCol(weight)
    return Pipeline(stages=[MedianImputer(inputCols=list(features)), assemble(features), estimator])


def whole_features(estimator, count: int):
    """Turn a share of the features per split into a whole number, rounded down."""
    if estimator.hasParam("featureSubsetStrategy") and "." in (share := estimator.getOrDefault("featureSubsetStrategy")):
        estimator.setFeatureSubsetStrategy(str(max(1, math.floor(float(share) * count + 1e-9))))
    return estimator


def fit_preset(train: DataFrame, features: Sequence[str], label: str, preset: str, params: dict | None = None,
               balanced: bool | None = None) -> PipelineModel:
    """Fit one preset with the given (project-style) parameters on the training rows."""
    p = PRESETS[preset]
    merged = {**p.default, **(params or {})}
    use_w = p.weighted if balanced is None else balanced
    rows = train.select(*features, label).persist()  # read many times, while `train` may be the end of a long plan
    data = with_weights(rows, label) if use_w else rows
    sum_w = data.select(F.sum("weight") if use_w else F.count(F.lit(1))).first()[0]
    est = whole_features(p.build(merged, float(sum_w)), len(features))
    model = pipeline_for(est, features, label, "weight" if use_w else None).fit(data)
    rows.unpersist()
    return model


def score(model: PipelineModel, df: DataFrame, key: str = "CustomerId", threshold: float = 0.5,
          keep: Sequence[str] = ()) -> DataFrame:
    """Class-1 probability and prediction = probability strictly above the threshold."""
    scored = model.transform(df)
    prob = vector_to_array("probability")[1]
    return scored.select(key, *keep, prob.alias("probability"),
                         F.when(prob > threshold, 1).otherwise(0).cast("int").alias("prediction"))


def exact_auc_evaluator(label: str) -> BinaryClassificationEvaluator:
    """ROC-AUC over every distinct score (no binning), ties counted as half."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label, metricName="areaUnderROC",
                                         numBins=0)


def cross_validate(train: DataFrame, features: Sequence[str], label: str, preset: str, points: list[dict],
                   key: str = "CustomerId", folds: int = 3, parallelism: int = 4, balanced: bool | None = None):
    """Mean fold ROC-AUC of each parameter point with stratified folds, then the rank-1
    point refitted on all training rows. Returns (results frame, best params, refit model)."""
    p = PRESETS[preset]
    use_w = p.weighted if balanced is None else balanced
    data = stratified_folds(train, key, label, folds)
    data = (with_weights(data, label) if use_w else data).checkpoint(eager=True).persist()
    filled = {r["fold"] for r in data.select("fold").distinct().collect()}
    if len(filled) < folds:
        raise ValueError(f"{folds} folds need more training rows: only {len(filled)} have any")
    n_fold_train = float(data.where(F.col("fold") != 0).select(F.sum("weight") if use_w else F.count(F.lit(1))).first()[0])
    scores = []
    for fold in range(folds):
        # what a fold's points have in common is learned once, not for each of them
        learn = F.col("fold") != fold
        prepared = Pipeline(stages=[MedianImputer(inputCols=list(features)), assemble(features)]).fit(data.where(learn))
        ready = prepared.transform(data).select("features", label, "fold", *(["weight"] if use_w else [])).persist()

        def measured(point):
            classifier = whole_features(p.build({**p.default, **point}, n_fold_train), len(features))
            classifier = classifier.setFeaturesCol("features").setLabelCol(label)
            fitted = (classifier.setWeightCol("weight") if use_w else classifier).fit(ready.where(learn))
            return exact_auc_evaluator(label).evaluate(fitted.transform(ready.where(~learn)))

        with ThreadPoolExecutor(parallelism) as threads:
            scores.append(list(threads.map(measured, points)))
        ready.unpersist()
    metrics = [sum(of_point) / folds for of_point in zip(*scores)]
    order = sorted(range(len(points)), key=lambda i: (-metrics[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    spark = train.sparkSession
    rows = [({k: "unlimited" if k == "max_depth" and v is None else str(v) for k, v in points[i].items()}, float(metrics[i]), rank[i]) for i in range(len(points))]
    results = spark.createDataFrame(rows, "params map<string,string>, mean_cv_roc_auc double, rank int")
    best = points[order[0]]
    data.unpersist()
    refit = fit_preset(train, features, label, preset, best, balanced)
    return results, best, refit


def _setting(preset: Preset, params: dict, share: float, sum_w: float, features: int):
    """The classifier of a grid point with a share of its trees or iterations, and a key that equal classifiers have in common."""
    merged = {**preset.default, **params}
    for effort in {"n_estimators", "max_iter"} & set(merged):
        merged[effort] = max(1, round(int(merged[effort]) * share))
    classifier = whole_features(preset.build(merged, sum_w), features)
    chosen = {p.name: v for p, v in classifier.extractParamMap().items()}
    if chosen.get("maxIter") == 1:
        chosen.pop("stepSize", None)  # the rate only weighs trees against each other
    return classifier, str(sorted(chosen.items(), key=lambda c: c[0]))


def race(train: DataFrame, features: Sequence[str], label: str, preset: str, points: list[dict], key: str = "CustomerId",
         finalists: int = 3, keep: float = 0.2, least_rows: int = 1000, folds: int = 3, parallelism: int = 8) -> list[dict]:
    """The few grid points worth a full cross-validation.

    All points start with few rows, trees and iterations. After each round only the best share `keep` of them goes on, with as many times
    of each, until no more than `finalists` are left. A round learns from all folds but the first and measures
    ROC-AUC on that one; at least `least_rows` rows of each class take part, if there are so many. Points that mean
    the same classifier in a round are fitted once. Ties go to the earlier point."""
    p = PRESETS[preset]
    rounds = max(0, math.ceil(math.log(len(points) / finalists) / -math.log(keep))) if points else 0
    if not rounds:
        return points
    data = materialize(with_weights(stratified_folds(train, key, label, folds), label))
    sizes = {r[label]: r["count"] for r in data.groupBy(label).count().collect()}
    weight = "weight" if p.weighted else None
    for left in range(rounds, 0, -1):
        share = keep ** left
        part = F.xxhash64(F.lit("race"), key).cast("double") / 2.0**64 + 0.5
        some = F.lit(False)
        for value, size in sizes.items():
            some = some | ((F.col(label) == value) & (part <= max(share, least_rows / size)))
        rows = data.where(some)
        prepared = Pipeline(stages=[MedianImputer(inputCols=list(features)), assemble(features)]).fit(rows.where("fold <> 0"))
        ready = prepared.transform(rows).select("features", label, "weight", "fold")
        ready = ready.coalesce(math.ceil(rows.count() / 50_000)).persist()  # few rows make many short jobs
        learn, check = ready.where("fold <> 0"), ready.where("fold = 0")
        sum_w = float(learn.select(F.sum("weight") if weight else F.count(F.lit(1))).first()[0])
        settings = [_setting(p, point, share, sum_w, len(features)) for point in points]

        def measured(classifier):
            classifier = classifier.setFeaturesCol("features").setLabelCol(label)
            fitted = (classifier.setWeightCol(weight) if weight else classifier).fit(learn)
            return exact_auc_evaluator(label).evaluate(fitted.transform(check))

        distinct = {name: classifier for classifier, name in settings}
        with ThreadPoolExecutor(parallelism) as threads:
            scores = dict(zip(distinct, threads.map(measured, distinct.values())))
        ready.unpersist()
        order = sorted(range(len(points)), key=lambda i: (-scores[settings[i][1]], i))
        stay = finalists if left == 1 else max(finalists, math.ceil(len(points) * keep))
        points = [points[i] for i in sorted(order[:stay])]
    return points


# ------------------------------------------------------------------ runs


def leaderboard(runs: DataFrame) -> DataFrame:
    """Runs by test ROC-AUC descending (ties in run order) with five metrics, NULL as 0."""
    metrics = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    filled = runs.select("run_order", "model", "search", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in metrics])
    rank = F.row_number().over(Window.orderBy(F.desc("roc_auc"), F.asc("run_order"))).cast("int")
    return filled.select(rank.alias("rank"), "model", "search", *metrics)


def best_model(runs: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """The run with the highest metric, earliest run on ties; fails when no run has it."""
    allowed = {"accuracy", "precision", "recall", "f1", "roc_auc"}
    if metric not in allowed:
        raise ValueError(f"metric must be one of {sorted(allowed)}")
    top = runs.where(F.col(metric).isNotNull()).orderBy(F.desc(metric), F.asc("run_order")).limit(1)
    picked = top.select("model", "search", F.lit(metric).alias("metric"), F.col(metric).cast("double").alias("value"))
    if picked.limit(1).count() == 0:
        raise ValueError(f"no recorded run has a value for {metric}")
    return picked
