"""Row-level projections and learned cleaning transforms.

Stateless projections (time parts, logs, filters) are plain functions. Steps that learn
state (medians, modes, means and deviations, category lists) are MLlib Estimator/Model
pairs: `fit` runs one global aggregate, the fitted numbers live in the model's params,
and the model saves and loads inside a PipelineModel, so scoring new rows reuses exactly
the statistics learned at training time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import col, nan_to_null, parse_event_time, strict_event_time
from ..functions.stats import exact_quantiles, quantile

# ---------------------------------------------------------------- projections


def typed_payments(payments: DataFrame, ts: str = "TransactionStartTime", amount: str = "Amount") -> DataFrame:
    """Adds `t` (parsed UTC time, NULL when the text is not a valid time) and `amt`
    (double, NaN as NULL) to the raw payments export."""
    return payments.withColumns({"t": parse_event_time(ts), "amt": nan_to_null(amount)})


def coerce_types(df: DataFrame, ts: str = "TransactionStartTime", amount: str = "Amount",
                 strict: bool = False) -> DataFrame:
    """Text time to timestamp and NaN amounts to NULL, with time_ok / amount_ok flags.

    Lenient mode gives NULL on failure; strict mode fails the job on the first non-null
    text that is not a valid time, with the value in the error message."""
    parsed = strict_event_time(ts) if strict else parse_event_time(ts)
    return df.withColumns({ts: parsed, amount: nan_to_null(amount)}).withColumns({
        "time_ok": F.col(ts).isNotNull(), "amount_ok": F.col(amount).isNotNull()})


def time_parts(df: DataFrame, ts: str = "t") -> DataFrame:
    """Hour, day of month, month, year, date and weekday (Monday = 0) of a UTC time.
    A frame without the column is returned unchanged."""
    if ts not in df.columns:
        return df
    t = F.col(ts)
    return df.withColumns({
        "transaction_hour": F.hour(t),
        "transaction_day": F.dayofmonth(t),
        "transaction_month": F.month(t),
        "transaction_year": F.year(t),
        "transaction_date": F.to_date(t),
        "weekday": F.weekday(t),
    })


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns in table order, minus `exclude`."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def select_features(df: DataFrame, label: str, key: str | None = None, exclude: Sequence[str] = ()) -> tuple[list[str], DataFrame]:
    """Numeric feature columns (ids, label and `exclude` dropped) and the frame reduced to
    key, features and label."""
    features = numeric_columns(df, exclude=[label, *exclude])
    keep = ([key] if key else []) + features + [label]
    return features, df.select(*keep)


def log1p_or_null(c):
    """ln(1 + x); NULL when x <= -1 (undefined) or missing."""
    x = col(c).cast("double")
    return F.when(x > -1.0, F.log1p(x))


def log_features(df: DataFrame, cols: Sequence[str], suffix: str = "_log") -> DataFrame:
    return df.withColumns({f"{c}{suffix}": log1p_or_null(c) for c in cols})


def iqr_bounds(df: DataFrame, c: str, k: float = 1.5, exact: bool = True):
    """(Q1, Q3, lower fence, upper fence) as one aggregate row."""
    x = nan_to_null(c)
    if exact:
        q1, q3 = exact_quantiles(df, [c], [0.25, 0.75])[c]
        q = df.sparkSession.range(1).select(F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias("q3"))
    else:
        q = df.agg(quantile(x, 0.25, exact).alias("q1"), quantile(x, 0.75, exact).alias("q3"))
    return q.select("q1", "q3", (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
                    (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"))


def iqr_filter(df: DataFrame, c: str, k: float = 1.5) -> DataFrame:
    """Rows whose value lies within [Q1 - k IQR, Q3 + k IQR], both ends included.
    The fences are scalar subqueries over one aggregate."""
    bounds = iqr_bounds(df, c, k)
    x = nan_to_null(c)
    return df.where(x.between(bounds.select("lower").scalar(), bounds.select("upper").scalar()))


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remaining NULL or NaN values become 0."""
    return df.withColumns({c: F.coalesce(nan_to_null(c), F.lit(0.0)) for c in cols})


def cap_upper_iqr(df: DataFrame, c: str, k: float = 1.5, out: str | None = None) -> DataFrame:
    """Adds <c>_capped = min(x, Q3 + k IQR); the low side is untouched and NULL stays NULL."""
    hi = iqr_bounds(df, c, k).select("upper").scalar()
    x = nan_to_null(c)
    return df.withColumn(out or f"{c}_capped", F.when(x > hi, hi).otherwise(x))


def clip_bounds(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """One row per column: position, lower and upper percentile, values strictly outside."""
    if not cols:
        raise ValueError("no columns to clip")
    found = exact_quantiles(df, cols, [lo, hi])
    return df.sparkSession.createDataFrame([(i, c, *found[c]) for i, c in enumerate(cols)],
                                           "position int, column_name string, lower double, upper double")


def winsorize(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> tuple[DataFrame, DataFrame]:
    """Clip each column to its lo and hi percentiles; returns (clipped frame, bounds report).

    The report lists the bounds and how many non-null values lay strictly outside them."""
    bounds = clip_bounds(df, cols, lo, hi)
    row = {r["column_name"]: (r["lower"], r["upper"]) for r in bounds.collect()}
    total = F.count(F.lit(1))
    outside = df.agg(total.alias("_n"), *[
        F.count_if((nan_to_null(c) < row[c][0]) | (nan_to_null(c) > row[c][1])).alias(c) for c in cols])
    counts = outside.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("outside"),
                 (100.0 * F.col(c) / F.col("_n")).alias("outside_pct")) for c in cols])).alias("s")).select("s.*")
    report = bounds.join(F.broadcast(counts), "column_name").select(
        F.col("position").cast("int"), "column_name", "lower", "upper", "outside", "outside_pct")
    clipped = df.withColumns({
        c: F.when(nan_to_null(c) < row[c][0], F.lit(row[c][0]))
        .when(nan_to_null(c) > row[c][1], F.lit(row[c][1]))
        .otherwise(nan_to_null(c))
        for c in cols})
    return clipped, report


# ---------------------------------------------------------------- learned transforms


class _FittedState(Params):
    state = Param(Params._dummy(), "state", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


class _StatefulModel(Model, HasInputCols, _FittedState, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols=None, state=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)
        if state is not None:
            self._set(state=json.dumps(state))


class _StatefulEstimator(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def cols(self) -> list[str]:
        return list(self.getInputCols())


class MedianImputerModel(_StatefulModel):
    """Replaces NULL and NaN with the fitted median of each column (as double)."""

    def _transform(self, df: DataFrame) -> DataFrame:
        medians = self._state()
        return df.withColumns({
            c: F.coalesce(nan_to_null(c), F.lit(medians[c]).cast("double")) for c in self.getInputCols()})


class MedianImputer(_StatefulEstimator):
    """Learns interpolated medians (exact percentile) in one aggregate."""

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.cols()
        found = exact_quantiles(df, cols, [0.5])
        return MedianImputerModel(inputCols=cols, state={c: found[c][0] for c in cols})


class ModeImputerModel(_StatefulModel):
    """Replaces NULL with the fitted most frequent value of each column."""

    def _transform(self, df: DataFrame) -> DataFrame:
        modes = self._state()
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c])) for c in self.getInputCols()})


def most_frequent(df: DataFrame, c: str):
    """The most frequent non-null value, ties to the smallest; None if there is none."""
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), F.asc(c)).select(c).first()
    return top[0] if top else None


class ModeImputer(_StatefulEstimator):
    """Learns each column's most frequent non-null value, ties to the smallest."""

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        cols = self.cols()
        return ModeImputerModel(inputCols=cols, state={c: most_frequent(df, c) for c in cols})


class StandardizerModel(_StatefulModel):
    """(x - mean) / population deviation; 0 for a constant column; NULL stays NULL."""

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self._state()
        out = {}
        for c in self.getInputCols():
            mean, std = st[c]["mean"], st[c]["std"]
            x = nan_to_null(c)
            if mean is None:
                out[c] = x
            elif not std:
                out[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                out[c] = (x - F.lit(mean)) / F.lit(std)
        return df.withColumns(out)


class Standardizer(_StatefulEstimator):
    """Learns mean and population deviation of each column over its non-null values."""

    def _fit(self, df: DataFrame) -> StandardizerModel:
        cols = self.cols()
        row = df.agg(*[F.struct(F.avg(nan_to_null(c)).alias("mean"), F.stddev_pop(nan_to_null(c)).alias("std")).alias(c)
                       for c in cols]).first()
        return StandardizerModel(inputCols=cols, state={c: {"mean": row[c]["mean"], "std": row[c]["std"]} for c in cols})


class CategoryEncoderModel(_StatefulModel):
    """One 0/1 column per fitted value (<col>_<value>), values sorted by code point; NULL
    or a value never seen in fitting gives all zeros. With `as_array`, one array column."""

    as_array = Param(Params._dummy(), "as_array", "emit one array column per input", typeConverter=TypeConverters.toBoolean)

    def categories(self) -> dict[str, list[str]]:
        return self._state()

    def output_names(self) -> list[str]:
        return [f"{c}_{v}" for c in self.getInputCols() for v in self.categories()[c]]

    def _transform(self, df: DataFrame) -> DataFrame:
        cats = self.categories()
        as_array = self.getOrDefault(self.as_array) if self.isDefined(self.as_array) else False
        if as_array:
            return df.withColumns({
                f"{c}_onehot": F.array(*[F.when(F.col(c) == F.lit(v), 1).otherwise(0) for v in cats[c]]).cast("array<int>")
                for c in self.getInputCols()})
        return df.withColumns({
            f"{c}_{v}": F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0)
            for c in self.getInputCols() for v in cats[c]})


class CategoryEncoder(_StatefulEstimator):
    """Learns the sorted distinct non-null values of each column (one small aggregate per column)."""

    as_array = Param(Params._dummy(), "as_array", "emit one array column per input", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols=None, as_array=False):
        super(_StatefulEstimator, self).__init__()
        self._setDefault(as_array=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> CategoryEncoderModel:
        cols = self.cols()
        values = {}
        for c in cols:
            distinct = df.where(F.col(c).isNotNull()).groupBy(c).count()
            values[c] = sorted((r[c] for r in distinct.select(c).collect()), key=lambda s: s.encode("utf-32-be"))
        model = CategoryEncoderModel(inputCols=cols, state=values)
        model._set(as_array=self.getOrDefault(self.as_array))
        return model


class CodeMapperModel(_StatefulModel):
    """Maps category text to integer codes: the number after the last underscore for
    identifiers such as ProviderId_4, else the position among the fitted sorted values, counted on from the largest such number."""

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self._state()
        out = {}
        for c in self.getInputCols():
            mapping = F.create_map(*[x for v, code in st[c].items() for x in (F.lit(v), F.lit(code))]) if st[c] else None
            suffix = F.regexp_extract(F.col(c), r"_(\d+)$", 1)
            by_suffix = F.when(suffix != "", suffix.cast("double"))
            out[c] = F.coalesce(by_suffix, mapping[F.col(c)].cast("double")) if mapping is not None else by_suffix
        return df.withColumns(out)


class CodeMapper(_StatefulEstimator):
    def _fit(self, df: DataFrame) -> CodeMapperModel:
        cols = self.cols()
        state = {}
        for c in cols:
            vals = [r[c] for r in df.where(F.col(c).isNotNull()).groupBy(c).count().select(c).collect()]
            plain = sorted((v for v in vals if not _has_numeric_suffix(v)), key=lambda s: s.encode("utf-32-be"))
            # beyond the numbers that identifiers carry, so that no two values share a code
            taken = max((int(v.rpartition("_")[2]) for v in vals if _has_numeric_suffix(v)), default=0)
            state[c] = {v: taken + i + 1 for i, v in enumerate(plain)}
        return CodeMapperModel(inputCols=cols, state=state)


def _has_numeric_suffix(v: str) -> bool:
    head, _, tail = v.rpartition("_")
    return bool(head) and tail.isdigit()


def impute_median(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, MedianImputerModel]:
    model = MedianImputer(inputCols=list(cols)).fit(df)
    return model.transform(df), model


def impute_mode(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, ModeImputerModel]:
    model = ModeImputer(inputCols=list(cols)).fit(df)
    return model.transform(df), model


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "") -> tuple[DataFrame, StandardizerModel]:
    """Population-deviation standardization; with a suffix the originals are kept."""
    src = df.withColumns({f"{c}{suffix}": F.col(c) for c in cols}) if suffix else df
    model = Standardizer(inputCols=[f"{c}{suffix}" for c in cols]).fit(src)
    return model.transform(src), model


def impute_by_type(df: DataFrame, text_cols: Sequence[str], numeric_cols: Sequence[str], time_cols: Sequence[str] = (),
                   mode_below: float = 0.1, time_default: str = "2023-01-01 00:00:00") -> tuple[DataFrame, DataFrame]:
    """Fill every gap by column type. Gaps are counted in one pass; only columns that have
    any get a mode or median.

    Text: the mode when under `mode_below` of rows are missing, else 'Unknown'. Numbers:
    interpolated median (result is double). Times: the latest time, or `time_default`.
    Returns (filled frame, report with rule, fill value and cells filled per filled column).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in text_cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__n"))
    for c in numeric_cols:
        aggs.append(F.count_if(nan_to_null(c).isNull()).alias(f"{c}__n"))
    for c in time_cols:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n"), F.max(c).alias(f"{c}__v")]
    st = df.agg(*aggs).first()
    rows = st["_rows"]
    fills, report = {}, []
    for c in text_cols:
        n = st[f"{c}__n"]
        if n:
            value = most_frequent(df, c) if n / rows < mode_below else None
            use_mode = value is not None
            value = value if use_mode else "Unknown"
            fills[c] = F.coalesce(F.col(c), F.lit(value))
            report.append((c, "mode" if use_mode else "unknown", str(value), n))
    gaps = [c for c in numeric_cols if st[f"{c}__n"]]
    medians = exact_quantiles(df, gaps, [0.5]) if gaps else {}
    for c in gaps:
        fills[c] = F.coalesce(nan_to_null(c), F.lit(medians[c][0]).cast("double"))
        report.append((c, "median", repr(medians[c][0]), st[f"{c}__n"]))
    for c in time_cols:
        n = st[f"{c}__n"]
        if n:
            latest = st[f"{c}__v"]
            value = F.lit(latest) if latest is not None else F.to_timestamp(F.lit(time_default))
            fills[c] = F.coalesce(F.col(c), value.cast("timestamp"))
            report.append((c, "latest" if latest is not None else "default", str(latest or time_default), n))
    schema = "column_name string, rule string, fill_value string, filled bigint"
    return df.withColumns(fills), df.sparkSession.createDataFrame(report, schema)


def transaction_feature_pipeline(numeric: Sequence[str] = ("Amount", "Value", "PricingStrategy", "CountryCode"),
                                 categorical: Sequence[str] = ("ProviderId", "ProductCategory", "ChannelId"),
                                 output: str = "features_vector") -> Pipeline:
    """Median fill then standardization of the numbers, mode fill then one-hot of the
    categories, assembled numbers first."""
    numeric, categorical = list(numeric), list(categorical)
    return Pipeline(stages=[
        MedianImputer(inputCols=numeric),
        Standardizer(inputCols=numeric),
        ModeImputer(inputCols=categorical),
        CategoryEncoder(inputCols=categorical, as_array=True),
    ])


def transaction_features(df: DataFrame, key: str = "TransactionId",
                         numeric: Sequence[str] = ("Amount", "Value", "PricingStrategy", "CountryCode"),
                         categorical: Sequence[str] = ("ProviderId", "ProductCategory", "ChannelId")):
    """Encode every row as a feature array; returns (key + features frame, ordered names, fitted pipeline)."""
    numeric, categorical = list(numeric), list(categorical)
    model = transaction_feature_pipeline(numeric, categorical).fit(df)
    encoder = model.stages[-1]
    names = list(numeric) + encoder.output_names()
    encoded = model.transform(df)
    features = F.concat(F.array(*[F.col(n).cast("double") for n in numeric]),
                        *[F.col(f"{c}_onehot").cast("array<double>") for c in categorical])
    return encoded.select(key, features.alias("features")), names, model


def assemble(cols: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="keep")
