"""Validation of scoring-request bodies.

Each body is parsed once into a VARIANT (`try_parse_json`), and every field's JSON token
type is read with `schema_of_variant`, so a number and a string holding a number are told
apart without any Python per row. Errors are collected in field order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import running_totals
from ..session import materialize

NUMBER_FIELDS = ["amount_count", "amount_sum", "amount_mean", "amount_std", "amount_min", "amount_max", "amount_median"]
CODE_FIELDS = ["most_common_CurrencyCode", "most_common_ProviderId", "most_common_ProductId",
               "most_common_ProductCategory", "most_common_ChannelId"]
REQUEST_FIELDS = NUMBER_FIELDS + CODE_FIELDS

DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
INTEGER_TEXT = r"^[+-]?\d+\z"


def _field(v, name: str):
    raw = F.col(f"_r_{name}")
    kind = F.col(f"_k_{name}")
    missing = raw.isNull() | (kind == "VOID")
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    text = F.regexp_replace(F.try_variant_get(raw, "$", "string"), r"^\s+|\s+\z", "")
    return raw, kind, missing, numeric, text


def _number(v, name: str):
    raw, kind, missing, numeric, text = _field(v, name)
    as_number = F.try_variant_get(raw, "$", "double")
    from_text = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    value = F.when(missing, None).when(numeric, as_number).when(kind == "STRING", from_text)
    value = F.when(F.abs(value) < float("inf"), value)  # 1e999 is too large for a double
    error = F.when(missing, F.lit(f"{name}:missing")).when(value.isNull(), F.lit(f"{name}:type"))
    return value, error


def _code(v, name: str):
    raw, kind, missing, numeric, text = _field(v, name)
    as_number = F.try_variant_get(raw, "$", "double")
    integral = numeric & (as_number == F.floor(as_number))
    from_text = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    value = (F.when(missing, None).when(integral, F.try_variant_get(raw, "$", "bigint"))
             .when(kind == "STRING", from_text))
    error = F.when(missing, F.lit(f"{name}:missing")).when(value.isNull(), F.lit(f"{name}:type"))
    return value, error


def validate_requests(df: DataFrame, payload: str = "payload", keep=("request_id", "received_at")) -> DataFrame:
    """One row per request: valid, errors (field order) and the twelve typed fields; a body
    that is not a JSON object gives ['payload:invalid'] and NULL fields. Of a field that is sent twice the
    last value counts."""
    keep = list(keep)
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.select(*keep, F.try_parse_json(F.col(payload)).alias("_v"))
    v = F.col("_v")
    fields = parsed.select(*keep, F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)).alias("_obj"),
                           *[F.try_variant_get(v, f"$.{n}", "variant").alias(f"_r_{n}") for n in REQUEST_FIELDS])
    df = fields.select(*keep, "_obj", *[F.col(f"_r_{n}") for n in REQUEST_FIELDS],
                       *[F.schema_of_variant(F.col(f"_r_{n}")).alias(f"_k_{n}") for n in REQUEST_FIELDS])
    is_object = F.col("_obj")
    values, errors = {}, []
    for name in NUMBER_FIELDS:
        values[name], e = _number(v, name)
        errors.append(e)
    for name in CODE_FIELDS:
        values[name], e = _code(v, name)
        errors.append(e)
    field_errors = F.filter(F.array(*errors), lambda e: e.isNotNull())
    all_errors = F.when(is_object, field_errors).otherwise(F.array(F.lit("payload:invalid")))
    staged = df.select(*keep, all_errors.alias("errors"),
                       *[F.when(is_object, values[n]).alias(n) for n in REQUEST_FIELDS])
    return staged.select(*keep, (F.size("errors") == 0).alias("valid"), "errors",
                         *[F.col(n).cast("double").alias(n) for n in NUMBER_FIELDS],
                         *[F.col(n).cast("bigint").alias(n) for n in CODE_FIELDS])


def field_drift(validated: DataFrame, since: str, received: str = "received_at") -> DataFrame:
    """How far each field of validated requests has moved, per month from `since` (UTC) on.

    Returns month, field, requests, errors (missing or mistyped) and ks_distance, the
    Kolmogorov-Smirnov distance of the month's values to those received before `since`; null if
    either has none. Bodies that are no JSON object are left out. Values are counted first, so
    the two distributions are compared on distinct values only."""
    month = F.when(F.col(received) >= F.lit(since).cast("timestamp"), F.trunc(received, "month"))
    fields = F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).cast("double").alias("value")) for n in REQUEST_FIELDS]))
    values = materialize(validated.where(~F.array_contains("errors", "payload:invalid") & F.col(received).isNotNull())
                         .select(month.alias("month"), fields.alias("f")).groupBy("month", "f.field", "f.value")
                         .agg(F.count(F.lit(1)).alias("n")))
    typed = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    totals = values.groupBy("month", "field").agg(F.sum("n").alias("requests"), typed.alias("typed"))
    known = values.where("value is not null")
    old = known.groupBy("field", "value").agg(F.coalesce(F.sum(F.when(F.col("month").isNull(), F.col("n"))), F.lit(0)).alias("old"))
    old = running_totals(old, "value", ["old"], partition_cols=["field"])
    new = running_totals(known.where("month is not null"), "value", ["n"], partition_cols=["field", "month"])
    sizes = totals.where("month is not null").join(
        totals.where("month is null").select("field", F.col("typed").alias("before")), "field", "left")

    def apart(new_count, old_count):
        return F.abs(new_count / F.col("typed") - F.try_divide(old_count, F.col("before")))

    # the largest distance lies at one of the month's values or just below it
    distance = F.greatest(apart(F.col("cum_n"), F.col("cum_old")), apart(F.col("cum_n") - F.col("n"), F.col("cum_old") - F.col("old")))
    largest = (new.join(old, ["field", "value"]).join(sizes, ["field", "month"])
               .groupBy("field", "month").agg(F.max(distance).alias("ks_distance")))
    return sizes.join(largest, ["field", "month"], "left").select(
        "month", "field", "requests", (F.col("requests") - F.col("typed")).alias("errors"), "ks_distance")
