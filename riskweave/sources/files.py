"""Sinks and file sources: header CSV, Parquet tables, feature matrices, JSON reports and
saved models. Every writer replaces earlier output at its path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text tokens read as missing in CSV input (pandas-style defaults).
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "n/a", "<NA>"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, limit: int | None = None) -> DataFrame:
    """Header CSV with a declared schema (or inferred types when none is given); the usual
    missing-value tokens of string columns become NULL."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c)) for c in strings})
    return df.limit(limit) if limit is not None else df


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Header CSV, replacing earlier output; only the listed columns that exist are kept."""
    if columns is not None:
        df = df.select(*[c for c in columns if c in df.columns])
    df.write.mode("overwrite").option("header", True).csv(path)


#: Escapes that keep each row on one line and a missing value apart from an empty text.
ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))
MISSING, EMPTY = "\\N", "\\E"
EXACT = {"header": True, "quoteAll": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
         "ignoreTrailingWhiteSpace": False}


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Header CSV from which read_exact_csv restores every value unchanged."""
    def escaped(c):
        text = F.col(c).cast("string")
        for plain, code in ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(code))
        return F.when(text == "", EMPTY).otherwise(F.coalesce(text, F.lit(MISSING))).alias(c)

    df.select(*map(escaped, df.columns)).write.mode("overwrite").options(**EXACT).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by write_exact_csv, by the names in the header, typed as declared.

    Fails with the name of a declared column that the header lacks."""
    header = spark.read.options(**EXACT).csv(path).columns
    missing = [f.name for f in schema if f.name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    rows = spark.read.options(**EXACT).schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(path)

    def restored(field):
        text = F.when(F.col(field.name) != MISSING, F.col(field.name))
        for plain, code in reversed(ESCAPES):
            text = F.replace(text, F.lit(code), F.lit(plain))
        return F.when(F.col(field.name) == EMPTY, "").otherwise(text).cast(field.dataType).alias(field.name)

    return rows.select(*map(restored, schema))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Parquet table, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_features(df: DataFrame, names: Sequence[str], path: str) -> None:
    """A feature matrix with its row key, plus the ordered (position, name) table beside it."""
    write_table(df, f"{path}/matrix")
    spark = df.sparkSession
    spark.createDataFrame(list(enumerate(names)), "position int, name string").coalesce(1) \
        .write.mode("overwrite").parquet(f"{path}/names")


def write_report(df: DataFrame, path: str) -> None:
    """A (one-row) report frame as one JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
