"""CSV files that other systems wrote: typed rows, with broken records set aside.

The files are parsed once. Good and broken records go to one table, parted by whether they are good, so
counting them reads no record again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import write_table

# Quoted fields may hold line breaks, so a file is parsed by one task: large exports should come as many files.
# Every file must have the header of the first; a differing one fails instead of filling wrong columns.
FORMAT = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False, "columnPruning": False,
          "columnNameOfCorruptRecord": "_record"}
NUMBER = r"^\s*[+-]?(Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"


def _typed(text: Column, kind: T.DataType, not_a_number: Sequence[str]) -> Column:
    """The field as its declared type; null where it holds no such value."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.FractionalType):
        return F.when(text.isin(list(not_a_number)), F.lit("NaN")).when(text.rlike(NUMBER), text).try_cast(kind)
    if isinstance(kind, T.IntegralType):  # also 255.0, as some systems write whole numbers of columns with gaps
        exact = F.when(text.rlike(NUMBER), text).try_cast("decimal(38,10)")
        return F.when(exact == F.floor(exact), exact).cast("decimal(38,0)").cast("string").try_cast(kind)
    return text.try_cast(kind)


def load_csv(spark: SparkSession, path: str, schema: T.StructType, out: str,
             not_a_number: Sequence[str] = ("n/a", "NaN", "nan")) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Good rows by the declared schema, the quarantine (record, reason), and counts of read, good and quarantined.

    Columns are found by their names in the header; further ones are ignored, and a missing one raises an error that
    names it. Empty fields are null. A record is broken if it has more or fewer fields than the header, or if a filled
    field does not hold a value of its type. All is written under ``out``, which should be a new folder."""
    header = spark.read.options(**FORMAT).csv(path).columns
    missing = [f.name for f in schema if f.name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    texts = T.StructType([T.StructField(c, T.StringType()) for c in [*header, "_record"]])
    rows = spark.read.options(**FORMAT).schema(texts).csv(path)

    fields = {f.name: F.nullif(F.col(f"`{f.name}`"), F.lit("")) for f in schema}
    typed = {f.name: _typed(fields[f.name], f.dataType, not_a_number) for f in schema}
    wrong = [F.when(fields[f.name].isNotNull() & typed[f.name].isNull(), F.lit(f"no {f.dataType.simpleString()} in {f.name}"))
             for f in schema if not isinstance(f.dataType, T.StringType)]
    reason = F.coalesce(F.when(F.col("_record").isNotNull(), F.lit("number of fields")), *wrong)
    # a record with a wrong value has been parsed whole, so its text is put together from its fields
    joined = F.concat_ws(",", *[_quoted(F.coalesce(F.col(f"`{c}`"), F.lit(""))) for c in header])
    staged = (rows.select(*[typed[f.name].alias(f.name) for f in schema], reason.alias("_reason"),
                          F.when(reason.isNotNull(), F.coalesce("_record", joined)).alias("_record"))
              .withColumn("_good", F.col("_reason").isNull()))
    write_table(staged, f"{out}/records", partition_by=["_good"])
    stored = spark.read.schema(staged.schema).parquet(f"{out}/records")
    # An Observation would be shorter, but once a session has used one, Spark 4.1 can't send newly fitted models to its tasks
    counts = stored.agg(F.count(F.lit(1)).alias("read"), F.count_if("_good").alias("good"),
                        F.count_if(~F.col("_good")).alias("quarantined")).first().asDict()
    write_table(spark.createDataFrame([counts], "read bigint, good bigint, quarantined bigint"), f"{out}/counts")

    return (stored.where("_good").select(*[f"`{f.name}`" for f in schema]),
            stored.where("not _good").select(F.col("_record").alias("record"), F.col("_reason").alias("reason")), counts)


def _quoted(text: Column) -> Column:
    return F.when(text.rlike('[,"\\r\\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)
