"""Daily fraud counts and amounts, kept up to date while payments arrive.

A payment counts once and in the day of its own time, however late or often it is delivered, so the
stream keeps every transaction id it has seen (on disk, in RocksDB) and sets no watermark.
Each micro-batch replaces the small table of daily counts as a whole, so repeating one after a restart
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import money_sum_or_zero, nan_to_null, parse_event_time
from ..session import is_folder, output_dir, path_exists, table_tag, use_utc
from ..sources.files import write_table
from ..sources.tables import PAYMENTS_SCHEMA, table_path

COUNTS = "day date, category string, payments bigint, frauds bigint, fraud_share double, fraud_amount double"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_fraud(payments: DataFrame) -> DataFrame:
    """Payments, frauds, their share and their summed absolute amount per UTC day and product category.

    Categories are compared without white space at their ends and in lower case; a missing one is a category, too."""
    fraud = F.col("FraudResult") == 1
    category = F.lower(F.regexp_replace("ProductCategory", r"^\s+|\s+$", ""))
    return (payments.dropDuplicates(["TransactionId"])
            .groupBy(F.to_date("t").alias("day"), category.alias("category"))
            .agg(F.count(F.lit(1)).alias("payments"), F.count_if(fraud).alias("frauds"),
                 money_sum_or_zero(F.when(fraud, F.abs(nan_to_null("Amount")))).alias("fraud_amount"))
            .select("day", "category", "payments", "frauds", (F.col("frauds") / F.col("payments")).alias("fraud_share"), "fraud_amount"))


def monitor_payments(spark: SparkSession, source: str, out_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all payments that have arrived in the Parquet folder `source` since the last call with this
    `out_dir`, and return the daily counts. Payments without a valid time go to its rejects table."""
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(PAYMENTS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    timed = reader.parquet(source).withColumn("t", parse_event_time("TransactionStartTime"))
    table = f"{out_dir}/daily"

    def replace(counts: DataFrame, batch: int) -> None:
        write_table(counts, table)

    rejects = timed.where("t is null").drop("t").writeStream.format("parquet").option("path", f"{out_dir}/rejects")
    counts = daily_fraud(timed.where("t is not null")).writeStream.outputMode("complete").foreachBatch(replace)
    for name, writer in (("rejects", rejects), ("daily", counts)):
        query = writer.option("checkpointLocation", f"{out_dir}/_checkpoints/{name}").trigger(availableNow=True).start()
        query.awaitTermination()
    if not path_exists(spark, table):
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(table)


def fraud_monitor_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored payments into daily fraud counts to the end of the input."""
    table = table_path(base_dir, "payments")
    folder = is_folder(spark, table)
    # a folder grows by files, which the stream goes on from; a single file can only be replaced, and is counted anew
    out_dir = output_dir(spark, "fraud_monitor", table_tag(spark, table, state_too=not folder))
    if folder:
        return monitor_payments(spark, table, out_dir)
    return monitor_payments(spark, base_dir, out_dir, file_glob="payments.parquet")
