"""Streaming scoring of arriving requests.

Spark's file stream knows a file by its name alone, so one that is replaced by a longer version would never be read
again. Arrivals are therefore noted in a ledger with their size and time, and the stream reads the
ledger: a file that changed is a new entry. Each micro-batch validates and scores the requests of its
files that have not been scored before, and writes them to a folder of its own, so repeating
a batch after a restart neither loses nor repeats a row. Nothing is dropped for lateness.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import requests as req
from ..plans.modelling import dataset_tag
from ..plans.scoring import ensure_request_model, score_valid
from ..session import is_folder, materialize, output_dir, path_exists, use_utc
from ..sources.files import load_model, write_table
from ..sources.tables import RISK_REQUESTS_SCHEMA, read_requests, table_path

LEDGER = "path string, length long, modificationTime timestamp"
RESULTS = "request_id bigint, received_at timestamp, risk_probability double, risk_label int"
REJECTS = "request_id bigint, received_at timestamp, errors array<string>"
FILES_PER_BATCH = 1000


def note_arrivals(spark: SparkSession, source: str, ledger: str, file_glob: str | None = None,
                  files_per_batch: int = FILES_PER_BATCH) -> int:
    """Add the files of `source` that are new, or have another size or time than when they were last noted, to
    the ledger; returns their number. Each file of the ledger lists about `files_per_batch` of them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    found = reader.load(source).select("path", "length", "modificationTime")  # file contents are not read
    if path_exists(spark, ledger):
        found = found.join(spark.read.schema(LEDGER).parquet(ledger), ["path", "length", "modificationTime"], "left_anti")
    found = materialize(found)
    count = found.count()
    if count:
        found.repartition(math.ceil(count / files_per_batch)).write.mode("append").parquet(ledger)
    return count


def earlier(spark: SparkSession, sink: str, schema: str, batch: int | None = None) -> DataFrame:
    """What the batches before this one wrote to a sink, or all of them."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch long").parquet(sink)
    return (rows if batch is None else rows.where(F.col("batch") < batch)).drop("batch")


def start_scoring_stream(spark: SparkSession, ledger: str, model_path: str, out_dir: str, available_now: bool = True,
                         ledger_files_per_trigger: int = 1):
    """Start the stream that scores the files of the ledger; returns its StreamingQuery handle."""
    use_utc(spark)
    model = load_model(model_path)

    def score(entries: DataFrame, batch: int) -> None:
        session = entries.sparkSession
        paths = [r.path for r in entries.select("path").distinct().collect() if path_exists(session, r.path)]
        if not paths:
            return
        checked = materialize(req.validate_requests(session.read.schema(RISK_REQUESTS_SCHEMA).parquet(*paths)))
        for name, schema, rows in (("results", RESULTS, checked.where("valid")), ("rejects", REJECTS, checked.where("not valid"))):
            known = earlier(session, f"{out_dir}/{name}", schema, batch).select("request_id")
            new = rows.dropDuplicates(["request_id"]).join(known, "request_id", "left_anti")
            new = score_valid(model, new) if name == "results" else new.select("request_id", "received_at", "errors")
            write_table(new, f"{out_dir}/{name}/batch={batch}")

    writer = (spark.readStream.schema(LEDGER).option("maxFilesPerTrigger", ledger_files_per_trigger).parquet(ledger)
              .writeStream.foreachBatch(score).option("checkpointLocation", f"{out_dir}/_checkpoints/scores"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def run_to_end(spark: SparkSession, source: str, model_path: str, out_dir: str,
               files_per_batch: int = FILES_PER_BATCH, file_glob: str | None = None) -> DataFrame:
    """Score all requests that have arrived in the Parquet folder `source` since the last call with this
    `out_dir`, and return all results so far."""
    ledger = f"{out_dir}/ledger"
    note_arrivals(spark, source, ledger, file_glob, files_per_batch)
    if path_exists(spark, ledger):
        start_scoring_stream(spark, ledger, model_path, out_dir).awaitTermination()
    return earlier(spark, f"{out_dir}/results", RESULTS)


def score_requests_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored requests through validation and scoring to the end of the input. Scores of requests that a replaced
    table no longer has are left out."""
    model_path = ensure_request_model(spark, base_dir)
    out_dir = output_dir(spark, "score_requests_stream", dataset_tag(spark, base_dir))
    table = table_path(base_dir, "risk_requests")
    place, glob = (table, None) if is_folder(spark, table) else (base_dir, "risk_requests.parquet")
    scores = run_to_end(spark, place, model_path, out_dir, file_glob=glob)
    return scores.join(read_requests(spark, base_dir).select("request_id"), "request_id", "left_semi")
