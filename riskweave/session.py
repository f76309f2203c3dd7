"""Session helpers: a tuned local session for development, UTC time handling and the
shared folder used for written tables, saved models and checkpoints.

On a cluster the shared folder comes from ``spark.checkpoint.dir`` (or an explicit
``riskweave.output.dir``); only a local session without one gets a private scratch
folder, so nothing ever lands on a machine-local disk of a cluster node.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "riskweave.output.dir"


def build_session(master: str = "local[*]", app: str = "riskweave", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the library expects: UTC, adaptive execution, Arrow."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All calendar parts and text times in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a local session without one gets a scratch folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running riskweave jobs")
    scratch = tempfile.mkdtemp(prefix="riskweave-ckpt-")
    sc.setCheckpointDir(scratch)
    return scratch


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's written tables and models, under the shared output root."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = checkpoint_dir(spark) + "/riskweave-output"
        spark.conf.set(OUTPUT_CONF, root)
    return "/".join([root.rstrip("/"), *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for what one call of a job writes, so that frames read from
    earlier calls stay readable."""
    return output_dir(spark, *parts, uuid.uuid4().hex)


def _hadoop_path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file system has this file or folder."""
    files, found = _hadoop_path(spark, path)
    return files.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, found = _hadoop_path(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    files, found = _hadoop_path(spark, path)
    return [f.getPath().getName() for f in files.listStatus(found)] if files.exists(found) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself."""
    files, found = _hadoop_path(spark, path)
    files.delete(found, True)


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file; fails if there is one already."""
    files, found = _hadoop_path(spark, path)
    files.create(found, False).close()


def table_tag(spark: SparkSession, path: str, state_too: bool = True) -> str:
    """Short tag of a stored table's place and state: it changes when the table is written anew,
    unless only the place is asked for."""
    files, found = _hadoop_path(spark, path)
    state = ""
    if state_too and files.exists(found):
        state = "|".join(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files.listStatus(found))
    return hashlib.sha1(f"{files.makeQualified(found)}|{state}".encode()).hexdigest()[:12]


def materialize(df):
    """Cut lineage at a table that later steps read several times: a reliable checkpoint in
    the shared checkpoint folder, so a lost executor re-reads it instead of recomputing
    the aggregation from the raw feed."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
