"""Sets of tables published together at a fixed place.

A version is a small list of where its tables lie. It counts from the moment an empty marker with its name appears,
a single step on any file system, so readers find all tables of one version or all of another. Tables are never
written over: whoever opened an earlier version reads on. Nothing is deleted here; `expired_versions` lists what the
storage's clean-up may remove.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..session import create_marker, list_names

LISTS, MARKERS = "versions", "finished"


def _finished(spark: SparkSession, place: str) -> list[str]:
    """Names of the finished versions, oldest first: a running number, the time in seconds and a random part."""
    return sorted(list_names(spark, f"{place}/{MARKERS}"))


def publish(spark: SparkSession, place: str, tables: Mapping[str, str]) -> str:
    """Make these written tables (name to path) the ones that readers find at ``place``; returns the version."""
    draft = uuid.uuid4().hex
    spark.createDataFrame(list(tables.items()), "table_name string, path string").coalesce(1).write.parquet(f"{place}/{LISTS}/{draft}")
    for path in tables.values():
        spark.read.parquet(path)  # an unreadable table must fail here, not at the readers
    earlier = _finished(spark, place)
    number = int(earlier[-1].split("-")[0]) + 1 if earlier else 1
    version = f"{number:012d}-{int(time.time())}-{draft}"
    create_marker(spark, f"{place}/{MARKERS}/{version}")
    return version


def _paths(spark: SparkSession, place: str, version: str) -> dict[str, str]:
    return {r.table_name: r.path for r in spark.read.parquet(f"{place}/{LISTS}/{version.split('-')[-1]}").collect()}


def read_published(spark: SparkSession, place: str, version: str | None = None) -> dict[str, DataFrame]:
    """All tables of one version, by default the last finished one."""
    if version is None:
        finished = _finished(spark, place)
        if not finished:
            raise FileNotFoundError(f"nothing has been published at {place}")
        version = finished[-1]
    return {name: spark.read.parquet(path) for name, path in _paths(spark, place, version).items()}


def expired_versions(spark: SparkSession, place: str, keep_seconds: int = 7 * 86_400) -> DataFrame:
    """Tables of versions that were replaced at least so long ago: version, table_name, path."""
    finished = _finished(spark, place)
    # a version is out of date from the time of the next one
    old = [v for v, after in zip(finished, finished[1:]) if int(after.split("-")[1]) <= time.time() - keep_seconds]
    still_used = {path for v in finished if v not in old for path in _paths(spark, place, v).values()}
    rows = [(v, name, path) for v in old for name, path in _paths(spark, place, v).items() if path not in still_used]
    return spark.createDataFrame(rows, "version string, table_name string, path string")
