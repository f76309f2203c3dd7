"""Written intermediate tables and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, remove_folder

WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)

def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that later steps read more than once to the shared checkpoint folder
    and read it back. It survives lost executors, and the planner knows its true size."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if (written := WRITTEN.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def superseded_tables() -> Iterator:
    """Gives a function that removes all tables ``stored`` wrote in this block but the latest, and lets Spark remove
    the shuffle files behind them. Call it when only the latest is still read: a long chain of steps then needs no
    more disk than its largest step."""
    written: list[str] = []
    before = WRITTEN.set(written)

    def drop(spark) -> None:
        while len(written) > 1:
            remove_folder(spark, written.pop(0))
        spark._jvm.System.gc()  # shuffle files go once the JVM has collected the frames that made them

    try:
        yield drop
    finally:
        WRITTEN.reset(before)


def hashed_share(col: str, share: float) -> Column:
    """Whether a row belongs to a sample of about this share of all rows, decided by the hash of a column. The whole
    64-bit hash counts, so that a sample of billions of rows is no coarser than one of hundreds."""
    return F.lit(True) if share >= 1 else F.xxhash64(col) < int(share * 2**64) - 2**63


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what is made of them needs little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of an undirected graph.

    ``edges`` has two integer columns ``a`` and ``b``; the result has ``node`` and
    ``component``, without the nodes that are their own component's smallest.
    Alternates large-star and small-star steps, so a path of any length is done in
    logarithmically many rounds, and hubs are pre-aggregated instead of gathered.
    Null ends and self-links are ignored; no edges give an empty table.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
