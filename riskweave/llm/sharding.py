"""Sharding of documents by vector bin packing: bytes, tokens and rows are balanced jointly.

Equal texts form a group and stay together, but for groups too large for one shard, which are
split. Large groups are parcels of their own, the others are bundled into a bounded number of parcels of
very different size, and each parcel, largest first, goes where the dot product of its load with the
residual capacity is highest. The small parcels at the end level out what the large ones left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import stored

PARCELS = 64  # parcels of each size class and shard
CLASSES = (900, 990)  # of 1000 groups, those below the first are dealt into the large parcels, and so on


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each load vector, each measure being balanced over the shards."""
    loads = loads / np.maximum(loads.sum(axis=0), 1) * shards
    residual, shard = np.ones((shards, loads.shape[1])), np.zeros(len(loads), int)
    for i in np.argsort(-loads.max(axis=1), kind="stable"):
        shard[i] = np.argmax(residual @ loads[i])
        residual[shard[i]] -= loads[i]
    return shard


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 24) -> DataFrame:
    """Assign every row to a shard from 0 to ``shards - 1``.

    Returns the id, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``tokens`` (blanks plus 1), ``shard``
    and ``slot``, which counts from 0 without gaps within a shard. A null text has no bytes or tokens and
    forms a group of its own; repeated rows each get a slot.
    """
    text = F.col(text_col)
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.coalesce(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1, F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64(text, F.length(text)).alias("same")), "sizes")
    total = rows.agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).first()
    share = F.greatest(F.sum("size") / max(total.size or 0, 1), F.sum("tokens") / max(total.tokens or 0, 1),
                       F.count("*") / max(total.rows, 1)) * shards
    # at most three groups for each of shards * PARCELS can be over 1
    large = rows.groupBy("same", "text_crc32").agg(share.alias("share")).select(
        "same", "text_crc32", F.ceil(F.col("share") * PARCELS).alias("pieces"), (F.col("share") <= 1).alias("fits")).where("pieces > 1")
    step = F.pmod(F.col("same"), F.lit(1000))
    small = (F.when(step < CLASSES[0], 0).when(step < CLASSES[1], 1).otherwise(2) * F.lit(shards * PARCELS)
             + F.pmod(F.xxhash64("same"), F.lit(shards * PARCELS)))
    # the rows of a large group are numbered in pieces, also where these go to the same shard
    piece = F.when(F.col("pieces").isNotNull(), F.xxhash64("same", F.pmod(F.xxhash64("id"), F.col("pieces")))).otherwise(small)
    dealt = stored(rows.join(F.broadcast(large), ["same", "text_crc32"], "left")
                   .select("id", "size", "text_crc32", "tokens", piece.cast("long").alias("piece"),
                           F.when(F.col("fits"), F.xxhash64("same", "text_crc32")).otherwise(piece).cast("long").alias("parcel")), "parcels")
    loads = dealt.groupBy("parcel", "piece").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("parcel", "piece").collect()
    parcels, of = np.unique(np.array([r[0] for r in loads], np.int64), return_inverse=True)
    summed = np.zeros((len(parcels), 3))
    np.add.at(summed, of, np.array([r[2:] for r in loads], float).reshape(-1, 3))
    shard = place(summed, shards)[of]
    filled, placed = [0] * shards, []
    for r, s in zip(loads, shard.tolist()):
        placed.append((r[0], r[1], s, filled[s]))
        filled[s] += r[4]
    where = docs.sparkSession.createDataFrame(placed, "parcel long, piece long, shard int, first long")
    rank = F.row_number().over(Window.partitionBy("parcel", "piece").orderBy("id", "text_crc32", "size"))
    return dealt.withColumn("rank", rank).join(F.broadcast(where), ["parcel", "piece"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "tokens", "shard", (F.col("first") + F.col("rank") - 1).alias("slot"))
