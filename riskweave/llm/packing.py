"""Packing of tokenised documents into training sequences with a controlled source mixture.

Sources queue up and are served in rounds: each earns credit in proportion to its share of all
tokens and is served one quantum whenever its credit suffices. What a source is owed at the
end of a sequence carries over to the next, also where they lie in different partitions, because
the place of every quantum follows from the totals of the queues alone. No task has to
wait for another, and only the last sequence can have padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .bpe import codec
from .tables import few_rows, stored

QUEUES = 4096  # the sources with the fewest documents share the last queue


def places(queue: np.ndarray, block: np.ndarray, totals: list[tuple[int, int, int]], quantum: int) -> np.ndarray:
    """Where in the stream of all tokens a block of a queue starts.

    ``totals`` has (queue, tokens, share). Block b of a queue is due at (2b + 1) / share; the place is
    the number of tokens of all queues that are due before. Ties go to the first queue listed."""
    share = {q: (i, s) for i, (q, _, s) in enumerate(totals)}
    own = np.array([share[q] for q in queue.tolist()], object if max(s for *_, s in totals) ** 2 > 2**60 else np.int64)
    due = (2 * block + 1).astype(own.dtype)
    place = np.zeros(len(block), np.int64)
    for i, (_, tokens, weight) in enumerate(totals):
        reached = due * weight
        last = np.where(i < own[:, 0], reached, reached - 1) // own[:, 1]
        place += np.minimum((last + 1) // 2 * quantum, tokens).astype(np.int64)
    return place


def cut(start: np.ndarray, length: np.ndarray, every: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges at all multiples of ``every``: (index of the range, start, length) of each part."""
    first, last = start // every, (start + length - 1) // every
    parts = last - first + 1
    of = np.repeat(np.arange(len(start)), parts)
    step = first[of] + np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
    low = np.maximum(step * every, start[of])
    return of, low, np.minimum((step + 1) * every, (start + length)[of]) - low


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", end_id: int = 1, length: int = 2048, quantum: int = 256,
                   shares: dict[str, int] | None = None, keep_ids: bool = True) -> DataFrame:
    """Pack every token of every document into sequences of ``length`` tokens.

    Each document's tokens are followed by ``end_id``, so a null or empty text is that one token.
    ``shares`` sets the mixture by source (whole numbers; 1 for sources not named); by
    default a source has its share of all tokens, so that all queues last to the end. Returns one
    row per piece: the id column, ``start`` and ``length`` of the piece in its document's tokens,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, and ``ids``
    (binary, little-endian unsigned 32-bit; null without ``keep_ids``). An empty table gives no pieces; repeated rows are
    packed each on its own; null sources form one queue.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end, reached = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes(), {}
        for batch in few_rows(batches):
            ids = [codec(vocabulary).encode(t.as_py()) + end for t in batch.column("text")]
            sources, before = batch.column("source").to_pylist(), []
            queues, given = [number.get(s, QUEUES - 1) for s in sources], [(shares or {}).get(s) for s in sources]
            for queue, one in zip(queues, ids):
                before.append(reached.get(queue, 0))
                reached[queue] = before[-1] + len(one) // 4
            yield pa.record_batch({
                "id": batch.column("id"), "queue": pa.array(queues, pa.int64()), "share": pa.array(given, pa.int64()),
                "part": pa.array([part] * len(ids), pa.int64()), "before": pa.array(before, pa.int64()),
                "tokens": pa.array([len(i) // 4 for i in ids], pa.int64()), "ids": pa.array(ids, pa.binary())})

    if len(shares or {}) >= QUEUES:
        raise ValueError(f"shares can be set for {QUEUES - 1} sources")
    source = F.col(source_col).cast("string").alias("source")
    largest = docs.groupBy(source).count().orderBy(
        F.coalesce(F.col("source").isin(list(shares or {})), F.lit(False)).desc(), F.desc("count"), "source").limit(QUEUES - 1)
    number = {s: i for i, (s, _) in enumerate(largest.collect())}
    queued = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), source)
    encoded = stored(queued.mapInArrow(
        encode, "id long, queue long, share long, part long, before long, tokens long, ids binary"), "encoded")
    held = stored(encoded.groupBy("queue", "part").agg(F.sum("tokens").alias("held"), F.max("share").alias("share")), "held")
    totals = [(q, int(t), int(s or 1) if shares else int(t)) for q, t, s in
              held.groupBy("queue").agg(F.sum("held"), F.max("share")).orderBy("queue").collect()]
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(held.select("queue", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base")), "bases")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            if not batch.num_rows:
                continue
            queue, tokens, at = (batch.column(c).to_numpy() for c in ("queue", "tokens", "at"))
            doc, low, size = cut(at, tokens, quantum)
            block = low // quantum
            spot = places(queue[doc], block, totals, quantum) + low - block * quantum
            of, there, size = cut(spot, size, length)
            doc, start = doc[of], (low - at[doc])[of] + there - spot[of]
            ids = batch.column("ids")
            raw = [ids[i].as_py() for i in range(len(ids))]
            pieces = [raw[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), size.tolist())]
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(doc)), "start": pa.array(start), "length": pa.array(size),
                "ids_crc32": pa.array([zlib.crc32(p) for p in pieces], pa.int64()), "doc_tokens": pa.array(tokens[doc]),
                "sequence_id": pa.array(there // length), "offset": pa.array(there % length), "ids": pa.array(pieces if keep_ids else [None] * len(pieces), pa.binary())})

    return (encoded.join(bases, ["queue", "part"]).select("id", "queue", "tokens", (F.col("base") + F.col("before")).alias("at"), "ids")
            .mapInArrow(place, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
            .withColumnRenamed("id", id_col))
