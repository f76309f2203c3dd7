"""Document fingerprints: the k smallest hashes of a text's word shingles.

Fingerprints of parts merge into that of the whole, and two of them estimate resemblance,
containment and the number of distinct shingles without the texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import shingle_set
from .tables import few_rows

KEPT = 128
WIDTH = 5


def fingerprint(text: str | None, width: int = WIDTH, kept: int = KEPT) -> np.ndarray:
    """The smallest 32-bit shingle hashes in ascending order; none for a text without words."""
    return np.unique((shingle_set(text, width) >> np.uint64(32)).astype("<u4"))[:kept]


def merge(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> np.ndarray:
    """The fingerprint of both parts together."""
    return np.union1d(a, b)[:kept]


def distinct_shingles(a: np.ndarray, kept: int = KEPT) -> float:
    """Estimated number of distinct shingles, exact below ``kept``."""
    return float(len(a)) if len(a) < kept else (kept - 1) * 2**32 / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated shared part of all shingles of both; 1 for two texts without words."""
    both = merge(a, b, kept)
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean()) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray, kept: int = KEPT) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    if not len(a):
        return 1.0
    union = distinct_shingles(merge(a, b, kept), kept)
    return min(1.0, resemblance(a, b, kept) * union / distinct_shingles(a, kept))


def written(a: np.ndarray) -> str:
    return base64.b64encode(a.tobytes()).decode()


def read(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4")


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal documents out by id range, each range followed by a copy of the document after it.

    "After" means descending id; the first follows the last. Columns: ``part``, ``copy`` (0 for the
    documents themselves), ``id`` and ``text``, sorted within partitions."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array(rows.approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts) or [], float)
    lowest = np.iinfo(np.int64).min  # stands for a missing id

    @F.pandas_udf("int")
    def part_of(ids):
        return ids.astype(float).map(lambda i: int(np.searchsorted(bounds, i, "right")))

    key = F.coalesce("id", F.lit(int(lowest)))
    rows = rows.withColumn("key", key).withColumn("part", part_of("key"))
    tops = rows.groupBy("part").agg(F.max("key").alias("top")).orderBy("part").collect()
    # the largest id of a range comes after the smallest of the next range that has documents
    goes_to = F.array()
    after = {low.top: high.part for low, high in zip(tops, tops[1:] + tops[:1])}
    if after:
        moves = F.create_map(*[F.lit(x) for pair in after.items() for x in pair])
        goes_to = F.array_compact(F.array(F.element_at(moves, F.col("key"))))
    placed = rows.select("id", "key", "text", F.posexplode(F.concat(F.array("part"), goes_to)).alias("copy", "part"))
    return placed.repartitionById(parts, "part").sortWithinPartitions("part", "copy", F.desc("key"))


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it.

    The edit replaces the last third of a text (code points, rounded down) by as many from the
    start of the next document in descending id order. Returns the id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the estimated resemblance
    of the document to its edited version (``near_edited``) and to the next document
    (``near_next``). A null text counts as empty. A single document is its own next one. Rows
    without an id come last; rows of equal id stand in any order.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in few_rows(batches):
            found = []
            for part, copy, key, text in zip(*(batch.column(c) for c in ("part", "copy", "id", "text"))):
                text, part = text.as_py() or "", part.as_py()
                now = (part, copy.as_py(), key.as_py(), text, fingerprint(text))
                if last and last[0] == part and not last[1]:
                    cut = len(last[3]) // 3
                    edited = last[3][:len(last[3]) - cut] + text[:cut]
                    marks = fingerprint(edited)
                    found.append((last[2], len(last[3]), hashlib.sha256(edited.encode()).hexdigest(), written(last[4]),
                                  written(marks), resemblance(last[4], marks), resemblance(last[4], now[4])))
                last = now
            if found:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=names)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return (with_next(docs, id_col, text_col).select("part", "copy", "id", "text")
            .mapInArrow(compare, "id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("id", id_col))
