"""Near-duplicate search among embeddings with an inverted multi-index.

Each vector half has its own codebook; the two together form a grid of cells. A vector visits
the cells of the grid in which a partner can lie, nearest first: for each half the distance to the
border of a cell bounds that to any vector in it. The traversal ends where no cell
can hold a partner any more, so that the search misses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import connected_components, stored

SAMPLE = 20_000  # vectors, at most about so many, that the codebooks are fitted on
CELL = 200  # vectors of one label that a cell should hold
BLOCK = 1024  # vectors compared at a time


def codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """K-means centres of a sample, reproducible."""
    centres = points[np.random.default_rng(7).choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)
        for c in range(len(centres)):
            if (nearest == c).any():
                centres[c] = points[nearest == c].mean(axis=0)
    return np.unique(centres, axis=0)


def borders(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Least distance of each point to each cell of a codebook; 0 for its own."""
    far = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    own = np.argmin(far, axis=1)
    apart = np.sqrt(((centres[own][:, None] - centres[None]) ** 2).sum(2)) * 2
    least = np.maximum(far - far.min(axis=1, keepdims=True), 0) / np.where(apart > 0, apart, 1)
    least[np.arange(len(points)), own] = 0
    return least


def visits(first: np.ndarray, second: np.ndarray, reach: float) -> tuple[list[int], list[int]]:
    """Own cell and the other cells to visit, nearest first, for one vector.

    Both lists of distances are walked in ascending order until their sum of squares exceeds the reach."""
    i, j = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    rows = np.searchsorted(first[i] ** 2, reach, "right")
    ends = np.searchsorted(second[j] ** 2, reach - first[i[:rows]] ** 2, "right")
    cells = np.concatenate([i[r] * len(second) + j[:end] for r, end in enumerate(ends.tolist())])
    return int(i[0] * len(second) + j[0]), cells.tolist()


def compare(table: pa.Table, least: float) -> pa.Table:
    """Links of a block's vectors with each other and with its visitors: how many each has, and as many
    of the links themselves as connect what is linked."""
    ids, copies, visitor = (table[c].to_numpy() for c in ("id", "copies", "visitor"))
    vectors = np.stack([np.asarray(v.as_py()) for v in table["vector"]])
    order = np.lexsort((ids, visitor))
    ids, copies, vectors, home = ids[order], copies[order], vectors[order], int((~visitor).sum())
    links, group, found = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    for at in range(0, len(ids), BLOCK):
        near = vectors[at:at + BLOCK] @ vectors[:home].T >= least
        rows, cols = np.nonzero(near)
        rows = rows + at
        once = rows > cols  # a pair of home vectors turns up twice, itself included
        rows, cols = rows[once], cols[once]
        np.add.at(links, rows, copies[cols])
        np.add.at(links, cols, copies[rows])
        # of all links, keep one to each group that a vector is not yet in
        for i, partners in zip(np.unique(rows), np.split(cols, np.flatnonzero(np.diff(rows)) + 1)):
            groups, first = np.unique(group[partners], return_index=True)
            for g, j in zip(groups, partners[first]):
                if g != group[i]:
                    group[group == g] = group[i]
                    found.append((ids[i], ids[j]))
    some = np.flatnonzero(links)
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array([*ids[some].tolist(), *a], pa.int64()), "b": pa.array([*[None] * len(some), *b], pa.int64()),
                     "links": pa.array([*links[some].tolist(), *[0] * len(a)], pa.int64())})


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id reachable over links) and ``kept`` (whether that is its own). Vectors that are null, zero or hold
    null or non-finite numbers, those without a label, and those of another length than most, link with nothing.
    """
    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for raw in batch.column("vector"):
                values = np.array([np.nan if x is None else x for x in raw.as_py() or []], float)
                norm = np.sqrt(values @ values) if len(values) and np.isfinite(values).all() else 0.0
                found.append((values / norm).tolist() if norm > 0 else None)
            yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"), "same": batch.column("same"),
                                   "vector": pa.array(found, pa.list_(pa.float64()))})

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.xxhash64(vector_col, F.size(vector_col)).alias("same"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = stored(rows.mapInArrow(unit, "id long, label string, same long, vector array<double>"), "unit-vectors")
    usable = rows.where("vector is not null and label is not null and id is not null")
    # equal vectors first: one stands for all its copies, however many there are
    single = stored(usable.groupBy("label", "same").agg(F.count("*").alias("copies"), F.min(F.struct("id", "vector")).alias("first"))
                    .select("label", "same", "copies", "first.id", "first.vector"), "vectors")
    total = single.agg(F.count("*").alias("n"), F.approx_count_distinct("label").alias("labels"), F.mode(F.size("vector")).alias("width")).first()
    if not total.n:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    share = min(1.0, SAMPLE / total.n)
    sample = np.array([r.vector for r in single.where(F.size("vector") == total.width).where(
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))).orderBy("id").select("vector").collect()] or [[1.0] * total.width])
    half = max(1, total.width // 2)
    size = int(np.clip(np.ceil(np.sqrt(total.n / max(1, total.labels) / CELL)), 1, 256))
    books = codebook(sample[:, :half], size), codebook(sample[:, half:], size)
    reach = 2 - 2 * least + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = np.array(batch.column("vector").to_pylist())
            owns, cells = zip(*map(visits, borders(points[:, :half], books[0]), borders(points[:, half:], books[1]), [reach] * len(points)))
            # of two cells, only vectors of the later one visit the other
            to = [[c for c in own_cells if c <= own] for own, own_cells in zip(owns, cells)]
            yield pa.record_batch([*batch.columns, pa.array(owns, pa.int64()), pa.array(to, pa.list_(pa.int64()))],
                                  names=["label", "copies", "id", "vector", "own", "cells"])

    placed = stored(single.where(F.size("vector") == total.width).select("label", "copies", "id", "vector").mapInArrow(
        place, "label string, copies long, id long, vector array<double>, own long, cells array<long>"), "cells")
    # large cells are split into blocks: a vector visits all blocks of other cells, and in its own those before its own block
    full = placed.groupBy("label", F.col("own").alias("cell")).agg(F.ceil(F.count("*") / (4 * BLOCK)).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (placed.withColumn("cell", F.explode("cells")).join(full, ["label", "cell"])
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.when(F.col("cell") == F.col("own"), own_block).otherwise(F.col("blocks") - 1))))
             .withColumn("visitor", (F.col("cell") != F.col("own")) | (F.col("block") != own_block)))
    found = stored(dealt.select("label", "cell", "block", "id", "copies", "vector", "visitor").groupBy("label", "cell", "block")
                   .applyInArrow(lambda t: compare(t, least), "a long, b long, links long"), "vector-links")
    groups = connected_components(found.where("b is not null").select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = (single.select("label", "same", "copies", F.col("id").alias("node")).join(links, "node", "left").join(groups, "node", "left")
             .select("label", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    usable_row = F.col("vector").isNotNull() & F.col("id").isNotNull()
    joined = rows.withColumn("label", F.when(usable_row, F.col("label"))).drop("vector").join(known, ["label", "same"], "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
