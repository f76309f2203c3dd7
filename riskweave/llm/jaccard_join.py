"""Similarity join of documents on the Jaccard similarity of their word shingles.

Every shingle flips one bit of a document's sketch, so two sketches differ in no more bits
than the symmetric difference of the two sets has members. Documents that reach the
threshold within a size band differ by at most D shingles. A sketch of more than D blocks
therefore has equal blocks in both, which a plain equality join finds. Sets too small to fill
more than D blocks are joined on their smallest shingles, too. Candidates are then
compared exactly, so the join loses no link and adds none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .shingles import mix, shingle_set
from .tables import connected_components, few_rows, stored

BAND = 1.5  # largest over smallest size in a band
SPARE = 0.25  # further blocks, as a share of D + 1: the poorest blocks are not joined on
BLOCK_BITS = np.uint64(32)  # each block has 2^32 bits, nearly all unset
TILE = 1024  # documents compared at a time
TILE_SHINGLES = 4_000_000
SKETCH_BITS = 2048  # at least, of the sketch that rules out candidates before their texts are sent
STEPS = 3  # how far the sets of one tile may be from the one that names it


@cache
def bands(size: int, same: int, of: int) -> list[tuple[int, int]]:
    """(band, blocks to join on) for each band in which a set of this size can have its larger partner."""
    found, low, band = [], 1, 0
    while low <= size * of // same:
        high = max(low, int(low * BAND))
        if high >= size:
            found.append((band, 2 * high * (of - same) // (of + same) + 1))
        low, band = high + 1, band + 1
    return found


def block_keys(shingles: np.ndarray, same: int, of: int) -> np.ndarray:
    """Keys of the sketch blocks to join on.

    Of two similar sets, at most D of the blocks differ. With K blocks, K - D are equal, so
    the D + 1 first blocks of both in any common order share one. The order puts blocks with
    most shingles first: empty and poor blocks, which would match everywhere, are never used.
    If neither set fills more than D blocks, all of these can differ. The smallest shingle that both
    have is then among the D + 1 smallest of each, so such sets have keys for those as well.
    """
    keys = []
    for band, joined in bands(len(shingles), same, of):
        blocks = joined + int(np.ceil(SPARE * joined)) if joined > 1 else 1
        # the set is sorted, so the shingles of a block are neighbours
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        # all set bits of a block in one word: equal blocks have equal words
        word = np.bitwise_xor.reduceat(mix((shingles << BLOCK_BITS) + np.uint64(1)), start)
        count = np.diff(np.append(start, len(shingles)))
        key = mix(word + mix(block[start] * np.uint64(4096) + np.uint64(band)) + count.astype(np.uint64))
        keys.append(key[np.lexsort((key, -count))[:joined]])
        if len(start) < joined:
            keys.append(mix(mix(shingles[:joined]) + np.uint64(band)))
    return np.concatenate(keys)


def set_id(shingles: np.ndarray) -> int:
    """One number for each set, for which equal sets are known; it is as good as unique."""
    return int(mix(shingles.sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def sizes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        sets = [shingle_set(text.as_py(), width) for text in batch.column("text")]
        yield pa.record_batch({"id": batch.column("id"), "size": pa.array(map(len, sets), pa.int64()),
                               "set": pa.array(map(set_id, sets), pa.int64())})


def sketch_keys(batches: Iterator[pa.RecordBatch], width: int, same: int, of: int) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        sets = [s for s in (shingle_set(text.as_py(), width) for text in batch.column("text")) if len(s)]
        keys = [block_keys(s, same, of) for s in sets]
        if keys:
            yield pa.record_batch({
                "key": pa.array(np.concatenate(keys).view(np.int64)),
                "set": pa.array(np.repeat(np.array([set_id(s) for s in sets]), [len(k) for k in keys]))})


def parity(shingles: np.ndarray, bits: int) -> np.ndarray:
    """The sketch of a set with so many bits (a power of two), packed into 64-bit words."""
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(bool)).view(np.uint64)


def possible(sketch: np.ndarray, size: int, sketches: np.ndarray, sizes: np.ndarray, same: int, of: int) -> tuple[np.ndarray, np.ndarray]:
    """Which sets can be similar to one set, and in how many bits their sketches differ from its."""
    apart = np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
    return apart * (of + same) <= (sizes + size) * (of - same), apart


def sketched(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        sets = [shingle_set(t.as_py(), width) for t in batch.column("text")]
        yield pa.record_batch({
            "id": batch.column("id"), "tile": batch.column("tile"), "size": pa.array(map(len, sets), pa.int64()),
            "sketch": pa.array([parity(s, max(SKETCH_BITS, 2 << len(s).bit_length())).tobytes() for s in sets], pa.binary())})


def keep_possible(table: pa.Table, same: int, of: int) -> pa.Table:
    """The documents of a pair of tiles that can have a partner in it."""
    tile, sizes = table["tile"].to_numpy(), table["size"].to_numpy()
    sketches = [np.frombuffer(s.as_py(), np.uint64) for s in table["sketch"]]
    words = np.array([len(s) for s in sketches])
    between = table["low"][0] != table["high"][0]
    kept = np.zeros(len(tile), bool)
    for length in np.unique(words):
        # sketches of larger sets are longer; folded, they equal shorter ones of the same set
        at = np.flatnonzero(words >= length)
        folded = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, length)) for i in at])
        for k in np.flatnonzero(words[at] == length):
            near = possible(folded[k], sizes[at[k]], folded, sizes[at], same, of)[0]
            near &= tile[at] != tile[at[k]] if between else at != at[k]
            kept[at[near]] = True
            kept[at[k]] |= near.any()
    return table.select(["low", "high", "tile", "id"]).filter(pa.array(kept))


def compare_tiles(table: pa.Table, width: int, same: int, of: int) -> pa.Table:
    """Links within one tile or between two, as many as connect what is linked.

    Bit sketches rule out most pairs; the rest are compared by their whole sets, but for those
    that earlier links connect already."""
    ids = table["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, second = ids[order], (table["tile"].to_numpy() != table["low"].to_numpy())[order]
    texts = table["text"]
    sets = [shingle_set(texts[int(i)].as_py(), width) for i in order]
    size = np.array([len(s) for s in sets])
    bits = 1 << int(np.ceil(np.log2(max(64, 16 * size.max() * (of - same) / (of + same)))))
    sketches = np.stack([parity(s, bits) for s in sets])
    group, found = np.arange(len(ids)), []
    between = bool(second.any()) and not second.all()
    for i in range(len(ids)):
        others = np.flatnonzero(second) if between else np.arange(i + 1, len(ids))
        if between and second[i]:
            continue
        others = others[group[others] != group[i]]
        near, apart = possible(sketches[i], size[i], sketches[others], size[others], same, of)
        near = np.flatnonzero(near)
        for j in others[near[np.argsort(apart[near], kind="stable")]]:
            if group[i] == group[j]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if of * shared >= same * (size[i] + size[j] - shared):
                group[group == group[j]] = group[i]
                found.append((ids[i], ids[j]))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                      same: int = 80, of: int = 100) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``same / of``.

    Returns one row per input row: the id column, ``n_shingles`` (size of its shingle set) and
    ``component_id`` (smallest id reachable over links). Null, empty and blank texts have no
    shingles and link with nothing; a text shorter than ``width`` words is one shingle; a row
    without an id gets no component. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sized = stored(texts.mapInArrow(lambda it: sizes(it, width), "id long, size long, set long"), "set-sizes")
    # from here on, a set stands for all its copies, however many there are
    sets = stored(sized.where("size > 0 and id is not null").groupBy("set", "size").agg(F.min("id").alias("id")), "sets")
    # the keys would take as much room as the texts, so they are not stored
    keys = texts.where("id is not null").select("text").mapInArrow(lambda it: sketch_keys(it, width, same, of), "key long, set long")
    by_key = Window.partitionBy("key")
    members = stored(keys.withColumn("first", F.min("set").over(by_key)).withColumn("last", F.max("set").over(by_key))
                     .where("first < last").select("key", "set", "first").distinct(), "members")
    # Sets near each other in the graph of shared blocks go into one tile, so that few tiles
    # meet. The smallest set a few steps away names it; large tiles are split, whatever they hold.
    near = members.groupBy("set").agg(F.min("first").alias("near"))
    for _ in range(STEPS - 1):
        least = members.join(near, "set").groupBy("key").agg(F.min("near").alias("least"))
        near = stored(members.join(least, "key").groupBy("set").agg(F.min("least").alias("near")), "near")
    near = near.join(sets, "set")
    fill = F.sum(F.greatest(F.lit(1 / TILE), F.col("size") / TILE_SHINGLES))
    parts = near.groupBy("near").agg(F.ceil(fill).alias("parts"))
    tiles = stored(near.join(parts, "near").select(
        "set", "id", F.xxhash64("near", F.pmod(F.xxhash64("set"), F.col("parts"))).alias("tile")), "tiles")
    held = members.join(tiles, "set").select("key", "tile").distinct()
    pairs = (held.join(held.withColumnRenamed("tile", "high"), "key").where("tile <= high")
             .select(F.col("tile").alias("low"), "high").distinct())
    pairs = stored(pairs, "tile-pairs")
    sides = pairs.select("low", "high", F.col("low").alias("tile")).unionByName(
        pairs.where("low <> high").select("low", "high", F.col("high").alias("tile")))
    # the tiles grow with the corpus, so they are never broadcast to the texts
    whole = stored(texts.join(tiles.select("id", "tile").hint("merge"), "id").dropDuplicates(["id"]), "candidates")
    # sketches first: most documents that share a passage are ruled out before their texts are sent
    compared = stored(whole.mapInArrow(lambda it: sketched(it, width), "id long, tile long, size long, sketch binary")
                      .join(sides, "tile").groupBy("low", "high").applyInArrow(
        lambda t: keep_possible(t, same, of), "low long, high long, tile long, id long"), "compared")
    links = (compared.join(whole.select("id", "text"), "id").groupBy("low", "high")
             .applyInArrow(lambda t: compare_tiles(t, width, same, of), "a long, b long"))
    groups = connected_components(links)
    smallest = (sets.withColumnRenamed("id", "node").join(groups, "node", "left")
                .select("set", "size", F.coalesce("component", "node").alias("component")))
    return (sized.join(smallest, ["set", "size"], "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))
