"""Removal of lines that a document shares with an earlier one.

Documents are paired through the lines they share: each holder of a line is paired with the
line's first holder, so pairs grow with the text and not with the square of a line's holders. Lines too
short to tell documents apart pair nothing. The two texts are aligned by patience diff, with a longest
common subsequence between its anchors, and aligned blocks are deleted from the later document. What is
left is aligned again, so that blocks that moved or repeat go too. A line's first holder always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

LEAST_CHARS = 20  # of a line that pairs documents, and of a block that is deleted
TABLE_BITS = 1 << 28  # of the comparison of two texts that is held at a time


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of equal lines: lines unique on both sides in their longest common order,
    then equal lines next to those."""
    once_a, once_b = ({x: i for i, x in enumerate(s)} for s in (a, b))
    if len(once_a) < len(a):
        seen: set[int] = set()
        twice = {x for x in a if x in seen or seen.add(x)}
        once_a = {x: i for x, i in once_a.items() if x not in twice}
    if len(once_b) < len(b):
        seen = set()
        twice = {x for x in b if x in seen or seen.add(x)}
        once_b = {x: i for x, i in once_b.items() if x not in twice}
    shared = [(i, once_b[x]) for x, i in once_a.items() if x in once_b]
    # longest increasing run of positions in b: the top card of each pile and where it came from
    tops, cards, before = [], [], []
    for k, (_, j) in enumerate(sorted(shared)):
        pile = bisect_left(tops, j)
        before.append(cards[pile - 1] if pile else -1)
        tops[pile:pile + 1], cards[pile:pile + 1] = [j], [k]
    shared.sort()
    run, k = [], cards[-1] if cards else -1
    while k >= 0:
        run.append(shared[k])
        k = before[k]
    pairs, last = [], (-1, -1)
    run.reverse()
    for n, (i, j) in enumerate(run):
        above = []
        while i - len(above) - 1 > last[0] and j - len(above) - 1 > last[1] and a[i - len(above) - 1] == b[j - len(above) - 1]:
            above.append((i - len(above) - 1, j - len(above) - 1))
        pairs += [*reversed(above), (i, j)]
        end = run[n + 1] if n + 1 < len(run) else (len(a), len(b))
        while i + 1 < end[0] and j + 1 < end[1] and a[i + 1] == b[j + 1]:
            i, j = i + 1, j + 1
            pairs.append((i, j))
        last = (i, j)
    return pairs


def common_rows(a: list[int], b: list[int]) -> Iterator[int]:
    """For each beginning of a, a number whose bit j is 0 where line j of b makes the longest common
    subsequence with b longer."""
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = row = (1 << len(b)) - 1
    for x in a:
        met = row & places.get(x, 0)
        row = (row + met | row - met) & full
        yield row


def common_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of a with each beginning of b."""
    *_, row = common_rows(a, b)
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(b)]
    return np.concatenate(([0], np.cumsum(1 - bits.astype(np.int64))))


def longest_common(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of a longest common subsequence."""
    both = set(a) & set(b)
    at_a, at_b = ([i for i, x in enumerate(s) if x in both] for s in (a, b))
    pairs, todo = [], [(0, len(at_a), 0, len(at_b))] if both else []
    while todo:
        low, high, left, right = todo.pop()
        if low == high or left == right:
            continue
        one, two = [a[i] for i in at_a[low:high]], [b[j] for j in at_b[left:right]]
        if len(one) > 1 and len(one) * len(two) > TABLE_BITS:
            half = len(one) // 2
            split = int(np.argmax(common_lengths(one[:half], two) + common_lengths(one[half:][::-1], two[::-1])[::-1]))
            todo += [(low, low + half, left, left + split), (low + half, high, left + split, right)]
            continue
        rows = list(common_rows(one, two))
        i, j = len(one) - 1, len(two) - 1
        while i >= 0 and j >= 0:
            if rows[i] >> j & 1:
                j -= 1
            elif i and not rows[i - 1] >> j & 1:
                i -= 1
            else:
                pairs.append((at_a[low + i], at_b[left + j]))
                i, j = i - 1, j - 1
    return sorted(pairs)


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of equal lines: those of patience diff, and a longest common subsequence of each gap."""
    pairs, i, j = [], 0, 0
    for x, y in [*patience(a, b), (len(a), len(b))]:
        if i < x and j < y:
            pairs += [(i + k, j + m) for k, m in longest_common(a[i:x], b[j:y])]
        pairs.append((x, y))
        i, j = x + 1, y + 1
    return pairs[:-1]


def align_rest(rest: list[int], later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of the lines that a first alignment left: they are followed through the earlier text
    in order, and from its beginning again whenever a line has no further place. This finds moved and repeated blocks."""
    places: dict[int, list[int]] = {}
    for j, x in enumerate(earlier):
        places.setdefault(x, []).append(j)
    pairs, j = [], -1
    for i in rest:
        if found := places.get(later[i]):
            after = bisect_right(found, j)
            j = found[after if after < len(found) else 0]
            pairs.append((i, j))
    return pairs


def long_blocks(pairs: list[tuple[int, int]], sizes: list[int], least: int) -> list[int]:
    """Positions in the later text of aligned blocks, unbroken in both texts, that hold at least so many characters."""
    found: list[int] = []
    block: list[int] = []
    last = None
    for i, j in [*pairs, (-9, -9)]:
        if last and (i, j) != (last[0] + 1, last[1] + 1):
            if sum(sizes[k] for k in block) >= least:
                found += block
            block = []
        block.append(i)
        last = (i, j)
    return found


def shared_lines(later: list[int], sizes: list[int], earlier: list[int], least: int) -> list[int]:
    """Positions in the later text of lines to delete: blocks of the alignment, then blocks of what it left. No
    line of ``least`` characters that the earlier text has is left after that."""
    cut = long_blocks(align(later, earlier), sizes, least)
    gone = set(cut)
    rest = [i for i in range(len(later)) if i not in gone]
    return cut + long_blocks(align_rest(rest, later, earlier), sizes, least)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_CHARS) -> DataFrame:
    """Delete from every document the lines that it shares with an earlier one.

    Lines of fewer than ``least`` characters go only as part of a shared block that has so many.
    "Earlier" means a smaller id. Returns all rows and columns with the text shortened, and
    ``lines_cut``, the number of lines deleted. Lines are compared without blanks at their ends. Null and
    empty texts, and rows without an id, stay as they are. Of rows that repeat an id, all get the same cuts.
    """
    lines = F.split(text_col, "\n", -1)
    lined = stored(docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.transform(lines, lambda x: F.xxhash64(F.trim(x))).alias("lines"),
        F.transform(lines, lambda x: F.length(F.trim(x))).alias("sizes")).dropDuplicates(["id"]), "lines")
    held = (lined.select("id", F.explode(F.arrays_zip("lines", "sizes")).alias("line"))
            .where(F.col("line.sizes") >= least).select("id", F.col("line.lines").alias("line")))
    first = held.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    pairs = stored(held.join(first, "line").where("id > first").select("id", "first").distinct(), "line-pairs")

    @F.pandas_udf("array<int>")
    def cuts(later, sizes, earlier):
        return later.to_frame("a").assign(s=sizes, b=earlier).apply(
            lambda r: shared_lines(r.a.tolist(), r.s.tolist(), r.b.tolist(), least), axis=1, result_type="reduce").astype(object)

    found = (pairs.join(lined, "id").join(lined.select(F.col("id").alias("first"), F.col("lines").alias("earlier")), "first")
             .select("id", F.explode(cuts("lines", "sizes", "earlier")).alias("at")))
    deleted = stored(found.groupBy("id").agg(F.collect_set("at").alias("lines_cut")), "line-cuts")
    kept = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("__cut", i)), "\n")
    deleted = deleted.select(F.col("id").alias("__id"), F.col("lines_cut").alias("__cut"))
    # the list of cuts grows with the corpus, so it is never broadcast to the texts
    return (docs.join(deleted.hint("merge"), F.col(id_col) == F.col("__id"), "left")
            .withColumn(text_col, F.when(F.col("__cut").isNull(), F.col(text_col)).otherwise(kept))
            .withColumn("lines_cut", F.coalesce(F.size("__cut"), F.lit(0))).drop("__id", "__cut"))
