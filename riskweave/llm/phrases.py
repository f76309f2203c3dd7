"""Collocations: phrases whose words occur together far more often than apart.

Counting every phrase of a large corpus means moving one row for nearly every word of it, as most
phrases occur once. So the corpus is dealt into a few shards, and each is mined for the phrases that reach
its part of the support. A phrase that is frequent overall must be frequent in at least one shard, so the
union of what is found misses nothing. Only those phrases are then counted exactly, over the whole corpus.

The union is handed to the tasks as a bitmap of fixed size. A phrase that is in it by chance is counted in vain
and then fails the support; no phrase is left out, however full the bitmap gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import few_rows, stored

#: Punctuation and line ends, which no phrase goes across.
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(SEPARATORS + b"\t" + bytes(range(65, 91)), b"." * len(SEPARATORS) + b" " + bytes(range(97, 123)))
PART = 8_000_000  # bytes of text that a task looks at together
BITS = 27  # the bitmap has two to the power of this many bits: 16 MB
#: While shards are mined, a phrase is known by a few more bits of its hash than the bitmap tells apart, and by its
#: shard. The rest is zero, which packs well. Phrases that share these bits are counted together, so none is missed.
HASH_BITS, SHARD_BITS = 30, 2


def parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``PART`` bytes, cut at separators."""
    while len(text) > PART:
        cut = min((at for s in SEPARATORS if (at := text.find(s, PART)) >= 0), default=len(text))
        yield text[:cut]
        text = text[cut + 1:]
    yield text


def word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Texts of one language at a time as (language, distinct words, number of each word in text order); -1 stands
    between words that belong to no common phrase."""
    held, size = {}, 0
    for batch in few_rows(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            for part in parts((text or "").encode()):
                held.setdefault(lang, []).append(part)
                size += len(part)
                if size >= PART:
                    yield from map(numbered, held, held.values())
                    held, size = {}, 0
    yield from map(numbered, held, held.values())


def numbered(lang: str, texts: list[bytes]) -> tuple[str, pa.Array, np.ndarray]:
    plain = b".".join(texts).translate(PLAIN).replace(b".", b" . ")
    words = pc.ascii_split_whitespace(pa.array([plain.decode()], pa.large_string())).flatten().dictionary_encode()
    ids = words.indices.to_numpy().astype(np.int64)
    apart = pc.is_in(words.dictionary, pa.array(["", "."], pa.large_string())).to_numpy(zero_copy_only=False)
    return lang, words.dictionary, np.where(apart[ids], -1, ids)


def places(ids: np.ndarray, size: int) -> np.ndarray:
    """Where phrases of ``size`` words begin."""
    there = np.ones(max(len(ids) - size + 1, 0), bool)
    for i in range(size):
        there &= ids[i:i + len(there)] >= 0
    return np.flatnonzero(there)


def hashes(lang: str, words: pa.Array, ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of the phrases of ``size`` words that begin at the given places."""
    each = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    found = np.full(len(at), pd.util.hash_array(np.array([lang], object))[0] + np.uint64(size))
    for i in range(size):
        found = (found ^ each[ids[at + i]]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found


def held_by(bitmap: np.ndarray, found: np.ndarray) -> np.ndarray:
    spot = found >> np.uint64(64 - BITS)
    return (bitmap[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bitmap_of(phrases: DataFrame) -> np.ndarray:
    """The column ``phrase`` (hashes) as a bitmap. Spark puts its pages together, so no more than 2^BITS bits
    reach the driver."""
    spot = F.shiftrightunsigned("phrase", 64 - BITS) + 1
    pages = phrases.groupBy(F.bitmap_bucket_number(spot).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    whole, width = np.zeros(2 ** BITS // 8, np.uint8), 4096
    for page, bits in pages.toLocalIterator():
        whole[(page - 1) * width:page * width] = np.frombuffer(bits, np.uint8)
    return whole


def known_parts(known: np.ndarray, lang: str, words: pa.Array, ids: np.ndarray, at: np.ndarray, size: int, part: int) -> np.ndarray:
    """Those places at which all parts of ``part`` words of the phrase of ``size`` words are in the bitmap."""
    each, there = np.zeros(len(ids), bool), places(ids, part)
    each[there] = held_by(known, hashes(lang, words, ids, there, part))
    for i in range(size - part + 1):
        at = at[each[at + i]]
    return at


def mine_shards(texts: DataFrame, sizes: tuple[int, ...], support: int, shards: int, known=None, part: int = 0) -> DataFrame:
    """Hashes of the phrases of the given sizes that reach their part of ``support`` in at least one shard.

    If a phrase had fewer than the local support in every shard, it would have fewer than ``support`` in all. With ``part``, only
    phrases whose parts of so many words are all in the broadcast bitmap ``known`` are looked at, as others are rare."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unused = np.uint64(64 - HASH_BITS)
        shard = np.uint64(TaskContext.get().partitionId() % shards) << np.uint64(64 - HASH_BITS - SHARD_BITS)
        for lang, words, ids in word_runs(batches):
            for size in sizes:
                at = places(ids, size)
                if part:
                    at = known_parts(known.value, lang, words, ids, at, size, part)
                found, times = np.unique(hashes(lang, words, ids, at, size) >> unused << unused | shard, return_counts=True)
                yield pa.record_batch({"phrase": pa.array(found.view(np.int64)), "times": pa.array(times, pa.int64())})

    return (texts.mapInArrow(count, "phrase long, times long").groupBy("phrase").agg(F.sum("times").alias("times"))
            .where(F.col("times") > (support - 1) // shards).select("phrase"))


def count_phrases(texts: DataFrame, known, longest: int) -> DataFrame:
    """Exact counts of all phrases in the broadcast bitmap ``known``: ``lang``, ``phrase``, ``size`` and ``f``. A row of size 0
    for each language has the number of all its words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(phrases: pa.Array, times: np.ndarray) -> pa.RecordBatch:
            # one text for language and phrase makes shorter rows to move; no phrase holds a tab
            keys = pc.binary_join_element_wise(pa.scalar(lang, phrases.type), phrases, pa.scalar("\t", phrases.type))
            return pa.record_batch({"key": keys.cast(pa.string()), "f": pa.array(times, pa.int64())})

        for lang, words, ids in word_runs(batches):
            yield rows(pa.array([""]), np.array([np.count_nonzero(ids >= 0)]))
            at = places(ids, 1)
            for size in range(1, longest + 1):
                # a frequent phrase goes on from a frequent one
                at = at[at + size <= len(ids)]
                at = at[ids[at + size - 1] >= 0]
                at = at[held_by(known.value, hashes(lang, words, ids, at, size))]
                # number the phrases word by word; hashes could mistake one for another here
                key = ids[at]
                for i in range(1, size):
                    key = np.unique(key, return_inverse=True)[1] * len(words) + ids[at + i]
                _, first, times = np.unique(key, return_index=True, return_counts=True)
                spelled = [words.take(pa.array(ids[at[first] + i])) for i in range(size)]
                yield rows(pc.binary_join_element_wise(*spelled, pa.scalar(" ", pa.large_string())), times)

    phrase = F.substring_index("key", "\t", -1)
    return (texts.mapInArrow(count, "key string, f long").groupBy("key").agg(F.sum("f").alias("f")).select(
        F.expr("left(key, length(key) - length(substring_index(key, '\t', -1)) - 1)").alias("lang"), phrase.alias("phrase"),
        F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("size"), "f"))


def score_phrases(counts: DataFrame, scale: int = 2_000_000) -> DataFrame:
    """Score every phrase of two or more words by its weakest cut: ``lang``, ``phrase``, ``size``, ``a``, ``l``, ``r`` and ``score``.

    Cutting a phrase that occurs a times into parts that occur l and r times gives floor(scale * a / (l + r))."""
    part = counts.select("lang", "phrase", "f")
    cuts = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    return (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr(f"cast(a as decimal(20, 0)) * {scale} div (cast(l as decimal(20, 0)) + r)"))
            .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score"))


def without_fragments(scored: DataFrame, share: int = 80) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase: at least ``share`` per cent of their occurrences."""
    spans = F.explode(F.expr("""flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1),
        i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"""))
    inside = (scored.where("size > 2").select("lang", F.col("a").alias("longer"), spans.alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return scored.join(inside, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * cast(longer as decimal(20, 0)) < {share} * cast(a as decimal(20, 0))").drop("longer")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", support: int = 30, top: int = 2000,
                 shards: int = 2) -> DataFrame:
    """The strongest collocations of two to four words in each language.

    Words are lower-cased (A-Z) and stand between blanks; no phrase goes across punctuation or a line end. A phrase needs ``support``
    occurrences. Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (those of
    its parts at the weakest cut), ``n`` (all words of the language) and ``score``, for the first ``top`` phrases of each
    language; ties go to the more frequent phrase, then to byte order. Repeated rows count each; null and empty texts
    have no words, and an empty table has no phrases.
    """
    if not 0 < shards <= 2 ** SHARD_BITS:
        raise ValueError(f"shards must be between 1 and {2 ** SHARD_BITS}")
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = bitmap_of(mine_shards(texts, (1,), support, shards))
    pairs = words | bitmap_of(mine_shards(texts, (2,), support, shards, share(words), 1))
    known = pairs | bitmap_of(mine_shards(texts, (3, 4), support, shards, share(pairs), 2))
    counts = stored(count_phrases(texts, share(known), 4).where((F.col("size") == 0) | (F.col("f") >= support)), "phrases")
    scored = stored(score_phrases(counts.where("size > 0")), "scored")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = without_fragments(scored).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
