"""Spelling variants: words one edit apart, and the common form that a rare one stands for.

Comparing all words with each other is out of the question, and so is generating every
string one edit away over a whole alphabet. So letters are first hashed to a few symbols. Two words that are one edit
apart are at most one edit apart after that, and over so few symbols the neighbourhood of a
reduced word is small. It is joined with the reduced vocabulary, and the words found are compared as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: Letters of western European languages: ASCII and Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "abcdefgh"


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per run of letters of every text: the id column and ``word``, with A-Z in lower case. Null and
    empty texts have no words."""
    runs = F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("run")).select(
        id_col, F.translate("run", CAPITALS, CAPITALS.lower()).alias("word"))


def reduced(word: str, symbols: str) -> F.Column:
    """A word with each of its characters hashed to one of a few symbols."""
    return F.expr(f"array_join(transform(split({word}, ''), "
                  f"c -> substr('{symbols}', cast(1 + crc32(c) % {len(symbols)} as int), 1)), '')")


def neighbourhood(word: str, symbols: str) -> F.Column:
    """The reduced word, and those made of it by deleting a symbol or replacing one by a later symbol.

    Of two neighbours one always reaches the other this way: the longer one by a deletion, or
    the one with the earlier symbol by a replacement. So each pair is met once, insertions included."""
    return F.expr(f"""array_distinct(concat(array({word}), flatten(transform(sequence(1, length({word})), i -> concat(
        array(concat(left({word}, i - 1), substr({word}, i + 1))),
        transform(filter(split('{symbols}', ''), c -> c > substr({word}, i, 1)),
                  c -> concat(left({word}, i - 1), c, substr({word}, i + 1))))))))""")


def near_words(vocabulary: DataFrame, symbols: str = SYMBOLS) -> DataFrame:
    """Pairs ``a``, ``b`` of words that differ by exactly one inserted, deleted or replaced code point, each pair
    once, with their counts ``a_n`` and ``b_n``. ``vocabulary`` has distinct non-null ``word`` and ``n``."""
    short = vocabulary.select("word", "n", reduced("word", symbols).alias("key"))
    ends = short.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("key").alias("a_key"),
                        F.explode(neighbourhood("key", symbols)).alias("key"))
    # words with the same reduced form meet twice, all others once
    return (ends.join(short.select(F.col("word").alias("b"), F.col("n").alias("b_n"), "key"), "key")
            .where((F.col("a_key") != F.col("key")) | (F.col("a") < F.col("b")))
            .where(F.expr("levenshtein(a, b, 1) = 1")).select("a", "a_n", "b", "b_n"))


def follow(forms: DataFrame) -> DataFrame:
    """The last word of every chain of forms: ``word`` and ``root``. Each round doubles the steps taken, and
    as counts at least double along a chain, a few rounds reach the end of any."""
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_spellings(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2,
                    symbols: str = SYMBOLS) -> DataFrame:
    """Group the spelling variants of a corpus.

    ``words`` has one row per occurrence in column ``word``; other columns are ignored. Words of at least ``least_length``
    code points and ``least_count`` occurrences are kept. A word's form is its most frequent near word
    (the first in code-point order if several are), provided it is at least ``ratio`` times as frequent. Returns ``word``, ``form``, ``root`` (the end of the chain
    of forms; the word itself without one), ``n``, ``n_near`` and ``form_n``. Null words are left out;
    an empty table gives an empty one.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or chains of forms need not end")
    vocabulary = stored(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= least_count), "vocabulary")
    pairs = stored(near_words(vocabulary, symbols), "near-words")
    near = F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form"))
    both = pairs.select(F.col("a").alias("word"), near.alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("form")).alias("near")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    known = -F.col("near.less") >= ratio * F.col("n")
    forms = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(known, F.col("near.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, -F.col("near.less")).alias("form_n")), "forms")
    return forms.join(follow(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
