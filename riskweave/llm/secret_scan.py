"""Search for secrets in texts: known patterns, and strings that look random.

Two Markov models of neighbouring characters, one of random strings and one of ordinary words and
identifiers, score every long string; a high log-likelihood ratio marks it as random. Both
are trained on the corpus itself: what the patterns find is labelled random, other words ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import hashed_share

#: Values assigned to names of secrets (at least 12 characters), access keys (18) and long hex numbers (16).
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Ordinary words to learn from are shorter, so that unknown secrets are not among them.
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,19}(?![A-Za-z0-9+/_=-])")
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODE = np.zeros(128, np.int64)
CODE[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))
SAMPLE = 20_000  # documents, at most about so many, that the models are trained on
RATIO = 0.7  # log-likelihood ratio a character from which a string counts as random


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all pattern matches, in order."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 12]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def replace_spans(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """The text with a mark in place of each span; spans that overlap share one."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def turns(words: str) -> np.ndarray:
    """Each pair of neighbouring characters within the words as one number."""
    raw = np.frombuffer(words.encode(), np.uint8)
    codes = CODE[raw]
    return (codes[:-1] * len(SYMBOLS) + codes[1:])[(raw[:-1] != 0x20) & (raw[1:] != 0x20)]


def train(docs: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Log-likelihood ratio of every pair of neighbouring characters, random over ordinary.

    Random strings are smoothed towards equally likely characters, so that a corpus without
    labelled secrets still gives a usable model."""
    size = len(SYMBOLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, size * size), np.int64)
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                known = known_secrets(text)
                for start, end, kind in known:
                    value = ASSIGN.match(text, start, end)[1] if kind == 0 else text[start:end]
                    if not value.isalpha():
                        np.add.at(seen[0], turns(value.replace(".", " ")), 1)
                np.add.at(seen[1], turns(" ".join(WORD.findall(replace_spans(text, known, " ")))), 1)
        label, pair = np.nonzero(seen)
        yield pa.record_batch({"label": pa.array(label), "pair": pa.array(pair), "count": pa.array(seen[label, pair])})

    share = min(1.0, SAMPLE / max(1, docs.count()))
    sample = docs.where(hashed_share(id_col, share)).select(text_col)
    seen = np.zeros((2, size * size))
    for label, pair, number in (sample.mapInArrow(count, "label long, pair long, count long")
                                .groupBy("label", "pair").agg(F.sum("count")).collect()):
        seen[label, pair] = number
    seen = seen.reshape(2, size, size) + np.array([20.0, 1.0])[:, None, None]
    log = np.log(seen / seen.sum(axis=2, keepdims=True))
    return (log[0] - log[1]).ravel()


def scan(text: str, ratios: np.ndarray, limit: float = RATIO) -> list[tuple[int, int, int]]:
    """All secrets of a text: pattern matches, and random strings that overlap none of them."""
    known = known_secrets(text)
    found, at, reached = list(known), 0, 0
    for m in LONG.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reached = max(reached, known[at][1])
            at += 1
        if reached <= m.start() and ratios[turns(m[0])].mean() >= limit:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document: the id and ``secrets``, an array of (kind, start, end) in code
    points, end exclusive, ordered by start and kind. Null and empty texts have none."""
    ratios = train(docs, id_col, text_col)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def secrets(texts):
        return texts.map(lambda t: [{"kind": KINDS[k], "start": s, "end": e} for s, e, k in scan(t or "", ratios)])

    return docs.select(id_col, secrets(text_col).alias("secrets"))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by a mark; all other columns stay as they are."""
    ratios = train(docs, id_col, text_col)

    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(lambda t: None if t is None else replace_spans(t, scan(t, ratios), mark))

    return docs.withColumn(text_col, redacted(text_col))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Numbers of secrets by kind, a digest of the pattern matches and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s.kind != KINDS[3])
    return find_secrets(docs).select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"),
                                     listed(F.col("secrets")).alias("spans"), number(KINDS[3]))
