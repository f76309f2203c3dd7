"""Byte-pair encoding and decoding of texts, fragment by fragment.

A byte pair that occurs inside no token can never be merged, so a cut there is certain: both
sides may be encoded on their own and their ids put together. The cuts used are those before a
blank, where the text pattern, too, always starts a new word. The fragments between
them repeat a lot, and each worker encodes a fragment only the first time it meets it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import few_rows

#: How byte-level vocabularies of this family split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
KEPT = 200_000  # fragments that a worker remembers
KEPT_CHARS = 64  # longer ones are not remembered
LONG_BLANKS = re.compile(f"[{BLANKS}]{{1000,}}")


def token_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec(dict):
    """Encoder and decoder for one vocabulary file. As a dictionary it maps a fragment, without
    the blank before it, to its ids as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        of = token_bytes()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = [ranks[bytes(of[c] for part in (m.split(" ") if isinstance(m, str) else m) for c in part)]
                  for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary do not follow the order of its merges")
        self.encoding = tiktoken.Encoding("fragments", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.one_word = tiktoken.Encoding("one word", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        inside = {pair for t in ranks for pair in zip(t, t[1:])}
        # after these white-space characters a blank may belong to the same token
        self.joined = [c for c in BLANKS if (c.encode()[-1], 0x20) in inside]
        self.certain = re.compile(f"(?<![{re.escape(''.join(self.joined))}]) ") if self.joined else None

    def ids(self, text: str) -> bytes:
        """Ids of a text without special tokens. The pattern search cannot take very long runs of white space. There, all
        but the last character are one word, and that one goes with what follows; at the end of a text the run is one word."""
        found, at = [], 0
        for run in LONG_BLANKS.finditer(text) if len(text) >= 1000 else ():
            end = run.end() - (run.end() < len(text))
            found += self.encoding.encode_ordinary(text[at:run.start()]) + self.one_word.encode_ordinary(text[run.start():end])
            at = end
        return np.array(found + self.encoding.encode_ordinary(text[at:]), "<u4").tobytes()

    def __missing__(self, fragment: str) -> bytes:
        found = self.ids(" " + fragment)
        if len(fragment) <= KEPT_CHARS:
            if len(self) >= KEPT:
                self.clear()
            self[fragment] = found
        return found

    def encode_plain(self, text: str) -> bytes:
        if any(c + " " in text for c in self.joined):
            first, *rest = self.certain.split(text)
        else:
            first, *rest = text.split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit numbers; none for a null."""
        if not text:
            return b""
        if not self.at_special or not any(t in text for t in self.special):
            return self.encode_plain(text)
        return b"".join(self.special.get(part) or self.encode_plain(part) for part in self.at_special.split(text) if part)

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@cache
def codec(path: str) -> Codec:
    """One codec for each vocabulary file and worker."""
    return Codec(path)


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id column, ``n_tokens`` and ``ids`` (binary, little-endian
    unsigned 32-bit). ``vocabulary`` is the path of a byte-level BPE file that every worker can
    read. The names of special tokens in a text give their ids. Null and empty texts have no tokens."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            ids = [codec(vocabulary).encode(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch({"id": batch.column(0), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                                   "ids": pa.array(ids, pa.binary())})

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"id {kind}, n_tokens long, ids binary").withColumnRenamed("id", id_col))


def decode_documents(encoded: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text of each row's token ids. Null ids give an empty text."""
    @F.pandas_udf("string")
    def decode(ids):
        return ids.map(lambda i: codec(vocabulary).decode(i or b""))

    return encoded.withColumn(text_col, decode(ids_col))


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every document and keep the digests of ids and decoded text."""
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary, text_col="decoded")
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
