"""Language identification that weighs several kinds of evidence.

The likelihood of a text under character models is combined with the language its markup
declares and with what is usual for its host. Host priors are counted over the
whole corpus and smoothed towards those of the address suffix, which are smoothed towards all
documents. How far a declaration can be trusted is counted, too. A text can also be in none of the
languages: then all its trigrams are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shingles import LOWER
from .tables import hashed_share, stored

SAMPLE = 20_000  # labelled documents, at most about so many, that the character models are trained on
FEATURES = 1 << 14
EVIDENCE = 200  # characters that a text counts for at most: neighbouring ones say much the same
SMOOTH = 20.0  # documents that the wider group counts for in a prior
UNKNOWN = 0.001  # share of texts that are expected to be in none of the languages
PIECE = 1 << 20


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed triples of neighbouring bytes, letters in lower case, some at a time."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    for at in range(0, max(0, len(raw) - 2), PIECE):
        b = LOWER[raw[at:at + PIECE + 2]]
        yield (b[:-2] * 5_003 + b[1:-1] * 131 + b[2:]) % FEATURES


def train(docs: DataFrame, id_col: str, text_col: str, label_col: str) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each trigram in each, from a bounded sample of labelled documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(*batch.columns):
                counts = seen.setdefault(label.as_py(), np.zeros(FEATURES, np.int64))
                for found in trigrams(text.as_py()):
                    counts += np.bincount(found, minlength=FEATURES)
        for label, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch({"label": pa.array([label] * len(used), pa.string()), "feature": pa.array(used),
                                   "count": pa.array(counts[used])})

    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    share = min(1.0, SAMPLE / max(1, labelled.count()))
    sample = labelled.where(hashed_share(id_col, share))
    rows = (sample.select(F.lower(label_col), text_col).mapInArrow(count, "label string, feature long, count long")
            .groupBy("label", "feature").agg(F.sum("count")).collect())
    labels = sorted({r[0] for r in rows})
    seen = np.full((FEATURES, len(labels)), 0.5)
    for label, feature, number in rows:
        seen[feature, labels.index(label)] += number
    return labels, np.log(seen / seen.sum(axis=0)).astype(np.float32)


def text_scores(text: str | None, model: np.ndarray) -> list[float] | None:
    """Log-likelihood of the text in each language, and last in none; nothing for a text without letters."""
    if not text or not any(map(str.isalpha, text)):
        return None
    total, count = np.zeros(model.shape[1]), 0
    for found in trigrams(text):
        total += model[found].sum(axis=0, dtype=np.float64)
        count += len(found)
    return (np.append(total, -count * np.log(FEATURES)) * min(1.0, EVIDENCE / max(1, count))).tolist()


def shares(counts: list[Column], wider: list[Column] | None = None) -> Column:
    """Smoothed shares of the languages in a group, given those in the wider group it belongs to."""
    total = sum(counts[1:], counts[0])
    base = wider or [F.lit(1.0 / len(counts))] * len(counts)
    return F.array(*[(c + SMOOTH * b) / (total + SMOOTH) for c, b in zip(counts, base)])


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang",
                       address_col: str = "source", least: float = 0.5) -> DataFrame:
    """Most probable language of every document.

    ``address_col`` holds a URL or a bare host name; its suffix is what follows the last dot. Returns the
    id, ``language``, ``probability`` and ``accepted``. A text without letters (null and empty ones, too)
    has no language and is not accepted, nor is one whose probability is under ``least``, as that of a text in
    a language without labels. Missing
    declarations and addresses form groups of their own. Without any labelled text nothing is accepted.
    """
    labels, model = train(docs, id_col, text_col, declared_col)
    if not labels:
        return docs.select(id_col, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))

    @F.pandas_udf("array<double>")
    def scores(texts):
        return texts.map(lambda t: text_scores(t, model)).astype(object)

    host = F.lower(F.regexp_extract(F.coalesce(F.col(address_col), F.lit("")), r"^(?:[A-Za-z]+://)?([^/:?#]*)", 1))
    scored = stored(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.lower(declared_col), F.lit("")).alias("declared"), host.alias("host"),
        F.when(F.contains(host, F.lit(".")), F.substring_index(host, ".", -1)).otherwise("").alias("suffix"),
        scores(text_col).alias("scores")), "language-scores")
    best = F.array_position("scores", F.array_max("scores")) - 1
    counted = [F.count(F.when(best == i, 1)).alias(f"n{i}") for i in range(len(labels))]
    number = [F.col(f"n{i}") for i in range(len(labels))]
    wider = [F.col("wider")[i] for i in range(len(labels))]
    hosts = stored(scored.groupBy("suffix", "host").agg(*counted), "hosts")
    summed = [F.sum(n).alias(f"n{i}") for i, n in enumerate(number)]
    whole = hosts.agg(*summed).select(shares([F.coalesce(n, F.lit(0)) for n in number]).alias("wider"))
    suffixes = hosts.groupBy("suffix").agg(*summed).crossJoin(whole).select("suffix", shares(number, wider).alias("wider"))
    priors = stored(hosts.join(suffixes, "suffix").select("suffix", "host", shares(number, wider).alias("prior")), "host-priors")
    # how often each declaration goes with each language, as a share of that language
    overall = scored.agg(*counted, F.count("*").alias("rows")).first()
    trust = stored(scored.groupBy("declared").agg(*counted, F.count("*").alias("rows")).select("declared", F.array(*[
        (n + 1) / F.lit(float(overall[i] + SMOOTH)) for i, n in enumerate([*number, F.col("rows")])]).alias("trust")), "declarations")
    fused = F.zip_with(F.zip_with("scores", F.array_append("prior", F.lit(UNKNOWN)), lambda s, p: s + F.log(p)), "trust", lambda s, t: s + F.log(t))
    named = F.array(*map(F.lit, labels))
    top = F.array_max(F.slice("fused", 1, len(labels)))
    chance = 1 / F.aggregate("fused", F.lit(0.0), lambda total, s: total + F.exp(s - top))
    return (scored.join(priors, ["suffix", "host"]).join(trust, "declared").withColumn("fused", fused)
            .select(F.col("id").alias(id_col), F.element_at(named, F.array_position("fused", top).cast("int")).alias("language"),
                    F.coalesce(chance, F.lit(0.0)).alias("probability"), (F.coalesce(chance, F.lit(0.0)) >= least).alias("accepted")))
