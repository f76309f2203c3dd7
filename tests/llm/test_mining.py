"""Sequence files, collocations and spelling variants against plain definitions on small invented rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from llm.conftest import WORDS, prose
from tokenizers import Tokenizer

from riskweave.llm import jobs, phrases
from riskweave.llm.phrases import mine_phrases
from riskweave.llm.sequence_files import SequenceFile, read_sequences, write_sequences
from riskweave.llm.spelling import group_spellings, text_words

DOC = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def word_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_come_back_from_sequence_files(spark, odd_documents, word_vocabulary):
    rows = [(20, "Don't STOP... it's 1234 <|endoftext|> <|ENDOFTEXT|>?!", "en", "a"), (21, "é\nÄ,b H̱ \x1c!\x1c! İx", "en", "a"),
            (-5, "a,b.c;d e\xa0f 's'S ,,a", "en", "a")]
    docs = odd_documents.select("doc_id", "text", "lang", "source").unionByName(spark.createDataFrame(rows, DOC))
    files = write_sequences(docs, word_vocabulary, length=16)
    found = read_sequences(files).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(word_vocabulary), 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in docs.collect())
    for row in found:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_sequences_are_read_in_any_order_without_copies(spark, word_vocabulary):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 200)), "en", "a") for i in range(40)], DOC)
    listed = write_sequences(docs, word_vocabulary, length=8).orderBy("start").collect()
    assert sum(f.documents for f in listed) == 40
    for one in listed:
        file = SequenceFile(one.path)
        whole = np.concatenate([ids for *_, ids in file.documents()])
        assert len(whole) == one.tokens and len(file) == -(-one.tokens // 8)
        for i in random.Random(1).sample(range(len(file)), min(len(file), 20)):
            ids, mask = file[i]
            assert len(ids) == 8 and not ids.flags.owndata
            assert ids[:mask.true_count].tolist() == whole[8 * i:8 * i + 8].tolist()
        with pytest.raises(IndexError):
            file[len(file)]


def test_no_documents_make_no_files(spark, odd_documents, word_vocabulary):
    files = write_sequences(odd_documents.where("false"), word_vocabulary)
    assert files.count() == 0 and read_sequences(files).count() == 0


def plain_phrases(docs, support, top):
    """Counts every phrase of every piece."""
    f, n, found = Counter(), Counter(), {}
    for _, text, lang, *_ in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    kept = {p: a for p, a in f.items() if len(p) > 2 and a >= support}
    inside = Counter()
    for (lang, *words), a in kept.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i:i + size])
                inside[part] = max(inside[part], a)
    for (lang, *words), a in kept.items():
        if 100 * inside[(lang, *words)] < 80 * a:
            cuts = [(f[(lang, *words[:k])], f[(lang, *words[k:])]) for k in range(1, len(words))]
            left, right = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
            found.setdefault(lang, []).append((-(2_000_000 * a // (left + right)), -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, n[lang], -score) for lang, rows in found.items()
            for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])}


@pytest.mark.parametrize("support, shards", [(30, 2), (7, 3), (2, 4), (4, 1)])
def test_collocations_equal_a_plain_count(spark, odd_documents, support, shards, monkeypatch):
    pick = random.Random(support)
    rows = [(i, "".join(pick.choice(WORDS[:7] + ["É", "Cedar", "\x00"]) + pick.choice([" "] * 9 + [", ", "\t", ".", "\r\n"])
                        for _ in range(90)), pick.choice(["en", "en", "de", None]), "a") for i in range(60)]
    docs = odd_documents.select("doc_id", "text", "lang", "source").unionByName(spark.createDataFrame(rows, DOC))
    found = mine_phrases(docs.repartition(7), support=support, top=50, shards=shards)
    assert {tuple(r) for r in found.collect()} == plain_phrases([tuple(r) for r in docs.collect()], support, 50)


def test_long_texts_are_mined_in_parts(monkeypatch):
    monkeypatch.setattr(phrases, "PART", 100)
    text = "; ".join("birch delta" for _ in range(99)).encode() + b" " + b"x" * 500
    cut = list(phrases.parts(text))
    assert b";".join(cut).rstrip(b";") == text and len(cut) > 10


def test_no_texts_have_no_collocations(spark, odd_documents):
    assert mine_phrases(odd_documents.where("false")).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_groups_equal_a_comparison_of_all_words(spark):
    pick, words = random.Random(5), []
    for base in ["harbour", "letters", "ägäisch", "river", "rivers"]:
        words += [base] * 40
        for _ in range(25):
            word = list(base)
            for _ in range(pick.choice([1, 1, 2])):
                at = pick.randrange(len(word))
                word[at:at + pick.choice([0, 1])] = pick.choice(["", "e", "é", "z", "r"])
            words += ["".join(word)] * pick.choice([1, 3, 4, 8, 9, 18])
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    forms = {}
    for word in counts:
        best = min((w for w in counts if near(word, w)), key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    found = group_spellings(spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")).collect()
    assert {tuple(r) for r in found} == {(w, forms[w], root(w), n, sum(near(w, v) for v in counts), counts.get(forms[w]))
                                         for w, n in counts.items()}
    assert any(r.form and r.root != r.form for r in found)


def test_words_are_runs_of_letters(spark, odd_documents):
    docs = spark.createDataFrame([(1, "Ab-cÉD x2y\nÀß", "en", "a"), (2, None, "en", "a"), (3, "12", "en", "a")], DOC)
    assert [tuple(r) for r in text_words(docs).collect()] == [(1, "ab"), (1, "cÉd"), (1, "x"), (1, "y"), (1, "Àß")]
    assert group_spellings(text_words(odd_documents.where("false"))).count() == 0


def test_result_columns(spark, tmp_path, odd_documents):
    odd_documents.select("doc_id", "text", "lang", "source").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.sequence_file_digests(spark, str(tmp_path)).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert jobs.collocations(spark, str(tmp_path)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
