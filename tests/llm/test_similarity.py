"""Near copies, fingerprints and embeddings against brute-force versions."""

import hashlib
import itertools

import numpy as np
from llm.conftest import prose

from riskweave.llm import fingerprints as fp
from riskweave.llm.embedding_dedup import near_vectors
from riskweave.llm.jaccard_join import block_keys, similar_documents
from riskweave.llm.shingles import PIECE, hash_piece, shingle_set, word_hashes
from riskweave.llm.tables import connected_components


def groups(ids, linked):
    least = {i: i for i in ids}
    while True:
        before = dict(least)
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_copies_match_brute_force(spark):
    texts = {}
    for base in range(6):
        words = prose(base, 20 + 45 * base)
        for copy in range(12):
            # made-up edits: every copy changes some words more than the one before
            changed = [w if (i * 13 + copy) % 40 >= copy // 2 else w + "x" for i, w in enumerate(words)]
            texts[base * 100 + copy] = " ".join(changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for width, same in ((3, 90), (5, 80)):
        sets = {i: shingles(t, width) for i, t in texts.items()}
        linked = [(a, b) for a, b in itertools.combinations(texts, 2)
                  if 100 * len(sets[a] & sets[b]) >= same * len(sets[a] | sets[b])]
        assert linked
        want = groups(texts, linked)
        got = similar_documents(docs, width=width, same=same).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in texts}


def test_short_similar_texts_share_a_key():
    for width, same in ((5, 80), (3, 90), (1, 60)):
        similar = 0
        for seed in range(1500):
            words = [f"w{seed}x{i}" for i in range(8 + seed % 13)]
            for other in (words + ["more"], words[1:], ["new", *words[1:]], words[:-1] + ["new"]):
                a, b = (shingle_set(" ".join(w), width) for w in (words, other))
                shared = len(np.intersect1d(a, b))
                if 100 * shared >= same * (len(a) + len(b) - shared):
                    similar += 1
                    assert len(np.intersect1d(block_keys(a, same, 100), block_keys(b, same, 100)))
        assert similar > 500


def test_near_copies_of_odd_documents(odd_documents):
    got = sorted(map(tuple, similar_documents(odd_documents).select("doc_id", "component_id").collect()))
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7), (7, 7), (8, 8)]
    assert similar_documents(odd_documents.limit(0)).count() == 0


def test_long_texts_are_hashed_in_pieces_without_a_seam():
    text = " ".join(prose(1, 3 * PIECE // 10))
    assert len(text) > 2 * PIECE
    assert (word_hashes(text) == hash_piece(text.encode())).all()


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(path).collect()}
    assert got == {i: 1 for i in range(2, 201)} | {501: 500}


def test_fingerprints_estimate_and_merge():
    a, b = prose(1, 3000), prose(2, 3000)
    whole, part = " ".join(a + b), " ".join(a)
    one, two = shingle_set(part, 5), shingle_set(whole, 5)
    assert abs(fp.resemblance(fp.fingerprint(part), fp.fingerprint(whole)) - len(np.intersect1d(one, two)) / len(np.union1d(one, two))) < 0.15
    assert fp.containment(fp.fingerprint(part), fp.fingerprint(whole)) > 0.75
    assert abs(fp.distinct_shingles(fp.fingerprint(whole)) / len(two) - 1) < 0.3
    assert (fp.read(fp.written(fp.fingerprint(part))) == fp.fingerprint(part)).all()
    halves = fp.merge(fp.fingerprint(" ".join(a[:1504])), fp.fingerprint(" ".join(a[1500:])))
    assert (halves == fp.fingerprint(part)).all()


def test_edits_take_the_next_document(spark, odd_documents):
    texts = {i: " ".join(prose(i, 5 + i % 50)) for i in range(0, 400, 3)}
    rows = fp.compare_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)).collect()
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    assert len(rows) == len(texts)
    for r in rows:
        text, cut = texts[r.doc_id], len(texts[r.doc_id]) // 3
        edited = text[:len(text) - cut] + texts[after[r.doc_id]][:cut]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.n_chars == len(text)
    assert fp.compare_edits(odd_documents).count() == 9
    assert fp.compare_edits(odd_documents.limit(0)).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * 0.12).tolist(), i % 3) for i in range(600)]
    rows += [(600 + i, rows[5][1], 2) for i in range(30)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    points = np.array([r[1] for r in rows])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    near = (points @ points.T >= 0.98) & (np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows]))
    want = groups([r[0] for r in rows], [(rows[a][0], rows[b][0]) for a, b in zip(*np.nonzero(near))])
    assert near.sum() > 2000
    for i, row in enumerate(rows):
        assert (got[row[0]].n_links, got[row[0]].component_id) == (near[i].sum() - 1, want[row[0]])
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)
