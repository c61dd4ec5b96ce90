"""Fingerprints of texts: the same for equal texts, alike for edited ones. All texts are made up."""

from __future__ import annotations

import hashlib

import numpy as np

from pricelens.llm import fingerprints
from pricelens.llm.fingerprints import as_text, likeness, order_minhash


def made_up(seed, n=400):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 50_000, n))


def test_likeness_falls_with_edits_and_moves():
    text = made_up(1)
    own = order_minhash(text)
    edited = [likeness(own, order_minhash(text[:i * 200] + made_up(2, 4) + text[i * 200 + 20:])) for i in range(5)]
    assert all(0.8 < x < 1 for x in edited)
    halves = text[len(text) // 2:] + text[:len(text) // 2]
    assert 0.3 < likeness(own, order_minhash(halves)) < 0.7  # the k-mers stay, their order doesn't
    assert likeness(own, order_minhash(text + text)) < 0.4  # repeats count
    assert likeness(own, order_minhash(made_up(3))) < 0.1


def test_short_and_odd_texts():
    odd = ["", "a", "b", "abcdefgh", "abcdefghi", "x" * 100, "\U0001f600é", "\x00"]
    prints = {as_text(order_minhash(t)) for t in odd}
    assert len(prints) == len(odd) and {len(p) for p in prints} == {256}
    assert likeness(order_minhash("x" * 100_000), order_minhash("x" * 100_000)) == 1


def test_neighbours_and_edits(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "STRETCH_CHARS", 4_000)
    texts = [made_up(i, 50 + i) for i in range(40)] + [None, "", "a", "bc", made_up(3, 53)]
    ids = [7 * i % 101 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, place int").repartition(3)
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    ordered = sorted(zip(ids, [t or "" for t in texts]), reverse=True)
    assert len(got) == len(texts)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        own = order_minhash(text)
        assert got[i][1:] == (len(text), hashlib.sha256(edited.encode()).hexdigest(), as_text(own), as_text(order_minhash(edited)),
                              likeness(own, order_minhash(edited)), likeness(own, order_minhash(after)))


def test_neighbours_with_null_and_repeated_ids(spark):
    rows = [(None, "no id"), (None, "no id"), (1, "one"), (1, "one"), (1, "other"), (2**63 - 1, None), (-2**63, "least")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fingerprints.compare_with_edits(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in got) == sorted((str(i), len(t or "")) for i, t in rows)
    assert fingerprints.compare_with_edits(docs.limit(0)).count() == 0
    single = fingerprints.compare_with_edits(docs.where("text = 'other'")).first()
    assert single.near_next == 1 and single.edited_sha256 == hashlib.sha256(b"othot").hexdigest()
    assert fingerprints.fingerprints(docs).where("fingerprint is null").count() == 0
