"""Near-duplicate texts and vectors against all-pairs comparison."""

from __future__ import annotations

import numpy as np

from pricelens.llm import embeddings, simhash
from pricelens.llm.components import connected_components


def groups(n, linked):
    label = list(range(n))
    for _ in range(n):
        for i, j in linked:
            label[i] = label[j] = min(label[i], label[j])
    return label


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.node: r.label for r in connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_trie_links_equal_all_pairs():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 40, np.uint64)
    keys = np.unique(np.concatenate([seeds, *(seeds ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(6))]))
    got = simhash.trie_links(keys, np.zeros(len(keys), np.int64), 3)
    near = np.argwhere(np.bitwise_count(keys[:, None] ^ keys[None]) <= 3)
    assert got.tolist() == groups(len(keys), [(i, j) for i, j in near if i < j][:3000])


def test_near_duplicate_texts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 3)  # so that buckets are divided
    rng = np.random.default_rng(2)
    base = [" ".join(f"t{x}" for x in rng.integers(0, 10_000, 400)) for _ in range(5)]
    texts = [t.replace(" ", "  ", k) + " end" * (k > 3) + (f" more{k}" if k > 5 else "") for t in base for k in range(9)]
    texts += [None, "", " \n", "one", "ONE", "two words", "long " * 30_000]
    docs = spark.createDataFrame([(i + 10, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(spark, docs).collect()}
    prints = [simhash.simhash(t, 3) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    label = groups(len(texts), near)
    assert got == {i + 10: (prints[i], label[i] + 10) for i in range(len(texts))}
    assert prints[45] == prints[46] == 0 and len(set(label)) < 20
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE_ROWS", 20)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(12, 40))
    x = np.concatenate([centre + 0.3 * rng.normal(size=centre.shape) for _ in range(15)] + [centre[:1] * 3] * 30)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 40, [float("nan")] * 40, [float("inf")] + [1.0] * 39, [None] + [1.0] * 39, [1.0]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    rows += [(2000 + i, v) for i, v in enumerate([[1.0, 2.0], [1.0, 2.1], [-1.0, 0.0], [2.0, 4.0]])]  # another length
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.embedding_duplicates(spark, table).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    label = groups(len(x), [tuple(p) for p in np.argwhere(near) if p[0] < p[1]][:4000])
    assert got == {i: (int(near[i].sum()), label[i]) for i in range(len(x))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))} | {
        2000: (2, 2000), 2001: (2, 2000), 2002: (0, 2002), 2003: (2, 2000)}
    assert embeddings.embedding_duplicates(spark, table.limit(0)).count() == 0
