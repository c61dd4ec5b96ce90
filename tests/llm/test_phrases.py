"""Phrase mining against plain counting. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from pricelens.llm import phrases


def plain(rows, least, most):
    """The same phrases by counting every word sequence in memory."""
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in found.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(kept)[:most])]
    return sorted(out)


def test_phrases_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_WORDS", 640)  # so that phrases are cut into many ranges
    monkeypatch.setattr(phrases, "SAMPLED_TEXTS", 0.9)
    rng = np.random.default_rng(1)
    words = np.array(["New", "york", "the", "the\x01", "été", "of", "a", "b-c", "z", "日本"])
    weights = rng.dirichlet(np.ones(10))
    ends = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", ":"]
    make = lambda: "".join(w + ends[e] for w, e in zip(rng.choice(words, 60, p=weights), rng.integers(0, 9, 60)))
    rows = [(make(), ["en", "fr", None][i % 3]) for i in range(150)] + [("one line that is repeated", "en")] * 40
    rows += [(None, "en"), ("", None), (" \n.", "xx"), ("rare", "yy"), ("long " * 20_000, "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, words int").repartition(5)
    texts = docs.select("text", "lang").na.fill("und", ["lang"]).na.fill("")
    assert len(phrases.range_cuts(texts)["en"]) > 3
    got = phrases.collocations(spark, docs, least=8, most=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 8, 60)
    assert phrases.collocations(spark, docs.limit(0)).count() == 0


def test_automata_hold_and_add_weights():
    rng = np.random.default_rng(2)
    words = pa.array([bytes([97 + i]) for i in range(9)], pa.binary())
    parts, total = [], Counter()
    for _ in range(4):
        given = rng.integers(1, 9, (50, 4)).astype(np.int32)
        given[::3, 2:] = 0
        paths, weights = phrases._sorted_sums(given, np.ones(50, np.int64))
        made = phrases.CountTransducer.build(words, paths, weights)
        parts.append(phrases.CountTransducer.from_row(made.to_row()))
        total.update(tuple(chr(96 + i) for i in p if i) for p in given.tolist())
    whole = phrases.union(parts)
    asked = [list(p) for p in total] + [["a"], ["zz", "a"], ["a", "b", "c"]]
    assert whole.compose(asked).tolist() == [*total.values(), 0, 0, 0]
