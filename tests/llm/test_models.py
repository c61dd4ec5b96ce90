"""Learned operators: accuracy on texts held out from learning, and odd rows. All texts are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricelens.llm import language, language_model, quality, samples, toxicity

ODD = [None, "", "  \n", "123 !?", "x" * 50_000]


def texts(seed, n, words, size=30):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words, size)) for _ in range(n)]


def test_language(spark):
    words = {"en": ["the", "thing", "with", "that", "house"], "de": ["der", "nicht", "schön", "auch", "straße"], "es": ["que", "niño", "año", "para", "llega"]}
    rows = [(t, lang) for k, lang in enumerate(words) for t in texts(k, 60, words[lang])]
    profiles = language.language_profiles(spark.createDataFrame([*rows[::2], (None, "en"), ("text", None)], "text string, lang string"))
    test = spark.createDataFrame([*rows[1::2], *((t, None) for t in ODD)], "text string, lang string")
    got = language.identify_language(test, profiles).collect()
    assert all(r.language.lang == r.lang and 0 < r.language.score <= 1 for r in got if r.lang)
    assert [r.language.lang for r in got if not r.lang][:4] == ["und"] * 4
    assert {r.language.lang for r in language.identify_language(test, {}).collect()} == {"und"}
    assert language.language_profiles(test.limit(0)) == {}


def test_language_of_texts_that_share_few_trigrams(monkeypatch):
    """Made-up short texts of many different characters, bundled in groups and at once."""
    rng = np.random.default_rng(7)
    many = ["".join(map(chr, rng.integers(0x4E00, 0x9FA5, 20))) for _ in range(60)] + ["", "12", "".join(map(chr, rng.integers(0x4E00, 0x9FA5, 3_000)))]
    whole, lettered = language._bundle_texts(many)
    monkeypatch.setattr(language, "CELLS", 500)
    monkeypatch.setattr(language, "BOUND", 100)
    parts, same = language._bundle_texts(many)
    assert np.array_equal(whole, parts) and lettered.tolist() == same.tolist() == [True] * 60 + [False, False, True]


def test_toxic_spans(spark):
    plain = texts(1, 300, [f"word{chr(97 + i)}" for i in range(26)])
    rng = np.random.default_rng(2)
    rows = [(i, t + f" Badstem{rng.integers(100)}" if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample, y = samples.labelled_sample(docs, docs.where("doc_id < 200").select("doc_id", "toxic"), "toxic", 150)
    assert 100 < len(sample) <= 150
    tagger = toxicity.train_tagger(sample, y)
    got = toxicity.tag_toxicity(docs.where("doc_id >= 200"), tagger).collect()
    assert all((r.toxicity.score >= 0.3) == bool(r.toxic) for r in got)
    assert all(r.text[s.start:s.end] == "Badstem" for r in got for s in r.toxicity.spans)
    odd = toxicity.tag_toxicity(spark.createDataFrame([(t,) for t in ODD], "text string"), tagger).collect()
    assert all(0 <= r.toxicity.score < 0.3 for r in odd)
    assert toxicity.train_tagger([], np.zeros(0, int)).weights.sum() == 0


def test_marginals_equal_enumeration():
    tagger = toxicity.ToxicTagger()
    tagger.bias, tagger.step = 0.3, np.array([[0.5, -1.0], [0.2, 0.9]])
    tagger.weights[:6] = [1, -2, 0.5, 0.1, -0.7, 2]
    p, pairs = tagger.marginals(np.arange(6)[:, None], np.array([0, 2, 2, 6]))
    total = np.zeros((2, 2))
    for a, b in ((0, 2), (2, 6)):
        tags = np.array(np.meshgrid(*[[0, 1]] * (b - a), indexing="ij")).reshape(b - a, -1).T
        score = tags @ (tagger.weights[a:b] + 0.3) + sum(tagger.step[tags[:, i], tags[:, i + 1]] for i in range(b - a - 1))
        w = np.exp(score) / np.exp(score).sum()
        np.testing.assert_allclose(p[a:b], w @ tags, rtol=1e-5)
        for i in range(b - a - 1):
            np.add.at(total, (tags[:, i], tags[:, i + 1]), w)
    np.testing.assert_allclose(pairs, total, rtol=1e-5)


def test_quality(spark):
    good, bad = (texts(k, 120, [f"{c}{x}" for c in "abcdef" for x in ends]) for k, ends in enumerate((["ing", "ed"], ["%%%", "!!"])))
    model = quality.QualityModel()
    model.fit(good[:80] + bad[:80], np.repeat([1, 0], 80))
    got = quality.score_quality(spark.createDataFrame([(t,) for t in good[80:] + bad[80:] + ODD], "text string"), model).collect()
    assert [r.quality_score >= 0.5 for r in got[:80]] == [True] * 40 + [False] * 40
    assert all(0 <= r.quality_score <= 1 for r in got)


def test_language_model(spark):
    # Words follow one another in a fixed round, which plain frequencies can't see.
    rounds = [" ".join(f"w{(i + j) % 20}" for j in range(60)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rounds)], "doc_id long, text string, word string")
    counts = language_model.word_counts(spark, docs)
    classes = language_model.WordClasses(counts)
    model = language_model.train_model(docs, classes)
    before = np.array([[3, 4, 5], [0, 0, 0]])
    total = sum(10 ** model.log10(before, np.full(2, c), 0)[0] for c in range(classes.size))
    np.testing.assert_allclose(total, 1, rtol=1e-4)
    test = docs.limit(5).union(spark.createDataFrame([(1000 + i, t, "") for i, t in enumerate(["new words", *ODD])], docs.schema))
    got = {r.doc_id: r for r in language_model.score_texts(spark, test, counts, classes, model).collect()}
    assert len(got) == 11 and all(r.score > r.base_score for i, r in got.items() if i < 1000)
    assert (got[1000].n_tokens, got[1000].n_known, got[1001].n_tokens, got[1001].n_known) == (3, 1, 1, 1)
    assert all(np.isfinite([r.score, r.base_score]).all() for r in got.values())
    nothing = docs.limit(0)
    empty = language_model.word_counts(spark, nothing)
    classes = language_model.WordClasses(empty)
    scored = language_model.score_texts(spark, test, empty, classes, language_model.train_model(nothing, classes))
    assert {r.n_known for r in scored.collect()} == {0}


def test_language_model_learns_from_every_text(spark):
    # Only the last 400 of 3,400 texts, in order of their ids' hashes, have the words c and d.
    ids = [r.id for r in spark.range(3_400).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, "a b " * 10 if k < 3_000 else "c d " * 10) for k, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = language_model.WordClasses(language_model.word_counts(spark, docs))
    model = language_model.train_model(docs, classes)
    a, b, c, d = classes.look_up([b"a", b"b", b"c", b"d"])[1]
    likely = model.log10(np.array([[c, d, c], [a, b, a]]), np.array([d, d]), 0)[0]
    assert likely[0] > likely[1] + 0.5


def test_language_model_tells_words_of_one_start_apart(spark):
    # 200 more frequent words come first; xxa follows p only, and xxb follows q only.
    often = " ".join(f"w{i}" for i in range(200))
    rows = [(i, f"{often} {often}" if i % 2 else "p xxa q xxb " * 40) for i in range(100)]
    rows += [(100 + i, often) for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = language_model.word_counts(spark, docs)
    classes = language_model.WordClasses(counts)
    model = language_model.train_model(docs, classes)
    test = spark.createDataFrame([(0, "p xxa q xxb p xxa"), (1, "p xxb q xxa p xxb")], docs.schema)
    right, wrong = (r.score for r in language_model.score_texts(spark, test, counts, classes, model).orderBy("doc_id").collect())
    assert right > wrong + 0.1  # without vectors of their own, both orders are equally likely


def test_sample_is_bounded_when_rows_share_an_id(spark):
    rng = np.random.default_rng(8)
    text = lambda: " ".join(f"w{x}" for x in rng.integers(0, 10_000, 30))
    rows = [(1, text()) for _ in range(50)] + [(i, text()) for i in range(2, 8)] + [(None, text()), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 10)], "doc_id long, toxic int")
    texts, y = samples.labelled_sample(docs, labels, "toxic", 100)
    assert texts == [min(t for i, t in rows[:50]), *(t for _, t in rows[50:56])] and list(y) == [1, 0, 1, 0, 1, 0, 1]
    assert len(samples.labelled_sample(docs, labels, "toxic", 1)[0]) <= 1
