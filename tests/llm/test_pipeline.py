"""The corpus pipeline's stages over a few made-up documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_stages(spark, tmp_dir):
    rng = np.random.default_rng(4)
    text = lambda: " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "omega", "sigma", "kappa", "theta"], 60))
    item = text()
    docs = [text() for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate([*docs, docs[0], item, None, "12 34", text() + " password=made-up-1"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES:
        columns, kept = kept.columns, stage(spark, kept, tmp_dir)
        assert kept.columns[:len(columns)] == columns
        ids.append({r.doc_id for r in kept.collect()})
    everything = set(range(35))
    assert ids[:4] == [everything - {32, 33}, everything - {30, 32, 33}, everything - {30, 31, 32, 33}, everything - {30, 31, 32, 33}]
    assert ids[4] <= ids[3] and "made-up-1" not in " ".join(r.text for r in kept.collect())
    assert corpus_pipeline.STAGES[4][1](spark, kept.drop("copy").limit(0), tmp_dir).count() == 0


def test_rows_without_or_with_repeated_ids(spark, tmp_dir):
    rng = np.random.default_rng(5)
    a, b, c, item = (" ".join(f"w{x}" for x in rng.integers(0, 10_000, 60)) for _ in range(4))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    rows = [(1, a, "x"), (1, a, "x"), (None, a, "x"), (None, b, None), (None, b, None), (2, c, None), (2, a, "x"), (None, item, "x"), (2, item, "x"), (3, None, "x"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = lambda df: sorted(map(tuple, df.collect()), key=str)
    wanted = [(1, a, "x"), (None, b, None), (2, c, None), (2, item, "x"), (3, None, "x")]
    assert found(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tmp_dir)) == sorted(wanted, key=str)
    clean = [r for r in rows if r[1] != item]
    assert found(corpus_pipeline.drop_contaminated(spark, docs, tmp_dir)) == sorted(clean, key=str)


def test_texts_stay_without_any_known_language(spark, tmp_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "été", None), (3, None, None), (4, "12 !?", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, tmp_dir).collect()} == {1, 2}


def test_sources_meet_their_targets_with_null_ids_and_clashing_names(spark, tmp_dir):
    rng = np.random.default_rng(6)
    rows = [(None if i % 2 else i % 40, " ".join(["w"] * int(n)), f"s{i % 3}", 7, 7) for i, n in enumerate(rng.integers(5, 40, 900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int, copy int")
    docs.write.parquet(f"{tmp_dir}/docs")
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(f"{tmp_dir}/docs"), tmp_dir)
    assert mixed.columns == docs.columns
    words, taken = ([sum(len(r.text.split()) for r in df.collect() if r.source == f"s{i}") for i in range(3)] for df in (docs, mixed))
    first = min(1.5 * sum(words) * 5 / 8, 2 * words[0])
    second = min((1.5 * sum(words) - first) * 2 / 3, 2 * words[1])
    for got, target in zip(taken, (first, second, 1.5 * sum(words) - first - second)):
        assert abs(got - target) < 0.02 * target
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.hide_secrets):
        assert stage(spark, docs, tmp_dir).columns == docs.columns
