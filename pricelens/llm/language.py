"""Language identification with hyperdimensional profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from pricelens.llm.text import Tokens, blocks

DIMENSIONS = 1024
UNKNOWN = "und"
BLOCK_CHARS = 200_000
CELLS = 10_000_000  # texts times distinct trigrams at once
BOUND = 16_384  # trigram vectors at once


@lru_cache(maxsize=20_000)
def _letter(code: int) -> np.ndarray:
    """The random vector of +1 and -1 that stands for a character (0: a word's edge)."""
    return np.random.Generator(np.random.Philox(key=code)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct letter trigrams as rows of three characters, and for each trigram in the texts
    its row and the text it is in."""
    t = Tokens(texts, letters_only=True)
    c = np.concatenate([[0], t.codes.astype(np.int64), [0]])
    at = np.flatnonzero(c[1:-1])
    keys = (c[at] << 42) | (c[at + 1] << 21) | c[at + 2]
    distinct, inverse = np.unique(keys, return_inverse=True)
    rows = np.stack([distinct >> 42, (distinct >> 21) & 0x1FFFFF, distinct & 0x1FFFFF], axis=1)
    return rows, inverse, np.searchsorted(t.text_ends, at, side="right")


def _bind(rows: np.ndarray) -> np.ndarray:
    """The vector of each trigram: its letters' vectors, rotated by their place and multiplied."""
    letters, index = np.unique(rows, return_inverse=True)
    index = index.reshape(rows.shape)
    v = np.array([_letter(int(c)) for c in letters], np.int8).reshape(-1, DIMENSIONS)
    return np.roll(v, 2, axis=1)[index[:, 0]] * np.roll(v, 1, axis=1)[index[:, 1]] * v[index[:, 2]]


def _add_up(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the trigrams' vectors, each as often as every line of `counts` says."""
    total = np.zeros((len(counts), DIMENSIONS), np.float32)
    for i in range(0, len(rows), BOUND):
        total += counts[:, i:i + BOUND].astype(np.float32) @ _bind(rows[i:i + BOUND]).astype(np.float32)
    return total


def _bundle_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One vector for each text, and whether it has letters.

    Texts that share few trigrams are bundled in smaller groups, so memory stays bounded.
    """
    rows, inverse, text = _trigrams(texts)
    if len(texts) > 1 and len(texts) * len(rows) > CELLS:
        half = len(texts) // 2
        parts = _bundle_texts(texts[:half]), _bundle_texts(texts[half:])
        return tuple(np.concatenate(p) for p in zip(*parts))
    counts = np.bincount(text * len(rows) + inverse, minlength=len(texts) * len(rows)).reshape(len(texts), -1)
    return _add_up(counts, rows), np.bincount(text, minlength=len(texts)) > 0


def _bundle(langs: list[str], texts: list[str]) -> dict[str, np.ndarray]:
    """Sum of the trigram vectors of each language's texts, every text weighing the same."""
    total: dict[str, np.ndarray] = {}
    names, of = np.unique(langs, return_inverse=True)
    at = 0
    for block in blocks(texts, BLOCK_CHARS * 5):
        rows, inverse, text = _trigrams(block)
        if len(rows):
            weight = 1 / np.maximum(np.bincount(text, minlength=len(block)), 1)
            cell = of[at:at + len(block)][text] * len(rows) + inverse
            counts = np.bincount(cell, weight[text], minlength=len(names) * len(rows)).reshape(len(names), -1)
            for name, v in zip(names, _add_up(counts, rows)):
                total[name] = total.get(name, 0) + v.astype(np.float64)
        at += len(block)
    return total


def language_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """One prototype vector per language, bundled from every text with a known `lang`.

    Each task sums its own texts; Spark adds the sums up by language and dimension. What comes
    back to the caller is one vector per language. Rows with null text or lang are ignored;
    without any, there are no profiles.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for b in batches:
            for name, v in _bundle(b["lang"].to_pylist(), b["text"].to_pylist()).items():
                total[name] = total.get(name, 0) + v
        for name, v in total.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(v), "dim": np.arange(len(v)), "value": v})

    sums = (docs.where("text is not null and lang is not null").select("lang", "text")
            .mapInArrow(partial, "lang string, dim long, value double")
            .groupBy("lang", "dim").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dim", "value"))).alias("v")))
    return {r["lang"]: np.array([x["value"] for x in r["v"]]) for r in sums.select("lang", "v").collect()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], into: str = "language") -> DataFrame:
    """Add the struct column `into` (lang, score): the profile nearest to the whole text.

    A text's letter trigrams are bundled into one vector; score is its cosine with the profile,
    0 at least. Null texts and texts without letters get `und` and 0, as do all texts if there
    are no profiles. A column named `into` is replaced; equal cosines go to the first name.
    """
    names = sorted(profiles)
    known = np.stack([profiles[n] / np.linalg.norm(profiles[n]) for n in names]).astype(np.float32) if names else None

    @arrow_udf("lang string, score double")
    def nearest(column: pa.Array) -> pa.Array:
        langs, scores = [], []
        for block in blocks(column.to_pylist(), BLOCK_CHARS):
            if known is None:
                langs += [UNKNOWN] * len(block)
                scores += [0.0] * len(block)
                continue
            bundled, lettered = _bundle_texts(block)
            size = np.linalg.norm(bundled, axis=1)
            cosine = bundled @ known.T / np.maximum(size, 1e-9)[:, None]
            best = cosine.argmax(axis=1)
            langs += [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
            scores += np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(into, nearest("text"))
