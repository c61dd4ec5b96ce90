"""Toxic spans by a linear-chain conditional random field over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from pricelens.llm.text import Tokens, blocks, buckets

BITS = 18
PREFIXES = (3, 4, 5)
EPOCHS = 20
SURE = 25.0


def _features(t: Tokens) -> np.ndarray:
    """Buckets of each word and its prefixes; 2**BITS stands for a prefix longer than the word."""
    columns = [buckets(t.word_hashes(), 0, BITS)]
    for n in PREFIXES:
        h, whole = t.prefix_hashes(n)
        columns.append(np.where(whole, buckets(h, n, BITS), 2**BITS))
    return np.stack(columns, axis=1)


def label_words(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of the toxic texts carry the label.

    A word does if it, or one of its prefixes, stands in toxic texts far more often than chance
    allows (log-likelihood ratio) and hardly ever in others.
    """
    n = 2**BITS + 1
    seen = np.unique((text[:, None] * n + features).ravel())
    of, feature = seen // n, seen % n
    a, b = (np.bincount(feature[toxic[of] == v], minlength=n) for v in (1, 0))
    n1, n0 = max(toxic.sum(), 1), max((toxic == 0).sum(), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        share = (a + b) / (n1 + n0)
        ratio = 2 * (np.where(a, a * np.log(a / n1 / share), 0) + np.where(b, b * np.log(b / n0 / share), 0))
    sign = (ratio >= SURE) & (a >= 9 * b) & (np.arange(n) < n - 1)
    return (sign[features].any(axis=1) & (toxic[text] == 1)).astype(np.int8)


class ToxicTagger:
    """Two tags, plain and toxic. A word's score adds up its features' weights; `step` holds the
    log-potentials of one tag following another."""

    def __init__(self):
        self.weights = np.zeros(2**BITS + 1, np.float32)
        self.bias, self.step = -3.0, np.zeros((2, 2))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, by the forward-backward recursions, and the
        expected number of each pair of neighbouring tags.

        With two tags, the ratio of a message's two parts is all that matters. Texts go forward
        side by side, longest first, so a step costs the same for one text as for hundreds.
        """
        odds = np.exp(np.clip(self.weights[features].sum(axis=1) + self.bias, -30, 30)).astype(np.float64)
        t = np.exp(self.step)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = offsets[:-1][order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0) + 1), side="left")
        ahead, back = odds.copy(), np.ones_like(odds)
        for i in range(1, len(active) - 1):
            at = starts[:active[i]] + i
            before = ahead[at - 1]
            ahead[at] *= (t[0, 1] + t[1, 1] * before) / (t[0, 0] + t[1, 0] * before)
        for i in range(len(active) - 3, -1, -1):
            at = starts[:active[i + 1]] + i
            after = odds[at + 1] * back[at + 1]
            back[at] = (t[1, 0] + t[1, 1] * after) / (t[0, 0] + t[0, 1] * after)
        inner = np.ones(len(odds), bool)
        inner[offsets[:-1][offsets[:-1] < len(odds)]] = False
        later = np.flatnonzero(inner)
        r, s = ahead[later - 1], odds[later] * back[later]
        pairs = np.stack([np.full(len(r), t[0, 0]), t[0, 1] * s, t[1, 0] * r, t[1, 1] * r * s], axis=1)
        both = ahead * back
        return both / (1 + both), (pairs / pairs.sum(axis=1, keepdims=True)).sum(axis=0).reshape(2, 2)

    def fit(self, features: np.ndarray, offsets: np.ndarray, tags: np.ndarray) -> None:
        """Gradient ascent (Adam) on the labelled words' log-likelihood."""
        if not len(tags):
            return
        inner = np.ones(len(tags), bool)
        inner[offsets[:-1][offsets[:-1] < len(tags)]] = False
        later = np.flatnonzero(inner)
        counted = np.bincount(tags[later - 1] * 2 + tags[later], minlength=4).reshape(2, 2)
        scale = 1 / max(tags.sum(), 1)
        values = np.zeros(len(self.weights) + 5)
        values[-5:] = [self.bias, *self.step.ravel()]
        first, second = np.zeros_like(values), np.zeros_like(values)
        for epoch in range(1, EPOCHS + 1):
            p, pairs = self.marginals(features, offsets)
            off = tags - p
            slope = np.bincount(features.ravel(), np.repeat(off, features.shape[1]), len(self.weights))
            slope = np.concatenate([slope, [off.sum()], (counted - pairs).ravel()]) * scale - 1e-4 * values
            slope[len(self.weights) - 1] = 0
            first = 0.8 * first + 0.2 * slope
            second = 0.95 * second + 0.05 * slope**2
            values += 0.4 * (first / (1 - 0.8**epoch)) / (np.sqrt(second / (1 - 0.95**epoch)) + 1e-6)
            self.weights = values[:-5].astype(np.float32)
            self.bias, self.step = float(values[-5]), np.clip(values[-4:].reshape(2, 2), -5, 5)


def train_tagger(texts: list[str], toxic: np.ndarray) -> ToxicTagger:
    """Label the words of toxic texts, then fit the tagger on them; no texts give one that finds nothing."""
    tagger = ToxicTagger()
    if texts:
        found = [(_features(t), np.diff(t.offsets)) for t in (Tokens(b, letters_only=True) for b in blocks(texts))]
        features, sizes = (np.concatenate(x) for x in zip(*found))
        text = np.repeat(np.arange(len(texts)), sizes)
        tagger.fit(features, np.concatenate([[0], np.cumsum(sizes)]), label_words(features, text, toxic))
    return tagger


def tag_toxicity(docs: DataFrame, tagger: ToxicTagger, into: str = "toxicity") -> DataFrame:
    """Add the struct column `into`: score and the offending words' spans.

    score is the probability of the surest toxic word in the whole text, 0 without words (null
    texts too). spans holds start and end (code points, end exclusive) of each word more likely
    toxic than not. A column named `into` is replaced.
    """
    kind = "struct<score: double, spans: array<struct<start: int, end: int>>>"

    @arrow_udf(kind)
    def tag(column: pa.Array) -> pa.Array:
        scores, counts, starts, ends = [], [0], [], []
        for block in blocks(column.to_pylist()):
            t = Tokens(block, letters_only=True)
            p, _ = tagger.marginals(_features(t), t.offsets)
            text = np.repeat(np.arange(len(block)), np.diff(t.offsets))
            top = np.zeros(len(block))
            np.maximum.at(top, text, p)
            scores.append(top)
            bad = np.flatnonzero(p >= 0.5)
            counts.append(np.bincount(text[bad], minlength=len(block)))
            at = t.starts[bad] - np.concatenate([[0], t.text_ends])[text[bad]]
            starts.append(at)
            ends.append(at + t.sizes[bad])
        joined = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        spans = pa.StructArray.from_arrays([pa.array(joined(starts, np.int32)), pa.array(joined(ends, np.int32))], ["start", "end"])
        offsets = pa.array(np.cumsum(np.concatenate([[0], *counts[1:]])).astype(np.int32))
        return pa.StructArray.from_arrays([pa.array(joined(scores, np.float64)), pa.ListArray.from_arrays(offsets, spans)], ["score", "spans"])

    return docs.withColumn(into, tag(F.col("text")))
