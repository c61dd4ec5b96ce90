"""Document quality by supervised subword embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from pricelens.llm.text import Tokens, blocks, buckets

BITS = 20
GRAMS = (3, 4, 5)
DIMENSIONS = 8
EPOCHS = 6
LEAST_TEXTS = 5
SAME_AGAIN = 0


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and character n-grams, and the text that each is in.

    A word that repeats the one before it counts as the one token "same again" in place of its
    own features, so stuttering texts look alike whatever their words are.
    """
    t = Tokens(texts, letters_only=False)
    words, of = t.word_hashes(), np.repeat(np.arange(len(texts)), np.diff(t.offsets))
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (of[1:] == of[:-1])])[:len(words)]
    edge = np.zeros(len(t.codes) + 1, np.int8)
    edge[t.starts[again]] += 1
    edge[t.starts[again] + t.sizes[again]] -= 1
    t.codes[np.cumsum(edge[:-1], dtype=np.int8) > 0] = 0
    found = [(np.where(again, SAME_AGAIN, buckets(words, 0, BITS)), of)]
    for n in GRAMS:
        h, at = t.gram_hashes(n)
        found.append((buckets(h, n, BITS), np.searchsorted(t.text_ends, at, side="right")))
    return tuple(np.concatenate(x) for x in zip(*found))


class QualityModel:
    """A text is the mean of its words' and n-grams' vectors; a softmax over it gives the label."""

    def __init__(self):
        rng = np.random.default_rng(7)
        self.vectors = rng.uniform(-0.1, 0.1, (2**BITS, DIMENSIONS))
        self.output, self.bias = rng.uniform(-0.1, 0.1, (DIMENSIONS, 2)), np.zeros(2)

    def fit(self, texts: list[str], y: np.ndarray) -> None:
        """Stochastic gradient descent, one text at a time, with steps that shrink per feature.

        Features of fewer than LEAST_TEXTS texts have no vector: they would learn single texts.
        """
        examples = []
        for block in blocks(texts):
            feature, text = _features(block)
            seen, n = np.unique(text * 2**BITS + feature, return_counts=True)
            ends = np.searchsorted(seen, np.arange(1, len(block) + 1) * 2**BITS)
            for a, b in zip([0, *ends[:-1]], ends):
                examples.append((seen[a:b] % 2**BITS, n[a:b] / max(n[a:b].sum(), 1)))
        seen_in = np.zeros(2**BITS, np.int32)
        for at, _ in examples:
            seen_in[at] += 1
        self.vectors[seen_in < LEAST_TEXTS] = 0
        examples = [(at[common], share[common]) for at, share in examples for common in [seen_in[at] >= LEAST_TEXTS]]
        rng = np.random.default_rng(11)
        moved, out_moved = np.full(2**BITS, 1e-8), np.full((DIMENSIONS + 1, 2), 1e-8)
        for _ in range(EPOCHS):
            for i in rng.permutation(len(examples)):
                at, share = examples[i]
                mean = share @ self.vectors[at]
                off = _softmax(mean @ self.output + self.bias)
                off[y[i]] -= 1
                back = self.output @ off
                slope = np.concatenate([np.outer(mean, off), off[None]])
                out_moved += slope**2
                slope *= 0.1 / np.sqrt(out_moved)
                moved[at] += (share**2) * (back @ back)
                self.vectors[at] -= (0.1 * share / np.sqrt(moved[at]))[:, None] * back
                self.output -= slope[:-1]
                self.bias -= slope[-1]

    def feature_scores(self) -> np.ndarray:
        """What each bucket adds to the log-odds of label 1."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def score_quality(docs: DataFrame, model: QualityModel, into: str = "quality_score") -> DataFrame:
    """Add the column `into`: the probability of label 1 for the whole text.

    Texts without words, null ones too, get what the model gives the zero vector. As output
    follows the mean vector linearly, each bucket's share in it is worked out once.
    """
    table, bias = model.feature_scores().astype(np.float32), float(model.bias[1] - model.bias[0])

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for block in blocks(column.to_pylist()):
            feature, text = _features(block)
            total = np.bincount(text, table[feature], len(block))
            n = np.maximum(np.bincount(text, minlength=len(block)), 1)
            out.append(1 / (1 + np.exp(-np.clip(total / n + bias, -500, 500))))
        return pa.array(np.concatenate(out))

    return docs.withColumn(into, score(F.col("text")))
