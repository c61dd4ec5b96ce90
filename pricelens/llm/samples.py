"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from pricelens.llm.simhash import simhash


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most `most` documents, the first by hash of their doc_id.

    Of rows that share an id, the one with the smallest text counts, so no more than `most` texts
    are read. Rows with a null text or label are left out, and so are near-copies of texts already
    in the sample, which would pass off one author's words as common usage.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(picked), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("y").alias("y")).toArrow().sort_by("doc_id"))
    texts, y = rows["text"].to_pylist(), rows["y"].to_numpy()
    prints = np.array([simhash(t, 3) for t in texts], np.uint64)
    first = [i for i in range(len(prints)) if not (np.bitwise_count(prints[:i] ^ prints[i]) <= 6).any()]
    return [texts[i] for i in first], y[first]
