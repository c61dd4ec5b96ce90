"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricelens.session import materialize


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    `edges` has columns `a` and `b` of one orderable type; direction, repeated edges and loops
    don't matter. Every pass gives a node the smallest label among its neighbours and then that
    label's own label, so long chains shrink by more than one step a pass. Labels are written
    to the shared folder after each step: a lost executor repeats one step at most. Nodes with
    very many edges only meet in joins of written tables, which Spark can split, and in
    minimums, which it combines before the shuffle. No edges give no rows.
    """
    both = materialize(
        edges.where("a is not null and b is not null and a != b")
        .select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        .distinct(), spark, "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.min(F.least("a", "b")).alias("label")), spark, "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        nearer = materialize(labels.join(near, "node", "left")
                             .select("node", F.least("label", "near").alias("label"),
                                     (F.col("near") < F.col("label")).alias("moved")), spark, "labels")
        if not nearer.where("moved").limit(1).count():
            return nearer.select("node", "label")
        ahead = nearer.select(F.col("node").alias("label"), F.col("label").alias("ahead"))
        labels = materialize(nearer.drop("moved").join(ahead, "label", "left")
                             .select("node", F.least("label", "ahead").alias("label")), spark, "labels")


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 joined by the pairs (a, b): the smallest node that each one reaches."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_pairs = label[a] != label[b]
        a, b = a[open_pairs], b[open_pairs]
    return label


def merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The labels (smallest members) of components after joining those of i and j pair by pair."""
    used, at = np.unique(np.concatenate([label[i], label[j]]), return_inverse=True)
    target = np.arange(len(label))
    target[used] = used[local_components(len(used), at[:len(i)], at[len(i):])]
    return target[label]
