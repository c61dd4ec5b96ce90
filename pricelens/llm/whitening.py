"""Whitening of vectors: uncorrelated components of unit variance, by pivoted Cholesky and Jacobi rotations."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricelens.session import materialize

BLOCK_ROWS = 1_000
EPS = np.finfo(float).eps


def pivoted_cholesky(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`l` and `order` with v[order][:, order] = l @ l.T; l is lower triangular, its columns fall in size.

    It has as many columns as `v` has rank: the rest of a dependent dimension is rounding error.
    """
    rest, order = v.astype(float), np.arange(len(v))
    l = np.zeros_like(rest)
    top = rest.diagonal().max(initial=0)
    for k in range(len(v)):
        p = k + int(rest.diagonal()[k:].argmax())
        if rest[p, p] <= len(v) * EPS * top:
            return l[:, :k], order
        for a in (rest, l, order):
            a[[k, p]] = a[[p, k]]
        rest[:, [k, p]] = rest[:, [p, k]]
        l[k, k] = np.sqrt(rest[k, k])
        l[k + 1:, k] = rest[k + 1:, k] / l[k, k]
        rest[k + 1:, k + 1:] -= np.outer(l[k + 1:, k], l[k + 1:, k])
    return l, order


def orthogonal_columns(l: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal to each other.

    Half as many pairs as there are columns turn at once; like players of a tournament, columns
    change partners until each has met each.
    """
    a = np.pad(l, ((0, 0), (0, l.shape[1] % 2)))
    seats = np.arange(a.shape[1])
    for _ in range(100):
        worst = 0.0
        for _ in range(max(len(seats) - 1, 0)):
            p, q = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (np.einsum("ij,ij->j", *pair) for pair in ((x, x), (y, y), (x, y)))
            slant = np.abs(xy) / np.maximum(np.sqrt(xx) * np.sqrt(yy), np.finfo(float).tiny)
            worst = max(worst, slant.max())
            turn = slant > EPS
            half = np.where(turn, (yy - xx) / np.where(turn, 2 * xy, 1), 0)
            t = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
            c = 1 / np.hypot(1, t)
            a[:, p], a[:, q] = c * (x - t * y), c * (t * x + y)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst <= len(a) * EPS:
            break
    return a[:, :l.shape[1]]


def principal_components(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance above 0 in falling order, and their unit eigenvectors as columns.

    The rotated columns of the Cholesky factor are the eigenvectors, each as long as the root of
    its eigenvalue. The covariance's small eigenvalues keep their relative precision this way.
    """
    l, order = pivoted_cholesky(v)
    columns = orthogonal_columns(l)
    length = np.linalg.norm(columns, axis=0)
    falling = np.argsort(-length, kind="stable")
    vectors = np.empty_like(columns)
    vectors[order] = columns[:, falling] / length[falling]
    return length[falling] ** 2, vectors


@dataclass
class Whitening:
    """What turns vectors of one length into uncorrelated components.

    `n` and `sums` are exact counts and sums of the vectors' fixed-point entries; `variances`
    and `components` (columns) are the first eigenvalues and eigenvectors of their covariance.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.n - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[Decimal]:
        """Exact sum over the dimensions of (n * x - sums) squared."""
        far = x * self.n - self.sums
        if np.abs(far).max(initial=0) >= np.sqrt(2**62 / far.shape[1]):
            far = far.astype(object)
        return [Decimal(int(d)) for d in (far * far).sum(axis=1)]


def _blocks(b: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows of a batch by length of their vector: the length, where they are, and their entries."""
    sizes = b["size"].to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        for i in range(0, len(at), BLOCK_ROWS):
            rows = at[i:i + BLOCK_ROWS]
            yield int(size), rows, b["x"].take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)


def _totals(vectors: DataFrame, of: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Sum of an array made from each block of vectors, by length of the vectors.

    Every task adds up its own; Spark adds these up cell by cell.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for b in batches:
            for size, _, x in _blocks(b):
                total[size] = total.get(size, 0) + of(size, x).ravel()
        for size, t in total.items():
            yield pa.RecordBatch.from_pydict({"size": np.full(len(t), size, np.int32), "i": np.arange(len(t)), "t": t})

    sums = vectors.select("size", "x").mapInArrow(add, f"size int, i long, t {kind}").groupBy("size", "i").agg(F.sum("t").alias("t"))
    found = sums.toArrow().sort_by([("size", "ascending"), ("i", "ascending")])
    sizes, t = found["size"].to_numpy(), found["t"].to_numpy()
    return {int(size): t[sizes == size] for size in np.unique(sizes)}


def fit_whitening(vectors: DataFrame, most: int) -> dict[int, Whitening]:
    """A whitening for each length of vectors, from all rows of `vectors` (size and long entries `x`)."""
    sums = _totals(vectors, lambda size, x: np.concatenate([[len(x)], x.sum(axis=0)]), "long")
    fit = {size: Whitening(int(s[0]), s[1:], *[np.zeros(0)] * 3) for size, s in sums.items()}

    def scatter(size: int, x: np.ndarray) -> np.ndarray:
        c = fit[size].centred(x)
        return c.T @ c

    for size, total in _totals(vectors, scatter, "double").items():
        w = fit[size]
        covariance = total.reshape(size, size) / w.n
        variances, components = principal_components(covariance)
        w.variances, w.components = variances[:most], components[:, :most]
        w.explained = w.variances / max(np.trace(covariance), np.finfo(float).tiny)
    means = {size: s / fit[size].n for size, s in _totals(vectors, lambda size, x: fit[size].apply(x).sum(axis=0), "double").items()}

    def spread(size: int, x: np.ndarray) -> np.ndarray:
        c = fit[size].apply(x) - means[size]
        return c.T @ c

    for size, total in _totals(vectors.where(F.col("size").isin(list(means))), spread, "double").items():
        k = len(fit[size].variances)
        fit[size].identity_error = float(np.abs(total.reshape(k, k) / fit[size].n - np.eye(k)).max(initial=0))
    return fit


def whiten(spark: SparkSession, vectors: DataFrame, most: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Components of every vector that are uncorrelated and have variance 1 over the whole table.

    Reads vec_id and embedding (an array of numbers). Entries are taken in fixed point,
    floor(scale * entry) + offset, so that counts and sums are exact. One row per usable vector:
    vec_id, n (vectors fitted on), deviation (exact squared distance from the mean, times n
    squared), identity_error (how far the components' covariance is from the identity at most)
    and components: an array of component (from 1, by falling variance), whitened and explained
    (share of the variance), `most` at most.

    Vectors that are null or empty, or that hold entries that are null, not finite or beyond 2**40
    in fixed point, are left out. Vectors of different length are whitened apart. Directions
    without any variance have no component, so the only vector of its length, or equal ones,
    come with an empty array.
    """
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset)
    fit = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0**40 / scale))
    rows = materialize(vectors.where(F.size("embedding") > 0).where(fit)
                       .select("vec_id", F.size("embedding").alias("size"), fixed.alias("x")), spark, "fixed-point-vectors")
    found = fit_whitening(rows, most)
    kind = pa.struct([("component", pa.int32()), ("whitened", pa.float64()), ("explained", pa.float64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for size, at, x in _blocks(b):
                w, k = found[size], len(found[size].variances)
                cells = pa.StructArray.from_arrays(
                    [pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(w.apply(x).ravel()),
                     pa.array(np.tile(w.explained, len(x)))], fields=list(kind))
                yield pa.RecordBatch.from_arrays(
                    [b["vec_id"].take(pa.array(at)), pa.array(np.full(len(x), w.n)), pa.array(w.deviation(x), pa.decimal128(38, 0)),
                     pa.array(np.full(len(x), w.identity_error)),
                     pa.ListArray.from_arrays(np.arange(0, len(x) * k + 1, k or 1, dtype=np.int32) if k else np.zeros(len(x) + 1, np.int32), cells)],
                    ["vec_id", "n", "deviation", "identity_error", "components"])

    return rows.mapInArrow(apply, f"vec_id {dict(rows.dtypes)['vec_id']}, n long, deviation decimal(38,0), identity_error double,"
                                  " components array<struct<component: int, whitened: double, explained: double>>")
