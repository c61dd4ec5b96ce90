"""Near-duplicate vectors: exact cosine links found tile by tile along principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pricelens.llm.components import connected_components, merge
from pricelens.session import materialize

TILE_ROWS = 4_096
BLOCK_ROWS = 256
STEP = 16
SLACK = 1e-9
LINKS = "row long, links long, to long"


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of tiny and huge components finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthonormal axes in order of falling energy, from the unit vectors' second moments.

    Every task adds up its own size x size matrix; Spark adds these up cell by cell.
    """
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for b in batches:
            if len(b):
                x = _unit(_matrix(b["vector"], size))
                total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": np.repeat(np.arange(size), size), "j": np.tile(np.arange(size), size),
                                          "m": total.ravel()})

    sums = (vectors.select("vector").mapInArrow(moments, "i long, j long, m double")
            .groupBy("i", "j").agg(F.sum("m").alias("m")).toArrow())
    matrix = np.zeros((size, size))
    matrix[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["m"].to_numpy()
    return np.linalg.eigh(matrix)[1][:, ::-1]


def _tails(x: np.ndarray) -> dict[int, np.ndarray]:
    """For each step of dimensions: the norm of what follows it."""
    ends = [*range(STEP, x.shape[1], STEP), x.shape[1]]
    return {k: np.sqrt((x[:, k:] ** 2).sum(axis=1)) for k in ends}


def tile_links(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors in `x` and `y` that can reach the threshold, with their cosine.

    Products add up over the leading dimensions first. The rest can add no more than the
    product of the two remaining norms, so a pair is dropped once even that is too little.
    While many pairs are open, whole blocks are multiplied; then only the open pairs go on.
    """
    x_tail, y_tail = _tails(x), _tails(y)
    for top in range(0, len(x), BLOCK_ROWS):
        rows = slice(top, top + BLOCK_ROWS)
        dot, done = 0.0, 0
        for k in x_tail:
            dot = dot + x[rows, done:k] @ y[:, done:k].T
            done = k
            able = dot + x_tail[k][rows, None] * y_tail[k][None, :] >= threshold - SLACK
            if np.count_nonzero(able) < able.size // 50:
                break
        i, j = np.nonzero(able)
        dot, i = dot[i, j], i + top
        for k in [k for k in x_tail if k > done]:
            dot = dot + np.einsum("nd,nd->n", x[i, done:k], y[j, done:k])
            done = k
            able = dot + x_tail[k][i] * y_tail[k][j] >= threshold - SLACK
            i, j, dot = i[able], j[able], dot[able]
        yield i, j, dot


def _compare(size: int, axes: np.ndarray, threshold: float):
    """Compare the two tiles of a group: counts of links per vector, and links to one member of
    each group that they form."""
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        left, right = (k.as_py() for k in key)
        table = table.sort_by([("tile", "ascending"), ("row", "ascending")])
        given = _matrix(table["vector"], size)
        x = _unit(given) @ axes
        row, copies = table["row"].to_numpy(), table["copies"].to_numpy()
        at = int((table["tile"].to_numpy() == left).sum()) if left != right else 0
        first = slice(0, at) if left != right else slice(0, len(x))
        links, label = np.zeros(len(x), np.int64), np.arange(len(x))
        for i, j, cosine in tile_links(x[first], x[at:], threshold):
            j = j + at
            close = np.abs(cosine - threshold) <= SLACK  # decided on the vectors as they came
            a, b = given[i[close]], given[j[close]]
            cosine[close] = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            linked = (cosine >= threshold) & (i != j)
            i, j = i[linked], j[linked]
            links += np.bincount(i, copies[j], len(x)).astype(np.int64)
            if left != right:
                links += np.bincount(j, copies[i], len(x)).astype(np.int64)
            if len(i):
                label = merge(label, i, j)
        some = np.flatnonzero(links)
        return pa.table({"row": row[some], "links": links[some], "to": row[label[some]]})
    return compare


def links_of_one_length(spark: SparkSession, distinct: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links of distinct vectors (row, vector, copies): for each row of a tile pair how many, and
    one member of the group that they form.

    Vectors are sorted into tiles along their first principal axis. Two tiles too far apart on
    it for any pair to reach the threshold never meet; others are compared as a pair. Tiles
    are bounded: one that ties fill up is divided by row.
    """
    axes = principal_axes(distinct, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                yield b.append_column("along", pa.array(_unit(_matrix(b["vector"], size)) @ axes[:, 0]))

    kind = dict(distinct.dtypes)["vector"]
    placed = materialize(distinct.select("row", "vector", "copies").mapInArrow(
        place, f"row long, vector {kind}, copies long, along double"), spark, "placed-vectors")
    n = placed.count()
    cuts = sorted(set(placed.approxQuantile("along", [i * TILE_ROWS / n for i in range(1, -(-n // TILE_ROWS))], TILE_ROWS / n / 8)
                      if n > TILE_ROWS else []))
    stripe = F.lit(0) if not cuts else F.array_size(F.filter(F.lit(cuts), lambda c: c <= F.col("along")))
    striped = placed.withColumn("stripe", stripe)
    stripes = striped.groupBy("stripe").agg(F.count(F.lit(1)).alias("n"), F.min("along").alias("low"),
                                            F.max("along").alias("high")).orderBy("stripe").collect()
    tiles = [(s.stripe, part, -(-s.n // (2 * TILE_ROWS)), s.low, s.high) for s in stripes for part in range(-(-s.n // (2 * TILE_ROWS)))]
    low, high = (np.array([t[k] for t in tiles]) for k in (3, 4))
    reach = np.sqrt(max(2 - 2 * threshold, 0)) + SLACK
    from_, to = np.searchsorted(high, low - reach), np.searchsorted(low, high + reach, side="right") - 1
    plan = spark.createDataFrame(
        [(i, *t[:3], int(f), int(u)) for i, (t, f, u) in enumerate(zip(tiles, from_, to))],
        "tile int, stripe int, part long, parts long, first int, last int")
    meetings = (striped.join(plan.select("stripe", "parts").distinct(), "stripe")
                .withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts"))).drop("parts")
                .join(plan.drop("parts"), ["stripe", "part"])
                .withColumn("other", F.explode(F.sequence("first", "last"))))
    return materialize(
        meetings.groupBy(F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"))
        .applyInArrow(_compare(size, axes, threshold), LINKS), spark, "links")


def embedding_duplicates(spark: SparkSession, vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links between vectors whose cosine is at least `threshold`, and the groups they form.

    Reads vec_id and embedding (an array of floats or doubles). One row per row of `vectors`:
    vec_id, n_links (other rows linked directly) and component_id (smallest vec_id reachable).
    Vectors that are null, empty or zero, or that hold a null or non-finite component link with
    nothing. Vectors of different length don't link; each length is compared by itself. Equal
    vectors are compared once and counted as often as they occur. Rows without vec_id take part
    and get their group's id.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    fit = F.coalesce((F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = materialize(
        vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.col("embedding").alias("vector"))
        .withColumn("vector", F.when(fit, F.col("vector")))
        .withColumns({"k1": F.when(F.col("vector").isNotNull(), F.xxhash64("vector")),
                      "k2": F.xxhash64(F.lit("second"), "vector"), "size": F.size("vector")}), spark, "vectors")
    classes = materialize(rows.where("vector is not null").groupBy("k1", "k2")
                          .agg(F.min("row").alias("row"), F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                               F.first("size").alias("size")), spark, "vector-classes")
    # A length that only one distinct vector has needs no comparison.
    sizes = [r["size"] for r in classes.groupBy("size").count().where("count > 1").orderBy("size").collect()]
    found = spark.createDataFrame([], LINKS)
    for size in sizes:
        distinct = rows.select("row", "vector").join(classes.where(F.col("size") == size).select("row", "copies"), "row")
        found = found.union(links_of_one_length(spark, distinct, size, threshold))
    groups = connected_components(spark, found.select(F.col("row").alias("a"), F.col("to").alias("b")))
    linked = (classes.join(found.groupBy("row").agg(F.sum("links").alias("links")), "row", "left")
              .join(groups.withColumnRenamed("node", "row"), "row", "left")
              .withColumn("label", F.coalesce("label", "row")))
    result = materialize(linked.join(linked.groupBy("label").agg(F.min("id").alias("group")), "label")
                         .where("copies > 1 or links > 0")
                         .select("k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "group"),
                         spark, "vector-groups")
    return (rows.select("vec_id", "k1", "k2").join(result, ["k1", "k2"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("group", "vec_id").alias("component_id")))
