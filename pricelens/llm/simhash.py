"""Near-duplicate texts by SimHash fingerprints and a self-join of their binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from pricelens.llm.components import connected_components, merge
from pricelens.llm.text import UPPER
from pricelens.session import materialize

SEED = 42
LOWER_BYTES = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
BUCKET_ROWS = 2_000
FRONTIER = 500_000


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 without words.

    A-Z is lower-cased, words end at ASCII white space. A bit is 1 if more than half of the
    shingles' hashes have it. A text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_BYTES).split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    bits, n = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(p), SEED) for p in parts), ">u8")
    for i in range(0, len(hashes), 1 << 20):
        part = hashes[i:i + (1 << 20)]
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(part)
    return int.from_bytes(np.packbits(2 * bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """Add the SimHash of `text` as a signed 64-bit number."""
    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        made = np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64)
        return pa.array(made.view(np.int64))

    return docs.withColumn(into, of("text"))


def trie_links(keys: np.ndarray, groups: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Self-join of binary tries: one trie per group, over sorted distinct 64-bit keys.

    Pairs of nodes go down together, from each root paired with itself. A pair's differing bits
    add up on the way; above `most` the pair and all below it are dropped. Returns for every
    key the smallest index that it reaches within its group by links of at most `most` bits.
    Wide levels are worked off in parts, so memory stays bounded however alike the keys are.
    """
    n = len(keys)
    label = np.arange(n)
    edge = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)) if n else np.zeros(0, np.int64)
    last = np.append(edge[1:], n)
    many = last - edge > 1
    zeros = [np.concatenate([[0], np.cumsum((keys >> np.uint64(63 - b)) & np.uint64(1) == 0)]) for b in range(64)]
    todo = [(0, edge[many], last[many], edge[many], last[many], np.zeros(many.sum(), np.int64))]
    while todo:
        bit, a, a_end, b, b_end, apart = todo.pop()
        if len(a) > FRONTIER:
            parts = (a, a_end, b, b_end, apart)
            todo += [(bit, *(x[len(a) // 2:] for x in parts)), (bit, *(x[:len(a) // 2] for x in parts))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[single], b[single]
        near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= most) & (label[i] != label[j])
        if near.any():
            label = merge(label, i[near], j[near])
        a, a_end, b, b_end, apart = (x[~single] for x in (a, a_end, b, b_end, apart))
        if bit == 64 or not len(a):
            continue
        z = zeros[bit]
        a_mid, b_mid = a + z[a_end] - z[a], b + z[b_end] - z[b]
        same = a == b
        pairs = [(a, a_mid, b, b_mid, apart), (a_mid, a_end, b_mid, b_end, apart), (a, a_mid, b_mid, b_end, apart + 1),
                 tuple(x[~same] for x in (a_mid, a_end, b, b_mid, apart + 1))]
        a, a_end, b, b_end, apart = (np.concatenate(x) for x in zip(*pairs))
        keep = (a < a_end) & (b < b_end) & (apart <= most) & ~((a == b) & (a_end - a == 1))
        todo.append((bit + 1, *(x[keep] for x in (a, a_end, b, b_end, apart))))
    return label


def _links(prints: DataFrame, spark: SparkSession, most: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `most` bits of each other.

    Of most + 1 blocks of bits, two such fingerprints share one. Each fingerprint goes to the
    bucket of each of its blocks, turned so that this block leads. A bucket with thousands of
    fingerprints is divided in the same way by blocks of the remaining bits, which loses no
    link. Buckets hand back links to one member, not pairs.
    """
    parts = most + 1
    width = 64 // parts
    turned = lambda x, by: f"(shiftleft({x}, {by}) | shiftrightunsigned({x}, {64 - by}))" if by else x
    rows = ", ".join(f"struct({i} as part, {turned('fingerprint', i * width)} as turned)" for i in range(parts))
    filed = (materialize(prints.select("fingerprint", F.inline(F.expr(f"array({rows})")))
                         .withColumn("bucket", F.expr(f"shiftrightunsigned(turned, {64 - width})")), spark, "buckets"))
    full = (filed.groupBy("part", "bucket").count().where(F.col("count") > BUCKET_ROWS)
            .select("part", "bucket", F.lit(True).alias("full")))
    rest = (64 - width) // parts
    again = ", ".join(f"struct({i} as sub, (shiftrightunsigned(turned, {i * rest}) & {2**rest - 1}L) as value)" for i in range(parts))
    placed = (filed.join(materialize(full, spark, "full-buckets"), ["part", "bucket"], "left")
              .select("turned", "part", "bucket", F.inline(F.expr(
                  f"if(full, array({again}), array(struct(-1 as sub, 0L as value)))")))
              .withColumn("key", F.xxhash64("part", "bucket", "sub", "value")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[c.to_numpy() for c in b.columns] for b in batches]
        if not rows:
            return
        key, turned, part = (np.concatenate(c) for c in zip(*rows))
        order = np.lexsort((turned.view(np.uint64), key))
        key, turned, part = key[order], turned[order].view(np.uint64), part[order]
        label = trie_links(turned, key, most)
        moved = np.flatnonzero(label != np.arange(len(label)))
        by = (part[moved] * width).astype(np.uint64)
        back = lambda x: ((x >> by) | (x << (np.uint64(64) - by) % np.uint64(64))).view(np.int64)
        yield pa.RecordBatch.from_pydict({"a": back(turned[moved]), "b": back(turned[label[moved]])})

    return placed.repartition("key").select("key", "turned", "part").mapInArrow(join, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most `most` bits.

    One row per row of `docs`: doc_id, fingerprint (signed) and component_id, the smallest
    doc_id in the group. Null and wordless texts share fingerprint 0 and are linked like any
    other. Copies count once: only distinct fingerprints are compared, and groups are known by
    their members' component_id, never by pairs. Rows with a null doc_id take their group's
    smallest id; a group without any id has null.
    """
    prints = materialize(fingerprints(docs.select("doc_id", "text"), shingle).drop("text"), spark, "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")),
                          spark, "fingerprint-classes")
    linked = connected_components(spark, _links(classes.select("fingerprint"), spark, most))
    joined = classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    label = F.coalesce("label", "fingerprint")
    smallest = (joined.where("label is not null").groupBy("label").agg(F.min("first").alias("smallest")))
    # Only classes with a smaller id than a document's own need to reach the documents.
    groups = materialize(joined.withColumn("label", label).join(smallest, "label", "left")
                         .where("n > 1 or smallest is not null")
                         .select("fingerprint", F.coalesce("smallest", "first").alias("group")), spark, "groups")
    return (prints.join(groups, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.coalesce("group", "doc_id").alias("component_id")))
