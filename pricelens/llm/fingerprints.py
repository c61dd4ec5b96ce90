"""Document fingerprints by Order MinHash: alike for texts that few edits turn into each other."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

GRAM = 8  # characters
PARTS = 64
PART = np.uint64(58)  # the bits below a number's first six, which tell its part
STRETCH_CHARS = 8_000_000
LAST = 2**63 - 1
FACTORS = np.random.default_rng(17).integers(0, 2**64 - 1, 8, np.uint64) | np.uint64(1)
HALF = np.uint64(32)


def _numbered_kmers(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """32-bit hashes of all k-mers, the places where they stand, and 64-bit hashes of each with
    its number of occurrence."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    n = max(len(codes) - GRAM + 1, 1)
    kmers = np.zeros(n + GRAM - 1, np.uint64)
    kmers[:len(codes)] = codes
    kmers[:len(codes)] += np.uint64(1)
    for i in range(GRAM.bit_length() - 1):  # hashes of 2, 4 and 8 characters
        kmers = kmers[:-(1 << i)] * FACTORS[i] + kmers[1 << i:]
    # Sorted together with their places, equal k-mers follow each other in the order of the text.
    index = np.arange(n, dtype=np.uint64)
    ordered = kmers * FACTORS[3] >> HALF << HALF | index
    ordered.sort()
    kmers = ordered >> HALF
    items = kmers * FACTORS[4]
    again = np.flatnonzero(kmers[1:] == kmers[:-1]) + 1
    if len(again):
        first = index.copy()
        first[again] = 0
        items += (index - np.maximum.accumulate(first)) * FACTORS[5]
    return kmers, ordered.astype(np.uint32), items


def order_minhash(text: str) -> np.ndarray:
    """PARTS numbers of 16 bits; the more of them two texts share, the fewer edits lie between them.

    The text's k-mers are numbered by occurrence, so that repeats count, and dealt to parts by
    hash. Each part picks its two smallest; the pair, in the order in which it stands in the
    text, is hashed to one number. Moving passages around therefore changes a fingerprint,
    though the k-mers stay. Parts that a short text leaves open are filled by dealing its k-mers
    again under further hashes. A text shorter than a k-mer is one.
    """
    kmers, place, items = _numbered_kmers(text)
    deals = 1 + 8 * PARTS // len(items)
    while True:
        deal = np.arange(deals, dtype=np.uint64)[:, None]
        hashed = (items + deal * FACTORS[6]) * FACTORS[7]
        hashed = (hashed ^ hashed >> HALF) * FACTORS[6]
        # A part's k-mers of an earlier deal come first, so texts of different lengths agree.
        keys = (hashed >> PART << PART | deal << np.uint64(42) | hashed << np.uint64(6) >> np.uint64(22)).ravel()
        ordered = np.sort(keys)
        starts = np.searchsorted(ordered, np.arange(PARTS, dtype=np.uint64) << PART)
        if np.diff(starts, append=len(ordered)).min() >= 2:
            break
        deals *= 2
    least = np.flatnonzero(keys <= ordered[starts + 1][keys >> PART])
    least = least[keys[least].argsort(kind="stable")]
    pairs = least[np.searchsorted(keys[least], ordered[starts])[:, None] + [0, 1]] % len(items)
    early, late = np.where(place[pairs[:, 0]] <= place[pairs[:, 1]], pairs.T, pairs.T[::-1])
    return ((kmers[early] * FACTORS[4] ^ kmers[late]) * FACTORS[5] >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal numbers in two fingerprints."""
    return float((a == b).mean())


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of `text` as hexadecimal digits; a null text counts as an empty one."""
    @arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([as_text(order_minhash(t.as_py() or "")) for t in texts], pa.string())

    return docs.withColumn(into, of("text"))


def _splice(text: str, other: str) -> str:
    """The text with its second half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it in its stretch; guests only serve as the latter."""
    held = None
    for b in batches:
        found = []
        for i in range(len(b)):
            text = b["text"][i].as_py()
            row = b["stretch"][i].as_py(), b["guest"][i].as_py(), b["doc_id"][i].as_py(), text, order_minhash(text)
            if held and held[0] == row[0] and not held[1]:
                _, _, doc_id, before, own = held
                edited = _splice(before, text)
                changed = order_minhash(edited)
                found.append({"doc_id": doc_id, "n_chars": len(before),
                              "edited_sha256": sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                              "fingerprint": as_text(own), "edited_fingerprint": as_text(changed),
                              "near_edited": likeness(own, changed), "near_next": likeness(own, row[4])})
            held = row
        yield pa.RecordBatch.from_pylist(found, pa.schema([
            ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
            ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints answer to edits: each text beside a half-replaced version and its neighbour.

    Reads doc_id (integer) and text; null reads as empty. Neighbours follow each other by falling
    doc_id, null last, then by a hash of the text; after the last comes the first, so a single
    document is its own neighbour. The edited version has its second half replaced by the start
    of the neighbour. One row per row of `docs`: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. An empty table gives no rows.

    Texts move once, into stretches of neighbours of about 8 million characters. The first row
    of a stretch also closes the one before it; only these rows' keys reach Spark's driver.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.coalesce(F.bitwise_not("doc_id"), F.lit(LAST)).alias("place"), F.xxhash64("text").alias("tie"))
    drawn = F.pmod(F.xxhash64("place", "tie"), F.lit(STRETCH_CHARS)) < F.length("text")
    first = rows.agg(F.min(F.struct("place", "tie")).alias("key")).where("key is not null").select("key.*")
    starts = sorted({tuple(r) for r in rows.where(drawn).select("place", "tie").union(first).collect()})

    @arrow_udf("array<struct<stretch: int, guest: boolean>>")
    def stretches(place: pa.Array, tie: pa.Array) -> pa.Array:
        out = []
        for key in zip(place.to_pylist(), tie.to_pylist()):
            at = bisect_right(starts, key) - 1
            out.append([{"stretch": at, "guest": False}]
                       + [{"stretch": (at - 1) % len(starts), "guest": True}] * (starts[at] == key))
        return pa.array(out, pa.list_(pa.struct([("stretch", pa.int32()), ("guest", pa.bool_())])))

    return (rows.select("*", F.inline_outer(stretches("place", "tie"))).repartition("stretch")
            .sortWithinPartitions("stretch", "guest", "place", "tie").select("stretch", "guest", "doc_id", "text")
            .mapInArrow(_compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
                                             " edited_fingerprint string, near_edited double, near_next double"))
