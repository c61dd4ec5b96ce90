"""URL filters: rule lists held as cascades of Bloom filters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from pricelens.llm.text import ascii_lower
from pricelens.session import materialize

BITS_PER_KEY = 10
HASHES = 7
MOST_KEYS = 50_000_000
MOST_LEVELS = 60


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring_index(url, '://', 1)"))
    after = F.substring(url, F.length(rest) + 4, 2**31 - 1)
    part = lambda pattern: F.coalesce(F.regexp_extract(after, pattern, 1), F.lit(""))
    return ascii_lower(part(r"^([^/?#]*)")), part(r"^[^/?#]*([^?#]*)")


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    x = (hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x >> np.uint64(16)


def _places(h1: np.ndarray, h2: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of a level's filter that stand for each key, one row per key."""
    first, step = _mixed(h1, level), _mixed(h2, level) | np.uint64(1)
    return (first[:, None] + np.arange(HASHES, dtype=np.uint64) * step[:, None]) % np.uint64(bits)


class BloomCascade:
    """Exact membership of the keys in a fixed universe.

    The first filter holds the listed keys, the second those other keys that the first lets
    through by mistake, the third the listed keys that the second lets through, and so on
    until a filter makes no mistake. A key belongs to the list if the first filter that
    doesn't hold it stands at an odd place, counting from 0.
    """

    def __init__(self, filters: list[np.ndarray]):
        self.filters = filters

    def holds(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        stop = np.full(len(h1), len(self.filters))
        left = np.arange(len(h1))
        for level, words in enumerate(self.filters):
            p = _places(h1[left], h2[left], level, len(words) * 64)
            inside = ((words[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1)).all(axis=1)
            stop[left[~inside]] = level
            left = left[inside]
        return stop % 2 == 1


def _filter_test(words: np.ndarray, level: int):
    @arrow_udf("boolean")
    def inside(h1: pa.Array, h2: pa.Array) -> pa.Array:
        p = _places(_unsigned(h1), _unsigned(h2), level, len(words) * 64)
        return pa.array(((words[p >> np.uint64(6)] >> (p & np.uint64(63))) & np.uint64(1)).all(axis=1))
    return inside


def _unsigned(hashes: pa.Array) -> np.ndarray:
    return hashes.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _make_filter(keys: DataFrame, n: int, level: int) -> np.ndarray:
    """A Bloom filter of the keys; every task hands over the words of the bits it set."""
    size = max(16, -(-n * BITS_PER_KEY // 64))

    def words(batches):
        for b in batches:
            p = np.unique(_places(_unsigned(b["h1"]), _unsigned(b["h2"]), level, size * 64))
            yield pa.RecordBatch.from_pydict({"word": (p >> np.uint64(6)).astype(np.int64),
                                              "bits": (np.uint64(1) << (p & np.uint64(63))).view(np.int64)})

    rows = (keys.select("h1", "h2").mapInArrow(words, "word long, bits long")
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    made = np.zeros(size, np.uint64)
    made[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return made


def make_cascade(spark: SparkSession, universe: DataFrame, listed: DataFrame) -> BloomCascade:
    """The cascade that tells the listed keys from all others in the universe.

    Both tables have `key`; null and repeated keys don't matter, and listed keys outside the
    universe are left out. Filters take 10 bits a key and travel to every task, so the list may
    hold 50 million keys of the universe (60 MB); a longer one is refused.
    """
    hashed = lambda df: df.where("key is not null").select(
        "key", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2")).distinct()
    every = materialize(hashed(universe), spark, "keys")
    held = materialize(hashed(listed).join(every, "key", "left_semi"), spark, "keys")
    others, filters = every.join(held, "key", "left_anti"), []
    n = held.count()
    if n > MOST_KEYS:
        raise ValueError(f"{n} listed keys; a cascade takes {MOST_KEYS}. Divide the list")
    while n:
        if len(filters) == MOST_LEVELS:
            raise RuntimeError("two keys share both hashes")
        level = len(filters)
        filters.append(_make_filter(held, n, level))
        passed = materialize(others.where(_filter_test(filters[-1], level)("h1", "h2")), spark, "keys")
        held, others, n = passed, held, passed.count()
    return BloomCascade(filters)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to every page by the longest rule that fits its url.

    `rules` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains if the url's path starts with the rule's. Of equally long rules the first by
    text wins; a rule listed with both verdicts blocks. Urls that no rule fits, null and
    malformed ones included, have a null rule and are allowed: nothing lists them. Columns of
    `pages` with these names are replaced.

    Every host suffix and path prefix of a rule's shape is a key. Two cascades, of allowed and
    of blocked rules, are built over all keys of the corpus and so never err on it; pages are
    then judged where they are, without a join.
    """
    rules = rules.where("host is not null and path is not null").withColumn("key", F.concat("host", "path"))
    shapes = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                       F.collect_set(F.length("path")).alias("lengths")).first()
    host, path = host_and_path(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    number = lambda xs: "array(" + ",".join(map(str, sorted(xs))) + ")" if xs else "cast(array() as array<int>)"
    keys = F.expr(
        f"flatten(transform(filter({number(shapes.labels)}, n -> n <= size(split(host, '[.]'))), n ->"
        f" transform(filter({number(shapes.lengths)}, m -> m <= length(path)), m ->"
        " concat(substring_index(host, '.', -n), substring(path, 1, m)))))")
    universe = parsed.select(F.explode(F.array_distinct(keys)).alias("key"))
    blocked, allowed = (make_cascade(spark, universe, rules.where(F.col("verdict") == v)) for v in ("block", "allow"))

    @arrow_udf("array<string>")
    def listed(keys: pa.Array, h1: pa.Array, h2: pa.Array) -> pa.Array:
        a, b = _unsigned(h1.flatten()), _unsigned(h2.flatten())
        block, allow = blocked.holds(a, b), allowed.holds(a, b)
        names = keys.flatten().to_pylist()
        ends = np.cumsum([0, *(len(x) if x is not None else 0 for x in keys)])
        out = []
        for i, j in zip(ends[:-1], ends[1:]):
            fits = [(-len(names[k]), names[k], k) for k in range(i, j) if block[k] or allow[k]]
            best = min(fits, default=None)
            out.append(["", "allow"] if best is None else [best[1], "block" if block[best[2]] else "allow"])
        return pa.array(out, pa.list_(pa.string()))

    # Working columns have longer names than any column of `pages`, so they replace none.
    tried, found = (name + "_" * max(map(len, pages.columns)) for name in ("tried", "found"))
    hashes = [F.transform(F.col(tried), lambda k: F.xxhash64(k)), F.transform(F.col(tried), lambda k: F.xxhash64(F.lit("second"), k))]
    # Marked as not deterministic, so that later filters on the result don't draw it in and run it twice.
    judged = parsed.withColumn(tried, keys).withColumn(found, listed.asNondeterministic()(F.col(tried), *hashes))
    return (judged.withColumns({"rule": F.nullif(F.get(found, F.lit(0)), F.lit("")), "verdict": F.get(found, F.lit(1))})
            .drop(tried, found))
