"""Benchmark decontamination by winnowing: which documents repeat passages of a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pricelens.llm.text import ascii_lower
from pricelens.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NO_WORDS = "cast(array() as array<bigint>)"


def _with_hashes(df: DataFrame) -> DataFrame:
    """Replace `text` by `h`, the hashes of its words."""
    words = F.array_remove(F.split(ascii_lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    return df.withColumn("h", F.transform(words, lambda w: F.xxhash64(w))).drop("text")


def _with_fingerprints(df: DataFrame, window: int) -> DataFrame:
    """Add `prints`: the smallest k-gram hash of every run of k-grams that `window` words hold.

    Any `window` words shared by two texts hold a k-gram that both keep. Each fingerprint has
    the words before it (nearest first) and after it, as far as a passage of `window` words
    around it can reach.
    """
    k = (window + 1) // 2
    reach = window - k
    run = reach + 1
    grams = f"transform(sequence(1, size(h) - {k - 1}), i -> xxhash64(slice(h, i, {k})))"
    lows = f"transform(sequence(1, size(g) - {run - 1}), i -> array_min(slice(g, i, {run})))"
    # A gram is the minimum of some run if it equals the largest minimum of the runs it is in.
    kept = ("filter(transform(g, (x, i) -> if(x = array_max("
            f"slice(low, greatest(i - {run - 1}, 0) + 1, least(i + 1, {run}))), i, -1)), i -> i >= 0)")
    prints = (f"transform({kept}, i -> struct(get(g, i) as key, i as at, {k} as size, {window} as need,"
              f" reverse(slice(h, greatest(i - {reach}, 0) + 1, least(i, {reach}))) as before,"
              f" slice(h, i + {k + 1}, {reach}) as after))")
    # One-element arrays hold what the inner functions read again and again, so it is computed once.
    return df.withColumn("prints", F.expr(
        f"flatten(transform(if(size(h) < {window}, array(), array({grams})), g ->"
        f" flatten(transform(array({lows}), low -> {prints}))))"))


def _screen(spark: SparkSession, docs: DataFrame, keys: DataFrame, window: int, short: list[int]) -> DataFrame:
    """One row per document with n_words, and one with null there for each fingerprint that it
    shares with the benchmark.

    Fingerprints have no places here, which keeps this pass cheap. Runs at the end of a text
    are cut short and may add some that others don't have; that does no harm.
    """
    k = (window + 1) // 2
    grams = f"transform(h, (x, i) -> xxhash64(x, {', '.join(f'get(h, i + {j})' for j in range(1, k))}))"
    lows = f"transform(g, (x, i) -> least(x, {', '.join(f'get(g, i + {j})' for j in range(1, window - k + 1))}))"
    found = ["array(xxhash64('document', doc_id))",
             f"if(size(h) < {window}, {NO_WORDS}, get(transform(array({grams}), g -> array_distinct({lows})), 0))"]
    found += [f"if(size(h) < {n}, {NO_WORDS}, transform(sequence(1, size(h) - {n - 1}), i -> xxhash64({n}, slice(h, i, {n}))))"
              for n in short]
    # The outer form: for the inner one Spark adds a filter that works the array out a second time.
    rows = (_with_hashes(docs.select("doc_id", "text"))
            .select("doc_id", F.size("h").alias("n_words"), F.posexplode_outer(F.expr(f"concat({', '.join(found)})")).alias("pos", "key")))
    return materialize(
        rows.join(keys.select("key", F.lit(True).alias("known")), "key", "left").where("known or pos = 0")
        .select("doc_id", F.when(F.col("pos") == 0, F.col("n_words")).alias("n_words")), spark, "screened")


def _whole(n: str, words: str, at: str) -> str:
    """A fingerprint that is a passage by itself: the `n` words of an item below the window."""
    return (f"struct(xxhash64({n}, {words}) as key, {at} as at, {n} as size, {n} as need,"
            f" {NO_WORDS} as before, {NO_WORDS} as after)")


def _agreement(a: str, b: str) -> Column:
    """How many leading elements of two arrays agree."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    stop = F.array_position(same, False).cast("int")
    return F.when(stop > 0, stop - 1).otherwise(F.size(same))


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Words of each document that lie in a passage of `window` words shared with the benchmark.

    `docs` has doc_id and text, `benchmark` item_id and text; other columns are ignored. Words
    are runs of digits, letters and non-ASCII characters after lower-casing A-Z. An item of
    fewer words counts as one passage; null and wordless texts match nothing. One row per row
    of `docs`, repeated ids judged row by row: doc_id, n_words, n_hit (words inside a shared
    passage) and item_ids (sorted as text; null ids left out, repeated ids once).

    Both sides keep the smallest k-gram hash of every sliding window and meet on it; hits are
    then extended word by word and count from `window` words on. The benchmark's fingerprints
    are written first, so that Spark knows their real size: it broadcasts a small table and
    splits the hot keys of a large one. A first pass over all documents finds those with any
    shared fingerprint; places and neighbouring words are worked out for these alone. Marker
    rows carry the documents' word counts through the joins.
    """
    items = materialize(
        _with_hashes(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"))
        .where("size(h) > 0"), spark, "benchmark-words")
    # At most window - 1 sizes.
    short = sorted(r.n for r in items.select(F.size("h").alias("n")).where(F.col("n") < window).distinct().collect())
    passages = _with_fingerprints(items, window).withColumn("prints", F.when(
        F.size("h") < window, F.expr(f"array({_whole('size(h)', 'h', '0')})")).otherwise(F.col("prints")))
    wanted = materialize(
        passages.select("item_id", F.inline("prints"))
        .select("key", "item_id", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
        .distinct(), spark, "benchmark-fingerprints")

    screened = _screen(spark, docs, wanted.select("key").distinct(), window, short)
    suspects = materialize(screened.where("n_words is null").select(F.col("doc_id").alias("suspect")).distinct(), spark, "suspects")
    suspect = F.col("doc_id").eqNullSafe(F.col("suspect"))
    clean = screened.where("n_words is not null").join(suspects, suspect, "left_anti").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.expr("cast(array() as array<string>)").alias("item_ids"))

    texts = _with_fingerprints(_with_hashes(
        docs.join(suspects, suspect, "left_semi")
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")), window)
    parts = ["prints", "array(struct(xxhash64('document', row) as key, -1 as at, size(h) as size, 0 as need,"
                       f" {NO_WORDS} as before, {NO_WORDS} as after))"]
    parts += [f"if(size(h) < {n}, {'slice(prints, 1, 0)'}, transform(sequence(0, size(h) - {n}),"
              f" i -> {_whole(str(n), f'slice(h, i + 1, {n})', 'i')}))" for n in short]
    met = (texts.select("row", "doc_id", F.inline_outer(F.expr(f"concat({', '.join(parts)})")))
           .join(wanted, "key", "left").where("at < 0 or item_before is not null"))
    back, on = _agreement("before", "item_before"), _agreement("after", "item_after")
    extended = met.select("row", "doc_id", "at", "size", "item_id", "need", back.alias("back"), on.alias("on"))
    hit = (F.col("at") >= 0) & (F.col("back") + F.col("size") + F.col("on") >= F.col("need"))
    found = extended.groupBy("row").agg(
        F.any_value("doc_id").alias("doc_id"),
        F.max(F.when(F.col("at") < 0, F.col("size"))).cast("long").alias("n_words"),
        F.collect_set(F.when(hit, F.struct((F.col("at") - F.col("back")).alias("first"),
                                           (F.col("at") + F.col("size") + F.col("on")).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set(F.when(hit, F.col("item_id")))).alias("item_ids"))
    covered = F.expr("aggregate(array_sort(spans), struct(0L as n, 0 as upto), (s, x) -> struct("
                     "s.n + greatest(x.end - greatest(x.first, s.upto), 0) as n, greatest(x.end, s.upto) as upto), s -> s.n)")
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "item_ids").unionByName(clean)


def is_contaminated() -> Column:
    """At least one word in twenty lies in a shared passage."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
