"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pricelens.llm.text import BLANKS
from pricelens.session import materialize

STRATUM_ROWS = 500


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Divide `share` of all words among the sources by weight, none above `most` times its own.

    `sources` has one row per source with source and source_size. Weights are dealt in turn to
    the sources in code-point order, null last. What a full source can't take goes to the
    others by weight: with sources ordered by how soon they fill up, the level at which the
    words are used up is the largest one that any prefix of full sources leaves.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    full = F.col("source_size") * F.lit(float(most))
    ranked = (sources.withColumn("weight", F.get(dealt, (F.row_number().over(order) - 1) % len(weights)))
              .withColumn("full", full).withColumn("fills_at", F.col("full") / F.col("weight")))
    everyone = Window.partitionBy()
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) * F.lit(float(share)) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(after))
    return (levels.withColumn("level", F.max("level").over(everyone))
            .select("source", "source_size", F.least("full", F.col("level") * F.col("weight")).alias("target")))


def balancing_rate(size: Column, target: Column) -> Column:
    """The rate exp(m) whose multiplier m minimises the dual size * exp(m) - target * m.

    Of all rates that give a source its target, equal ones change the words' distribution least
    (relative entropy), so one multiplier per source tilts its documents. Newton's steps start
    at 0 and stay above the minimum from the second on; each costs one expression.
    """
    wanted = target / size
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.lit(0.0),
                         lambda m, _: m - F.lit(1.0) + wanted * F.exp(-m))
    return F.when((size > 0) & (target > 0), F.round(F.exp(solved), 9)).otherwise(F.lit(0.0))


def mix(spark: SparkSession, docs: DataFrame, weights: list[float] = (5, 2, 1), share: float = 1.5,
        most: float = 2.0) -> DataFrame:
    """How many copies of each document bring every source to its target number of words.

    Reads doc_id, text and source; other columns are ignored. One row per row of `docs`:
    doc_id, size (words; 0 for null), source, source_size, target, rate and copies. A null
    source is a source of its own; a source without words has target 0 and no copies.

    Rates are rounded to whole copies within strata of one source and about equal length:
    every stratum hands out its share of extra copies at even steps, from a start set by its
    name, so a source misses its target by little more than a long document and reruns agree.
    Strata hold about 500 documents, however large the source is.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), spark, "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(sources, list(weights), share, most)
    rates = materialize(
        targets.withColumnRenamed("source", "of").join(sources.select("source", "n_docs"), F.col("of").eqNullSafe(F.col("source")))
        .select("of", "source_size", "target", "n_docs",
                balancing_rate(F.col("source_size"), F.col("target")).alias("rate")), spark, "rates")
    mixed = (sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("length_class", F.floor(F.log2(F.col("size") + 1) * 2))
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_docs") / STRATUM_ROWS))))
    stratum = ["source", "length_class", "part"]
    rank = F.row_number().over(Window.partitionBy(*stratum).orderBy("size", F.xxhash64("doc_id"), "doc_id"))
    start = F.pmod(F.xxhash64(*stratum), F.lit(10_000)) / 10_000
    step = F.col("rate") - F.floor("rate")
    extra = F.floor(F.col("rank") * step + start) - F.floor((F.col("rank") - 1) * step + start)
    return (mixed.withColumn("rank", rank)
            .select("doc_id", "size", "source", "source_size", "target", "rate",
                    (F.floor("rate") + extra).cast("int").alias("copies")))
