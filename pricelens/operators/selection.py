"""Exact medians of groups of any size: a sketch brackets each median, and only the bracket is sorted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import materialize


def selected_medians(spark: SparkSession, rows: DataFrame, keys: list[str], value: str, accuracy: int = 1000) -> DataFrame:
    """The exact median of `value` per group, with `keys`, median and n_rows (null values don't count).

    `F.median` keeps every distinct value of a group in one task's memory. Here, a first pass
    over `rows` builds a mergeable sketch for each group, which names two values the median
    must lie between. A second pass counts the rows below them and, value by value, those in
    between: about 4 / accuracy of the group. Groups of up to 2 * accuracy rows are their own
    bracket. Both passes add up in every task before the shuffle, and a group's bracket is
    sorted in a window, which Spark spills to disk. `rows` is read twice, so write it first if
    it is costly to make. Groups without values are left out; equal values count as often as they occur.
    """
    given = rows.where(F.col(value).isNotNull())
    margin = 2 / accuracy
    sketch = given.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(value).alias("least"), F.max(value).alias("most"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias("near"))
    small = F.col("n_rows") <= 2 * accuracy
    brackets = materialize(sketch.select(
        *[F.col(k).alias(f"of_{k}") for k in keys], "n_rows", F.when(small, F.col("least")).otherwise(F.get("near", F.lit(0))).alias("low"),
        F.when(small, F.col("most")).otherwise(F.get("near", F.lit(1))).alias("high")), spark, "median-brackets")
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    # Rows below the bracket share one place, the null before all values.
    place = F.when(F.col(value) >= F.col("low"), F.col(value)).alias("place")
    counts = (given.join(brackets, same).where(F.col(value) <= F.col("high"))
              .groupBy(*keys, place).agg(F.count(F.lit(1)).alias("n"), F.first("n_rows").alias("n_rows")))
    up_to = F.sum("n").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("place")))
    ranked = counts.withColumn("last", up_to).withColumn("first", F.col("last") - F.col("n") + 1)
    middle = [F.floor((F.col("n_rows") + i) / 2) for i in (1, 2)]  # the same rank twice if n_rows is odd
    values = [F.max(F.when(rank.between(F.col("first"), F.col("last")), F.col("place"))) for rank in middle]
    return ranked.groupBy(*keys).agg(((values[0] + values[1]) / 2).alias("median"), F.first("n_rows").alias("n_rows"))
