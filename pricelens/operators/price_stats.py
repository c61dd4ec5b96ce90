"""Exact medians and means from how often each price occurs.

Observations are many and their prices repeat, so groups are first reduced to their different
prices. A median then holds and sorts these instead of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_values(rows: DataFrame, *by: str | Column, value: str = "price") -> DataFrame:
    """How often each value occurs per group (`n`), with the exact sum of its copies (`total`)."""
    return rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("decimal(30,12)")).alias("total"))


def counted_median(value: str | Column = "price") -> Column:
    """The median of all rows behind a table of `count_values`."""
    return F.percentile(value, F.lit(0.5), F.col("n"))


def counted_mean(value: str = "price") -> Column:
    """Their mean, with one final division as in `exact_mean`."""
    return F.sum("total").cast("double") / F.sum(F.when(F.col(value).isNotNull(), F.col("n")))
