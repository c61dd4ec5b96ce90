"""Monthly price levels and the least-squares trend fitted on them.

The regression is Spark's built-in `regr_*` aggregate family, so a fit per
category is one partial/final aggregate instead of a grouped Python call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import month_ordinal
from pricelens.operators.price_stats import count_values, counted_mean, counted_median


def monthly_price(hist: DataFrame, key: str = "category", stat: str = "median") -> DataFrame:
    """Median or mean raw price per key and calendar month, with the month ordinal."""
    value = counted_median() if stat == "median" else counted_mean()
    return (count_values(hist, key, F.trunc("date", "month").alias("month_start"))
            .groupBy(key, "month_start")
            .agg(value.alias(f"{stat if stat == 'median' else 'mean'}_price"),
                 F.sum("n").alias("n_rows"))
            .withColumn("month_num", month_ordinal("month_start"))
            .select(key, "month_num", "month_start",
                    f"{stat if stat == 'median' else 'mean'}_price", "n_rows"))


def monthly_from_weekly(weekly: DataFrame, key: str = "category") -> DataFrame:
    """Median of the non-null weekly medians per month of each week's Monday."""
    return (weekly.filter(F.col("median_price").isNotNull())
            .groupBy(key, month_ordinal("week_start").alias("month_num"))
            .agg(F.median("median_price").alias("median_price"),
                 F.count(F.lit(1)).alias("n_weeks")))


def linear_trend(monthly: DataFrame, value: str, key: str = "category",
                 x: str = "month_num", min_points: int = 3) -> DataFrame:
    """Least-squares slope of `value` on `x` and its R^2, per key.

    A flat series has slope 0 and a null R^2 (Spark would report R^2 = 1).
    Keys with fewer than `min_points` points get nulls; a single point never
    defines a line.
    """
    y, xx = F.col(value), F.col(x).cast("double")
    agg = (monthly.filter(y.isNotNull())
           .groupBy(key)
           .agg(F.count(F.lit(1)).cast("int").alias("n_months"),
                F.regr_slope(y, xx).alias("_slope"),
                F.regr_r2(y, xx).alias("_r2"),
                F.min(y).alias("_lo"), F.max(y).alias("_hi")))
    enough = F.col("n_months") >= max(min_points, 2)
    flat = F.col("_lo") == F.col("_hi")
    return agg.select(
        key, "n_months",
        F.when(enough, F.when(flat, F.lit(0.0)).otherwise(F.col("_slope"))).alias("slope_per_month"),
        F.when(enough & ~flat, F.col("_r2")).alias("r_squared"))
