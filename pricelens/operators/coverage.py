"""Archive coverage: what the snapshot rows hold, in one pass over the distinct rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import leaf_category, parse_day_first, week_start
from pricelens.sources.tables import OBSERVATION_COLUMNS


def coverage(obs: DataFrame, key: str = "category") -> DataFrame:
    """One row: n_rows, n_duplicates, n_bad_dates, n_history, n_categories, n_weeks,
    first_week_start, last_week_start, last_data_date.

    The distinct is a group-by with a copy count, so total rows, removed
    duplicates and every history figure come from one shuffle of the
    observations followed by a single global aggregate.
    """
    groups = obs.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    d = parse_day_first("date")
    cat = leaf_category("category_name")
    is_hist = d.isNotNull() & F.col("price").isNotNull() & cat.isNotNull()
    wk = F.when(is_hist, week_start(d))
    return (groups
            .agg(F.sum("_copies").alias("n_rows"),
                 F.sum(F.col("_copies") - 1).alias("n_duplicates"),
                 F.count_if(d.isNull()).alias("n_bad_dates"),
                 F.count_if(is_hist).alias("n_history"),
                 F.count_distinct(F.when(is_hist, cat)).alias("n_categories"),
                 F.min(wk).alias("first_week_start"),
                 F.max(wk).alias("last_week_start"),
                 F.max(d).alias("last_data_date"))
            .select(F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_duplicates", F.lit(0)).cast("long").alias("n_duplicates"),
                    "n_bad_dates", "n_history", "n_categories",
                    F.coalesce((F.datediff("last_week_start", "first_week_start") / 7 + 1).cast("int"),
                               F.lit(0)).alias("n_weeks"),
                    "first_week_start", "last_week_start", "last_data_date"))
