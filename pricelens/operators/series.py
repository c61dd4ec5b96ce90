"""Weekly series: medians, the table-wide calendar and the statistics along it.

After `weekly_median` every table here is categories x weeks in size, tiny
next to the observations. Table-wide scalars (first, last and previous week)
are a one-row aggregate read through scalar subqueries, never collected to
the driver. Per-category windows partition by category, so the
work spreads over categories and no window ever sees raw observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import (
    iso_week_label,
    pct_change,
    prior_year_label,
    round_exact,
    week_start,
)
from pricelens.operators.price_stats import count_values, counted_median

BASELINE_WEEKS = 8
MAD_SCALE = 1.4826
MAD_FLOOR = 0.5


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row table to every row as scalar subqueries.

    Spark evaluates the subquery once, shares it between columns and hands
    the values to every task; no join is planned, and a table with more than
    one row fails instead of multiplying rows. An empty table gives nulls.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def weekly_median(hist: DataFrame, key: str = "category", value: str = "price") -> DataFrame:
    """Exact median and row count per key and ISO week.

    Prices are counted first, so memory follows distinct prices, not rows, and
    a hot category is pre-aggregated on every mapper.
    """
    return (count_values(hist, key, week_start("date").alias("week_start"), value=value)
            .groupBy(key, "week_start")
            .agg(counted_median(value).alias("median_price"), F.sum("n").alias("n_rows"))
            .select(key, "week_start", iso_week_label("week_start").alias("year_week"),
                    "median_price", "n_rows"))


def weekly_and_monthly_medians(hist: DataFrame, key: str = "category", value: str = "price") -> DataFrame:
    """Weekly and monthly medians of the same rows in one pass.

    One grouping-sets aggregate over (key, week) and (key, month): the prices
    of each day are counted once for both. Rows of the result carry `grain` = 'week' or 'month' and the period's first day.
    """
    days = count_values(hist, key, "date", value=value)
    rows = days.select(key, value, "n", week_start("date").alias("_week"), F.trunc("date", "month").alias("_month"))
    agg = (rows.groupingSets([[key, "_week"], [key, "_month"]], key, "_week", "_month")
           .agg(counted_median(value).alias("median_price"), F.sum("n").alias("n_rows"),
                F.grouping("_month").alias("_by_week")))
    return agg.select(key, F.when(F.col("_by_week") == 1, F.lit("week")).otherwise(F.lit("month")).alias("grain"),
                      F.when(F.col("_by_week") == 1, F.col("_week")).otherwise(F.col("_month")).alias("period_start"),
                      "median_price", "n_rows")


def approx_weekly_median(hist: DataFrame, key: str = "category", value: str = "price",
                         accuracy: int = 1000) -> DataFrame:
    """Weekly medians from a mergeable quantile sketch, for groups too large for exact medians.

    The sketch keeps O(accuracy) values per group and partition whatever the
    group size, and its rank error is at most n / accuracy; the result is
    always one of the group's values. Row counts stay exact.
    """
    return (hist.groupBy(key, week_start("date").alias("week_start"))
            .agg(F.percentile_approx(value, 0.5, accuracy).alias("median_price"),
                 F.count(F.lit(1)).alias("n_rows"))
            .select(key, "week_start", iso_week_label("week_start").alias("year_week"),
                    "median_price", "n_rows"))


def anchors(weekly: DataFrame) -> DataFrame:
    """One row of calendar metadata for a long weekly series.

    Columns: first_week_start, last_week_start, n_weeks (calendar length),
    last_week and prev_week (the last two weeks with any value, as labels and
    Mondays; they can be several weeks apart), and last_year_week (same week
    number one week-year earlier, only when that label is in the calendar).
    """
    weeks = weekly.filter(F.col("median_price").isNotNull()).select("week_start").distinct()
    bounds = weeks.agg(F.min("week_start").alias("first_week_start"),
                       F.max("week_start").alias("last_week_start"))
    prev = (with_scalars(weeks, bounds.select("last_week_start"))
            .filter(F.col("week_start") < F.col("last_week_start"))
            .agg(F.max("week_start").alias("prev_week_start")))
    last_label = iso_week_label("last_week_start")
    prior = prior_year_label(last_label)
    # The prior label's Monday: same weekday offset 52 or 53 weeks back; keep it
    # only if it carries exactly that label and lies inside the calendar.
    cands = [F.date_sub("last_week_start", 7 * n) for n in (52, 53)]
    prior_start = F.coalesce(*[F.when(iso_week_label(c) == prior, c) for c in cands])
    return (with_scalars(bounds, prev)
            .select(
                "first_week_start", "last_week_start",
                (F.datediff("last_week_start", "first_week_start") / 7 + 1).cast("int").alias("n_weeks"),
                last_label.alias("last_week"),
                F.when(F.col("prev_week_start").isNotNull(), iso_week_label("prev_week_start")).alias("prev_week"),
                "prev_week_start",
                prior_start.alias("_prior_start"))
            .withColumn("last_year_week_start",
                        F.when(F.col("_prior_start") >= F.col("first_week_start"), F.col("_prior_start")))
            .withColumn("last_year_week",
                        F.when(F.col("last_year_week_start").isNotNull(), iso_week_label("last_year_week_start")))
            .drop("_prior_start"))


def calendar(meta: DataFrame) -> DataFrame:
    """Every Monday from the first to the last week: week_start, year_week, week_index."""
    return (meta.select(F.posexplode(F.sequence("first_week_start", "last_week_start",
                                                  F.expr("INTERVAL 7 DAYS"))).alias("week_index", "week_start"))
            .select("week_start", iso_week_label("week_start").alias("year_week"),
                    F.col("week_index").cast("int").alias("week_index")))


def densify(weekly: DataFrame, meta: DataFrame, key: str = "category") -> DataFrame:
    """Every key gets every calendar Monday, with a null median where it has no data.

    Each key row generates its own calendar from the calendar bounds, so no
    table is cross-joined with another; the left join back is on (key, week).
    """
    keys = weekly.select(key).distinct()
    grid = (with_scalars(keys, meta.select("first_week_start", "last_week_start"))
            .select(key, F.posexplode(F.sequence("first_week_start", "last_week_start",
                                                   F.expr("INTERVAL 7 DAYS"))).alias("week_index", "week_start")))
    return (grid.join(weekly.select(key, "week_start", "median_price"), [key, "week_start"], "left")
            .select(key, "week_start", iso_week_label("week_start").alias("year_week"),
                    F.col("week_index").cast("int").alias("week_index"), "median_price"))


def split_baseline(dense: DataFrame, n: int = BASELINE_WEEKS) -> tuple[DataFrame, DataFrame]:
    """(baseline weeks, later weeks): the table's first `n` calendar weeks and the rest."""
    return dense.filter(F.col("week_index") < n), dense.filter(F.col("week_index") >= n)


def pivot_periods(df: DataFrame, key: str, period: str, value: str, periods: list) -> DataFrame:
    """Long -> wide: one row per key, one column per listed period, in the listed order.

    The periods are given, so the pivot needs no extra pass to discover them.
    """
    return df.groupBy(key).pivot(period, periods).agg(F.first(value, ignorenulls=True))


def missing_weeks(weekly: DataFrame, meta: DataFrame) -> DataFrame:
    """Calendar weeks in which no key has a value."""
    filled = weekly.filter(F.col("median_price").isNotNull()).select("week_start").distinct()
    return calendar(meta).join(filled, "week_start", "left_anti").select("week_start", "year_week")


def _at_weeks(weekly: DataFrame, meta: DataFrame, key: str, weeks: dict[str, str]) -> DataFrame:
    """Per key, the median in each named anchor week (one aggregate, one shuffle on key)."""
    joined = with_scalars(weekly.select(key, "week_start", "median_price"),
                          meta.select(*weeks.values()))
    return joined.groupBy(key).agg(*[
        F.max(F.when(F.col("week_start") == F.col(anchor), F.col("median_price"))).alias(name)
        for name, anchor in weeks.items()])


def week_over_week(weekly: DataFrame, meta: DataFrame, key: str = "category") -> DataFrame:
    """Change between the table's last two weeks with data, for keys present in both."""
    both = _at_weeks(weekly, meta, key, {"current_median": "last_week_start",
                                         "prev_median": "prev_week_start"})
    return (both.filter(F.col("current_median").isNotNull() & F.col("prev_median").isNotNull())
            .select(key, "current_median", "prev_median",
                    pct_change("current_median", "prev_median").alias("pct_change")))


def year_over_year(weekly: DataFrame, meta: DataFrame, key: str = "category") -> DataFrame:
    """Last week against the same ISO week number one week-year earlier, matched by label."""
    both = _at_weeks(weekly, meta, key, {"current_median": "last_week_start",
                                         "last_year_median": "last_year_week_start"})
    return (both.filter(F.col("current_median").isNotNull() & F.col("last_year_median").isNotNull())
            .select(key, "current_median", "last_year_median",
                    pct_change("current_median", "last_year_median").alias("pct_change")))


def baseline(dense: DataFrame, meta: DataFrame, key: str = "category",
             n: int = BASELINE_WEEKS) -> DataFrame:
    """Median of each key's weekly medians over the table's first `n` calendar weeks.

    The window is table-wide and includes gaps; a key that starts later has
    a null baseline. With fewer than `n` calendar weeks every baseline is null.
    """
    in_window = F.col("week_index") < n
    enough = F.col("n_weeks") >= n
    return (with_scalars(dense, meta.select("n_weeks"))
            .groupBy(key)
            .agg(F.median(F.when(in_window & enough, F.col("median_price"))).alias("baseline"),
                 F.count(F.when(in_window, F.col("median_price"))).cast("int").alias("n_baseline_weeks")))


def pct_from_baseline(dense: DataFrame, base: DataFrame, key: str = "category",
                      n: int = BASELINE_WEEKS) -> DataFrame:
    """`(median - baseline) / baseline * 100` for every calendar week from index `n` on."""
    _, later = split_baseline(dense, n)
    return (later.join(base.select(key, "baseline"), key, "left")
            .select(key, "week_start", "year_week", "week_index",
                    pct_change("median_price", "baseline").alias("pct")))


def typical_change(dense: DataFrame, base: DataFrame, key: str = "category",
                   n: int = BASELINE_WEEKS) -> DataFrame:
    """Median of each key's post-baseline percentages (null when it has none)."""
    pct = pct_from_baseline(dense, base, key, n)
    keys = dense.select(key).distinct()
    agg = pct.groupBy(key).agg(F.median("pct").alias("pct_typical"))
    return keys.join(agg, key, "left")


def cagr_from_baseline(dense: DataFrame, base: DataFrame, meta: DataFrame,
                       key: str = "category", n: int = BASELINE_WEEKS) -> DataFrame:
    """Compound annual growth from the baseline to the last calendar week's median.

    years = days from the n-th calendar Monday to the last Monday / 365; when
    that is 0 every key gets 0.0, and with fewer than n weeks the result is null.
    """
    last = (with_scalars(dense.select(key, "week_start", "median_price"),
                         meta.select("last_week_start"))
            .filter(F.col("week_start") == F.col("last_week_start"))
            .select(key, F.col("median_price").alias("last_median")))
    years = F.datediff("last_week_start", F.date_add("first_week_start", 7 * (n - 1))) / 365.0
    ratio = F.try_divide(F.col("last_median"), F.when(F.col("baseline") != 0, F.col("baseline")))
    growth = (F.pow(ratio, 1.0 / years) - 1) * 100
    cagr = (F.when(F.col("n_weeks") < n, F.lit(None).cast("double"))
            .when(years == 0, F.lit(0.0))
            .otherwise(F.when(~F.isnan(growth), growth)))
    return (with_scalars(base.select(key, "baseline").join(last, key, "left"),
                         meta.select("first_week_start", "last_week_start", "n_weeks"))
            .select(key, "baseline", "last_median", cagr.alias("cagr")))


def weekly_changes(dense: DataFrame, key: str = "category") -> DataFrame:
    """Week-on-week percent changes along each key's forward-filled series.

    Interior and trailing gaps take the last earlier value and so count as
    0% changes; leading gaps stay null.
    """
    w = Window.partitionBy(key).orderBy("week_start")
    filled = F.last("median_price", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    prev = F.lag("filled_median").over(w)
    change = (F.try_divide(F.col("filled_median"), F.when(prev != 0, prev)) - 1) * 100
    return (dense.select(key, "week_start", "week_index", filled.alias("filled_median"))
            .select(key, "week_start", "week_index", "filled_median", change.alias("change"))
            .filter(F.col("week_index") >= 1)
            .drop("week_index"))


def change_dispersion(changes: DataFrame, key: str = "category",
                      scale: float = MAD_SCALE, floor: float = MAD_FLOOR) -> DataFrame:
    """Median change per key and `max(scale * MAD, floor)`, over non-null changes."""
    valid = changes.filter(F.col("change").isNotNull())
    centred = valid.withColumn("median_change", F.median("change").over(Window.partitionBy(key)))
    return (centred.groupBy(key)
            .agg(F.first("median_change").alias("median_change"),
                 F.median(F.abs(F.col("change") - F.col("median_change"))).alias("mad"))
            .withColumn("scaled_mad", F.greatest(F.col("mad") * scale, F.lit(floor))))


def robust_zscore(keys: DataFrame, wow: DataFrame, dispersion: DataFrame,
                  key: str = "category") -> DataFrame:
    """`(latest WoW - median change) / scaled MAD` for every key; null when any input is."""
    return (keys.select(key)
            .join(wow.select(key, F.col("pct_change").alias("wow_latest")), key, "left")
            .join(dispersion.select(key, "median_change", "scaled_mad"), key, "left")
            .withColumn("zscore", F.try_divide(F.col("wow_latest") - F.col("median_change"),
                                               F.col("scaled_mad"))))


def wow_summary(wow: DataFrame) -> DataFrame:
    """Counts of rising, falling and unchanged keys on unrounded changes; nulls not counted."""
    pct = F.col("pct_change")
    return wow.agg(F.count_if(pct > 0).alias("increase"),
                   F.count_if(pct < 0).alias("decrease"),
                   F.count_if(pct == 0).alias("unchanged"))


def top_k(df: DataFrame, metric: str, key: str = "category", k: int = 5) -> DataFrame:
    """The k rows with the highest non-null metric, ties by key ascending, with a 1-based rank.

    A global row_number with a rank filter is planned as a per-partition
    group limit before the single-partition window, so only k rows per
    partition move.
    """
    w = Window.orderBy(F.desc(metric), F.asc(key))
    return (df.filter(F.col(metric).isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def top_wow(wow: DataFrame, key: str = "category", k: int = 5) -> DataFrame:
    return (top_k(wow, "pct_change", key, k)
            .select(F.col("rank").cast("int").alias("rank"), F.col(key).alias("name"),
                    round_exact("pct_change", 1).alias("pct_change"),
                    round_exact("current_median", 2).alias("current_median"),
                    round_exact("prev_median", 2).alias("prev_median")))


def top_yoy(yoy: DataFrame, key: str = "category", k: int = 5) -> DataFrame:
    return (top_k(yoy, "pct_change", key, k)
            .select(F.col("rank").cast("int").alias("rank"), F.col(key).alias("name"),
                    round_exact("pct_change", 1).alias("pct_change"),
                    round_exact("current_median", 2).alias("current_median"),
                    round_exact("last_year_median", 2).alias("last_year_median")))


def top_anomalies(z: DataFrame, weekly: DataFrame, meta: DataFrame,
                  key: str = "category", k: int = 5) -> DataFrame:
    """Highest signed z-scores with the latest move and both anchor medians."""
    top = top_k(z, "zscore", key, k)
    meds = _at_weeks(weekly.join(top.select(key), key, "left_semi"), meta, key,
                     {"current_median": "last_week_start", "prev_median": "prev_week_start"})
    return (top.join(meds, key, "left")
            .select(F.col("rank").cast("int").alias("rank"), F.col(key).alias("name"),
                    round_exact("zscore", 2).alias("zscore"),
                    round_exact("wow_latest", 1).alias("wow_pct"),
                    round_exact("current_median", 2).alias("current_median"),
                    round_exact("prev_median", 2).alias("prev_median")))


def series_arrays(dense: DataFrame, pct: DataFrame, key: str = "category") -> DataFrame:
    """Per key, the weekly medians (2 dp) and post-baseline percentages (1 dp) as
    arrays in week order, gaps kept as nulls.

    Each array has one element per calendar week, so its size is bounded by
    the calendar, not by the number of observations.
    """
    med = (dense.groupBy(key)
           .agg(F.sort_array(F.collect_list(F.struct("week_start", round_exact("median_price", 2).alias("v"))))
                .alias("_m")))
    pc = (pct.groupBy(key)
          .agg(F.sort_array(F.collect_list(F.struct("week_start", round_exact("pct", 1).alias("v"))))
               .alias("_p")))
    return (med.join(pc, key, "left")
            .select(key,
                    F.transform("_m", lambda s: s["v"]).alias("weekly_median"),
                    F.coalesce(F.transform("_p", lambda s: s["v"]),
                               F.array().cast("array<double>")).alias("pct_from_baseline")))
