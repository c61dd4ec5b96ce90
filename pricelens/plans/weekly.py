"""Jobs over the weekly series: every dashboard figure from the observation history.

Each job takes the session and the folder holding the landed tables and
returns a lazy DataFrame. The fact-sized work (distinct history, weekly
medians) is shared through `SeriesContext`; everything after it is
categories x weeks in size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import UNCHANGED, direction, iso_week_label, month_ordinal, round_exact, round_scaled, week_start
from pricelens.operators import history as H
from pricelens.operators import series as S
from pricelens.operators import trend as TR
from pricelens.operators.selection import selected_medians
from pricelens.session import materialize
from pricelens.sources.tables import read_observations


@dataclass
class SeriesContext:
    """The shared intermediate tables of the dashboard path, built lazily from observations."""

    obs: DataFrame | None
    key: str = "category"
    weekly_override: DataFrame | None = None
    spark: SparkSession | None = None

    def _keep(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write a small shared table once when a session is given, so the
        many statistics built on it never re-run the shuffles behind it."""
        return materialize(df, self.spark, purpose) if self.spark is not None else df

    @cached_property
    def hist(self) -> DataFrame:
        return H.price_history(self.obs, self.key)

    @cached_property
    def medians(self) -> DataFrame:
        """Weekly and monthly medians of the history from one pass, written once."""
        return self._keep(S.weekly_and_monthly_medians(self.hist, self.key), "medians")

    @cached_property
    def weekly(self) -> DataFrame:
        if self.weekly_override is not None:
            return self.weekly_override
        if self.spark is None:
            return S.weekly_median(self.hist, self.key)
        return (self.medians.filter(F.col("grain") == "week")
                .select(self.key, F.col("period_start").alias("week_start"),
                        iso_week_label("period_start").alias("year_week"), "median_price", "n_rows"))

    @cached_property
    def monthly(self) -> DataFrame:
        """Monthly medians of raw prices (the full rebuild's trend input)."""
        if self.spark is None:
            return TR.monthly_price(self.hist, self.key, "median")
        return (self.medians.filter(F.col("grain") == "month")
                .select(self.key, month_ordinal("period_start").alias("month_num"),
                        F.col("period_start").alias("month_start"), "median_price", "n_rows"))

    @cached_property
    def meta(self) -> DataFrame:
        return self._keep(S.anchors(self.weekly), "calendar")

    @cached_property
    def dense(self) -> DataFrame:
        return self._keep(S.densify(self.weekly, self.meta, self.key), "dense")

    @cached_property
    def base(self) -> DataFrame:
        return self._keep(S.baseline(self.dense, self.meta, self.key), "baseline")

    @cached_property
    def pct(self) -> DataFrame:
        return S.pct_from_baseline(self.dense, self.base, self.key)

    @cached_property
    def wow(self) -> DataFrame:
        return S.week_over_week(self.weekly, self.meta, self.key)

    @cached_property
    def yoy(self) -> DataFrame:
        return S.year_over_year(self.weekly, self.meta, self.key)

    @cached_property
    def changes(self) -> DataFrame:
        return S.weekly_changes(self.dense, self.key)

    @cached_property
    def dispersion(self) -> DataFrame:
        return S.change_dispersion(self.changes, self.key)

    @cached_property
    def keys(self) -> DataFrame:
        return self.weekly.select(self.key).distinct()

    @cached_property
    def zscore(self) -> DataFrame:
        return self._keep(S.robust_zscore(self.keys, self.wow, self.dispersion, self.key), "zscore")

    @cached_property
    def cagr(self) -> DataFrame:
        return S.cagr_from_baseline(self.dense, self.base, self.meta, self.key)

    @cached_property
    def typical(self) -> DataFrame:
        return S.typical_change(self.dense, self.base, self.key)

    def trend(self, source: str = "raw") -> DataFrame:
        """Linear trend on monthly medians of raw prices (`raw`) or of weekly medians (`weekly`)."""
        if source == "weekly":
            return TR.linear_trend(TR.monthly_from_weekly(self.weekly, self.key), "median_price", self.key)
        return TR.linear_trend(self.monthly, "median_price", self.key)

    def stats(self, trend_source: str = "raw") -> DataFrame:
        """One row of headline statistics per category (see `category_stats`)."""
        k = self.key
        last_pct = (S.with_scalars(self.pct, self.meta.select("last_week_start"))
                    .filter(F.col("week_start") == F.col("last_week_start"))
                    .select(k, F.col("pct").alias("_last_pct")))
        trend = self.trend(trend_source)
        return (self.keys
                .join(self.cagr.select(k, "cagr"), k, "left")
                .join(trend.select(k, "slope_per_month", "r_squared"), k, "left")
                .join(last_pct, k, "left")
                .join(self.typical, k, "left")
                .join(self.zscore.select(k, "zscore", "wow_latest"), k, "left")
                .select(k,
                        round_exact("cagr", 2).alias("cagr"),
                        round_scaled("slope_per_month", 4).alias("slope_per_month"),
                        round_scaled("r_squared", 3).alias("r_squared"),
                        direction("_last_pct", null_as=UNCHANGED).alias("direction"),
                        round_exact("_last_pct", 1).alias("pct_from_baseline"),
                        round_exact("pct_typical", 1).alias("pct_typical"),
                        round_exact("zscore", 2).alias("zscore"),
                        round_exact("wow_latest", 1).alias("wow_latest")))


def _ctx(spark: SparkSession, data_dir: str, shared: bool = True) -> SeriesContext:
    """The series context of a job; `shared` writes the weekly tables once for reuse."""
    return SeriesContext(read_observations(spark, data_dir), spark=spark if shared else None)


def weekly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median shelf price per leaf category and ISO week over the deduplicated history."""
    return _ctx(spark, data_dir, shared=False).weekly


def weekly_median_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same exact medians in bounded memory, for categories with millions of distinct prices a week."""
    hist = H.price_history(read_observations(spark, data_dir)).select("category", week_start("date").alias("week_start"), "price")
    found = selected_medians(spark, materialize(hist, spark, "history-prices"), ["category", "week_start"], "price")
    return found.select("category", "week_start", iso_week_label("week_start").alias("year_week"), F.col("median").alias("median_price"), "n_rows")


def approx_weekly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly medians with a bounded rank error (1/1000 of the group), exact row counts."""
    return S.approx_weekly_median(_ctx(spark, data_dir, shared=False).hist)


def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf category, ISO week label and Monday for every readable observation row."""
    return H.with_calendar(read_observations(spark, data_dir))


def dense_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category x every calendar week, null where the category has no data."""
    return _ctx(spark, data_dir).dense


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar weeks in which no category has data (feed outages)."""
    c = _ctx(spark, data_dir)
    return S.missing_weeks(c.weekly, c.meta)


def calendar_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row calendar: first and last Monday, length, last, previous and last-year weeks."""
    return _ctx(spark, data_dir).meta


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the archive: rows, duplicates, unreadable dates, categories, weeks."""
    from pricelens.operators.coverage import coverage
    return coverage(read_observations(spark, data_dir))


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).wow


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).yoy


def baseline_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).base


def pct_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).pct.drop("week_index")


def typical_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).typical


def cagr_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).cagr


def weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).changes


def change_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).dispersion


def robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).zscore


def wow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.wow_summary(_ctx(spark, data_dir).wow)


def top_wow(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_wow(_ctx(spark, data_dir).wow)


def top_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_yoy(_ctx(spark, data_dir).yoy)


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _ctx(spark, data_dir)
    return S.top_anomalies(c.zscore, c.weekly, c.meta)


def series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _ctx(spark, data_dir)
    return S.series_arrays(c.dense, c.pct)


def monthly_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.monthly_price(_ctx(spark, data_dir, shared=False).hist, stat="median")


def monthly_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.monthly_price(_ctx(spark, data_dir, shared=False).hist, stat="mean")


def monthly_from_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.monthly_from_weekly(_ctx(spark, data_dir).weekly)


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir, shared=False).trend("raw")


def linear_trend_from_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).trend("weekly")


def linear_trend_means(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = _ctx(spark, data_dir, shared=False).hist
    return TR.linear_trend(TR.monthly_price(hist, stat="mean"), "mean_price", min_points=2)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ctx(spark, data_dir).stats()
