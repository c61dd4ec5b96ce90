"""The dashboard document and the daily refresh job that rewrites it.

The document is one row: calendar arrays, baseline period, weekly highlights
and, per category, the weekly series, the post-baseline percentages and the
headline statistics. Every piece is a one-row aggregate over tables that are
categories x weeks in size (never over observations), so assembling it
moves no fact-sized data; the flat tables behind it remain the primary
outputs for very large category sets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import parse_day_first
from pricelens.operators import history as H
from pricelens.operators import incremental as I
from pricelens.operators import series as S
from pricelens.plans import incremental as INC
from pricelens.plans.weekly import SeriesContext
from pricelens.session import materialize, new_work_dir
from pricelens.sources.sinks import write_dashboard
from pricelens.sources.tables import DASHBOARD, read_dashboard_docs, read_observations

BASELINE_WEEKS = S.BASELINE_WEEKS


def _iso(c) -> F.Column:
    return F.date_format(c, "yyyy-MM-dd")


def _sorted_list(df: DataFrame, order: str, value: F.Column, name: str) -> DataFrame:
    """One row holding `value` of every row, in `order` (empty list when there are none)."""
    agg = df.agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("_o"), value.alias("_v")))).alias("_l"))
    return agg.select(F.transform("_l", lambda s: s["_v"]).alias(name))


def calendar_arrays(meta: DataFrame, n: int = BASELINE_WEEKS) -> DataFrame:
    """One row: post-baseline and full calendars as labels and ISO Monday dates."""
    cal = S.calendar(meta)
    agg = cal.agg(F.sort_array(F.collect_list(F.struct("week_start", "year_week", "week_index"))).alias("_c"))
    late = F.filter("_c", lambda s: s["week_index"] >= n)
    return agg.select(
        F.transform(late, lambda s: s["year_week"]).alias("weeks"),
        F.transform(late, lambda s: _iso(s["week_start"])).alias("week_start_dates"),
        F.transform("_c", lambda s: s["year_week"]).alias("all_weeks"),
        F.transform("_c", lambda s: _iso(s["week_start"])).alias("all_week_start_dates"))


def highlights(ctx: SeriesContext) -> DataFrame:
    """One row: top movers week-over-week and year-over-year, the summary and the anomalies."""
    wow = S.top_wow(ctx.wow)
    yoy = S.top_yoy(ctx.yoy)
    z = S.top_anomalies(ctx.zscore, ctx.weekly, ctx.meta)
    parts = [
        _sorted_list(wow, "rank", F.struct("name", "pct_change", "current_median", "prev_median"), "top5_wow"),
        _sorted_list(yoy, "rank", F.struct("name", "pct_change", "current_median", "last_year_median"),
                     "top5_yoy"),
        S.wow_summary(ctx.wow).select(F.struct("increase", "decrease", "unchanged").alias("wow_summary")),
        _sorted_list(z, "rank", F.struct("name", "zscore", "wow_pct", "current_median", "prev_median"),
                     "top5_zscore"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = S.with_scalars(out, p)
    return out.select(F.struct("top5_wow", "top5_yoy", "wow_summary", "top5_zscore").alias("weekly_highlights"))


def category_entries(ctx: SeriesContext, trend_source: str = "raw") -> DataFrame:
    """What the document says about each category: name, series arrays and statistics."""
    arrays = S.series_arrays(ctx.dense, ctx.pct, ctx.key)
    stats = ctx.stats(trend_source).select(ctx.key, F.struct(
        "cagr", "slope_per_month", "r_squared", "direction", "pct_from_baseline",
        "pct_typical", "zscore", "wow_latest").alias("stats"))
    return arrays.join(stats, ctx.key, "left").select(
        F.col(ctx.key).alias("name"), "weekly_median", "pct_from_baseline", "stats")


def document(ctx: SeriesContext, last_data_date: DataFrame, run_date: dt.date | None = None,
             trend_source: str = "raw", n: int = BASELINE_WEEKS, entries: DataFrame | None = None) -> DataFrame:
    """Assemble the one-row dashboard document from a series context.

    `last_data_date` is a one-row table with a `last_data_date` date column;
    `run_date` defaults to today's date. `entries` are the categories' entries if they are
    known already.
    """
    if entries is None:
        entries = category_entries(ctx, trend_source)
    categories = entries.agg(F.sort_array(F.collect_list(F.struct(
        "name", "weekly_median", "pct_from_baseline", "stats"))).alias("categories"))
    meta = ctx.meta
    head = meta.select(
        "last_week", "prev_week", "last_year_week",
        F.when(F.col("n_weeks") >= n,
               F.concat(_iso("first_week_start"), F.lit(" — "),
                        _iso(F.date_add("first_week_start", 7 * (n - 1))))).alias("baseline_period"),
        F.lit(n).cast("int").alias("baseline_weeks_count"))
    updated = F.lit(run_date) if run_date is not None else F.current_date()
    stamp = last_data_date.select(_iso(updated).alias("last_updated"),
                                  _iso("last_data_date").alias("last_data_date"))
    out = calendar_arrays(meta, n)
    for part in (stamp, head, highlights(ctx), categories):
        out = S.with_scalars(out, part)
    return out.select(*[f.name for f in DASHBOARD.fields])


def latest_data_date(obs: DataFrame) -> DataFrame:
    """One row: the latest readable date anywhere in the observations."""
    return obs.agg(F.max(parse_day_first("date")).alias("last_data_date"))


def dashboard_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the dashboard document from every observation, as written."""
    return run_dashboard(spark, data_dir, new_work_dir(spark, "dashboard"))


def run_dashboard(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Rebuild the document and write it as JSON with explicit nulls."""
    obs = read_observations(spark, data_dir)
    last = materialize(latest_data_date(obs), spark, "last-date")
    write_dashboard(document(SeriesContext(obs, spark=spark), last), output_path)
    return spark.read.schema(DASHBOARD).json(output_path)


def highlight_rows(docs: DataFrame) -> DataFrame:
    """The weekly highlights of dashboard documents as flat rows, one per list and rank."""
    def ranked(name: str, pct: str, zscore: str, earlier: str) -> str:
        return (f"transform(weekly_highlights.{name}, (x, i) -> struct('{name}' as list, i + 1 as rank, x.name as name,"
                f" x.{pct} as pct_change, {zscore} as zscore, x.current_median as current_median,"
                f" x.{earlier} as earlier_median, cast(null as bigint) as n_categories))")

    nothing = "cast(null as double)"
    counts = ", ".join(
        f"struct('wow_summary' as list, {i} as rank, '{n}' as name, {nothing} as pct_change, {nothing} as zscore,"
        f" {nothing} as current_median, {nothing} as earlier_median, weekly_highlights.wow_summary.{n} as n_categories)"
        for i, n in enumerate(("increase", "decrease", "unchanged"), 1))
    lists = [ranked("top5_wow", "pct_change", nothing, "prev_median"), ranked("top5_yoy", "pct_change", nothing, "last_year_median"),
             ranked("top5_zscore", "wow_pct", "x.zscore", "prev_median"), f"array({counts})"]
    return docs.select(F.inline(F.expr(f"concat({', '.join(lists)})")))


def dashboard_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highlights that the rebuilt dashboard document shows, as flat rows."""
    return highlight_rows(dashboard_document(spark, data_dir))


def series_context(spark: SparkSession, series: DataFrame) -> SeriesContext:
    """A context whose weekly table is the non-null cells of a stored dense series."""
    weekly = materialize(series.filter(F.col("median_price").isNotNull())
                         .select("category", "week_start", "year_week", "median_price"), spark, "weekly")
    return SeriesContext(None, weekly_override=weekly, spark=spark)


POLICIES = ("dominant_week", "all_weeks")


def refresh(spark: SparkSession, obs: DataFrame, docs: DataFrame, run_date: dt.date | None = None,
            policy: str = "all_weeks", state_dir: str | None = None) -> DataFrame:
    """The daily incremental job over observations and stored documents.

    Without news the stored document is returned unchanged. Otherwise the stored series is
    brought forward and the document is rebuilt with the trend fitted on monthly levels of the
    weekly medians. See `refresh_series` for the policies.
    """
    series, last = refresh_series(spark, obs, docs, policy, state_dir)
    if last is None:
        return I.current_document(docs).select(*[f.name for f in DASHBOARD.fields])
    return document(series_context(spark, series), last, run_date, trend_source="weekly")


def refresh_series(spark: SparkSession, obs: DataFrame, docs: DataFrame, policy: str = "all_weeks",
                   state_dir: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Bring the stored weekly series forward; returns it with the latest data date (one row).

    - `all_weeks`: any row landed after the stored document was written is
      news. Every week that such rows touch is recomputed, so late rows,
      corrections and missed days are absorbed too;
    - `dominant_week`: only a newest snapshot with a later data date is news.
      Its dominant week is recomputed from every deduplicated row of that
      week and upserted cell by cell (rows of other weeks in that snapshot
      wait for a full rebuild). The week's rows are kept under `state_dir`
      and count again in the next run that is given the same folder.

    Without a stored document the series is bootstrapped from all snapshots. Without news it is
    the stored one and there is no date.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    stored_doc = I.current_document(docs)
    written = stored_doc.select("written_at").first()
    if written is None:
        return INC.bootstrap_series(obs), latest_data_date(obs)
    stored = I.import_dashboard_state(docs)
    if policy == "all_weeks":
        if obs.filter(F.col("landed_at") > F.lit(written["written_at"])).isEmpty():
            return stored, None
        series = I.refresh_weekly_state(stored, stored_doc.select("written_at"), obs)
        newest = latest_data_date(obs).select(F.col("last_data_date").alias("_u"))
    else:
        files = H.newest_file_weeks(obs)
        if I.freshness_of(files, docs).first()["up_to_date"]:
            return stored, None
        update = materialize(INC.accumulate(spark, obs, I.dominant_week(files), state_dir or new_work_dir(spark, "weekly-state")),
                             spark, "open-week")
        series = I.upsert_week(stored, update)
        newest = update.agg(F.max("last_date").alias("_u"))
    last = S.with_scalars(stored_doc.select(F.try_to_date("last_data_date").alias("_s")), newest)
    return series, materialize(last.select(F.greatest("_s", "_u").alias("last_data_date")), spark, "last-date")


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refresh of the stored dashboard document from the newest snapshot's week, as written."""
    return run_refresh_dashboard(spark, data_dir, new_work_dir(spark, "dashboard"))


def run_refresh_dashboard(spark: SparkSession, data_dir: str, output_path: str, policy: str = "dominant_week",
                          state_dir: str | None = None) -> DataFrame:
    """Run the daily refresh and write the new document."""
    write_dashboard(refresh(spark, read_observations(spark, data_dir), read_dashboard_docs(spark, data_dir),
                            policy=policy, state_dir=state_dir), output_path)
    return spark.read.schema(DASHBOARD).json(output_path)


def refresh_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly series that the daily refresh holds, after writing the document made from it."""
    return run_refresh_dashboard_series(spark, data_dir, new_work_dir(spark, "dashboard"), new_work_dir(spark, "weekly-state"))


def run_refresh_dashboard_series(spark: SparkSession, data_dir: str, output_path: str, state_dir: str) -> DataFrame:
    """Run the daily refresh, write the new document and return its series.

    The open week's rows are kept under `state_dir` and count again in the next run of that week.
    """
    obs, docs = read_observations(spark, data_dir), read_dashboard_docs(spark, data_dir)
    series, last = refresh_series(spark, obs, docs, "dominant_week", state_dir)
    if last is not None:
        series = materialize(series, spark, "refreshed-series")
        write_dashboard(document(series_context(spark, series), last, trend_source="weekly"), output_path)
    return series
