"""Refresh only what changed: dashboard entries of the categories whose medians a refresh moved.

The entries stand beside the price counts that they are made from, one table for each version:

    entries/run=R/    per category its series arrays, statistics and unrounded anomaly score

A refresh reads the changed cells that the price counts list, recomputes the entries of their
categories and copies all others. Only if the calendar moved on (its first, last or previous
week differ) does every category need new figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import series as S
from pricelens.plans.dashboard import category_entries, document
from pricelens.plans.price_counts import read_runs, refresh_price_counts
from pricelens.plans.weekly import SeriesContext
from pricelens.session import materialize, new_work_dir
from pricelens.sources.sinks import write_dashboard
from pricelens.sources.tables import DASHBOARD, read_observations
from pricelens.sources.versions import current_version
from pricelens.streaming.common import path_exists


def _entries_path(state_dir: str, run: str) -> str:
    return f"{state_dir}/entries/run={run}"


def refresh_entries(spark: SparkSession, state_dir: str) -> DataFrame:
    """Bring the entries up to the state's current version; returns the categories recomputed.

    They go on from the newest earlier version that has entries. Without one, after the state's
    runs were merged for example, all are made anew.
    """
    runs = current_version(spark, state_dir)[1]
    medians = read_runs(spark, state_dir, runs[-1:], "medians")
    if not runs or path_exists(spark, f"{_entries_path(state_dir, runs[-1])}/_SUCCESS"):
        return medians.select("category").limit(0)
    meta = materialize(S.anchors(medians), spark, "calendar")
    earlier = [i for i, run in enumerate(runs[:-1]) if path_exists(spark, f"{_entries_path(state_dir, run)}/_SUCCESS")]
    touched, kept = medians.select("category").distinct(), None
    if earlier:
        base = runs[earlier[-1]]
        if S.anchors(read_runs(spark, state_dir, [base], "medians")).first() == meta.first():
            cells = read_runs(spark, state_dir, runs[earlier[-1] + 1:], "changes")
            touched = cells.where("not (previous_median <=> median_price)").select("category").distinct()
            kept = spark.read.parquet(_entries_path(state_dir, base))
    touched = materialize(touched, spark, "changed-categories")
    ctx = SeriesContext(None, weekly_override=medians.join(touched, "category", "left_semi"), spark=spark)
    ctx.meta = meta  # the calendar of all categories
    scores = ctx.zscore.select(F.col("category").alias("name"), "zscore", "wow_latest")
    entries = category_entries(ctx, "weekly").join(scores, "name")
    if kept is not None:
        entries = entries.unionByName(kept.join(touched, kept["name"] == touched["category"], "left_anti"))
    entries.write.mode("error").parquet(_entries_path(state_dir, runs[-1]))
    return touched


def refresh_document(spark: SparkSession, obs: DataFrame, state_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Fold newly landed files into the state and return the dashboard document made from it.

    It equals a full rebuild whose trend is fitted on monthly levels of the weekly medians.
    """
    refresh_price_counts(spark, obs, state_dir)
    refresh_entries(spark, state_dir)
    runs = current_version(spark, state_dir)[1]
    if not runs:
        raise ValueError("no snapshot has landed yet")
    entries = spark.read.parquet(_entries_path(state_dir, runs[-1]))
    ctx = SeriesContext(None, weekly_override=read_runs(spark, state_dir, runs[-1:], "medians"), spark=spark)
    ctx.zscore = entries.select(F.col("name").alias("category"), "zscore", "wow_latest")
    last = read_runs(spark, state_dir, runs, "files").agg(F.max("last_date").alias("last_data_date"))
    return document(ctx, last, run_date, entries=entries)


def dashboard_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard document from a new state of price counts, as written."""
    path = new_work_dir(spark, "dashboard")
    write_dashboard(refresh_document(spark, read_observations(spark, data_dir), new_work_dir(spark, "price-counts")), path)
    return spark.read.schema(DASHBOARD).json(path)
