"""Incremental refresh jobs: gate, open week, upsert, bootstrap, catch-up and replay.

All jobs, the stream included, share one state under a folder the caller names (normally below
the cluster's shared checkpoint folder): deduplicated rows by month, versions of the weekly
series, and the landing time up to which observations were seen. A new series version is
written completely before readers can pick it, so a failed run never leaves a half-written
series in place. Jobs without a state folder start a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import parse_day_first, week_start
from pricelens.operators import history as H
from pricelens.operators import incremental as I
from pricelens.session import materialize, new_work_dir
from pricelens.sources.tables import read_dashboard_docs, read_observations
from pricelens.streaming.common import read_state
from pricelens.streaming.weekly import merge_batch, publish_series, published_series, store_rows, stored_rows


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_observations(spark, data_dir)


def open_week(obs: DataFrame) -> DataFrame:
    """The one-row open week: the newest snapshot's dominant week."""
    return I.dominant_week(H.newest_file_weeks(obs))


MEDIANS = ["category", "week_start", "year_week", "median_price", "n_rows", "last_date"]


def accumulated_medians(obs: DataFrame) -> DataFrame:
    """The open week's category medians from every deduplicated row of that week."""
    return I.week_medians(I.open_week_rows(obs, open_week(obs))).select(*MEDIANS)


def accumulate(spark: SparkSession, obs: DataFrame, week: DataFrame, state_dir: str) -> DataFrame:
    """Add one week's rows to the state and return its category medians.

    They are taken from all rows stored for the week, those of earlier runs included.
    """
    rows = I.in_week(obs.withColumn("parsed_date", parse_day_first("date")), week, "parsed_date")
    touched = store_rows(spark, rows.drop("parsed_date"), state_dir)
    return I.week_medians(H.dedup_parsed(stored_rows(spark, state_dir, touched))).select(*MEDIANS)


def bootstrap_series(obs: DataFrame) -> DataFrame:
    """Dense weekly series from deduplicated incremental-key rows, first to last week with rows."""
    weekly = I.week_medians(H.dedup_history(obs)).select("category", "week_start", "median_price")
    return I.densify_cells(materialize(weekly, obs.sparkSession, "weekly"))


def stored_series(docs: DataFrame) -> DataFrame:
    return I.import_dashboard_state(docs)


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.dedup_observations(_obs(spark, data_dir))


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.freshness(_obs(spark, data_dir), read_dashboard_docs(spark, data_dir))


def dominant_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_week(_obs(spark, data_dir))


def dominant_week_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.dominant_week_rows(_obs(spark, data_dir))


def accumulate_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_accumulate_week(spark, data_dir, new_work_dir(spark, "weekly-state"))


def import_dashboard_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_series(read_dashboard_docs(spark, data_dir))


def upsert_week(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = _obs(spark, data_dir)
    return I.upsert_week(stored_series(read_dashboard_docs(spark, data_dir)), accumulated_medians(obs))


def new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = _obs(spark, data_dir)
    return I.new_categories(accumulated_medians(obs), stored_series(read_dashboard_docs(spark, data_dir)))


def bootstrap_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_bootstrap(spark, data_dir, new_work_dir(spark, "weekly-state"))


def refresh_weekly_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_refresh_weekly_state(spark, data_dir, new_work_dir(spark, "weekly-state"))


def dominant_week_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.replay_files(_obs(spark, data_dir))


# -- state-writing runs -------------------------------------------------------------------------


def run_bootstrap(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Build state from every snapshot: deduplicated rows per week and the dense series."""
    return I.densify_cells(run_state_bootstrap(spark, _obs(spark, data_dir), state_dir))


def run_accumulate_week(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Store the open week's deduplicated rows as state and return its medians."""
    obs = _obs(spark, data_dir)
    return accumulate(spark, obs, open_week(obs), state_dir)


def run_refresh_weekly_state(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Catch the stored series up with every snapshot landed since it was written.

    A new state starts from the stored document's series. Every week that unseen rows touch is
    recomputed from all its rows; without unseen rows nothing is written. The latest landing
    time read is stored last, so a run that failed is repeated and rows that land during a run
    are unseen for the next one.
    """
    obs, marks = _obs(spark, data_dir), f"{state_dir}/seen"
    seen = read_state(spark, marks, "landed_at timestamp").agg(F.max("landed_at").alias("t"))
    if seen.first()["t"] is None:
        docs = read_dashboard_docs(spark, data_dir)
        publish_series(spark, stored_series(docs).withColumn("n_rows", F.lit(None).cast("long")), state_dir, 1)
        seen = I.current_document(docs).agg(F.max("written_at").alias("t"))
        seen.select(F.col("t").alias("landed_at")).write.mode("append").parquet(marks)
    since = seen.first()["t"]
    unseen = obs if since is None else obs.filter(F.col("landed_at") > F.lit(since))
    # At most one row per calendar week.
    news = (unseen.groupBy(week_start(parse_day_first("date")).alias("week_start"))
            .agg(F.max("landed_at").alias("landed_at")).collect())
    touched = [r.week_start for r in news if r.week_start is not None]
    if news:
        latest = max(r.landed_at for r in news)
        if touched:
            merge_batch(spark, obs.filter((F.col("landed_at") <= F.lit(latest))
                                          & week_start(parse_day_first("date")).isin(touched)), state_dir)
        spark.range(1).select(F.lit(latest).alias("landed_at")).write.mode("append").parquet(marks)
    weeks = spark.createDataFrame([(w,) for w in touched], "week_start date")
    return I.densify_cells(published_series(spark, state_dir), weeks=weeks)


# -- daily refresh over stored rows ---------------------------------------------------------------


def run_state_bootstrap(spark: SparkSession, obs: DataFrame, state_dir: str) -> DataFrame:
    """Seed the row state and publish the first series from every landed snapshot.

    The state layout is the one the streaming job keeps (rows by month of
    their week, versioned weekly series), so the daily refresh and the
    stream can share it.
    """
    merge_batch(spark, obs, state_dir)
    return published_series(spark, state_dir)


def run_daily_refresh(spark: SparkSession, snapshot: DataFrame, state_dir: str,
                      policy: str = "all_weeks") -> DataFrame:
    """Fold one landed snapshot into the stored state and publish the updated series.

    Only the stored rows of the weeks the snapshot touches are read (their
    month folders), so the cost follows the snapshot, not the history.
    `all_weeks` folds in every readable row; `dominant_week` folds in the
    snapshot's rows of its dominant week only and forgets the others. A snapshot folded in twice
    changes nothing.
    """
    rows = snapshot.withColumn("parsed_date", parse_day_first("date"))
    if policy == "dominant_week":
        weeks = rows.groupBy(week_start("parsed_date").alias("week_start")).agg(F.count(F.lit(1)).alias("n_rows"))
        rows = I.in_week(rows, I.dominant_week(weeks), "parsed_date")
    elif policy != "all_weeks":
        raise ValueError("policy must be 'dominant_week' or 'all_weeks'")
    merge_batch(spark, rows.drop("parsed_date"), state_dir)
    return published_series(spark, state_dir)
