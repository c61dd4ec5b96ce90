"""Weekly category medians maintained continuously as snapshot files land.

State under `state_dir`:

    rows/month=<first day>/  every deduplicated incremental-key row ever seen, by the
                             month of its week's Monday (a week never spans two folders)
    weekly/run=<id>/         the published medians, one complete table per batch
    weekly/log/              which of them is current, see `sources.versions`
    checkpoint/              the stream's progress

A batch appends only keys never seen before, then recomputes the medians of
the weeks its rows fall in from all stored rows of those weeks (reading only
their month folders) and publishes a new version: those weeks recomputed,
every other week carried over from the previous version. Late rows, however
late, update their own week; a replayed batch appends nothing and rewrites
the same version, so the published series depends neither on batching nor
on restarts. Medians do not merge, which is why the raw keys of every week
are the state. Monthly folders keep the number of directories a batch
commits small while still pruning the rows a batch must read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import iso_week_label, leaf_category, parse_day_first, week_start
from pricelens.operators.history import DEDUP_KEY
from pricelens.sources.versions import commit_version, current_version
from pricelens.streaming.common import only_new, read_state, run_available, snapshot_rows, snapshot_stream

ROW_STATE = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("month", T.DateType()),
])

WEEKLY_STATE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("week_start", T.DateType()),
    T.StructField("year_week", T.StringType()),
    T.StructField("median_price", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
])


def batch_keys(batch: DataFrame) -> DataFrame:
    """Distinct incremental keys of a batch with a readable date, with their week."""
    return (batch.select(*DEDUP_KEY)
            .withColumn("date", parse_day_first("date"))
            .filter(F.col("date").isNotNull())
            .distinct()
            .withColumn("week_start", week_start("date"))
            .withColumn("month", F.trunc("week_start", "month")))


def week_medians_from_rows(rows: DataFrame) -> DataFrame:
    """Exact medians per category and week of stored rows with a price and a category."""
    return (rows.filter(F.col("price").isNotNull())
            .withColumn("category", leaf_category("category_name"))
            .filter(F.col("category").isNotNull())
            .groupBy("category", "week_start")
            .agg(F.median("price").alias("median_price"), F.count(F.lit(1)).alias("n_rows"))
            .select("category", "week_start", iso_week_label("week_start").alias("year_week"),
                    "median_price", "n_rows"))


def stored_rows(spark: SparkSession, state_dir: str, weeks: list) -> DataFrame:
    """The stored rows of some weeks, named by their Mondays; only their month folders are read."""
    months = sorted({w.replace(day=1) for w in weeks})
    return (read_state(spark, f"{state_dir}/rows", ROW_STATE)
            .filter(F.col("month").isin(months) & F.col("week_start").isin(weeks)))


def store_rows(spark: SparkSession, batch: DataFrame, state_dir: str) -> list:
    """Add a batch's unseen rows to the state; returns the Mondays of the weeks it touches.

    The Mondays are a short list bounded by the calendar, used as partition filters.
    """
    keys = batch_keys(batch).persist()
    try:
        weeks = [r.week_start for r in keys.select("week_start").distinct().collect()]
        if weeks:
            fresh = only_new(keys, stored_rows(spark, state_dir, weeks), DEDUP_KEY)
            (fresh.select(*ROW_STATE.fieldNames())
             .hint("rebalance", "month").sortWithinPartitions("month", "week_start")
             .write.mode("append").partitionBy("month").parquet(f"{state_dir}/rows"))
        return weeks
    finally:
        keys.unpersist()


def publish_series(spark: SparkSession, series: DataFrame, state_dir: str, number: int) -> bool:
    """Write the series and make it version `number`; False if another run has published that one."""
    run = uuid.uuid4().hex
    series.select(*WEEKLY_STATE.fieldNames()).write.mode("error").parquet(f"{state_dir}/weekly/run={run}")
    return commit_version(spark, f"{state_dir}/weekly", number, [run])


def merge_batch(spark: SparkSession, batch: DataFrame, state_dir: str) -> list:
    """Fold one batch into the state and publish a new series version; returns the touched Mondays.

    Cells of touched weeks are recomputed from all their stored rows; every other cell stays.
    A batch replayed after a failure adds no rows and publishes the same series again. If another
    run publishes in the meantime, the weeks are merged into its version instead.
    """
    weeks = store_rows(spark, batch, state_dir)
    while weeks:
        number = current_version(spark, f"{state_dir}/weekly")[0]
        old = published_series(spark, state_dir).withColumn("fresh", F.lit(False))
        new = week_medians_from_rows(stored_rows(spark, state_dir, weeks)).withColumn("fresh", F.lit(True))
        cells = old.unionByName(new).groupBy("category", "week_start").agg(
            F.max_by(F.struct("year_week", "median_price", "n_rows"), "fresh").alias("cell"))
        if publish_series(spark, cells.select("category", "week_start", "cell.*"), state_dir, number + 1):
            break
    return weeks


def published_series(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest complete weekly medians: category, week_start, year_week, median_price, n_rows."""
    runs = current_version(spark, f"{state_dir}/weekly")[1]
    if not runs:
        return spark.createDataFrame([], WEEKLY_STATE)
    return spark.read.schema(WEEKLY_STATE).parquet(f"{state_dir}/weekly/run={runs[-1]}")


def run_weekly_medians(spark: SparkSession, source: str, state_dir: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = 1,
                       after_batch: Callable[[SparkSession, str, int], None] | None = None) -> DataFrame:
    """Process every snapshot file landed in `source` so far and return the published series.

    `fmt` is `parquet` for typed snapshot tables or `csv` for snapshot CSV
    files, whose columns are matched by name. `after_batch(spark, state_dir,
    epoch)` runs once a batch's weeks are published, for example to rebuild
    the dashboard document.
    """
    stream = snapshot_stream(spark, source, fmt, max_files_per_trigger)

    def body(batch: DataFrame, epoch: int) -> None:
        merge_batch(spark, snapshot_rows(spark, batch, fmt), state_dir)
        if after_batch is not None:
            after_batch(spark, state_dir, epoch)

    run_available(stream, body, f"{state_dir}/checkpoint")
    return published_series(spark, state_dir)
