"""Incremental refresh: freshness gate, open-week accumulation, cell-level upsert and replay.

Stored state is long tables (weekly series, deduplicated rows per week), so
a refresh touches the weeks that changed instead of rebuilding everything.
Table-wide scalars (the newest snapshot, the open week, the stored write
time) are one-row aggregates read through scalar subqueries, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import iso_week_label, leaf_category, parse_day_first, week_start
from pricelens.operators import history as H
from pricelens.operators.series import with_scalars
from pricelens.sources.tables import OBSERVATIONS


def current_document(docs: DataFrame) -> DataFrame:
    """The stored document with the latest write time (ties to the larger id)."""
    best = docs.agg(F.max_by(F.struct(*docs.columns), F.struct("written_at", "doc_id")).alias("_doc"))
    return best.filter(F.col("_doc").isNotNull()).select("_doc.*")


def import_dashboard_state(docs: DataFrame) -> DataFrame:
    """The long weekly series held by the current stored document.

    One row per category element and calendar position; cells beyond the
    end of a category's array, and null cells, become null medians.
    """
    doc = current_document(docs).select("all_weeks", "all_week_start_dates", "categories")
    cats = doc.select("all_weeks", "all_week_start_dates", F.explode("categories").alias("c"))
    return (cats.select("c", "all_week_start_dates", F.posexplode("all_weeks").alias("i", "year_week"))
            .select(F.col("c.name").alias("category"),
                    F.try_to_date(F.get("all_week_start_dates", F.col("i"))).alias("week_start"),
                    "year_week",
                    F.get("c.weekly_median", F.col("i")).alias("median_price")))


def freshness(obs: DataFrame, docs: DataFrame) -> DataFrame:
    """One row: newest snapshot date, its latest data date, the stored date, and up_to_date."""
    return freshness_of(H.newest_file_weeks(obs), docs)


def freshness_of(newest: DataFrame, docs: DataFrame) -> DataFrame:
    """The freshness row from the newest snapshot's `file_weeks`."""
    snap = newest.agg(F.max("snapshot_date").alias("newest_snapshot_date"),
                      F.max("last_date").alias("newest_data_date"))
    state = docs.agg(F.max_by("last_data_date", F.struct("written_at", "doc_id")).alias("_s"))
    out = with_scalars(snap, state.select(F.try_to_date("_s").alias("state_date")))
    up = (F.col("newest_data_date").isNotNull() & F.col("state_date").isNotNull()
          & (F.col("newest_data_date") <= F.col("state_date")))
    return out.select("newest_snapshot_date", "newest_data_date", "state_date", up.alias("up_to_date"))


def dominant_week(weeks: DataFrame) -> DataFrame:
    """The ISO week holding most rows (ties to the latest week); empty when no row has a date.

    `weeks` has week_start and n_rows, possibly from several files.
    """
    counts = weeks.filter(F.col("week_start").isNotNull()).groupBy("week_start").agg(F.sum("n_rows").alias("n_rows"))
    best = counts.agg(F.max_by(F.struct("week_start", "n_rows"), F.struct("n_rows", "week_start")).alias("b"))
    return (best.filter(F.col("b").isNotNull())
            .select("b.week_start", iso_week_label("b.week_start").alias("year_week"), "b.n_rows"))


def in_week(rows: DataFrame, week: DataFrame, date_col: str) -> DataFrame:
    """Rows whose date lies in the given one-row week (Monday to Sunday)."""
    return (with_scalars(rows, week.select(F.col("week_start").alias("_ws")))
            .filter((F.col(date_col) >= F.col("_ws")) & (F.col(date_col) <= F.date_add("_ws", 6)))
            .drop("_ws"))


def dominant_week_rows(obs: DataFrame) -> DataFrame:
    """The newest snapshot's rows inside its dominant week, all columns plus the parsed date."""
    newest = H.newest_file_weeks(obs)
    rows = H.rows_of_files(obs, newest).withColumn("parsed_date", parse_day_first("date"))
    return in_week(rows, dominant_week(newest), "parsed_date").select(
        *[f.name for f in OBSERVATIONS.fields], "parsed_date")


def open_week_rows(obs: DataFrame, week: DataFrame) -> DataFrame:
    """Deduplicated incremental-key rows of the open week with price and category.

    The week filter runs before the deduplication (the date is part of the
    key), so only that week's rows are shuffled.
    """
    rows = obs.select(*H.DEDUP_KEY).withColumn("date", parse_day_first("date"))
    return H.dedup_parsed(in_week(rows.filter(F.col("date").isNotNull()), week, "date"))


def week_medians(rows: DataFrame, key: str = "category") -> DataFrame:
    """Per key: week, label, exact median, row count and latest date of one week's rows."""
    return (rows.groupBy(key, week_start("date").alias("week_start"))
            .agg(F.median("price").alias("median_price"), F.count(F.lit(1)).alias("n_rows"),
                 F.max("date").alias("last_date"))
            .select(key, "week_start", iso_week_label("week_start").alias("year_week"),
                    "median_price", "n_rows", "last_date"))


def upsert_week(stored: DataFrame, update: DataFrame, key: str = "category",
                weeks: DataFrame | None = None) -> DataFrame:
    """Cell-level upsert of fresh weekly medians into a long stored series.

    The update wins where it has a cell; stored cells are kept otherwise,
    new keys get null history, and the calendar is extended to cover both
    (and any further `weeks`) with every Monday in between.
    """
    cells = (stored.select(key, "week_start", F.col("median_price").alias("_old"))
             .join(update.select(key, "week_start", F.col("median_price").alias("_new"),
                                 F.lit(True).alias("_in_update")),
                   [key, "week_start"], "full_outer"))
    merged = cells.select(key, "week_start",
                          F.when(F.col("_in_update"), F.col("_new")).otherwise(F.col("_old")).alias("median_price"))
    span = update.select("week_start")
    if weeks is not None:
        span = span.unionByName(weeks.select("week_start"))
    return densify_cells(merged, key, span)


def densify_cells(cells: DataFrame, key: str = "category", weeks: DataFrame | None = None) -> DataFrame:
    """Every key x every Monday from the first to the last week of `cells` (and of `weeks`)."""
    span = cells.select("week_start")
    if weeks is not None:
        span = span.unionByName(weeks.select("week_start"))
    bounds = span.agg(F.min("week_start").alias("_first"), F.max("week_start").alias("_last"))
    keys = cells.select(key).distinct()
    grid = (with_scalars(keys, bounds)
            .select(key, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start")))
    values = cells.filter(F.col("median_price").isNotNull()).select(key, "week_start", "median_price")
    return (grid.join(values, [key, "week_start"], "left")
            .select(key, "week_start", iso_week_label("week_start").alias("year_week"), "median_price"))


def new_categories(update: DataFrame, stored: DataFrame, key: str = "category") -> DataFrame:
    """Keys of the update that the stored series has never seen (exact comparison)."""
    return (update.select(key, "median_price")
            .join(stored.select(key).distinct(), key, "left_anti"))


def refresh_weekly_state(stored: DataFrame, written_at: DataFrame, obs: DataFrame,
                         key: str = "category") -> DataFrame:
    """Bring a stored series up to date with every row landed after it was written.

    Touched weeks (ISO weeks of the unseen rows' dates) are recomputed from
    all deduplicated rows of those weeks, old and new, and upserted cell by
    cell: a recomputed median replaces the stored one, stored cells without
    a recomputed value are kept, and the calendar covers the touched weeks.
    """
    unseen = (with_scalars(obs, written_at.select(F.col("written_at").alias("_t")))
              .filter(F.col("landed_at") > F.col("_t")))
    touched = (unseen.select(week_start(parse_day_first("date")).alias("week_start"))
               .filter(F.col("week_start").isNotNull()).distinct())
    rows = obs.select(*H.DEDUP_KEY).withColumn("_d", parse_day_first("date"))
    rows = (rows.filter(F.col("_d").isNotNull())
            .join(touched, week_start("_d") == touched["week_start"], "left_semi")
            .drop("_d"))
    fresh = week_medians(H.dedup_history(rows, key), key)
    return upsert_week(stored, fresh.select(key, "week_start", "median_price"), key, touched)


def replay_files(obs: DataFrame, key: str = "category") -> DataFrame:
    """The weekly series a file-by-file daily refresh would hold after every file.

    Files are applied in landing order. A file is applied only if its latest
    readable date is newer than every earlier file's; its rows in its
    dominant week either extend the open week (same week) or replace it.
    This is computed without a loop: the per-file summary (one row per file)
    decides which files apply and numbers the runs of consecutive applied
    files sharing a week; each run's final medians come from the
    deduplicated union of its rows, and for each cell the latest run that
    holds the key wins.
    """
    rows = obs.withColumn("_d", parse_day_first("date"))
    per_week = (rows.filter(F.col("_d").isNotNull())
                .groupBy("source_file", week_start("_d").alias("_w")).agg(F.count(F.lit(1)).alias("_n")))
    dominant = (per_week.groupBy("source_file")
                .agg(F.max_by("_w", F.struct("_n", "_w")).alias("week_start")))
    files = (rows.groupBy("source_file")
             .agg(F.min("landed_at").alias("landed_at"), F.max("_d").alias("last_date"))
             .join(dominant, "source_file", "left"))
    order = Window.orderBy("landed_at", "source_file")
    seen = F.max("last_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    applied = (files.withColumn("_seen", seen)
               .filter(F.col("last_date").isNotNull()
                       & (F.col("_seen").isNull() | (F.col("last_date") > F.col("_seen")))))
    run_start = F.coalesce(F.lag("week_start").over(order) != F.col("week_start"), F.lit(True))
    runs = (applied.withColumn("_new_run", run_start.cast("int"))
            .withColumn("run_id", F.sum("_new_run").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("source_file", "week_start", "run_id"))
    picked = (rows.filter(F.col("_d").isNotNull())
              .join(runs, "source_file")
              .filter((F.col("_d") >= F.col("week_start")) & (F.col("_d") <= F.date_add("week_start", 6)))
              .select("run_id", "week_start", "product_id", "merchant", F.col("_d").alias("date"),
                      "category_name", "price")
              .filter(F.col("price").isNotNull())
              .distinct()
              .withColumn(key, leaf_category("category_name"))
              .filter(F.col(key).isNotNull()))
    per_run = (picked.groupBy("run_id", "week_start", key)
               .agg(F.median("price").alias("median_price")))
    latest = (per_run.groupBy(key, "week_start")
              .agg(F.max_by("median_price", "run_id").alias("median_price")))
    return densify_cells(latest, key, runs.select("week_start"))
