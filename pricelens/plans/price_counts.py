"""Weekly medians that can be merged: a stored table of how often each price occurs.

Medians don't add up, but price counts do. A refresh adds the counts of the rows that newly
landed files bring and reads the medians of the weeks they touch off the counts, without going
back to these weeks' older rows. State below the folder that the caller names:

    log/                     the versions, see `sources.versions`
    files/run=R/             snapshot files folded in by a run, with their latest date
    rows/run=R/month=M/      fingerprints of the history rows that it brought
    counts/run=R/month=M/    rows by category, week and price among them
    medians/run=R/           all weekly medians after the run
    changes/run=R/           the cells that it brought rows for, with their former medians

Fingerprints (128 bits of a row's data columns) tell rows seen before in any file from new ones.
Months are those of the week's Monday, so a week never spans two folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions import iso_week_label, leaf_category, parse_day_first, week_start
from pricelens.operators.history import fingerprint
from pricelens.session import new_work_dir
from pricelens.sources.tables import read_observations
from pricelens.sources.versions import commit_version, current_version
from pricelens.streaming.common import only_new

# More runs than these are merged into one by the next.
MOST_RUNS = 32

TABLES = {
    "files": "source_file string, landed_at timestamp, last_date date",
    "rows": "id_1 long, id_2 long, category string, week_start date, price double, month date",
    "counts": "category string, week_start date, price double, n_rows long, month date",
    "medians": "category string, week_start date, year_week string, median_price double, n_rows long",
    "changes": "category string, week_start date, previous_median double, median_price double, n_rows long",
}
CELL = ["category", "week_start"]


def read_runs(spark: SparkSession, state_dir: str, runs: list[str], table: str) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], TABLES[table])
    return (spark.read.schema(TABLES[table]).option("basePath", f"{state_dir}/{table}")
            .parquet(*[f"{state_dir}/{table}/run={run}" for run in runs]).drop("run"))


def _write(df: DataFrame, state_dir: str, run: str, table: str) -> None:
    by_month = "month" in df.columns
    writer = (df.hint("rebalance", "month") if by_month else df).write.mode("error")
    (writer.partitionBy("month") if by_month else writer).parquet(f"{state_dir}/{table}/run={run}")


def history_rows(obs: DataFrame) -> DataFrame:
    """The distinct history rows of some observations: fingerprint, category, week and price."""
    id_1, id_2 = fingerprint()
    return (obs.select(id_1.alias("id_1"), id_2.alias("id_2"),
                       leaf_category("category_name").alias("category"), week_start(parse_day_first("date")).alias("week_start"), "price")
            .filter("category is not null and week_start is not null and price is not null")
            .distinct().withColumn("month", F.trunc("week_start", "month")))


def add_up(counts: DataFrame) -> DataFrame:
    """One row per category, week and price from the counts of several runs."""
    return counts.groupBy("month", *CELL, "price").agg(F.sum("n_rows").alias("n_rows"))


def medians_of_counts(counts: DataFrame) -> DataFrame:
    """The exact median and number of rows of each category and week, from price counts alone."""
    return (counts.groupBy(*CELL).agg(F.percentile("price", F.lit(0.5), F.col("n_rows")).alias("median_price"), F.sum("n_rows").alias("n_rows"))
            .select(*CELL, iso_week_label("week_start").alias("year_week"), "median_price", "n_rows"))


def _fold_in(spark: SparkSession, obs: DataFrame, state_dir: str, runs: list[str]) -> list[str] | None:
    """Write one run's tables; returns the runs of the new version, or None without new files."""
    run = uuid.uuid4().hex
    write = lambda df, table: _write(df, state_dir, run, table)
    read = lambda table, of=runs: read_runs(spark, state_dir, of, table)
    files = ["source_file", "landed_at"]
    dated = obs.groupBy(*files).agg(F.max(parse_day_first("date")).alias("last_date"))
    write(only_new(dated, read("files"), files), "files")
    landed = read("files", [run])
    if landed.isEmpty():
        return None
    same_file = obs["source_file"].eqNullSafe(landed["source_file"]) & obs["landed_at"].eqNullSafe(landed["landed_at"])
    rows = obs.join(landed, same_file, "left_semi")
    brought = history_rows(rows)
    # At most one entry per calendar month; only these months' fingerprints and counts are read.
    month = F.trunc(week_start(parse_day_first("date")), "month").alias("month")
    months = [r.month for r in rows.select(month).distinct().where("month is not null").collect()]
    in_months = F.col("month").isin(months)
    known = read("rows").filter(in_months).select("month", "id_1", "id_2")
    write(brought.join(known, ["month", "id_1", "id_2"], "left_anti"), "rows")
    write(read("rows", [run]).groupBy("month", *CELL, "price").agg(F.count(F.lit(1)).alias("n_rows")), "counts")
    new = read("counts", [run])
    cells = new.select(*CELL).distinct()
    touched = medians_of_counts(add_up(read("counts", [*runs, run]).filter(in_months)).join(cells, CELL, "left_semi"))
    old = read("medians", runs[-1:])
    changed = touched.join(old.select(*CELL, F.col("median_price").alias("previous_median")), CELL, "left")
    write(changed.select(*CELL, "previous_median", "median_price", "n_rows"), "changes")
    fresh = read("changes", [run]).withColumn("year_week", iso_week_label("week_start")).select(*old.columns)
    write(old.join(cells, CELL, "left_anti").unionByName(fresh), "medians")
    return [*runs, run]


def _merge(spark: SparkSession, state_dir: str, runs: list[str]) -> list[str]:
    """The same state as a single run."""
    run = uuid.uuid4().hex
    for table in ("files", "rows", "counts"):
        whole = read_runs(spark, state_dir, runs, table)
        _write(add_up(whole) if table == "counts" else whole, state_dir, run, table)
    for table in ("medians", "changes"):
        _write(read_runs(spark, state_dir, runs[-1:], table), state_dir, run, table)
    return [run]


def refresh_price_counts(spark: SparkSession, obs: DataFrame, state_dir: str) -> bool:
    """Fold the snapshot files that the state doesn't know yet into it; False if there are none.

    Late rows count in the week of their own date and repeated rows once, however the files are
    spread over runs. A run that fails changes nothing; one that another run overtook starts
    again from that run's version.
    """
    while True:
        number, runs = current_version(spark, state_dir)
        folders = _fold_in(spark, obs, state_dir, runs)
        if folders is None:
            return False
        if len(folders) > MOST_RUNS:
            folders = _merge(spark, state_dir, folders)
        if commit_version(spark, state_dir, number + 1, folders):
            return True


def stored_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """category, week_start, price, n_rows, and n_rows_up_to: the cell's rows at that price or below."""
    up_to = F.sum("n_rows").over(Window.partitionBy(*CELL).orderBy("price"))
    counts = add_up(read_runs(spark, state_dir, current_version(spark, state_dir)[1], "counts"))
    return counts.select(*CELL, "price", "n_rows", up_to.alias("n_rows_up_to"))


def stored_medians(spark: SparkSession, state_dir: str) -> DataFrame:
    """The weekly medians as `weekly_median` gives them over all files folded in so far."""
    return read_runs(spark, state_dir, current_version(spark, state_dir)[1][-1:], "medians")


def last_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cells that the last run brought rows for, with their medians before and after it."""
    return read_runs(spark, state_dir, current_version(spark, state_dir)[1][-1:], "changes")


def weekly_price_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price counts per category and week over all snapshots, kept in a new state folder."""
    state_dir = new_work_dir(spark, "price-counts")
    refresh_price_counts(spark, read_observations(spark, data_dir), state_dir)
    return stored_counts(spark, state_dir)
