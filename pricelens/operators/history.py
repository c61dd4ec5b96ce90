"""Deduplicated observation history and the per-row calendar.

The fact-sized work of every dashboard figure happens here: one distinct over
the twelve data columns (a single shuffle with map-side pre-aggregation, so a
row repeated in many snapshot files is collapsed before it crosses the
network), then cheap per-row projections. Filters written after the distinct
are pushed below it by Catalyst, so unreadable dates, null prices and rows
without a category never reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import (
    iso_week_label,
    leaf_category,
    parse_day_first,
    snapshot_date,
    week_start,
)
from pricelens.session import materialize, task_count
from pricelens.sources.tables import OBSERVATION_COLUMNS

# The incremental path's duplicate key: a corrected price adds a row, a promo change does not.
DEDUP_KEY = ["product_id", "merchant", "date", "category_name", "price"]


def distinct_rows(obs: DataFrame) -> DataFrame:
    """Rows equal in all twelve data columns kept once (file metadata dropped; null equals null)."""
    return obs.select(*OBSERVATION_COLUMNS).distinct()


def fingerprint() -> tuple[Column, Column]:
    """128 bits, in two numbers, that tell rows apart by their twelve data columns."""
    # Hashes pass over nulls, so where these stand is hashed too.
    values = [*OBSERVATION_COLUMNS, F.concat(*[F.when(F.isnull(c), "1").otherwise("0") for c in OBSERVATION_COLUMNS])]
    return F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)


def distinct_in_order(obs: DataFrame, **order: Column) -> DataFrame:
    """The distinct rows with their number of `copies`, sorted by `order`, which is added.

    `order` must follow from the twelve data columns. Copies then fall into the same range, so the
    shuffle that sorts the rows also brings copies together.
    """
    ids = dict(zip(("_id_1", "_id_2"), fingerprint()))
    keys = [*order, *ids]
    return (obs.select(*OBSERVATION_COLUMNS).withColumns(order | ids)
            .repartitionByRange(task_count(obs.sparkSession), *keys)
            .groupBy(*keys).agg(*[F.first(c).alias(c) for c in OBSERVATION_COLUMNS], F.count(F.lit(1)).alias("copies"))
            .drop(*ids))


def history(obs: DataFrame, key: str = "category") -> DataFrame:
    """The analysis history: distinct rows with a readable date, a price and a leaf category."""
    return history_columns(distinct_rows(obs), key)


def price_history(obs: DataFrame, key: str = "category", also: tuple[str, ...] = ()) -> DataFrame:
    """Category, date and price of every row of the history, and the columns `also` names.

    Rows are told apart by their fingerprint, so the long names and texts of the other columns
    are neither shuffled nor held in memory. Statistics on prices start here.
    """
    ids = dict(zip(("_id_1", "_id_2"), fingerprint()))
    rows = history_columns(obs.withColumns(ids), key).select(*ids, key, "date", "price", *also)
    return rows.repartition(task_count(obs.sparkSession), *ids).distinct().drop(*ids)


def history_columns(rows: DataFrame, key: str = "category") -> DataFrame:
    """Rows with a readable date, a price and a leaf category; the date parsed, the category added."""
    return (rows
            .withColumn("date", parse_day_first("date"))
            .withColumn(key, leaf_category("category_name"))
            .filter(F.col("date").isNotNull() & F.col("price").isNotNull() & F.col(key).isNotNull()))


def with_calendar(obs: DataFrame, key: str = "category") -> DataFrame:
    """Every readable, categorised row with its ISO week Monday and label (no dedup)."""
    return (obs
            .select("product_id", parse_day_first("date").alias("date"),
                    leaf_category("category_name").alias(key), "price")
            .filter(F.col("date").isNotNull() & F.col(key).isNotNull())
            .select("product_id", "date", key,
                    week_start("date").alias("week_start"),
                    iso_week_label("date").alias("year_week"), "price"))


def split_unreadable_dates(rows: DataFrame, column: str = "date") -> tuple[DataFrame, DataFrame]:
    """Split rows into (readable with the date parsed, unreadable kept unchanged)."""
    parsed = parse_day_first(column)
    good = rows.filter(parsed.isNotNull()).withColumn(column, parsed)
    bad = rows.filter(parsed.isNull())
    return good, bad


def dedup_observations(obs: DataFrame) -> DataFrame:
    """One row per incremental key, taken from the earliest-landed copy.

    Instead of a window over the key (which would sort every copy of a hot
    key in one task), this is a plain aggregate: `min_by` over the landing
    time is partially aggregated on the map side, so the shuffle carries at
    most one candidate per key and partition however often a row recurs.
    """
    rows = obs.withColumn("date", parse_day_first("date")).filter(F.col("date").isNotNull())
    rest = ["source_file", "name", "promo", "monimi_meiosi", "unit", "supplier_code"]
    # Among copies landed at the same earliest time, the smallest remaining values win,
    # so the result never depends on partitioning.
    picked = F.min_by(F.struct(*rest), F.struct("landed_at", *rest)).alias("_row")
    return (rows.groupBy(*DEDUP_KEY)
            .agg(F.min("landed_at").alias("landed_at"), picked)
            .select(*DEDUP_KEY, "landed_at", *[F.col(f"_row.{c}").alias(c) for c in rest]))


def dedup_history(obs: DataFrame, key: str = "category") -> DataFrame:
    """Incremental-path rows: deduplicated on the incremental key, with price and category."""
    rows = obs.select(*DEDUP_KEY).withColumn("date", parse_day_first("date"))
    return dedup_parsed(rows.filter(F.col("date").isNotNull()), key)


def dedup_parsed(rows: DataFrame, key: str = "category") -> DataFrame:
    """Distinct incremental keys of rows whose date is already parsed, with price and category."""
    return (rows.select(*DEDUP_KEY)
            .filter(F.col("price").isNotNull())
            .distinct()
            .withColumn(key, leaf_category("category_name"))
            .filter(F.col(key).isNotNull()))


def file_weeks(obs: DataFrame) -> DataFrame:
    """Rows and latest date per snapshot file and ISO week, written once as a small table.

    Which file is newest, how fresh it is and which week it is about can all be read from it,
    so only its columns are scanned for these questions, and only once. The week is null for
    rows with unreadable dates; `snapshot_date` comes from the file's name.
    """
    return materialize(
        obs.select("source_file", parse_day_first("date").alias("_d"))
        .groupBy("source_file", week_start("_d").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("_d").alias("last_date"))
        .withColumn("snapshot_date", snapshot_date("source_file")), obs.sparkSession, "file-weeks")


def newest_file_weeks(obs: DataFrame) -> DataFrame:
    """The rows of `file_weeks` about the newest snapshot, judged by the date in the file name."""
    weeks = file_weeks(obs)
    return weeks.filter(F.col("snapshot_date") == weeks.agg(F.max("snapshot_date").alias("d")).scalar())


def rows_of_files(obs: DataFrame, weeks: DataFrame) -> DataFrame:
    """The observations of the files in a `file_weeks` table, with their snapshot date."""
    return obs.join(weeks.select("source_file", "snapshot_date").distinct(), "source_file").select(*obs.columns, "snapshot_date")


def latest_snapshot(obs: DataFrame) -> DataFrame:
    """Rows of the newest snapshot file, judged by the date in its name, not by name order."""
    return rows_of_files(obs, newest_file_weeks(obs))
