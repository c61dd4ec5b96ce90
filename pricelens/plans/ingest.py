"""Ingest and consolidation jobs: feed documents, baskets and the snapshot history.

A job named `run_...` writes its outputs under the folder it is given. The plain name does the
same in a new folder below the cluster's shared one, and returns the rows read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import parse_day_first, utc_date
from pricelens.operators import feed as FD
from pricelens.operators import history as H
from pricelens.session import materialize, new_work_dir
from pricelens.sources.sinks import read_basket_periods, write_basket_periods, write_by_fetch_date, write_sorted
from pricelens.sources.tables import (
    OBSERVATION_COLUMNS,
    read_baskets,
    read_feed_products,
    read_feeds,
    read_observations,
)


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows from the landed feed documents, names resolved per document."""
    return run_normalize_feed(spark, data_dir, new_work_dir(spark, "feed-rows")).drop("fetch_date")


def run_normalize_feed(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Normalise every landed feed and write the rows per fetch date (UTC)."""
    feeds = read_feeds(spark, data_dir)
    return _store_feed_rows(feeds, FD.normalize_feed(feeds, read_feed_products(spark, data_dir)), output_dir)


def _store_feed_rows(feeds: DataFrame, rows: DataFrame, output_dir: str) -> DataFrame:
    """Write normalised rows by the day their document was fetched and read them back."""
    dated = rows.join(feeds.select("feed_id", utc_date("fetched_at").alias("fetch_date")), "feed_id", "left")
    write_by_fetch_date(dated, output_dir)
    return rows.sparkSession.read.schema(dated.schema).parquet(output_dir).select(*dated.columns)


def category_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.category_nodes(read_feeds(spark, data_dir))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.category_paths(read_feeds(spark, data_dir))


def merchant_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.merchant_dictionary(read_feeds(spark, data_dir))


def supplier_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.supplier_dictionary(read_feeds(spark, data_dir))


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.category_lookup(read_feed_products(spark, data_dir), read_feeds(spark, data_dir))


def ingest_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket items of the latest fetch of every validity period."""
    return run_ingest_baskets(spark, data_dir, new_work_dir(spark, "basket-periods"))


def run_ingest_baskets(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write one output per validity period; a later fetch of a period replaces it, even an empty one."""
    baskets = read_baskets(spark, data_dir)
    items = FD.ingest_baskets(baskets)
    periods = baskets.select(parse_day_first("from").alias("from"), parse_day_first("to").alias("to"))
    write_basket_periods(items, output_dir, periods)
    return read_basket_periods(spark, output_dir, items.schema)


def consolidate_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every basket item ever fetched, once."""
    return run_consolidate_baskets(spark, data_dir, new_work_dir(spark, "basket-history"))


def run_consolidate_baskets(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the basket history by validity start."""
    write_sorted(FD.consolidate_baskets(read_baskets(spark, data_dir)), output_dir, "from")
    return spark.read.parquet(output_dir)


def merge_basket_files(archived: DataFrame, documents: DataFrame, output_dir: str) -> DataFrame:
    """Merge archived basket items with fetched documents and write the history by validity start.

    The inputs come from `read_basket_csv` and `read_basket_feed`.
    """
    write_sorted(FD.merge_baskets(archived, documents), output_dir, "from")
    return archived.sparkSession.read.parquet(output_dir)


def consolidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated, typed observation history (rows with unreadable dates set aside)."""
    output_dir = new_work_dir(spark, "history")
    run_consolidate_history(spark, data_dir, output_dir)
    return spark.read.parquet(f"{output_dir}/history")


def run_consolidate_history(spark: SparkSession, data_dir: str, output_dir: str) -> dict:
    """Write the history in date order and the quarantine; report what was removed.

    The history is shuffled once, for its order and to find copies. Rows are counted as they are written.
    """
    obs = read_observations(spark, data_dir)
    day = parse_day_first("date")
    counted = [F.coalesce(F.sum("copies"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")]
    good, bad = Observation(), Observation()
    history = H.distinct_in_order(obs.where(day.isNotNull()), day=day).observe(good, *counted)
    write_sorted(history.withColumn("date", F.col("day")).select(*OBSERVATION_COLUMNS), f"{output_dir}/history", "date", in_order=True)
    quarantine = obs.where(day.isNull()).groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).observe(bad, *counted)
    quarantine.select(*OBSERVATION_COLUMNS).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    n_rows, n_history, n_quarantined = good.get["n_rows"] + bad.get["n_rows"], good.get["n_distinct"], bad.get["n_distinct"]
    return {"n_rows": n_rows, "n_history": n_history, "n_quarantined": n_quarantined,
            "n_duplicates_removed": n_rows - n_history - n_quarantined}


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest snapshot file by the date in its name."""
    return H.latest_snapshot(read_observations(spark, data_dir))


def update_price_archive(snapshots: DataFrame, feeds: DataFrame, products: DataFrame, output_dir: str) -> DataFrame:
    """The daily ingest: merge newly landed feed documents with the archived snapshots.

    `snapshots` comes from `read_snapshots`, `feeds` and `products` from `read_price_feed`.
    Under `output_dir` each document's rows are stored as the snapshot of its fetch day
    (snapshots), all distinct rows form the history in date order (history), and rows whose
    date can't be read are set aside with the date as it was written (quarantine). Both
    sources take one form first: empty text is null, dates are dates, category codes a list.
    """
    spark = snapshots.sparkSession
    dated = products.withColumn("date_text", F.get_json_object("extra_fields", "$.date"))
    fetched = _store_feed_rows(feeds, FD.normalize_feed(feeds, dated, ["date_text"]), f"{output_dir}/snapshots")
    archived = snapshots.withColumn("category_codes", FD.parse_category_codes("category_codes"))
    rows = (archived.select(*OBSERVATION_COLUMNS)
            .unionByName(fetched.withColumn("date", F.col("date_text")).select(*OBSERVATION_COLUMNS)))
    texts = [c for c, kind in rows.dtypes if kind == "string"]
    rows = materialize(rows.withColumns({c: F.nullif(c, F.lit("")) for c in texts}), spark, "archive-rows")
    good, bad = H.split_unreadable_dates(rows)
    write_sorted(good.distinct(), f"{output_dir}/history", "date")
    bad.distinct().write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/history")
