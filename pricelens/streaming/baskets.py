"""Fresh-basket documents flattened as they are fetched; a refetch replaces its period.

State under `state_dir`:

    current/     per validity period, the latest fetch seen (basket_id, fetched_at)
    items/from=<d>/to=<d>/  flattened items, one folder per period
    checkpoint/  the stream's progress

A batch takes, per period, its latest fetch, keeps it only if it is newer
than the stored one, rewrites that period's folder and records it as
current. The published items are those of current fetches, so a period whose
latest fetch is empty shows no stale items, and a replayed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import parse_day_first
from pricelens.operators.feed import explode_basket
from pricelens.sources.sinks import write_basket_periods, write_partitions
from pricelens.sources.tables import BASKETS
from pricelens.streaming.common import file_stream, read_state, run_available

CURRENT = T.StructType([
    T.StructField("basket_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("period", T.StringType()),
])
ITEMS = T.StructType([
    T.StructField("basket_id", T.LongType()), T.StructField("retailer", T.StringType()),
    T.StructField("item_no", T.IntegerType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("from", T.DateType()), T.StructField("to", T.DateType()),
])


def _period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", F.concat_ws("/", F.coalesce(parse_day_first("from").cast("string"), F.lit("-")),
                                               F.coalesce(parse_day_first("to").cast("string"), F.lit("-"))))


def merge_batch(spark: SparkSession, batch: DataFrame, state_dir: str) -> None:
    docs = _period(batch)
    latest = (docs.groupBy("period")
              .agg(F.max_by(F.struct("basket_id", "fetched_at"), F.struct("fetched_at", "basket_id")).alias("b"))
              .select("b.basket_id", "b.fetched_at", "period"))
    stored = read_state(spark, f"{state_dir}/current", CURRENT)
    newer = (latest.join(stored.select("period", F.col("fetched_at").alias("_st"),
                                       F.col("basket_id").alias("_sid")), "period", "left")
             .filter(F.col("_st").isNull()
                     | (F.struct("fetched_at", "basket_id") > F.struct(F.col("_st"), F.col("_sid"))))
             .select("basket_id", "fetched_at", "period"))
    winners = docs.join(newer.select("basket_id"), "basket_id", "left_semi")
    write_basket_periods(explode_basket(winners).select(*ITEMS.fieldNames()), f"{state_dir}/items")
    write_partitions(newer, f"{state_dir}/current", ["period"])


def published_items(spark: SparkSession, state_dir: str) -> DataFrame:
    items = read_state(spark, f"{state_dir}/items", ITEMS)
    current = read_state(spark, f"{state_dir}/current", CURRENT)
    return (items.join(current.select("basket_id"), "basket_id", "left_semi")
            .select("basket_id", "retailer", "from", "to", "item_no", "fields"))


def run_basket_ingest(spark: SparkSession, source: str, state_dir: str,
                      max_files_per_trigger: int | None = 1) -> DataFrame:
    """Flatten every basket document fetched so far; return the items of current fetches."""
    stream = file_stream(spark, source, BASKETS, "parquet", max_files_per_trigger)
    run_available(stream, lambda b, e: merge_batch(spark, b, state_dir), f"{state_dir}/checkpoint")
    return published_items(spark, state_dir)
