"""Price-feed documents of any size: the product entries of one document are read by several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.session import materialize
from pricelens.sources.files import PRODUCT_ENTRY, document_id, read_feed_headers, read_price_feed
from pricelens.sources.tables import FEED_PRODUCTS

# The name that opens every product entry. In a text value its quotes are escaped.
FIRST_NAME = '"barcode"'


def read_large_feed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """What `read_price_feed` returns, with every document cut at the start of its product entries.

    Spark divides a document among tasks by size (`spark.sql.files.maxPartitionBytes`). A task
    knows an entry's place among its own; how many come before is added from a count per part. A
    document whose entries don't all open with their barcode is read whole. `category` stays JSON
    text, but may come without its white space.
    """
    pieces = (spark.read.option("lineSep", FIRST_NAME).text(path)
              .select("value", document_id().alias("feed_id"), F.col("_metadata.file_block_start").alias("part"),
                      F.monotonically_increasing_id().alias("nth")))
    is_entry = F.col("value").rlike(r"^\s*:")
    entry = F.when(is_entry, F.from_json(F.concat(F.lit("{" + FIRST_NAME), "value"), PRODUCT_ENTRY))
    read = materialize(pieces.select("feed_id", "part", "nth", is_entry.alias("is_entry"),
                                     F.col("value").rlike(r"\{\s*$").alias("opens_next"), entry.alias("p")), spark, "feed-entries")
    # Before the first entry and after the last one there is one other piece of text each.
    parts = read.groupBy("feed_id", "part").agg(F.min(F.when(F.col("is_entry"), F.col("nth"))).alias("first"), F.count_if("is_entry").alias("n"),
                                                F.count_if(~F.col("is_entry")).alias("others"), F.count_if(~F.col("opens_next")).alias("ends"))
    document = Window.partitionBy("feed_id")
    earlier = document.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialize(parts.select("feed_id", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                                     ((F.sum("others").over(document) == 1) & (F.sum("ends").over(document) == 1)).alias("regular")),
                        spark, "feed-parts")
    position = (F.col("before") + F.col("nth") - F.col("first")).cast("int")
    products = (read.where("is_entry").join(parts.where("regular"), ["feed_id", "part"])
                .select("feed_id", position.alias("position"), "p.*").select(*FEED_PRODUCTS.fieldNames()))
    irregular = parts.where("not regular").select("feed_id").distinct()
    if not irregular.isEmpty():
        products = products.unionByName(read_price_feed(spark, path)[1].join(irregular, "feed_id", "left_semi"))
    return read_feed_headers(spark, path), products
