"""Price-feed documents normalised continuously as they land.

Headers (`feeds`) and product entries (`feed_products`) land separately, and
a document's products may arrive before its header. Both sources are read
as one union stream, so a single batch body sees them in order and no
product can miss a header that lands in a concurrent batch.

State under `state_dir`:

    headers/                    every header seen, once each (one row per document)
    products/feed_id=<id>/      every product entry seen, once each, by document
    rows/fetch_date=<d>/        normalised observation rows, appended per fetch date (UTC)
    checkpoint/                 the stream's progress

A batch stores its new headers and products, then normalises every stored
product whose document has a header and whose document was touched by the
batch, emitting only rows not emitted before. A product waiting for its
header is thus emitted by the batch that brings the header. A batch reads
only the product folders of the documents it touches and the row folders of
their fetch dates; both lists are bounded by the documents in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import utc_date
from pricelens.operators.feed import normalize_feed
from pricelens.sources.tables import FEED_PRODUCTS, FEEDS
from pricelens.streaming.common import file_stream, only_new, read_state, run_available

ROW_KEY = ["feed_id", "position", "price_index"]

# One wide record per landed header or product entry, tagged by kind.
_UNION = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("feed_id", T.LongType())]
    + [T.StructField(f"h_{f.name}", f.dataType) for f in FEEDS.fields if f.name != "feed_id"]
    + [T.StructField(f"p_{f.name}", f.dataType) for f in FEED_PRODUCTS.fields if f.name != "feed_id"])


def _tagged(stream: DataFrame, kind: str, schema: T.StructType, prefix: str) -> DataFrame:
    cols = []
    for f in _UNION.fields:
        if f.name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif f.name == "feed_id":
            cols.append(F.col("feed_id"))
        elif f.name.startswith(prefix):
            cols.append(F.col(f.name[len(prefix):]).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return stream.select(*cols)


def _untag(batch: DataFrame, kind: str, schema: T.StructType, prefix: str) -> DataFrame:
    return (batch.filter(F.col("kind") == kind)
            .select(*[F.col("feed_id") if f.name == "feed_id" else F.col(prefix + f.name).alias(f.name)
                      for f in schema.fields]))


ROWS = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("price_index", T.IntegerType()), T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("unit", T.StringType()), T.StructField("category_name", T.StringType()),
    T.StructField("category_codes", T.ArrayType(T.LongType())), T.StructField("monimi_meiosi", T.StringType()),
    T.StructField("promo", T.StringType()), T.StructField("supplier_name", T.StringType()),
    T.StructField("supplier_code", T.LongType()), T.StructField("merchant", T.StringType()),
    T.StructField("merchant_uuid", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("fetch_date", T.DateType()),
])


def merge_batch(spark: SparkSession, batch: DataFrame, state_dir: str) -> None:
    headers = _untag(batch, "header", FEEDS, "h_")
    products = _untag(batch, "product", FEED_PRODUCTS, "p_")
    ids = [r.feed_id for r in batch.select("feed_id").distinct().collect()]
    if not ids:
        return
    stored_h = read_state(spark, f"{state_dir}/headers", FEEDS)
    stored_p = read_state(spark, f"{state_dir}/products", FEED_PRODUCTS).filter(F.col("feed_id").isin(ids))
    only_new(headers.dropDuplicates(["feed_id"]), stored_h, ["feed_id"]).write.mode("append").parquet(
        f"{state_dir}/headers")
    (only_new(products.dropDuplicates(["feed_id", "position"]), stored_p, ["feed_id", "position"])
     .repartition("feed_id").write.mode("append").partitionBy("feed_id").parquet(f"{state_dir}/products"))
    feeds = read_state(spark, f"{state_dir}/headers", FEEDS).filter(F.col("feed_id").isin(ids))
    prods = read_state(spark, f"{state_dir}/products", FEED_PRODUCTS).filter(F.col("feed_id").isin(ids))
    dated = feeds.select("feed_id", utc_date("fetched_at").alias("fetch_date"))
    days = [r.fetch_date for r in dated.select("fetch_date").distinct().collect()]
    rows = normalize_feed(feeds, prods).join(dated, "feed_id")
    emitted = (read_state(spark, f"{state_dir}/rows", ROWS)
               .filter(F.col("fetch_date").isin(days) & F.col("feed_id").isin(ids)))
    (only_new(rows, emitted, ROW_KEY).select(*ROWS.fieldNames())
     .write.mode("append").partitionBy("fetch_date").parquet(f"{state_dir}/rows"))


def run_feed_ingest(spark: SparkSession, feeds_source: str, products_source: str, state_dir: str,
                    max_files_per_trigger: int | None = 1) -> DataFrame:
    """Normalise every feed document landed so far; return all emitted observation rows."""
    h = _tagged(file_stream(spark, feeds_source, FEEDS, "parquet", max_files_per_trigger), "header", FEEDS, "h_")
    p = _tagged(file_stream(spark, products_source, FEED_PRODUCTS, "parquet", max_files_per_trigger),
                "product", FEED_PRODUCTS, "p_")
    run_available(h.unionByName(p), lambda b, e: merge_batch(spark, b, state_dir), f"{state_dir}/checkpoint")
    return read_state(spark, f"{state_dir}/rows", ROWS).drop("fetch_date")
