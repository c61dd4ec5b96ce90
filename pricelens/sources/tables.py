"""Declared schemas and readers for the landed tables.

Every reader takes the folder that holds the tables as an argument and reads
with a declared schema, so a malformed file fails loudly instead of silently
changing a column's type, and Catalyst can prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Archived snapshot rows: one row per product x merchant price of a daily fetch.
OBSERVATIONS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("category_codes", T.StringType()),
    T.StructField("monimi_meiosi", T.StringType()),
    T.StructField("promo", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("supplier_code", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

# The twelve data columns of a snapshot row, without file metadata.
OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields if f.name not in ("source_file", "landed_at")]

_LEAF = T.StructType([T.StructField("uuid", T.LongType()), T.StructField("name", T.StringType())])
_SUB = T.StructType([
    T.StructField("uuid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sub_sub_categories", T.ArrayType(_LEAF)),
])
_ROOT = T.StructType([
    T.StructField("uuid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sub_categories", T.ArrayType(_SUB)),
])

# Header part of a price-feed document: its own merchant, supplier and category dictionaries.
FEEDS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("merchants", T.ArrayType(T.StructType([
        T.StructField("merchant_uuid", T.LongType()), T.StructField("name", T.StringType())]))),
    T.StructField("suppliers", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]))),
    T.StructField("categories", T.ArrayType(_ROOT)),
])

# Product entries of a price-feed document; prices stay text until cast.
FEED_PRODUCTS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("extra_fields", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("monimi_meiosi", T.StringType()),
    T.StructField("promo", T.StringType()),
    T.StructField("supplier", T.LongType()),
    T.StructField("prices", T.ArrayType(T.StructType([
        T.StructField("merchant_uuid", T.StringType()), T.StructField("price", T.StringType())]))),
])

# Fresh-basket documents: validity period and retailer -> items with free keys.
BASKETS = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("retailers", T.MapType(T.StringType(), T.StructType([
        T.StructField("basket", T.ArrayType(T.MapType(T.StringType(), T.StringType())))]))),
])

_TOP_WOW = T.StructType([T.StructField(n, t) for n, t in [
    ("name", T.StringType()), ("pct_change", T.DoubleType()),
    ("current_median", T.DoubleType()), ("prev_median", T.DoubleType())]])
_TOP_YOY = T.StructType([T.StructField(n, t) for n, t in [
    ("name", T.StringType()), ("pct_change", T.DoubleType()),
    ("current_median", T.DoubleType()), ("last_year_median", T.DoubleType())]])
_TOP_Z = T.StructType([T.StructField(n, t) for n, t in [
    ("name", T.StringType()), ("zscore", T.DoubleType()), ("wow_pct", T.DoubleType()),
    ("current_median", T.DoubleType()), ("prev_median", T.DoubleType())]])
_STATS = T.StructType([T.StructField(n, t) for n, t in [
    ("cagr", T.DoubleType()), ("slope_per_month", T.DoubleType()), ("r_squared", T.DoubleType()),
    ("direction", T.StringType()), ("pct_from_baseline", T.DoubleType()),
    ("pct_typical", T.DoubleType()), ("zscore", T.DoubleType()), ("wow_latest", T.DoubleType())]])

# The dashboard document: calendar arrays, highlights and per-category series and statistics.
DASHBOARD = T.StructType([
    T.StructField("weeks", T.ArrayType(T.StringType())),
    T.StructField("week_start_dates", T.ArrayType(T.StringType())),
    T.StructField("all_weeks", T.ArrayType(T.StringType())),
    T.StructField("all_week_start_dates", T.ArrayType(T.StringType())),
    T.StructField("last_updated", T.StringType()),
    T.StructField("last_data_date", T.StringType()),
    T.StructField("last_week", T.StringType()),
    T.StructField("prev_week", T.StringType()),
    T.StructField("last_year_week", T.StringType()),
    T.StructField("baseline_period", T.StringType()),
    T.StructField("baseline_weeks_count", T.IntegerType()),
    T.StructField("weekly_highlights", T.StructType([
        T.StructField("top5_wow", T.ArrayType(_TOP_WOW)),
        T.StructField("top5_yoy", T.ArrayType(_TOP_YOY)),
        T.StructField("wow_summary", T.StructType([
            T.StructField("increase", T.LongType()), T.StructField("decrease", T.LongType()),
            T.StructField("unchanged", T.LongType())])),
        T.StructField("top5_zscore", T.ArrayType(_TOP_Z)),
    ])),
    T.StructField("categories", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("weekly_median", T.ArrayType(T.DoubleType())),
        T.StructField("pct_from_baseline", T.ArrayType(T.DoubleType())),
        T.StructField("stats", _STATS),
    ]))),
])

# Stored dashboard documents: the document plus its id and write time.
DASHBOARD_DOCS = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("written_at", T.TimestampType())]
    + DASHBOARD.fields
)

SCHEMAS = {
    "observations": OBSERVATIONS,
    "feeds": FEEDS,
    "feed_products": FEED_PRODUCTS,
    "baskets": BASKETS,
    "dashboard_docs": DASHBOARD_DOCS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the landed tables from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feeds")


def read_feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_products")


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "baskets")


def read_dashboard_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_docs")
