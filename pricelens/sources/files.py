"""Readers and writers for raw landed files: feed and basket JSON documents, CSV snapshots.

Feed values are read as text where their JSON type varies (a category list
that may be a bare id, prices that may be quoted numbers) and cast later,
because a quoted number read as a double silently becomes null. The
document's own file name and modification time identify it.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.session import materialize
from pricelens.sources.tables import (
    DASHBOARD,
    FEED_PRODUCTS,
    FEEDS,
    OBSERVATION_COLUMNS,
    OBSERVATIONS,
)

# Product entries as they appear inside a feed document (category kept as raw JSON text).
PRODUCT_ENTRY = T.StructType([f for f in FEED_PRODUCTS.fields if f.name not in ("feed_id", "position")])

_DICTIONARIES = [f for f in FEEDS.fields if f.name in ("merchants", "suppliers", "categories")]


def _feed_document(arrays: list[T.StructField]) -> T.StructType:
    """A landed price-feed document: arrays under context.MAPP_PRODUCTS.result."""
    result = T.StructType([T.StructField("result", T.StructType(arrays))])
    return T.StructType([T.StructField("context", T.StructType([T.StructField("MAPP_PRODUCTS", result)]))])


FEED_DOCUMENT = _feed_document([T.StructField("products", T.ArrayType(PRODUCT_ENTRY)), *_DICTIONARIES])

# A landed fresh-basket document: validity period and retailer -> items with free keys.
BASKET_DOCUMENT = T.StructType([
    T.StructField("from", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("retailers", T.MapType(T.StringType(), T.StructType([
        T.StructField("basket", T.ArrayType(T.MapType(T.StringType(), T.StringType())))]))),
])


def document_id() -> F.Column:
    """A stable id for a landed document: a hash of its full path."""
    return F.xxhash64(F.col("_metadata.file_path"))


def _read_feed_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("multiLine", True).json(path)
            .select(document_id().alias("feed_id"),
                    F.col("_metadata.file_modification_time").alias("fetched_at"),
                    F.col("_metadata.file_name").alias("source_file"),
                    F.col("_metadata.file_path").alias("file_path"),
                    F.col("context.MAPP_PRODUCTS.result").alias("r")))


def _headers(docs: DataFrame) -> DataFrame:
    return docs.select("feed_id", "fetched_at", "source_file", "r.merchants", "r.suppliers", "r.categories", "file_path")


def read_price_feed(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Landed feed documents as (headers, product entries) in the shapes of `feeds` and `feed_products`.

    The headers also have `file_path`, where each document landed.
    """
    docs = _read_feed_documents(spark, path, FEED_DOCUMENT)
    products = (docs.select("feed_id", F.posexplode("r.products").alias("position", "p"))
                .select("feed_id", F.col("position").cast("int").alias("position"), "p.*"))
    return _headers(docs), products.select(*FEED_PRODUCTS.fieldNames())


def read_feed_headers(spark: SparkSession, path: str) -> DataFrame:
    """The headers of landed feed documents; product entries are passed over unread."""
    return _headers(_read_feed_documents(spark, path, _feed_document(_DICTIONARIES)))


def read_basket_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed basket documents in the shape of the `baskets` table."""
    return (spark.read.schema(BASKET_DOCUMENT).option("multiLine", True).json(path)
            .select(document_id().alias("basket_id"),
                    F.col("_metadata.file_modification_time").alias("fetched_at"),
                    "from", "to", "retailers"))


# Without these a row says nothing about a price.
KEY_COLUMNS = ("product_id", "date", "merchant", "price")


def _first_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The column names of each file from its lines in order; a quoted name may hold line breaks."""
    path, header, found = None, None, []

    def close() -> None:
        if header:
            found.append({"file_path": path, "names": next(csv.reader(io.StringIO(header.lstrip("\ufeff"))))})

    for b in batches:
        codes = b["file_path"].dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        for i, end in zip(starts, [*starts[1:], len(b)]):
            if b["file_path"][i].as_py() != path:
                close()
                path, header = b["file_path"][i].as_py(), ""
            while i < end and (not header or header.count('"') % 2):
                header += b["value"][i].as_py() + "\n"
                i += 1
    close()
    yield pa.RecordBatch.from_pylist(found, pa.schema([("file_path", pa.string()), ("names", pa.list_(pa.string()))]))


def csv_headers(spark: SparkSession, pattern: str | list[str]) -> DataFrame | None:
    """file_path and names: the first record of every CSV file matching `pattern` (a glob or paths).

    Tasks read the headers of their own files; Spark's driver opens none. Empty files have no
    header. None if no file matches.
    """
    try:
        lines = spark.read.option("ignoreCorruptFiles", True).text(pattern)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    starts = lines.select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("at")).where("at = 0")
    return materialize(starts.select("value", "file_path").mapInArrow(_first_records, "file_path string, names array<string>"), spark, "csv-headers")


def read_csv_records(spark: SparkSession, pattern: str | list[str], headers: DataFrame) -> DataFrame:
    """The records of CSV files after their headers: `values` in the order of their file's columns.

    `headers` has one row per file_path; its other columns are added to the file's records, and
    the column `file` tells where they come from. All values are text; an empty field, quoted or
    not, is null. All files are read at once, whatever their columns are.
    """
    width = headers.agg(F.max(F.size("names")).alias("n")).first()["n"] or 1
    places = [f"c{i}" for i in range(width)]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in places))
            .option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreCorruptFiles", True).csv(pattern))
    # In a file whose lines end in two characters, a line break inside a value can hide the first.
    value = lambda c: F.nullif(F.rtrim(c, F.lit("\r")), F.lit(""))
    return (rows.select(F.array(*map(value, places)).alias("values"), file_metadata().alias("file"))
            .join(headers.withColumnRenamed("file_path", "of"), F.col("file.path") == F.col("of")).drop("of"))


def file_metadata() -> F.Column:
    """Path, name and landing time of the file that a row comes from."""
    return F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("name"),
                    F.col("_metadata.file_modification_time").alias("landed_at"))


def _typed(text: F.Column, kind: T.DataType) -> F.Column:
    """A CSV value as `kind`, null if it isn't one; whole numbers may be written with decimals."""
    return text.try_cast("decimal(38, 6)").try_cast(kind) if isinstance(kind, T.LongType) else text.try_cast(kind)


def read_snapshots(spark: SparkSession, pattern: str | list[str], columns: list[str] | None = None,
                   required: tuple[str, ...] = KEY_COLUMNS, with_path: bool = False) -> DataFrame:
    """Every snapshot CSV matching `pattern` (a glob or a list of paths), columns matched by name.

    A snapshot's column order can differ (a column set conditionally moves to the end), so each
    file's own header tells where its columns stand. A column that a file lacks is
    null in its rows and others than a snapshot's are ignored; a file without one of the
    `required` columns stops the read, and the error names it. Unreadable files are skipped; no
    files give an empty table. Each row carries its file name and landing time, and `with_path`
    adds the file's path as `file_path`.
    """
    wanted = columns or OBSERVATION_COLUMNS
    kinds = [*OBSERVATIONS.fields, *([T.StructField("file_path", T.StringType())] if with_path else [])]
    headers = csv_headers(spark, pattern)
    if headers is None:
        return spark.createDataFrame([], T.StructType(kinds))
    needed = [c for c in required if c in wanted]
    lacking = headers.select("file_path", F.array_except(F.lit(needed), "names").alias("missing")).where("size(missing) > 0") if needed else None
    bad = lacking.orderBy("file_path").limit(20).collect() if needed else []
    if bad:
        raise ValueError("; ".join(f"no column {', '.join(r.missing)} in {r.file_path}" for r in bad))
    place = F.array(*[F.array_position("names", c) - 1 for c in wanted])
    rows = read_csv_records(spark, pattern, headers.withColumn("place", place))
    value = {"source_file": F.col("file.name"), "landed_at": F.col("file.landed_at"), "file_path": F.col("file.path"),
             **{c: F.get("values", F.get("place", F.lit(i)).cast("int")) for i, c in enumerate(wanted)}}
    return rows.select(*[_typed(value.get(f.name, F.lit(None).cast("string")), f.dataType).alias(f.name) for f in kinds])


def read_basket_csv(spark: SparkSession, pattern: str | list[str]) -> DataFrame:
    """Items of archived basket CSV files: one row per record, its columns as the map `item`.

    The columns are free and differ between files; empty fields are left out, and of columns with
    one name the first counts.
    """
    headers = csv_headers(spark, pattern)
    if headers is None:
        return spark.createDataFrame([], "item map<string, string>")
    entries = F.transform("names", lambda name, i: F.struct(name.alias("key"), F.get("values", i).alias("value"), i.alias("i")))
    kept = F.filter(entries, lambda e: e["value"].isNotNull() & (F.array_position("names", e["key"]) == e["i"] + 1))
    return read_csv_records(spark, pattern, headers).select(
        F.map_from_entries(F.transform(kept, lambda e: F.struct(e["key"], e["value"]))).alias("item"))


def read_history(spark: SparkSession, path: str, columns: list[str] | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """A merged history, typed and pruned to `columns` at the scan."""
    schema = T.StructType([T.StructField(f.name, T.DateType() if f.name == "date" else f.dataType)
                           for f in OBSERVATIONS.fields if f.name not in ("source_file", "landed_at")])
    reader = spark.read.schema(schema)
    df = reader.option("header", True).option("escape", '"').csv(path) if fmt == "csv" else reader.parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def read_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Stored dashboard JSON documents in the shape of `dashboard_docs`."""
    return (spark.read.schema(DASHBOARD).json(path)
            .select(document_id().alias("doc_id"),
                    F.col("_metadata.file_modification_time").alias("written_at"), "*"))


def write_snapshot(rows: DataFrame, path: str, snapshot_date, fmt: str = "csv") -> None:
    """One day's snapshot rows; a rerun for the same day replaces only that day."""
    dated = rows.withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
    (dated.hint("rebalance").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("escape", '"')
     .partitionBy("snapshot_date").format(fmt).save(path))
