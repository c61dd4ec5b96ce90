"""Writers for observation rows, basket periods, histories and dashboard documents.

Partitioned sinks use dynamic partition overwrite: a rerun replaces only the
partitions (fetch dates, validity periods) it writes and leaves the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in `df`, keeping every other partition.

    Rows are gathered by partition; Spark divides a large one among tasks.
    """
    (df.hint("rebalance", *partition_cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .format(fmt)
     .save(path))


def write_by_fetch_date(rows: DataFrame, path: str) -> None:
    """Observation rows per fetch date (a `fetch_date` column); a rerun replaces that date."""
    write_partitions(rows, path, ["fetch_date"])


def write_basket_periods(items: DataFrame, path: str, periods: DataFrame | None = None) -> None:
    """One output per validity period (`from`, `to`); a later fetch replaces that period.

    `periods` names the periods fetched. Each gets one row without an item, so that a fetch
    that came back empty replaces the earlier items too; `read_basket_periods` leaves it out.
    """
    if periods is not None:
        items = items.unionByName(periods.select("from", "to").distinct(), allowMissingColumns=True)
    write_partitions(items, path, ["from", "to"])


def read_basket_periods(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The items of all periods written under `path`."""
    return spark.read.schema(schema).parquet(path).filter(F.col("item_no").isNotNull()).select(*schema.fieldNames())


def write_sorted(df: DataFrame, path: str, sort_col: str, fmt: str = "parquet", in_order: bool = False) -> None:
    """A history in ascending `sort_col` order: range-partitioned files, each sorted.

    Reading the files in name order yields the global order without a
    single-task sort. Rows that tie are ordered by their hash, so one date
    with very many rows is spread over several files. Rows that lie `in_order` are only written.
    """
    others = [c for c, kind in df.dtypes if c != sort_col and not kind.startswith("map")]
    rows = df if in_order else df.orderBy(F.asc_nulls_last(sort_col), *([F.xxhash64(*others)] if others else []))
    (rows.write.mode("overwrite").format(fmt).option("header", True).option("escape", '"').save(path))


def write_dashboard(doc: DataFrame, path: str) -> None:
    """The one-row dashboard document as UTF-8 JSON, nulls written explicitly."""
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
