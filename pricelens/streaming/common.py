"""Shared pieces of the streaming jobs: running a micro-batch query and state tables.

Every streaming job here is a file-source stream with a `foreachBatch` body
that merges the batch into state tables under a folder the caller names.
The bodies are idempotent (a replayed batch adds nothing), so together with
the query checkpoint a restart after a failure neither loses nor double
counts rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelens.sources.files import read_snapshots
from pricelens.sources.tables import OBSERVATIONS

# The binary-file source's fixed columns.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_state(spark: SparkSession, path: str, schema) -> DataFrame:
    """A state table, or an empty one with `schema` before the first write."""
    if path_exists(spark, f"{path}/_SUCCESS") or path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition equal on every column, null matching null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def only_new(rows: DataFrame, seen: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of `rows` whose `cols` do not occur in `seen` (null equals null)."""
    s = seen.select(*cols)
    return rows.join(s, null_safe_match(rows, s, cols), "left_anti")


def start_batches(stream: DataFrame, body: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a micro-batch query running `body` per batch, with its progress checkpointed."""
    writer = (stream.writeStream.foreachBatch(body)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_available(stream: DataFrame, body: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches and wait until done."""
    query = start_batches(stream, body, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def file_stream(spark: SparkSession, source: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files landing in `source`, oldest first, read with a declared schema.

    CSV snapshots are read with a header and doubled-quote escaping.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
    return reader.load(source)



def landed_file_stream(spark: SparkSession, source: str, glob: str = "*.csv",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the paths of files landing in `source`, oldest first.

    Only names are streamed (the binary-file source reads contents only when
    asked for them), so a batch body can read its files with a reader of its
    own, for example CSV files whose column order differs between files.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source).select("path")


def batch_paths(batch: DataFrame) -> list[str]:
    """The file paths of one micro-batch of a `landed_file_stream` (bounded by the trigger size)."""
    return [r.path for r in batch.select("path").collect()]


def snapshot_stream(spark: SparkSession, source: str, fmt: str, max_files_per_trigger: int | None) -> DataFrame:
    """Snapshot rows (Parquet) or the paths of landed snapshot CSV files, as a stream."""
    if fmt == "csv":
        return landed_file_stream(spark, source, "*.csv", max_files_per_trigger)
    return file_stream(spark, source, OBSERVATIONS, fmt, max_files_per_trigger)


def snapshot_rows(spark: SparkSession, batch: DataFrame, fmt: str) -> DataFrame:
    """The observation rows of one batch: the batch itself, or its CSV files read by column name."""
    if fmt != "csv":
        return batch
    paths = batch_paths(batch)
    return read_snapshots(spark, paths) if paths else spark.createDataFrame([], OBSERVATIONS)
