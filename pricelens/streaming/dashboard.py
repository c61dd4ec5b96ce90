"""The dashboard document rebuilt after every streamed batch of snapshot files.

The stream maintains the weekly medians (see `streaming.weekly`); after a
batch publishes its weeks, the document is rebuilt from the published series
(its trend fitted on monthly levels of the weekly medians, as on the
incremental path) and written as a new version folder, `doc/v=<batch>`.
Readers take the highest complete version, so they never see a partial
document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.plans.dashboard import document, series_context
from pricelens.sources.sinks import write_dashboard
from pricelens.sources.tables import DASHBOARD
from pricelens.streaming.common import path_exists, read_state
from pricelens.streaming.weekly import ROW_STATE, published_series, run_weekly_medians


def rebuild_document(spark: SparkSession, state_dir: str, epoch: int) -> str:
    """Rebuild and write the document from the current published series; returns its folder."""
    series = published_series(spark, state_dir)
    last = read_state(spark, f"{state_dir}/rows", ROW_STATE).agg(F.max("date").alias("last_data_date"))
    doc = document(series_context(spark, series), last, trend_source="weekly")
    out = f"{state_dir}/doc/v={epoch:012d}"
    write_dashboard(doc, out)
    return out


def current_document(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest completely written document."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{state_dir}/doc")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())
    done = [n for n in names if path_exists(spark, f"{state_dir}/doc/{n}/_SUCCESS")]
    return spark.read.schema(DASHBOARD).json(f"{state_dir}/doc/{done[-1]}")


def run_dashboard_refresh(spark: SparkSession, source: str, state_dir: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the landed snapshot files, rebuilding the document after each batch."""
    run_weekly_medians(spark, source, state_dir, fmt, max_files_per_trigger,
                       after_batch=lambda s, d, e: rebuild_document(s, d, e))
    return current_document(spark, state_dir)
