"""Session settings and the shared working folder for state and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: UTC calendar arithmetic and adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "pricelens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect; used by tests and local runs."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job state.

    It is read from `spark.checkpoint.dir` (or the folder set with
    `setCheckpointDir`). Only a local-mode session without either gets a
    private temporary folder; a cluster session must name one.
    """
    conf = spark.sparkContext.getConf()
    d = (spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
         or spark.sparkContext.getCheckpointDir())
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="pricelens-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/pricelens/{purpose}/{uuid.uuid4().hex}"


# A task that holds its rows in memory then holds a hundredth of the table at most.
LEAST_TASKS = 96


def task_count(spark: SparkSession) -> int:
    """Tasks for a step that keeps rows in memory: the session's shuffle partitions, but not few."""
    return max(LEAST_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and read it back.

    This cuts the lineage of a small table that feeds many outputs (the weekly
    series), so a lost executor recomputes from the written files instead of
    re-running the fact-sized shuffles behind it.
    """
    path = new_work_dir(spark, purpose)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
