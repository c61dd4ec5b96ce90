"""The consolidated history kept current as snapshot files land.

State under `state_dir`:

    history/month=<first day>/  rows never seen before, with the earliest landing time of
                                their copies, by the month of their date
    quarantine/                 distinct rows whose date cannot be read, kept unchanged
    checkpoint/                 the stream's progress

A batch keeps one row per group of rows equal in the twelve data columns
(with the earliest landing time among its copies), drops those already in
the history (null equal to null) and appends the rest, so a row arriving
again later adds nothing and a replayed batch is harmless. The date is part
of a row's identity, so copies share a month: a batch compares its rows
only with the stored months it touches, never with the whole history. Files are
expected in landing order, which makes the first appended copy the
earliest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import parse_day_first
from pricelens.operators.history import fingerprint
from pricelens.session import task_count
from pricelens.sources.tables import OBSERVATION_COLUMNS, OBSERVATIONS
from pricelens.streaming.common import only_new, path_exists, read_state, run_available, snapshot_rows, snapshot_stream

_DATA = {f.name: f for f in OBSERVATIONS.fields}

HISTORY = T.StructType(
    [T.StructField(c, T.DateType() if c == "date" else _DATA[c].dataType) for c in OBSERVATION_COLUMNS]
    + [T.StructField("first_landed_at", T.TimestampType())])

# Rows are told apart by the date's text as it came: 6-1-2025 and 06-01-2025 are two rows.
_STORED = T.StructType(HISTORY.fields + [T.StructField("date_text", T.StringType()), T.StructField("month", T.DateType())])

QUARANTINE = T.StructType(
    [_DATA[c] for c in OBSERVATION_COLUMNS] + [T.StructField("first_landed_at", T.TimestampType())])


def merge_batch(spark: SparkSession, batch: DataFrame, state_dir: str) -> None:
    parsed = parse_day_first("date")
    month = F.trunc(parsed, "month")
    months = [r.month for r in batch.select(month.alias("month")).where("month is not null").distinct().collect()]
    # Rows are told apart by their fingerprints: of the stored rows only these are shuffled.
    ids = dict(zip(("_id_1", "_id_2"), fingerprint()))
    good, tasks = batch.filter(parsed.isNotNull()).withColumns(ids), task_count(spark)
    if path_exists(spark, f"{state_dir}/history"):
        stored = read_state(spark, f"{state_dir}/history", _STORED).filter(F.col("month").isin(months)).withColumn("date", F.col("date_text"))
        good = good.join(stored.select(*[c.alias(name) for name, c in ids.items()]).repartition(tasks, *ids).hint("merge"), [*ids], "left_anti")
    else:
        good = good.repartition(tasks, *ids)
    new_good = (good.withColumns({"date_text": F.col("date"), "date": parsed, "month": month}).groupBy(*ids)
                .agg(F.min("landed_at").alias("first_landed_at"), *[F.first(c).alias(c) for c in _STORED.fieldNames() if c != "first_landed_at"]))
    (new_good.select(*_STORED.fieldNames()).hint("rebalance", "month")
     .write.mode("append").partitionBy("month").parquet(f"{state_dir}/history"))
    bad = batch.filter(parsed.isNull()).groupBy(*OBSERVATION_COLUMNS).agg(F.min("landed_at").alias("first_landed_at"))
    new_bad = only_new(bad, read_state(spark, f"{state_dir}/quarantine", QUARANTINE), OBSERVATION_COLUMNS)
    new_bad.select(*QUARANTINE.fieldNames()).write.mode("append").parquet(f"{state_dir}/quarantine")


def run_history_dedup(spark: SparkSession, source: str, state_dir: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = 1) -> DataFrame:
    """Append every landed snapshot row never seen before; return the history so far."""
    stream = snapshot_stream(spark, source, fmt, max_files_per_trigger)
    run_available(stream, lambda b, e: merge_batch(spark, snapshot_rows(spark, b, fmt), state_dir),
                  f"{state_dir}/checkpoint")
    return history_so_far(spark, state_dir)


def history_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every row appended so far, in the columns of the consolidated history."""
    return read_state(spark, f"{state_dir}/history", _STORED).select(*HISTORY.fieldNames())


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_state(spark, f"{state_dir}/quarantine", QUARANTINE)
