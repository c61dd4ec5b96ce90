"""Price alerts as snapshot files stream in: a product cheaper at a chain than ever seen there before.

State under `state_dir`:

    batches/batch=<number>/alert=true/   the alerts that the batch raised
    batches/batch=<number>/alert=false/  latest day and lowest price so far of each product at each
                                         chain in the batch; every 30th batch lists all of them
    progress/                            the stream's progress

A batch reads what earlier ones knew and replaces its own folder, so a stream that stops goes on
where it was, and a batch run again gives the same alerts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions import parse_day_first
from pricelens.sources.tables import OBSERVATIONS
from pricelens.streaming.common import file_stream, read_state, run_available

ITEM = ["product_id", "merchant"]
# Microseconds and days since 1970-01-01. Rows that aren't alerts hold what is known of an item.
JUDGED = "product_id string, merchant string, landed_at long, day int, price double, previous_low double, alert boolean"
WHOLE_EVERY = 30
ROWS_AT_ONCE = 10_000


def judge_landings(rows: list[tuple], seen: tuple | None) -> tuple[list[tuple], tuple]:
    """Alerts of one product at one chain, and what is known of it afterwards.

    `rows` are (landed_at, day, price); those of one landed_at are a landing, whose offer is the
    lowest price of its latest day. It is an alert if all rows of earlier landings are older and
    dearer. Late rows therefore raise none, but their prices count from then on.
    """
    alerts = []
    for landed_at, landing in groupby(sorted(rows), key=lambda r: r[0]):
        landing = list(landing)
        day = max(d for _, d, _ in landing)
        price = min(p for _, d, p in landing if d == day)
        low = min(p for _, _, p in landing)
        if seen and seen[0] < day and seen[1] > price:
            alerts.append((landed_at, day, price, seen[1]))
        seen = (max(day, seen[0]), min(low, seen[1])) if seen else (day, low)
    return alerts, seen


def _judge_item(item: tuple, rows: Iterator[tuple], whole: bool) -> Iterator[tuple]:
    landed, seen = [], None
    for *_, known, landed_at, day, price in rows:
        if known:
            seen = (max(day, seen[0]), min(price, seen[1])) if seen else (day, price)
        else:
            landed.append((landed_at, day, price))
    if landed or whole:
        alerts, (latest, low) = judge_landings(landed, seen)
        yield from ((*item, *alert, True) for alert in alerts)
        yield (*item, 0, latest, low, low, False)


def _judge(frames: Iterator[pd.DataFrame], whole: bool) -> Iterator[pd.DataFrame]:
    """Judge the items of one task, whose rows follow each other; an item may span several frames."""
    rows = (r for f in frames for r in zip(*[f[c].tolist() for c in f.columns]))
    judged = (r for item, of_item in groupby(rows, itemgetter(0, 1)) for r in _judge_item(item, of_item, whole))
    while some := list(islice(judged, ROWS_AT_ONCE)):
        yield pd.DataFrame(some, columns=[*ITEM, "landed_at", "day", "price", "previous_low", "alert"])


def price_alerts(observations: DataFrame, known: DataFrame, whole: bool = False) -> DataFrame:
    """The alerts that a batch of observation rows raises, and what is known of its items afterwards.

    `known` holds earlier results of this function, of which only the rows that aren't alerts count.
    With `whole`, items without new rows are listed too. Rows without a readable date, a price
    above 0 or a known chain are left out. Batches must come in landed_at order and hold all rows
    of a landed_at; repeated rows change nothing.
    """
    price = F.col("price")
    rows = (observations.select(*ITEM, F.lit(False).alias("known"), F.unix_micros("landed_at").alias("landed_at"),
                                F.unix_date(parse_day_first("date")).alias("day"), "price")
            .where(F.col("day").isNotNull() & (price > 0) & (price < float("inf")) & (F.col("merchant") != "not found")))
    before = known.where(~F.col("alert")).select(*ITEM, F.lit(True).alias("known"), "landed_at", "day", "price")
    return (rows.unionByName(before).repartition(*ITEM).sortWithinPartitions(*ITEM)
            .mapInPandas(partial(_judge, whole=whole), JUDGED))


def _batches(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_state(spark, f"{state_dir}/batches", f"{JUDGED}, batch long")


def merge_batch(spark: SparkSession, batch: DataFrame, number: int, state_dir: str) -> None:
    last_whole = (number - 1) // WHOLE_EVERY * WHOLE_EVERY
    known = _batches(spark, state_dir).where(F.col("batch").between(last_whole, number - 1))
    (price_alerts(batch, known, whole=number % WHOLE_EVERY == 0)
     .write.mode("overwrite").partitionBy("alert").parquet(f"{state_dir}/batches/batch={number}"))


def run_price_alerts(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Process every typed snapshot table landed in `source` so far; returns all alerts raised yet."""
    stream = file_stream(spark, source, OBSERVATIONS, "parquet", max_files_per_trigger)
    run_available(stream, lambda batch, number: merge_batch(spark, batch, number, state_dir), f"{state_dir}/progress")
    low = F.col("previous_low")
    return _batches(spark, state_dir).where("alert").select(
        *ITEM, F.timestamp_micros("landed_at").alias("landed_at"), F.date_from_unix_date("day").alias("date"), "price", low,
        ((F.col("price") - low) / low * 100).alias("pct_change"))
