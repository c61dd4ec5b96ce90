"""How many different products chains offer, from small stored summaries.

Counts of distinct products don't add up over weeks, files or chains, but their sketches do. Each
snapshot file is read once and leaves one sketch per chain and week; any period is then answered
by merging sketches. An estimate is within about 2 % of the exact number (three standard errors).

State below the folder that the caller names: `log/` (see `sources.versions`) and `sketches/run=R/`,
one table for each run with source_file, landed_at, merchant, week_start and sketch.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions import parse_day_first, week_start
from pricelens.session import materialize, new_work_dir
from pricelens.sources.tables import read_observations
from pricelens.sources.versions import commit_version, current_version
from pricelens.streaming.common import only_new

SKETCHES = "source_file string, landed_at timestamp, merchant string, week_start date, sketch binary"
REGISTERS = 14  # two to this power: a standard error of 0.8 % once a sketch is full
FILE = ["source_file", "landed_at"]


def stored_sketches(spark: SparkSession, state_dir: str) -> DataFrame:
    runs = current_version(spark, state_dir)[1]
    if not runs:
        return spark.createDataFrame([], SKETCHES)
    return (spark.read.schema(SKETCHES).option("basePath", f"{state_dir}/sketches")
            .parquet(*[f"{state_dir}/sketches/run={run}" for run in runs]).drop("run"))


def refresh_assortment(spark: SparkSession, obs: DataFrame, state_dir: str) -> None:
    """Summarise the snapshot files that the state doesn't know yet.

    Rows count with a readable date, a price and a known chain. A file without any leaves a row
    without a sketch, so that it isn't read again. Repeated rows and files change no estimate.
    """
    while True:
        number, runs = current_version(spark, state_dir)
        known = materialize(stored_sketches(spark, state_dir).select(*FILE).distinct(), spark, "known-files")
        week = week_start(parse_day_first("date"))
        counts = week.isNotNull() & F.col("price").isNotNull() & (F.col("merchant") != "not found")
        rows = only_new(obs.select(*FILE, F.when(counts, F.col("merchant")).alias("merchant"), F.when(counts, week).alias("week_start"),
                                   F.when(counts, F.col("product_id")).alias("product_id")), known, FILE)
        run = uuid.uuid4().hex
        (rows.groupBy(*FILE, "merchant", "week_start").agg(F.hll_sketch_agg("product_id", F.lit(REGISTERS)).alias("sketch"))
         .write.mode("error").parquet(f"{state_dir}/sketches/run={run}"))
        if commit_version(spark, state_dir, number + 1, [*runs, run]):
            return


def _merged(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.where("week_start is not null").groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def products_between(spark: SparkSession, state_dir: str, first: date, last: date) -> DataFrame:
    """merchant and n_products: different products offered in the weeks whose Mondays lie in a period."""
    weeks = stored_sketches(spark, state_dir).where(F.col("week_start").between(F.lit(first), F.lit(last)))
    return _merged(weeks, "merchant").select("merchant", F.hll_sketch_estimate("sketch").cast("double").alias("n_products"))


def rolling_products(spark: SparkSession, state_dir: str, weeks: int = 52) -> DataFrame:
    """Per chain and week with rows: different products of the last `weeks` weeks, there and at all chains.

    Windows run over one sketch per chain and week, never over rows.
    """
    by_chain = materialize(_merged(stored_sketches(spark, state_dir), "merchant", "week_start"), spark, "weekly-sketches")
    number = F.datediff("week_start", F.lit(date(1970, 1, 5))) / 7
    year = lambda *keys: Window.partitionBy(*keys).orderBy(number.cast("int")).rangeBetween(1 - weeks, 0)
    estimate = lambda *keys: F.hll_sketch_estimate(F.hll_union_agg("sketch").over(year(*keys))).cast("double")
    everywhere = _merged(by_chain, "week_start").select("week_start", estimate().alias("n_products_all"))
    return (by_chain.select("merchant", "week_start", estimate("merchant").alias("n_products"))
            .join(everywhere, "week_start").select("merchant", "week_start", "n_products", "n_products_all"))


def rolling_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different products per chain over the past year, week by week, from a new state of summaries."""
    state_dir = new_work_dir(spark, "assortment")
    refresh_assortment(spark, read_observations(spark, data_dir), state_dir)
    return rolling_products(spark, state_dir)
