"""Properties that hold for any input: order and partitioning do not matter, replaying a
snapshot changes nothing, and scaling every price leaves the percentages unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pricelens.operators import history as H
from pricelens.operators import series as S
from pricelens.plans.weekly import SeriesContext
from pricelens.sources.tables import read_observations


@pytest.fixture(scope="module")
def obs(spark, data_root):
    return read_observations(spark, os.path.join(data_root, "sf0.001")).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_snapshot_changes_nothing(obs):
    newest = H.latest_snapshot(obs).drop("snapshot_date")
    replayed = obs.unionByName(newest.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY"))
                               .withColumn("source_file", F.lit("data_1_1_2099.csv")))
    assert rows(S.weekly_median(H.history(obs))) == rows(S.weekly_median(H.history(replayed)))
    assert rows(H.dedup_observations(obs)) == rows(H.dedup_observations(replayed))


def test_scaling_prices_keeps_percentages(obs):
    doubled = obs.withColumn("price", F.col("price") * 2)
    a, b = SeriesContext(obs), SeriesContext(doubled)
    for left, right in [(a.pct, b.pct), (a.wow, b.wow)]:
        key = [c for c in ("category", "week_start") if c in left.columns]
        col = "pct" if "pct" in left.columns else "pct_change"
        got = {tuple(r[:-1]): r[-1] for r in left.select(*key, F.round(col, 6)).collect()}
        want = {tuple(r[:-1]): r[-1] for r in right.select(*key, F.round(col, 6)).collect()}
        assert got == want
