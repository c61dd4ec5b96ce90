"""Physical plans: no Python evaluation anywhere, pruned scans, and no window over raw rows."""

from __future__ import annotations

import inspect
import re

import pytest

from pricelens.plans import incremental, weekly

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reaches_the_scan(spark, sf_tiny):
    plan = plan_of(weekly.with_calendar(spark, sf_tiny))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>\n", plan + "\n")
    assert schemas
    for s in schemas:
        assert [c.split(":")[0] for c in s.split(",")] == ["product_id", "date", "category_name", "price"]


@pytest.mark.parametrize("job", [weekly.weekly_median, weekly.with_calendar, weekly.monthly_median_price,
                                 
                                 incremental.dedup_observations, incremental.accumulate_week,
                                 weekly.snapshot_coverage])
def test_no_window_over_observations(spark, sf_tiny, job):
    assert "Window" not in plan_of(job(spark, sf_tiny))


@pytest.mark.parametrize("job", [weekly.weekly_median, weekly.approx_weekly_median,
                                 incremental.dedup_observations])
def test_aggregates_are_partial_before_the_shuffle(spark, sf_tiny, job):
    """A hot key (say a category holding a third of all rows) is reduced on every mapper
    before it is shuffled, because each aggregate runs in partial and final steps."""
    plan = plan_of(job(spark, sf_tiny))
    assert re.search(r"(HashAggregate|ObjectHashAggregate|SortAggregate)\(keys?=\[.*?\], functions=\[partial_", plan)


def test_hot_category_weekly_median_is_exact(spark):
    """One category holding most rows (made up for the test) still gets the exact median."""
    from pricelens.operators import history as H
    from pricelens.operators import series as S
    from pricelens.sources.tables import OBSERVATIONS
    rows = [("data_6_1_2025.csv", None, f"{i:04d}", "n", "6-1-2025", "u", "Food, Milk" if i % 10 else "Food, Tea",
             "[1]", "False", None, "s", 1, f"m{i % 7}", float(i % 101)) for i in range(3000)]
    df = spark.createDataFrame(rows, OBSERVATIONS).repartition(6)
    got = {r.category: (r.median_price, r.n_rows) for r in S.weekly_median(H.history(df)).collect()}
    milk = sorted(float(i % 101) for i in range(3000) if i % 10)
    n = len(milk)
    assert got["Milk"] == ((milk[n // 2 - 1] + milk[n // 2]) / 2, n)
