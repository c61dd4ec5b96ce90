"""Exact medians by selection against sorting. All values are made up."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from pricelens.operators.selection import selected_medians
from pricelens.plans import weekly, weekly_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("accuracy", [20, 1000])
def test_medians_of_large_and_small_groups(spark, accuracy):
    rng = np.random.default_rng(1)
    groups = {"wide": rng.normal(size=30_001), "even": rng.normal(size=10_000), "ties": rng.integers(0, 3, 9_000) + 0.5, "one": [4.0],
              "two": [1.0, 2.0], None: [3.0, 1.0, 2.0], "half": [1.0] * 3_000 + [2.0] * 3_000}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("one", None), ("none", None)]
    got = selected_medians(spark, spark.createDataFrame(rows, "k string, v double").repartition(5), ["k"], "v", accuracy).collect()
    assert {r.k: (r["median"], r.n_rows) for r in got} == {k: (statistics.median(map(float, v)), len(v)) for k, v in groups.items()}


def test_matches_reference_sql(spark, sf_small):
    assert_same(weekly.weekly_median_by_selection(spark, sf_small), duck(sf_small), weekly_sql.WEEKLY_MEDIAN)
