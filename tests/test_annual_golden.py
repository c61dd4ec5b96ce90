"""The annual analysis worked by hand over a few made-up prices.

Milk's prices are 1, 2 and 6 in 2024, 3 in 2025, 4 and 5 in 2026; Oil's rise from 2 over 5 to 8;
Bread has none in 2025; Salt's year medians stay at 1, and one of its prices lies on the cut-off.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pricelens.operators.series import split_baseline
from pricelens.sources.tables import OBSERVATIONS

PRICES = {
    "Milk": {"10-01-2024": 1.0, "10-02-2024": 2.0, "10-03-2024": 6.0, "10-01-2025": 3.0, "05-01-2026": 4.0, "05-02-2026": 5.0},
    "Oil": {"01-01-2024": 2.0, "31-01-2025": 5.0, "15-01-2026": 8.0},
    "Bread": {"02-01-2024": 4.0, "02-01-2026": 2.0},
    "Salt": {"03-01-2024": 1.0, "22-12-2024": 3.0, "23-12-2024": 1.0, "03-01-2025": 1.0, "03-01-2026": 1.0},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [{"source_file": "data_1_1_2026.csv", "landed_at": dt.datetime(2026, 3, 1), "product_id": f"{name}-{day[:2]}", "name": name,
             "date": day, "category_name": f"Food, {name}", "merchant": "A", "price": price}
            for name, prices in PRICES.items() for day, price in prices.items()]
    path = str(tmp_path_factory.mktemp("annual"))
    spark.createDataFrame([tuple(r.get(c) for c in OBSERVATIONS.fieldNames()) for r in rows], OBSERVATIONS).write.parquet(f"{path}/observations.parquet")
    return path


def test_baseline_weeks_and_later_ones(spark):
    first, later = split_baseline(spark.range(12).withColumnRenamed("id", "week_index"))
    assert [r[0] for r in first.collect()] == [*range(8)] and [r[0] for r in later.collect()] == [8, 9, 10, 11]
