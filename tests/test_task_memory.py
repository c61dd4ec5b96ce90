"""Jobs over the whole history hold and move little per row, in enough tasks. All rows are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pricelens.operators import history as H
from pricelens.plans import prices, weekly
from pricelens.sources.layout import write_clustered
from pricelens.sources.tables import OBSERVATIONS
from tests.test_plans import plan_of


@pytest.fixture
def landed(spark, tmp_dir):
    rows = [(f"f{c}", None, f"{i:03d}", "n", f"{i % 28 + 1}-1-2024", "u", "Food, Tea", "[1]", "False", None, "s", 1, "A", float(i % 7))
            for i in range(60) for c in range(2)]
    spark.createDataFrame(rows, OBSERVATIONS).write.parquet(f"{tmp_dir}/observations.parquet")
    return tmp_dir


def shuffles(df) -> list[str]:
    return re.findall(r"Exchange (?:hash|range)partitioning\((.*?)\),", plan_of(df))


def test_price_periods_deal_rows_out_once(spark, landed):
    assert len(shuffles(prices.price_periods(spark, landed))) == 1


def test_price_changes_are_not_multiplied_by_days(spark, landed):
    assert "sequence(" not in plan_of(prices.price_leadership(spark, landed))


def test_one_shuffle_sorts_and_removes_copies(spark, landed):
    rows = H.distinct_in_order(spark.read.parquet(f"{landed}/observations.parquet"), day=F.to_date("date", "d-M-yyyy"))
    assert len(shuffles(rows)) == 1
    got = rows.collect()
    assert [r.copies for r in got] == [2] * 60
    assert [r.day for r in got] == sorted(r.day for r in got)


def test_clustered_copies_are_written_once(spark, tmp_dir):
    rows = spark.createDataFrame([(i % 5, i % 3, i % 15) for i in range(60)], "a int, b int, id int")
    write_clustered(rows, f"{tmp_dir}/out", ["a", "b"], unique=["id"])
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/out").collect()) == sorted((i % 5, i % 3) for i in range(15))
