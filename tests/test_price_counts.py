"""Stored price counts: refreshes in any order give the table and the medians of a full rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.operators.history import history
from pricelens.operators.series import weekly_median
from pricelens.plans import price_counts as P
from pricelens.plans import weekly_sql
from pricelens.sources.tables import OBSERVATIONS, read_observations
from tests.compare import assert_same, duck, rows_of_spark


def row(day, price, file=1, **other):
    """A made-up observation in the file landed on a day of January 2024."""
    fixed = {"source_file": f"data_{file}_1_2024.csv", "landed_at": dt.datetime(2024, 1, file), "product_id": "1", "date": day,
             "category_name": "Food, Milk", "merchant": "A", "price": price}
    return tuple({**fixed, **other}.get(c) for c in OBSERVATIONS.fieldNames())


def test_matches_reference_sql(spark, sf_small):
    assert_same(P.weekly_price_counts(spark, sf_small), duck(sf_small), weekly_sql.WEEKLY_PRICE_COUNTS)


@pytest.mark.parametrize("most_runs", [32, 1])
def test_refreshes_equal_a_rebuild(spark, sf_tiny, tmp_dir, monkeypatch, most_runs):
    monkeypatch.setattr(P, "MOST_RUNS", most_runs)
    obs = read_observations(spark, sf_tiny)
    days = [r[0] for r in obs.select("landed_at").distinct().orderBy("landed_at").collect()]
    for last in (days[len(days) // 2], days[-20], days[-1]):  # the later ones hold late and repeated rows
        landed = obs.where(F.col("landed_at") <= F.lit(last))
        before = dict(((r.category, r.week_start), r.median_price) for r in P.stored_medians(spark, tmp_dir).collect())
        assert P.refresh_price_counts(spark, landed, tmp_dir)
        assert rows_of_spark(P.stored_medians(spark, tmp_dir)) == rows_of_spark(weekly_median(history(landed)))
        changes = P.last_changes(spark, tmp_dir).collect()
        assert 0 < len(changes) and all(r.previous_median == before.get((r.category, r.week_start)) for r in changes)
    assert not P.refresh_price_counts(spark, obs, tmp_dir)
    assert rows_of_spark(P.stored_counts(spark, tmp_dir)) == rows_of_spark(P.weekly_price_counts(spark, sf_tiny))


def test_counts_by_hand(spark, tmp_dir):
    first = [row("01-01-2024", 1.0), row("01-01-2024", 1.0), row("02-01-2024", 2.0), row("1-13-2024", 9.0), row("03-01-2024", None)]
    second = [row("01-01-2024", 1.0, 2), row("07-01-2024", 4.0, 2), row("08-01-2024", 5.0, 2), row("01-01-2024", 1.0, 2, promo="x"),
              row("01-01-2024", 1.0, 2, unit="x"), row("01-01-2024", 3.0, 2, category_name=None)]
    table = lambda rows: spark.createDataFrame(rows, OBSERVATIONS)
    P.refresh_price_counts(spark, table(first), tmp_dir)
    assert [tuple(r)[2:] for r in P.stored_counts(spark, tmp_dir).orderBy("price").collect()] == [(1.0, 1, 1), (2.0, 1, 2)]
    P.refresh_price_counts(spark, table([*first, *second]), tmp_dir)
    monday = dt.date(2024, 1, 1)
    assert [tuple(r) for r in P.stored_counts(spark, tmp_dir).orderBy("week_start", "price").collect()] == [
        ("Milk", monday, 1.0, 3, 3), ("Milk", monday, 2.0, 1, 4), ("Milk", monday, 4.0, 1, 5), ("Milk", dt.date(2024, 1, 8), 5.0, 1, 1)]
    assert {tuple(r) for r in P.last_changes(spark, tmp_dir).collect()} == {
        ("Milk", monday, 1.5, 1.0, 5), ("Milk", dt.date(2024, 1, 8), None, 5.0, 1)}
    assert not P.refresh_price_counts(spark, table([]), tmp_dir)
