"""The daily refresh: the freshness gate, and the upsert of the open week into stored state."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricelens.functions import round_exact
from pricelens.operators import history as H
from pricelens.operators import incremental as I
from pricelens.plans import dashboard, incremental
from pricelens.plans.weekly import SeriesContext
from pricelens.sources.tables import DASHBOARD, DASHBOARD_DOCS, OBSERVATIONS, read_observations

CUT = dt.datetime(2026, 12, 1)


@pytest.fixture(scope="module")
def obs(spark, data_root):
    return read_observations(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def stored(spark, obs):
    """A stored document built from the rows landed before CUT."""
    early = obs.filter(F.col("landed_at") < F.lit(CUT))
    doc = dashboard.document(SeriesContext(early, spark=spark), dashboard.latest_data_date(early),
                             run_date=CUT.date())
    return doc.select(F.lit(1).cast("long").alias("doc_id"), F.lit(CUT).alias("written_at"), "*")


def series_of(doc):
    d = doc.collect()[0]
    return {(c.name, w, v) for c in d.categories for w, v in zip(d.all_week_start_dates, c.weekly_median)}


def test_refresh_upserts_open_week(spark, obs, stored):
    refreshed = dashboard.refresh(spark, obs, stored, run_date=dt.date(2027, 1, 1), policy="dominant_week")
    expected = I.upsert_week(I.import_dashboard_state(stored), incremental.accumulated_medians(obs))
    want = {(r.category, r.week_start.isoformat(), r.m) for r in
            expected.select("category", "week_start", round_exact("median_price", 2).alias("m")).collect()}
    assert series_of(refreshed) == want
    d = refreshed.collect()[0]
    assert d.last_updated == "2027-01-01"
    newest = I.freshness(obs, stored).collect()[0].newest_data_date
    assert d.last_data_date == newest.isoformat()


def test_up_to_date_state_is_returned_unchanged(spark, obs, stored):
    far = stored.withColumn("last_data_date", F.lit("2099-01-01"))
    again = dashboard.refresh(spark, obs, far, policy="dominant_week")
    assert again.collect()[0] == far.select(*DASHBOARD.fieldNames()).collect()[0]


def test_bootstrap_without_state(spark, obs):
    none = spark.createDataFrame([], DASHBOARD_DOCS)
    doc = dashboard.refresh(spark, obs, none, run_date=dt.date(2027, 1, 1)).collect()[0]
    boot = incremental.bootstrap_series(obs)
    assert len(doc.categories) == boot.select("category").distinct().count()



def test_all_weeks_policy_recomputes_touched_weeks(spark, obs, stored):
    refreshed = dashboard.refresh(spark, obs, stored, run_date=dt.date(2027, 1, 1), policy="all_weeks")
    expected = I.refresh_weekly_state(I.import_dashboard_state(stored), stored.select("written_at"), obs)
    want = {(r.category, r.week_start.isoformat(), r.m) for r in
            expected.select("category", "week_start", round_exact("median_price", 2).alias("m")).collect()}
    got = series_of(refreshed)
    assert {(c, w) for c, w, _ in got} == {(c, w) for c, w, _ in want}
    assert got == want


def test_unknown_policy_is_rejected(spark, obs, stored):
    with pytest.raises(ValueError):
        dashboard.refresh(spark, obs, stored, policy="newest_file")


def test_daily_refresh_over_stored_rows(spark, obs, tmp_dir):
    """Bootstrap from every file but the newest, then fold the newest in: its dominant week
    then holds the medians of all of that week's rows."""
    newest = H.latest_snapshot(obs).drop("snapshot_date")
    earlier = obs.join(newest.select("source_file").distinct(), "source_file", "left_anti")
    incremental.run_state_bootstrap(spark, earlier, tmp_dir)
    series = incremental.run_daily_refresh(spark, newest, tmp_dir, "dominant_week")
    week = incremental.open_week(obs).collect()[0].week_start
    got = {r.category: r.median_price for r in series.filter(F.col("week_start") == F.lit(week)).collect()}
    want = {r.category: r.median_price for r in incremental.accumulated_medians(obs).collect()}
    assert got == want
    again = incremental.run_daily_refresh(spark, newest, tmp_dir, "dominant_week")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, series.collect()))


def test_late_rows_and_corrections_are_news(spark, obs, stored, tmp_dir):
    """Rows landed later count even if no data date is newer: here a made-up correction of old rows."""
    seen = obs.filter(F.col("landed_at") <= F.lit(CUT))
    assert dashboard.refresh(spark, seen, stored).collect()[0] == stored.select(*DASHBOARD.fieldNames()).collect()[0]
    late = seen.filter("price > 0").withColumn("price", F.col("price") * 10).withColumn("landed_at", F.lit(CUT + dt.timedelta(days=1)))
    seen.unionByName(late).write.parquet(f"{tmp_dir}/obs")
    assert series_of(dashboard.refresh(spark, spark.read.parquet(f"{tmp_dir}/obs"), stored)) != series_of(stored)


def test_daily_refresh_stores_rows_of_other_weeks_and_versions_rise(spark, obs, tmp_dir):
    newest = H.latest_snapshot(obs).drop("snapshot_date")
    incremental.run_state_bootstrap(spark, obs.join(newest.select("source_file").distinct(), "source_file", "left_anti"), tmp_dir)
    got = incremental.run_daily_refresh(spark, newest, tmp_dir)
    full = incremental.run_state_bootstrap(spark, obs, tmp_dir + "/full")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
    assert sorted(f for f in os.listdir(tmp_dir + "/weekly/log") if f[0] != ".") == ["000000000001", "000000000002"]


def test_open_week_rows_count_again_in_the_next_run(spark, tmp_dir):
    """Two made-up days of one week: the second run's table no longer holds the first day."""
    def run(day, price):
        row = {"source_file": f"data_{day}_1_2026.csv", "landed_at": dt.datetime(2026, 1, day), "product_id": f"{day}", "merchant": "A",
               "date": f"{day:02d}-01-2026", "category_name": "Food, Milk", "price": price}
        folder = f"{tmp_dir}/{day}"
        spark.createDataFrame([tuple(row.get(c) for c in OBSERVATIONS.fieldNames())], OBSERVATIONS).write.parquet(f"{folder}/observations.parquet")
        docs.write.parquet(f"{folder}/dashboard_docs.parquet")
        return dashboard.run_refresh_dashboard_series(spark, folder, f"{folder}/out", f"{tmp_dir}/state").collect()

    early = spark.createDataFrame([("data_30_12_2025.csv", dt.datetime(2025, 12, 30), "1", "30-12-2025", "Food, Milk", "A", 1.0)],
                                  "source_file string, landed_at timestamp, product_id string, date string, category_name string, merchant string, price double")
    early = early.select(*[F.col(f.name) if f.name in early.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in OBSERVATIONS.fields])
    doc = dashboard.document(SeriesContext(early, spark=spark), dashboard.latest_data_date(early), run_date=dt.date(2025, 12, 30))
    docs = doc.select(F.lit(1).cast("long").alias("doc_id"), F.lit(dt.datetime(2025, 12, 30)).alias("written_at"), "*")
    assert [r.median_price for r in sorted(run(6, 2.0), key=lambda r: r.week_start)] == [1.0, 2.0]
    assert [r.median_price for r in sorted(run(7, 4.0), key=lambda r: r.week_start)] == [1.0, 3.0]
