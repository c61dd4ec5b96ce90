"""The dashboard document round-trips through JSON and agrees with the flat tables it summarises."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from pricelens.functions import round_exact
from pricelens.operators import incremental as I
from pricelens.plans import dashboard, weekly


@pytest.fixture(scope="module")
def written(spark, sf_small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("dash") / "doc")
    doc = dashboard.run_dashboard(spark, sf_small, out)
    return out, doc.collect()[0]


def test_json_keeps_explicit_nulls(written):
    out, _ = written
    files = [f for f in os.listdir(out) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        doc = json.loads(fh.readline())
    assert "prev_week" in doc and "last_year_week" in doc
    series = doc["categories"][0]["weekly_median"]
    assert len(series) == len(doc["all_weeks"])
    assert any(v is None for c in doc["categories"] for v in c["weekly_median"])


def test_arrays_align_with_calendar(written):
    _, doc = written
    assert len(doc.all_weeks) == len(doc.all_week_start_dates)
    assert doc.weeks == doc.all_weeks[8:]
    names = [c.name for c in doc.categories]
    assert names == sorted(names)
    for c in doc.categories:
        assert len(c.weekly_median) == len(doc.all_weeks)
        assert len(c.pct_from_baseline) == len(doc.weeks)


def test_series_round_trip(spark, sf_small, written):
    """Unpivoting the written document gives back the dense weekly series, rounded to cents."""
    out, _ = written
    stored = (spark.read.schema(dashboard.DASHBOARD).json(out)
              .withColumn("doc_id", F.lit(1).cast("long")).withColumn("written_at", F.current_timestamp()))
    back = {(r.category, r.week_start, r.median_price) for r in I.import_dashboard_state(stored).collect()}
    dense = weekly.dense_weekly_series(spark, sf_small).select(
        "category", "week_start", round_exact("median_price", 2).alias("m"))
    assert back == {(r.category, r.week_start, r.m) for r in dense.collect()}


def test_highlights_and_stats_match_flat_tables(spark, sf_small, written):
    _, doc = written
    top = [tuple(r) for r in weekly.top_wow(spark, sf_small).orderBy("rank").drop("rank").collect()]
    assert [tuple(x) for x in doc.weekly_highlights.top5_wow] == top
    summary = weekly.wow_summary(spark, sf_small).collect()[0]
    assert tuple(doc.weekly_highlights.wow_summary) == tuple(summary)
    stats = {r.category: tuple(r)[1:] for r in weekly.category_stats(spark, sf_small).collect()}
    assert {c.name: tuple(c.stats) for c in doc.categories} == stats


def test_highlight_rows_equal_the_flat_tables(spark, sf_tiny):
    rows = dashboard.dashboard_highlights(spark, sf_tiny).collect()
    listed = lambda name: [tuple(r)[1:] for r in sorted(rows, key=lambda r: r["rank"]) if r["list"] == name]
    assert listed("top5_wow") == [(r["rank"], r.name, r.pct_change, None, r.current_median, r.prev_median, None)
                                  for r in weekly.top_wow(spark, sf_tiny).orderBy("rank").collect()]
    assert listed("top5_yoy") == [(r["rank"], r.name, r.pct_change, None, r.current_median, r.last_year_median, None)
                                  for r in weekly.top_yoy(spark, sf_tiny).orderBy("rank").collect()]
    assert listed("top5_zscore") == [(r["rank"], r.name, r.wow_pct, r.zscore, r.current_median, r.prev_median, None)
                                     for r in weekly.top_anomalies(spark, sf_tiny).orderBy("rank").collect()]
    counts = weekly.wow_summary(spark, sf_tiny).first()
    assert [(r[1], r[6]) for r in listed("wow_summary")] == [(n, counts[n]) for n in ("increase", "decrease", "unchanged")]


def test_refreshed_series_is_the_upsert_of_the_open_week(spark, sf_tiny):
    from pricelens.plans import incremental
    fresh = incremental.freshness_check(spark, sf_tiny).first().up_to_date
    want = incremental.import_dashboard_state(spark, sf_tiny) if fresh else incremental.upsert_week(spark, sf_tiny)
    assert sorted(map(str, dashboard.refresh_dashboard_series(spark, sf_tiny).collect())) == sorted(map(str, want.collect()))
