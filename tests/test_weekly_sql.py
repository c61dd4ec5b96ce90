"""Every weekly-series job agrees with its reference SQL, on the scaled and the odd tables."""

from __future__ import annotations

import os

import pytest

from pricelens.plans import weekly, weekly_sql
from tests.compare import assert_same, duck

JOBS = [
    "weekly_median", "with_calendar", "dense_weekly_series", "missing_weeks", "snapshot_coverage",
    "week_over_week", "year_over_year", "baseline_median", "pct_from_baseline", "typical_change",
    "cagr_from_baseline", "weekly_changes", "change_dispersion", "robust_zscore", "wow_summary",
    "top_wow", "top_yoy", "top_anomalies", "series_arrays", "monthly_median_price",
    "monthly_mean_price", "monthly_from_weekly", "linear_trend", "linear_trend_from_weekly",
    "linear_trend_means", "category_stats", "calendar_metadata",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, folder, name):
    df = getattr(weekly, name)(spark, folder)
    assert_same(df, duck(folder), getattr(weekly_sql, name.upper()), digits=9)
