"""Incremental-refresh jobs agree with their reference SQL, on the scaled and the odd tables."""

from __future__ import annotations

import os

import pytest

from pricelens.plans import incremental, incremental_sql
from tests.compare import assert_same, duck

JOBS = [
    "dedup_observations", "freshness_check", "dominant_week", "dominant_week_rows", "accumulate_week",
    "import_dashboard_state", "upsert_week", "new_categories", "bootstrap_weekly", "refresh_weekly_state",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, folder, name):
    df = getattr(incremental, name)(spark, folder)
    assert_same(df, duck(folder), getattr(incremental_sql, name.upper()), digits=9)
