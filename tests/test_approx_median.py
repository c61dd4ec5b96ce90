"""The sketch-based weekly median stays within the allowed rank error of every group."""

from __future__ import annotations

import math
import os

import pytest

from pricelens.plans import weekly, weekly_sql
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_within_rank_bound(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duck(path)
    groups = con.execute(weekly_sql.HISTORY_CTE.join(["WITH ", ""]) + """
        SELECT category, date_trunc('week', date)::DATE AS week_start, list_sort(list(price)) AS prices
        FROM hist GROUP BY 1, 2""").fetchall()
    exact = {(c, w): p for c, w, p in groups}
    rows = weekly.approx_weekly_median(spark, path).collect()
    assert len(rows) == len(exact)
    for r in rows:
        prices = exact[(r.category, r.week_start)]
        n = len(prices)
        assert r.n_rows == n
        lo = min(max(math.floor((n + 1) / 2 - 0.01 * n - 1), 1), n)
        hi = min(max(math.ceil((n + 1) / 2 + 0.01 * n + 1), 1), n)
        assert prices[lo - 1] <= r.median_price <= prices[hi - 1], (r, lo, hi)
