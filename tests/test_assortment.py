"""Estimated product counts against exact ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricelens.plans import assortment
from pricelens.plans.weekly_sql import parse_sql
from pricelens.sources.tables import read_observations
from tests.compare import duck

EXACT = f"""
WITH r AS (SELECT merchant, product_id, date_trunc('week', {parse_sql('date')})::DATE AS w FROM observations
           WHERE {parse_sql('date')} IS NOT NULL AND price IS NOT NULL AND merchant != 'not found'),
d AS (SELECT DISTINCT * FROM r), cells AS (SELECT DISTINCT merchant, w FROM r)
SELECT c.merchant, c.w, count(DISTINCT CASE WHEN d.merchant = c.merchant THEN d.product_id END), count(DISTINCT d.product_id)
FROM cells c JOIN d ON d.w BETWEEN c.w - 357 AND c.w GROUP BY ALL"""


def test_estimates_are_near_exact_counts(spark, sf_small):
    got = {(r.merchant, r.week_start): (r.n_products, r.n_products_all) for r in assortment.rolling_assortment(spark, sf_small).collect()}
    want = {(m, w): (n, everywhere) for m, w, n, everywhere in duck(sf_small).execute(EXACT).fetchall()}
    assert got.keys() == want.keys() and len(got) > 500
    assert all(abs(g - w) <= 0.05 * w for k in got for g, w in zip(got[k], want[k]))


def test_files_are_summarised_once_and_periods_merge(spark, sf_tiny, tmp_dir):
    obs = read_observations(spark, sf_tiny)
    middle = F.lit(dt.datetime(2025, 6, 1))
    for rows in (obs.where(F.col("landed_at") < middle), obs, obs):
        assortment.refresh_assortment(spark, rows, tmp_dir)
    sketches = assortment.stored_sketches(spark, tmp_dir)
    assert sketches.count() == sketches.select("source_file", "landed_at", "merchant", "week_start").distinct().count()
    got = {r.merchant: r.n_products for r in assortment.products_between(spark, tmp_dir, dt.date(2025, 1, 6), dt.date(2025, 3, 31)).collect()}
    exact = duck(sf_tiny).execute(f"""SELECT merchant, count(DISTINCT product_id) FROM observations WHERE price IS NOT NULL AND merchant != 'not found'
        AND {parse_sql('date')} BETWEEN '2025-01-06' AND '2025-04-06' GROUP BY 1""").fetchall()
    assert got.keys() == dict(exact).keys() and all(abs(got[m] - n) <= 0.05 * n for m, n in exact)
