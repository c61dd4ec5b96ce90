"""Price comparisons against reference SQL, and the audit of the stored series by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.plans import prices, prices_sql
from pricelens.plans.incremental import bootstrap_series
from pricelens.sources.tables import read_dashboard_docs, read_observations
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name", ["price_periods", "matched_price_index", "merchant_price_level", "inflation_contributions",
                                  "price_leadership", "promotion_savings", "weekly_median_revisions"])
def test_matches_reference_sql(spark, sf_small, name):
    assert_same(getattr(prices, name)(spark, sf_small), duck(sf_small), getattr(prices_sql, name.upper()), digits=8)


def test_audit_lists_each_kind_of_difference(spark, sf_tiny, tmp_dir):
    """A made-up state: one category of the rebuild, once a cent too high and otherwise missing."""
    obs = read_observations(spark, sf_tiny)
    cell = bootstrap_series(obs).where("median_price is not null").orderBy("category", "week_start").first()
    docs = read_dashboard_docs(spark, sf_tiny).orderBy(F.desc("written_at")).limit(1)
    monday = cell.week_start.isoformat()
    series = F.transform("categories", lambda c: c.withField("weekly_median", F.array(F.lit(cell.median_price + 1))).withField("name", F.lit(cell.category)))
    docs = (docs.withColumn("categories", F.slice(series, 1, 1)).withColumn("all_week_start_dates", F.array(F.lit(monday)))
            .withColumn("all_weeks", F.array(F.lit(cell.year_week))))
    docs.write.parquet(f"{tmp_dir}/dashboard_docs.parquet")
    obs.write.parquet(f"{tmp_dir}/observations.parquet")
    got = {(r.category, r.week_start): r for r in prices.audit_weekly_state(spark, tmp_dir).collect()}
    changed = got.pop((cell.category, cell.week_start))
    assert changed.status == "changed" and changed.difference == pytest.approx(-1, abs=0.011)
    assert {r.status for r in got.values()} <= {"missing"} and all(r.week_start <= cell.week_start for r in got.values())
