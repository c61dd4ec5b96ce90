"""A refresh recomputes only changed categories, and its document equals a full rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricelens.plans import changed
from pricelens.plans.dashboard import document, latest_data_date
from pricelens.plans.weekly import SeriesContext
from pricelens.sources.tables import read_observations

DAY = dt.date(2027, 1, 1)


def test_document_equals_a_rebuild(spark, sf_tiny, tmp_dir):
    obs = read_observations(spark, sf_tiny).where("price is not null")
    changed.refresh_document(spark, obs, tmp_dir, DAY)
    # Made up: products of one category turn up again at a tenfold price, in a file that lands later.
    some = obs.where("category_name like '%Γάλα φρέσκο'")
    later = obs.unionByName(some.withColumns({"price": F.col("price") * 10, "source_file": F.lit("data_1_1_2027.csv"),
                                              "landed_at": F.lit(dt.datetime(2027, 1, 1))}))
    changed.refresh_price_counts(spark, later, tmp_dir)
    assert [r.category for r in changed.refresh_entries(spark, tmp_dir).collect()] == ["Γάλα φρέσκο"]
    assert changed.refresh_entries(spark, tmp_dir).count() == 0
    got = changed.refresh_document(spark, later, tmp_dir, DAY).first()
    want = document(SeriesContext(later, spark=spark), latest_data_date(later), DAY, trend_source="weekly").first()
    assert got == want
    # A later week moves the calendar, so all categories get new figures.
    week = later.unionByName(some.limit(1).withColumns({"date": F.lit("30-12-2026"), "landed_at": F.lit(dt.datetime(2027, 1, 2))}))
    changed.refresh_price_counts(spark, week, tmp_dir)
    assert changed.refresh_entries(spark, tmp_dir).count() == len(got.categories)
