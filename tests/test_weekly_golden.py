"""Weekly statistics on a small hand-checked series (values made up for the test).

Fourteen weeks from 2024-10-28 (2024-W44) to 2025-01-27 (2025-W05); week 10
is 2025-W01, week 13 has no data at all. Figs has gaps, Oil falls, Rice is
flat, Salt stops early and Tea starts after the baseline window.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pricelens.functions import FALL, RISE, UNCHANGED
from pricelens.operators import series as S
from pricelens.plans.weekly import SeriesContext

GRID = {
    "Figs": [4, 5, 4, 5, 4, 5, None, None, 5, 4, 5, 4, None, 5],
    "Milk": [2, 2, 2, 2, 2, 2, 2, 2, 2.1, 2.1, 2.2, 2.2, None, 2.42],
    "Oil": [10, 10, 10, 10, 8, 8, 8, 8, 8, None, 8, 8, None, 6],
    "Rice": [1] * 12 + [None, 1],
    "Salt": [0.5] * 10 + [None] * 4,
    "Tea": [None] * 10 + [4, 4, None, 5],
}
FIRST = dt.date(2024, 10, 28)

EXPECTED = {  # baseline, cagr, pct_from_baseline, pct_typical, wow_latest, zscore, slope, r2, direction
    "Figs": (4.5, 149.84, 11.1, 11.1, 25.0, 0.84, 0.35, 0.891, RISE),
    "Milk": (2.0, 424.14, 21.0, 10.0, 10.0, 20.0, 0.06, 0.6, RISE),
    "Oil": (9.0, -97.05, -33.3, -11.1, -25.0, -50.0, -0.8, 0.8, FALL),
    "Rice": (1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None, UNCHANGED),
    "Salt": (0.5, None, None, 0.0, None, None, 0.0, None, UNCHANGED),
    "Tea": (None, None, None, None, 25.0, 50.0, None, None, UNCHANGED),
}


@pytest.fixture(scope="module")
def ctx(spark):
    rows = [(cat, FIRST + dt.timedelta(weeks=i), float(v))
            for cat, values in GRID.items() for i, v in enumerate(values) if v is not None]
    weekly = spark.createDataFrame(rows, "category string, week_start date, median_price double")
    return SeriesContext(None, weekly_override=weekly)


def test_calendar_anchors(ctx):
    meta = ctx.meta.collect()[0]
    assert (meta.n_weeks, meta.last_week, meta.prev_week, meta.last_year_week) == (14, "2025-W05", "2025-W03", None)
    assert [r.year_week for r in S.missing_weeks(ctx.weekly, ctx.meta).collect()] == ["2025-W04"]


def test_statistics(ctx):
    base = {r.category: r.baseline for r in ctx.base.collect()}
    stats = {r.category: r for r in ctx.stats(trend_source="weekly").collect()}
    for cat, (b, cagr, pct, typical, wow, z, slope, r2, direction) in EXPECTED.items():
        s = stats[cat]
        assert base[cat] == pytest.approx(b) if b is not None else base[cat] is None
        got = (s.cagr, s.pct_from_baseline, s.pct_typical, s.wow_latest, s.zscore, s.slope_per_month,
               s.r_squared, s.direction)
        assert got == (cagr, pct, typical, wow, z, pytest.approx(slope) if slope is not None else None,
                       r2, direction), cat


def test_movers_and_summary(ctx):
    assert [r.name for r in S.top_wow(ctx.wow).orderBy("rank").collect()] == ["Figs", "Tea", "Milk", "Rice", "Oil"]
    top_z = S.top_anomalies(ctx.zscore, ctx.weekly, ctx.meta).orderBy("rank").collect()
    assert [r.name for r in top_z] == ["Tea", "Milk", "Figs", "Rice", "Oil"]
    assert tuple(S.wow_summary(ctx.wow).collect()[0]) == (3, 1, 1)
    assert S.top_yoy(ctx.yoy).count() == 0


def test_forward_fill_matters(ctx):
    """Without filling the gaps forward, Figs' z-score would be 0.67 instead of 0.84."""
    figs = {r.week_start: r.change for r in ctx.changes.collect() if r.category == "Figs"}
    assert figs[FIRST + dt.timedelta(weeks=6)] == 0.0 and figs[FIRST + dt.timedelta(weeks=12)] == 0.0


@pytest.mark.parametrize("day,label", [(dt.date(2024, 12, 30), "2025-W01"), (dt.date(2021, 1, 3), "2020-W53")])
def test_iso_week_labels(spark, day, label):
    from pricelens.functions import iso_week_label
    df = spark.createDataFrame([(day,)], "d date")
    assert df.select(iso_week_label("d")).collect()[0][0] == label


def test_year_over_year_from_w53_is_empty(spark):
    weeks = [dt.date(2019, 12, 30) + dt.timedelta(weeks=i) for i in range(53)]
    rows = [("Milk", w, 1.0 + i / 100) for i, w in enumerate(weeks)]
    ctx = SeriesContext(None, weekly_override=spark.createDataFrame(
        rows, "category string, week_start date, median_price double"))
    meta = ctx.meta.collect()[0]
    assert meta.last_week == "2020-W53" and meta.last_year_week is None
    assert ctx.yoy.count() == 0


def test_half_cent_rounding(spark):
    from pricelens.functions import round_exact, round_scaled
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.0001,)], "x double")
    assert [r[0] for r in df.select(round_exact("x", 2)).collect()] == [2.67, 0.12, 0.0]
    assert [r[0] for r in df.select(round_scaled("x", 2)).collect()][:2] == [2.68, 0.12]


def test_zero_previous_median_gives_null_change(spark):
    rows = [("Free", FIRST, 0.0), ("Free", FIRST + dt.timedelta(weeks=1), 1.0)]
    ctx = SeriesContext(None, weekly_override=spark.createDataFrame(
        rows, "category string, week_start date, median_price double"))
    assert ctx.wow.collect()[0].pct_change is None
    assert tuple(S.wow_summary(ctx.wow).collect()[0]) == (0, 0, 0)


def test_utc_date_ignores_the_session_time_zone(spark):
    from pricelens.functions import utc_date
    df = spark.createDataFrame([(dt.datetime(2025, 1, 6, 23, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = df.select(utc_date("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tokyo == df.select(utc_date("t")).collect()[0][0]


def test_table_wide_values_never_multiply_rows(spark):
    rows = spark.range(3)
    one = spark.createDataFrame([(7,)], "v int")
    assert [r.v for r in S.with_scalars(rows, one).collect()] == [7, 7, 7]
    empty = spark.createDataFrame([], "v int")
    assert [r.v for r in S.with_scalars(rows, empty).collect()] == [None, None, None]
    two = spark.createDataFrame([(7,), (8,)], "v int")
    with pytest.raises(Exception, match="(?i)more than one row"):
        S.with_scalars(rows, two).collect()
