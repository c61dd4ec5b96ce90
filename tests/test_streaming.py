"""Streaming jobs: the result after all input equals the batch job, whatever the batching,
after a restart, and when a batch is replayed.

The rows below are made up for the tests; they include repeats across files,
unreadable dates, null prices, rows without a category and late rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pricelens.operators import feed as FD
from pricelens.operators import history as H
from pricelens.operators import incremental as I
from pricelens.sources.tables import BASKETS, FEED_PRODUCTS, FEEDS, OBSERVATIONS
from pricelens.streaming import baskets as SB
from pricelens.streaming import feeds as SF
from pricelens.streaming import history as SH
from pricelens.streaming import weekly as SW

T0 = dt.datetime(2025, 1, 6, 12, 0)


def obs_row(file, day, pid, date, cat, price, promo=None, merchant="Alpha"):
    return (file, T0 + dt.timedelta(days=day), pid, f"name {pid}", date, "kg", cat, "[1, 2, 3]", "False", promo,
            "Farm", 7, merchant, price)


FILES = [
    [obs_row("data_6_1_2025.csv", 0, "01", "6-1-2025", "Food, Dairy, Milk", 2.0),
     obs_row("data_6_1_2025.csv", 0, "02", "06-01-2025", "Food, Dairy, Milk", 3.0),
     obs_row("data_6_1_2025.csv", 0, "02", "06-01-2025", "Food, Dairy, Milk", 3.0),
     obs_row("data_6_1_2025.csv", 0, "03", "n/a", "Food, Dairy, Milk", 9.0),
     obs_row("data_6_1_2025.csv", 0, "04", "7-1-2025", None, 1.0)],
    [obs_row("data_7_1_2025.csv", 1, "01", "6-1-2025", "Food, Dairy, Milk", 2.0, promo="-10%"),
     obs_row("data_7_1_2025.csv", 1, "05", "7-1-2025", "Food, Dairy,  Milk ", None),
     obs_row("data_7_1_2025.csv", 1, "06", "31-02-2025", "Food, Oil", 5.0)],
    [obs_row("data_14_1_2025.csv", 8, "01", "14-1-2025", "Food, Dairy, Milk", 2.5),
     obs_row("data_14_1_2025.csv", 8, "07", "8-1-2025", "Food, Dairy, Milk", 4.0),
     obs_row("data_14_1_2025.csv", 8, "08", "14-1-2025", "Food, Oil", 7.0, merchant="Beta")],
    [obs_row("data_30_1_2025.csv", 24, "09", "2-1-2025", "Food, Oil", 6.0),
     obs_row("data_30_1_2025.csv", 24, "01", "6-1-2025", "Food, Dairy, Milk", 2.0)],
]


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _hashable(v):
    if isinstance(v, (list, tuple)):
        return tuple(_hashable(x) for x in v)
    return v


def as_set(df, cols):
    return {tuple(_hashable(r[c]) for c in cols) for r in df.collect()}


def test_weekly_medians_stream_equals_batch_with_restart_and_replay(spark, tmp_dir):
    source, state = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "state")
    for rows in FILES[:2]:
        land(spark, source, rows, OBSERVATIONS)
    SW.run_weekly_medians(spark, source, state, max_files_per_trigger=1)
    for rows in FILES[2:]:
        land(spark, source, rows, OBSERVATIONS)
    got = SW.run_weekly_medians(spark, source, state, max_files_per_trigger=1)
    everything = spark.createDataFrame([r for f in FILES for r in f], OBSERVATIONS)
    expected = I.week_medians(H.dedup_history(everything))
    cols = ["category", "week_start", "year_week", "median_price", "n_rows"]
    assert as_set(got, cols) == as_set(expected, cols)
    assert ("Milk", dt.date(2025, 1, 6)) in {(c, w) for c, w, *_ in as_set(got, cols)}
    SW.merge_batch(spark, spark.createDataFrame(FILES[3], OBSERVATIONS), state)
    assert as_set(SW.published_series(spark, state), cols) == as_set(expected, cols)


def test_history_stream_equals_batch(spark, tmp_dir):
    source, state = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "state")
    for rows in FILES:
        land(spark, source, rows, OBSERVATIONS)
    got = SH.run_history_dedup(spark, source, state, max_files_per_trigger=2)
    everything = spark.createDataFrame([r for f in FILES for r in f], OBSERVATIONS)
    good, bad = H.split_unreadable_dates(
        everything.groupBy(*[c for c in everything.columns if c not in ("source_file", "landed_at")])
        .agg(F.min("landed_at").alias("first_landed_at")))
    cols = got.columns
    assert as_set(got, cols) == as_set(good.select(*cols), cols)
    assert SH.quarantined(spark, state).count() == bad.count() == 2
    SH.merge_batch(spark, spark.createDataFrame(FILES[0], OBSERVATIONS), state)
    assert SH.run_history_dedup(spark, source, state).count() == good.count()


def test_feed_stream_waits_for_late_header(spark, tmp_dir):
    feeds = [(1, T0, "prices_1.json", [(1, "Alpha"), (1, "Shadowed"), (2, "Beta")], [(7, "Farm")],
              [(10, "Food", [(11, "Dairy", [(12, "Old milk"), (12, "Milk")])])])]
    products = [
        (1, 0, "0001", "Milk 1l", '{"date": "6-1-2025", "unit": "l"}', "[10, 11, 12]", "False", None, 7,
         [("1", "2.0"), ("2", "2.2")]),
        (1, 1, "0002", "Salt", '{"date": "06-01-2025"}', "12", "False", None, 8, [("9", "")]),
        (1, 2, "0003", "None", '{"date": "6-1-2025"}', "[]", "False", None, 7, []),
    ]
    fdir, pdir = os.path.join(tmp_dir, "feeds"), os.path.join(tmp_dir, "products")
    state = os.path.join(tmp_dir, "state")
    land(spark, pdir, products, FEED_PRODUCTS)
    spark.createDataFrame([], FEEDS).write.mode("append").parquet(fdir)
    first = SF.run_feed_ingest(spark, fdir, pdir, state)
    assert first.count() == 0
    land(spark, fdir, feeds, FEEDS)
    got = SF.run_feed_ingest(spark, fdir, pdir, state)
    expected = FD.normalize_feed(spark.createDataFrame(feeds, FEEDS), spark.createDataFrame(products, FEED_PRODUCTS))
    assert as_set(got, got.columns) == as_set(expected.select(*got.columns), got.columns)
    names = {(r.position, r.price_index): (r.merchant, r.supplier_name, r.category_name) for r in got.collect()}
    assert names[(0, 0)] == ("Alpha", "Farm", "Food, Dairy, Milk")
    assert names[(1, 0)] == ("not found", "not found", None)


def test_basket_stream_refetch_replaces_period(spark, tmp_dir):
    def doc(bid, day, frm, to, items):
        return (bid, T0 + dt.timedelta(days=day), frm, to, {"Alpha": {"basket": items}})
    docs = [
        [doc(1, 0, "6-1-2025", "12-1-2025", [{"name": "milk", "price": "1.0", "retailer": "x"}])],
        [doc(2, 1, "06-01-2025", "12-01-2025", [{"name": "oil", "price": "5.0"}, {"name": "tea"}]),
         doc(3, 1, "13-1-2025", "19-1-2025", [{"name": "salt"}])],
        [doc(4, 2, "13-1-2025", "19-1-2025", [])],
    ]
    source, state = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "state")
    for d in docs:
        land(spark, source, d, BASKETS)
    got = SB.run_basket_ingest(spark, source, state)
    expected = FD.ingest_baskets(spark.createDataFrame([d for b in docs for d in b], BASKETS))
    cols = ["basket_id", "retailer", "from", "to", "item_no", "fields"]
    assert as_set(got, cols) == as_set(expected, cols)
    assert {r.basket_id for r in got.collect()} == {2}


def test_csv_snapshots_with_drifting_headers_stream_by_column_name(spark, tmp_dir):
    """Two CSV snapshots (made up for the test) list their columns in different orders."""
    cols = ["product_id", "name", "date", "unit", "category_name", "category_codes", "monimi_meiosi", "promo",
            "supplier_name", "supplier_code", "merchant", "price"]
    moved = [c for c in cols if c != "category_name"] + ["category_name"]
    first = ",".join(cols) + "\n" + '01,"Milk, 1l",6-1-2025,l,"Food, Dairy, Milk",[1],False,,Farm,7,Alpha,2.0\n'
    second = ",".join(moved) + "\n" + '02,Milk 2l,7-1-2025,l,[1],False,,Farm,7,Beta,3.0,"Food, Dairy, Milk"\n'
    source, state = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "state")
    os.makedirs(source)
    for name, text in [("data_6_1_2025.csv", first), ("data_7_1_2025.csv", second)]:
        with open(os.path.join(source, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = SW.run_weekly_medians(spark, source, state, fmt="csv", max_files_per_trigger=1).collect()
    assert [(r.category, r.median_price, r.n_rows) for r in got] == [("Milk", 2.5, 2)]


def test_dates_written_differently_are_different_rows(spark, tmp_dir):
    row = FILES[0][0]
    at = OBSERVATIONS.fieldNames().index("date")
    for text in ("6-1-2025", "06-01-2025", "6-1-2025"):
        one = tuple(text if i == at else v for i, v in enumerate(row))
        SH.merge_batch(spark, spark.createDataFrame([one], OBSERVATIONS), tmp_dir)
    assert SH.history_so_far(spark, tmp_dir).count() == 2
