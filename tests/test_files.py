"""Raw landed files: feed and basket JSON documents, CSV snapshots with differing headers.

All documents and rows here are made up for the tests. The feed document is
the worked example of the feed normalisation: repeated merchant ids (first
wins), a leaf uuid listed twice (last wins), a category name with a comma,
unknown ids, a bare id instead of a list and a product without prices.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import os

import pytest

from pyspark.sql import functions as F

from pricelens.operators import feed as FD
from pricelens.operators import incremental as I
from pricelens.sources import files

FEED = {"context": {"MAPP_PRODUCTS": {"result": {
    "merchants": [{"merchant_uuid": 1, "name": "Alpha"}, {"merchant_uuid": 1, "name": "Shadowed"},
                  {"merchant_uuid": 2, "name": "Beta"}],
    "suppliers": [{"id": 7, "name": "Farm"}],
    "categories": [{"uuid": 10, "name": "Food", "sub_categories": [
        {"uuid": 11, "name": "Dairy", "sub_sub_categories": [
            {"uuid": 12, "name": "Old milk"}, {"uuid": 12, "name": "Γάλα"}]},
        {"uuid": 13, "name": "Salt, pepper", "sub_sub_categories": []}]}],
    "products": [
        {"barcode": "0001", "name": "Milk", "extra_fields": json.dumps({"date": "6-1-2025", "unit": "l"}),
         "category": [10, 11, 12], "monimi_meiosi": False, "promo": None, "supplier": 7,
         "prices": [{"merchant_uuid": "1", "price": "2.0"}, {"merchant_uuid": 2, "price": 2.2}]},
        {"barcode": "0002", "name": "Pepper", "extra_fields": json.dumps({"date": "06-01-2025"}),
         "category": [10, 13], "supplier": 8, "prices": [{"merchant_uuid": "9", "price": "0.5"}]},
        {"barcode": "0003", "name": "Odd", "extra_fields": "{}", "category": [10, 99], "supplier": 7,
         "prices": [{"merchant_uuid": "1", "price": "1.0"}]},
        {"barcode": "0004", "name": "Bare", "extra_fields": "{}", "category": 12, "supplier": 7,
         "prices": [{"merchant_uuid": "1", "price": "1.0"}]},
        {"barcode": "0005", "name": "Empty", "extra_fields": "{}", "category": [10], "supplier": 7,
         "prices": []},
    ]}}}}


def test_feed_document_worked_example(spark, tmp_dir):
    path = os.path.join(tmp_dir, "prices_6_1_2025.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(FEED, fh, ensure_ascii=False, indent=2)
    headers, products = files.read_price_feed(spark, tmp_dir)
    assert len(FD.category_nodes(headers).collect()) == 5
    assert len(FD.category_paths(headers).collect()) == 2
    rows = {(r.product_id, r.merchant): (r.supplier_name, r.category_name, r.price, r.date, r.unit)
            for r in FD.normalize_feed(headers, products).collect()}
    assert rows == {
        ("0001", "Alpha"): ("Farm", "Food, Dairy, Γάλα", 2.0, dt.date(2025, 1, 6), "l"),
        ("0001", "Beta"): ("Farm", "Food, Dairy, Γάλα", 2.2, dt.date(2025, 1, 6), "l"),
        ("0002", "not found"): ("not found", "Food, Salt, pepper", 0.5, dt.date(2025, 1, 6), None),
        ("0003", "Alpha"): ("Farm", "Food, Not found", 1.0, None, None),
        ("0004", "Alpha"): ("Farm", None, 1.0, None, None),
    }
    leaves = {r.position: r.leaf for r in FD.category_lookup(products, headers).collect()}
    assert leaves[0] == "Γάλα" and leaves[1] == "pepper" and leaves[3] is None


def test_basket_document(spark, tmp_dir):
    doc = {"from": "6-1-2025", "to": "12-01-2025",
           "retailers": {"Alpha": {"basket": [{"name": "milk", "price": "1.0", "retailer": "x"},
                                              {"name": "tea", "origin": "GR"}]}}}
    with open(os.path.join(tmp_dir, "basket.json"), "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    items = FD.ingest_baskets(files.read_basket_feed(spark, tmp_dir)).orderBy("item_no").collect()
    assert [(r.retailer, r.item_no) for r in items] == [("Alpha", 0), ("Alpha", 1)]
    assert [(f.key, f.value) for f in items[0].fields] == [("name", "milk"), ("price", "1.0")]
    assert items[0]["from"] == dt.date(2025, 1, 6) and items[0]["to"] == dt.date(2025, 1, 12)


def test_snapshots_match_columns_by_name(spark, tmp_dir):
    cols = ["product_id", "name", "date", "unit", "category_name", "category_codes", "monimi_meiosi", "promo",
            "supplier_name", "supplier_code", "merchant", "price"]
    first = ",".join(cols) + "\n" + '0001,"Milk, fresh ""A""",6-1-2025,l,"Food, Dairy, Milk","[1, 2]",False,,Farm,7,Alpha,2.0\n'
    moved = [c for c in cols if c != "category_name"] + ["category_name"]
    second = ",".join(moved) + "\n" + '0002,Tea,7-1-2025,kg,12,False,,Farm,7,Beta,3.5,"Food, Tea"\n'
    for name, text in [("data_6_1_2025.csv", first), ("data_7_1_2025.csv", second)]:
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = {r.product_id: r for r in files.read_snapshots(spark, os.path.join(tmp_dir, "data_*.csv")).collect()}
    assert rows["0001"].name == 'Milk, fresh "A"'
    assert rows["0001"].category_name == "Food, Dairy, Milk" and rows["0001"].price == 2.0
    assert rows["0002"].category_name == "Food, Tea" and rows["0002"].price == 3.5
    assert rows["0002"].category_codes == "12" and rows["0002"].source_file == "data_7_1_2025.csv"


def test_no_snapshot_files_is_empty(spark, tmp_dir):
    assert files.read_snapshots(spark, os.path.join(tmp_dir, "none_*.csv")).count() == 0


def test_snapshot_rerun_replaces_only_that_day(spark, tmp_dir):
    out = os.path.join(tmp_dir, "snapshots")
    a = spark.createDataFrame([("0001", 1.0)], "product_id string, price double")
    b = spark.createDataFrame([("0002", 2.0)], "product_id string, price double")
    files.write_snapshot(a, out, "2025-01-06")
    files.write_snapshot(b, out, "2025-01-07")
    files.write_snapshot(b, out, "2025-01-06")
    back = spark.read.option("header", True).csv(out).collect()
    assert sorted((str(r.snapshot_date), r.product_id) for r in back) == [
        ("2025-01-06", "0002"), ("2025-01-07", "0002")]


def test_dashboard_document_file_round_trip(spark, tmp_dir):
    doc = {"weeks": [], "week_start_dates": [], "all_weeks": ["2025-W01", "2025-W02"],
           "all_week_start_dates": ["2024-12-30", "2025-01-06"], "last_updated": "2025-01-10",
           "last_data_date": "2025-01-08", "last_week": "2025-W02", "prev_week": "2025-W01",
           "last_year_week": None, "baseline_period": None, "baseline_weeks_count": 8,
           "weekly_highlights": None,
           "categories": [{"name": "Milk", "weekly_median": [2.5, None], "pct_from_baseline": [], "stats": None},
                          {"name": "Tea", "weekly_median": [4.0], "pct_from_baseline": [], "stats": None}]}
    with open(os.path.join(tmp_dir, "dashboard.json"), "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    series = {(r.category, str(r.week_start), r.median_price)
              for r in I.import_dashboard_state(files.read_dashboard(spark, tmp_dir)).collect()}
    assert series == {("Milk", "2024-12-30", 2.5), ("Milk", "2025-01-06", None),
                      ("Tea", "2024-12-30", 4.0), ("Tea", "2025-01-06", None)}


def test_named_basket_fields_become_columns(spark):
    from pricelens.sources.tables import BASKETS
    # made-up basket document with a free item key and a document-level key inside an item
    doc = [(1, dt.datetime(2025, 1, 5), "6-1-2025", "12-1-2025",
            {"Alpha": {"basket": [{"name": "milk", "origin": "GR", "to": "x"}, {"name": "tea"}]}})]
    items = FD.explode_basket(spark.createDataFrame(doc, BASKETS), fields=["name", "origin", "to"]).orderBy("item_no")
    assert items.columns[-2:] == ["name", "origin"]
    assert [(r["name"], r["origin"], r["to"]) for r in items.collect()] == [
        ("milk", "GR", dt.date(2025, 1, 12)), ("tea", None, dt.date(2025, 1, 12))]


def test_snapshot_without_a_column_keeps_its_rows(spark, tmp_dir):
    """Made-up files: one has no promo column, one no price."""
    head = "product_id,name,date,merchant,price"
    for name, text in {"data_1_1_2025.csv": head + ",promo\n1,Tea,01-01-2025,A,1.5,yes\n",
                       "data_2_1_2025.csv": head + "\n2,Tea,02-01-2025,A,2.5\n"}.items():
        with open(os.path.join(tmp_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = {r.product_id: (r.promo, r.price) for r in files.read_snapshots(spark, os.path.join(tmp_dir, "data_*.csv")).collect()}
    assert rows == {"1": ("yes", 1.5), "2": (None, 2.5)}
    with open(os.path.join(tmp_dir, "data_3_1_2025.csv"), "w", encoding="utf-8") as f:
        f.write("product_id,date,merchant\n3,03-01-2025,A\n")
    with pytest.raises(ValueError, match="price in .*data_3_1_2025.csv"):
        files.read_snapshots(spark, os.path.join(tmp_dir, "data_*.csv"))


def test_csv_history_keeps_quoted_names(spark, tmp_dir):
    from pricelens.sources.sinks import write_sorted
    schema = files.read_history(spark, tmp_dir, fmt="csv").schema
    row = {f.name: None for f in schema} | {"name": 'Milk, "fresh", 1L', "merchant": "A", "price": 2.0}
    write_sorted(spark.createDataFrame([row], schema), os.path.join(tmp_dir, "history"), "date", "csv")
    back = files.read_history(spark, os.path.join(tmp_dir, "history"), fmt="csv").first()
    assert (back.name, back.merchant, back.price) == (row["name"], "A", 2.0)


def test_one_dominant_date_is_written_as_several_files(spark, tmp_dir):
    from pricelens.sources.sinks import write_sorted
    rows = spark.range(200_000).select(F.when(F.col("id") % 10 == 0, "2025-01-01").otherwise("2025-01-02").cast("date").alias("date"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sorted(rows, os.path.join(tmp_dir, "history"), "date")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = spark.read.parquet(os.path.join(tmp_dir, "history")).groupBy(F.input_file_name().alias("f")).agg(
        F.min("date").alias("low"), F.max("date").alias("high")).orderBy("f").collect()
    assert sum(str(p.high) == "2025-01-02" for p in parts) > 1
    assert all(a.high <= b.low for a, b in zip(parts, parts[1:]))


def test_archived_and_fetched_baskets_merge_into_one_history(spark, tmp_dir):
    """Made-up files: the same item archived as CSV and fetched as JSON counts once."""
    from pricelens.plans.ingest import merge_basket_files
    with open(os.path.join(tmp_dir, "a.csv"), "w", encoding="utf-8") as f:
        f.write('name,retailer,from,to,origin\n"Milk, ""fresh""",Alpha,6-1-2025,12-1-2025,\nTea,Alpha,31-2-2025,12-1-2025,\n')
    doc = {"from": "06-01-2025", "to": "12-01-2025",
           "retailers": {"Alpha": {"basket": [{"name": 'Milk, "fresh"', "origin": None, "from": "x"}, {"name": "Tea"}]}}}
    with open(os.path.join(tmp_dir, "b.json"), "w", encoding="utf-8") as f:
        json.dump(doc, f)
    merged = merge_basket_files(files.read_basket_csv(spark, f"{tmp_dir}/*.csv"), files.read_basket_feed(spark, f"{tmp_dir}/*.json"),
                                os.path.join(tmp_dir, "history"))
    assert sorted((r.retailer, str(r["from"]), [tuple(e) for e in r.fields]) for r in merged.collect()) == [
        ("Alpha", "2025-01-06", [("name", 'Milk, "fresh"')]), ("Alpha", "2025-01-06", [("name", "Tea")])]


def test_archive_stores_fetch_days_and_sets_unreadable_dates_aside(spark, tmp_dir):
    """The worked example's document beside a made-up snapshot that already holds one of its rows."""
    from pricelens.plans.ingest import update_price_archive
    with open(os.path.join(tmp_dir, "prices.json"), "w", encoding="utf-8") as f:
        json.dump(FEED, f, ensure_ascii=False)
    with open(os.path.join(tmp_dir, "data_6_1_2025.csv"), "w", encoding="utf-8") as f:
        f.write("price,merchant,product_id,name,date,category_name,category_codes,supplier_name,supplier_code\n"
                '0.5,not found,0002,Pepper,6-1-2025,"Food, Salt, pepper","[10, 13]",not found,8.0\n'
                "1.5,Beta,0009,Tea,30-2-2025,,,,\n")
    out = os.path.join(tmp_dir, "out")
    history = update_price_archive(files.read_snapshots(spark, f"{tmp_dir}/*.csv"),
                                   *files.read_price_feed(spark, f"{tmp_dir}/*.json"), out)
    assert sorted((r.product_id, r.merchant) for r in history.collect()) == [("0001", "Alpha"), ("0001", "Beta"), ("0002", "not found")]
    aside = spark.read.parquet(f"{out}/quarantine").collect()
    assert {(r.product_id, r.date) for r in aside} == {("0003", None), ("0004", None), ("0009", "30-2-2025")}
    assert spark.read.parquet(f"{out}/snapshots").select("fetch_date").distinct().count() == 1


def test_headers_with_line_breaks_and_many_orders(spark, tmp_dir):
    """Made-up files: quoted names hold line breaks, commas and quotes; orders differ; one file is empty."""
    names = ["product_id", "date", "merchant", "price", 'a "note",\nin two lines', "promo"]
    for i in range(60):
        order = names[i % 6:] + names[:i % 6]
        value = {"product_id": str(i), "date": "01-02-2025", "merchant": "A\nB", "price": "1.5", names[4]: 'x\n"y"', "promo": ""}
        with open(os.path.join(tmp_dir, f"data_{i}.csv"), "w", encoding="utf-8", newline="") as f:
            csv.writer(f, lineterminator="\r\n" if i % 2 else "\n").writerows([order, [value[n] for n in order], [value[n] for n in order]])
    open(os.path.join(tmp_dir, "data_none.csv"), "w").close()
    rows = files.read_snapshots(spark, os.path.join(tmp_dir, "data_*.csv")).collect()
    assert sorted(r.product_id for r in rows) == sorted([*map(str, range(60))] * 2)
    assert {(r.date, r.merchant, r.price, r.promo, r.name) for r in rows} == {("01-02-2025", "A\nB", 1.5, None, None)}
    assert all(r.source_file == f"data_{r.product_id}.csv" for r in rows)
    headers = files.csv_headers(spark, os.path.join(tmp_dir, "data_*.csv")).collect()
    assert len(headers) == 60 and all(sorted(h.names) == sorted(names) for h in headers)
