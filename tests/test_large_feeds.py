"""Feed documents cut into parts give the entries of documents read whole."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pricelens.operators.feed import normalize_feed
from pricelens.sources.files import read_price_feed
from pricelens.sources.large_feeds import read_large_feed


def _entry(i: int, **more) -> dict:
    """A made-up product whose texts look like the document's own syntax."""
    return {"barcode": str(i), "name": f'Γάλα "barcode": {{ {i}', "extra_fields": json.dumps({"barcode": i, "unit": "}, {"}), "category": [1, 2, i],
            "promo": None, "supplier": i, "prices": [{"merchant_uuid": "1", "price": "1.5"}] * (i % 3), **more}


def _write(path: str, products: list[dict], indent: int | None = None) -> None:
    result = {"products": products, "merchants": [{"merchant_uuid": 1, "name": "A"}], "suppliers": [{"id": 1, "name": "S"}], "categories": []}
    with open(path, "w", encoding="utf-8") as f:
        json.dump({"context": {"MAPP_PRODUCTS": {"result": result}}}, f, ensure_ascii=False, indent=indent)


@pytest.fixture
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_equals_documents_read_whole(spark, tmp_dir, small_parts):
    _write(f"{tmp_dir}/long.json", [_entry(i) for i in range(300)])
    _write(f"{tmp_dir}/indented.json", [_entry(i) for i in range(40)], indent=1)
    _write(f"{tmp_dir}/none.json", [])
    _write(f"{tmp_dir}/value.json", [_entry(1), _entry(2, name="barcode"), _entry(3)])
    _write(f"{tmp_dir}/order.json", [_entry(1), {"name": "first", **{k: v for k, v in _entry(2).items() if k != "name"}}])
    assert spark.read.option("lineSep", '"barcode"').text(f"{tmp_dir}/long.json").rdd.getNumPartitions() > 5
    parts, whole = read_large_feed(spark, f"{tmp_dir}/*.json"), read_price_feed(spark, f"{tmp_dir}/*.json")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(parts[0]) == rows(whole[0])
    packed = F.regexp_replace("category", r"\s", "")
    assert parts[1].columns == whole[1].columns
    assert rows(parts[1].withColumn("category", packed)) == rows(whole[1].withColumn("category", packed))
    assert rows(normalize_feed(*parts)) == rows(normalize_feed(*whole)) != []
    assert read_large_feed(spark, f"{tmp_dir}/long.json")[1].count() == 300
