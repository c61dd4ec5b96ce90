"""Price alerts: worked cases, and a stream that stops and goes on. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pricelens.sources.tables import OBSERVATIONS
from pricelens.streaming.alerts import JUDGED, WHOLE_EVERY, judge_landings, merge_batch, price_alerts, run_price_alerts


def test_landings_by_hand():
    found, seen = judge_landings([(1, 10, 5.0), (1, 9, 4.5), (2, 11, 4.4), (2, 11, 4.6), (3, 11, 1.0), (4, 12, 1.0), (5, 13, 0.9)], None)
    # Landing 3 is no later than landing 2, so its price only counts from then on; 4 equals it.
    assert found == [(2, 11, 4.4, 4.5), (5, 13, 0.9, 1.0)] and seen == (13, 0.9)
    assert judge_landings([(6, 13, 0.5)], seen) == ([], (13, 0.5))


def test_stream_goes_on_after_a_stop(spark, tmp_dir):
    def land(day, *rows):
        made = [{"source_file": f"{day}", "landed_at": dt.datetime(2024, 1, day, 12), "product_id": p, "merchant": m, "date": d, "price": x} for p, m, d, x in rows]
        (spark.createDataFrame([tuple(r.get(c) for c in OBSERVATIONS.fieldNames()) for r in made], OBSERVATIONS)
         .coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in"))
        alerts = run_price_alerts(spark, f"{tmp_dir}/in", f"{tmp_dir}/state")
        return sorted((r.landed_at.day, r.product_id, r.merchant, r.date.day, r.price, r.previous_low) for r in alerts.collect())

    assert land(1, ("1", "A", "01-01-2024", 5.0), ("1", "B", "01-01-2024", 1.0), ("2", "A", "01-01-2024", None)) == []
    first = (2, "1", "A", 2, 4.0, 5.0)
    assert land(2, ("1", "A", "02-01-2024", 4.0), ("1", "A", "02-01-2024", 4.0), ("1", "not found", "02-01-2024", 0.1)) == [first]
    assert land(3, ("1", "A", "01-01-2024", 2.0), ("1", "B", "x", 0.5), ("2", "A", "03-01-2024", 9.0)) == [first]
    assert land(4, ("1", "A", "04-01-2024", 3.0), ("1", "B", "4-1-2024", 0.9)) == [first, (4, "1", "B", 4, 0.9, 1.0)]


def test_an_item_is_remembered_over_many_batches(spark, tmp_dir):
    """Batches are judged in a few tasks, and an item that was away since the last full list is still known."""
    def batch(number, *rows):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=number)
        made = [{"source_file": "f", "landed_at": day, "product_id": p, "merchant": "A", "date": f"{day:%d-%m-%Y}", "price": x} for p, x in rows]
        merge_batch(spark, spark.createDataFrame([tuple(r.get(c) for c in OBSERVATIONS.fieldNames()) for r in made], OBSERVATIONS), number, tmp_dir)
        stored = spark.read.schema(JUDGED).parquet(f"{tmp_dir}/batches/batch={number}").collect()
        return sorted((r.product_id, r.price, r.previous_low) for r in stored if r.alert), {r.product_id for r in stored if not r.alert}

    assert batch(0, ("1", 5.0), ("2", 3.0)) == ([], {"1", "2"})
    assert batch(1, ("2", 2.0)) == ([("2", 2.0, 3.0)], {"2"})
    assert batch(1, ("2", 2.0)) == ([("2", 2.0, 3.0)], {"2"})
    assert batch(WHOLE_EVERY, ("3", 1.0)) == ([], {"1", "2", "3"})
    assert batch(WHOLE_EVERY + 1, ("1", 4.0), ("2", 2.5)) == ([("1", 4.0, 5.0)], {"1", "2"})


def test_alerts_need_no_python_call_per_item(spark):
    rows = spark.createDataFrame([], OBSERVATIONS)
    plan = price_alerts(rows, spark.createDataFrame([], JUDGED))._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "FlatMapGroups" not in plan
