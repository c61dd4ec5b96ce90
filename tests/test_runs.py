"""Jobs that write their outputs and state: sorted history, partitioned sinks, versioned series."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from pricelens.operators import incremental as I
from pricelens.plans import incremental, ingest, weekly
from pricelens.sources.tables import BASKETS, read_dashboard_docs, read_observations


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def test_history_is_written_in_date_order_with_counts(spark, tiny, tmp_dir):
    counts = ingest.run_consolidate_history(spark, tiny, tmp_dir)
    cover = weekly.snapshot_coverage(spark, tiny).collect()[0]
    assert counts["n_rows"] == cover.n_rows
    assert counts["n_duplicates_removed"] == cover.n_duplicates
    assert counts["n_quarantined"] == cover.n_bad_dates
    files = sorted(f for f in os.listdir(os.path.join(tmp_dir, "history")) if f.endswith(".parquet"))
    dates = [d for f in files for d in pq.read_table(os.path.join(tmp_dir, "history", f))["date"].to_pylist()]
    assert dates == sorted(dates) and len(dates) == counts["n_history"]


def test_bootstrap_writes_rows_and_series(spark, tiny, tmp_dir):
    series = incremental.run_bootstrap(spark, tiny, tmp_dir)
    expected = incremental.bootstrap_series(read_observations(spark, tiny))
    assert sorted(map(tuple, series.collect())) == sorted(map(tuple, expected.collect()))
    assert os.path.isdir(os.path.join(tmp_dir, "rows"))


def test_catch_up_publishes_a_new_version_only_when_needed(spark, tiny, tmp_dir):
    first = incremental.run_refresh_weekly_state(spark, tiny, tmp_dir)
    docs = read_dashboard_docs(spark, tiny)
    expected = I.refresh_weekly_state(I.import_dashboard_state(docs), I.current_document(docs).select("written_at"),
                                      read_observations(spark, tiny))
    assert sorted(map(str, first.collect())) == sorted(map(str, expected.collect()))
    versions = os.listdir(os.path.join(tmp_dir, "weekly"))
    again = incremental.run_refresh_weekly_state(spark, tiny, tmp_dir)
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
    assert os.listdir(os.path.join(tmp_dir, "weekly")) == versions


def test_rerunning_partitioned_sinks_is_idempotent(spark, tiny, tmp_dir):
    first = ingest.run_normalize_feed(spark, tiny, os.path.join(tmp_dir, "rows")).count()
    again = ingest.run_normalize_feed(spark, tiny, os.path.join(tmp_dir, "rows"))
    assert first == again.count() == ingest.normalize_feed(spark, tiny).count()
    assert all(isinstance(r["fetch_date"], dt.date) for r in again.select("fetch_date").distinct().collect())
    first = ingest.run_ingest_baskets(spark, tiny, os.path.join(tmp_dir, "baskets")).count()
    again = ingest.run_ingest_baskets(spark, tiny, os.path.join(tmp_dir, "baskets"))
    assert first == again.count() == ingest.ingest_baskets(spark, tiny).count()


def test_basket_history_is_written_by_validity_start(spark, tiny, tmp_dir):
    written = ingest.run_consolidate_baskets(spark, tiny, os.path.join(tmp_dir, "baskets"))
    assert written.count() == ingest.consolidate_baskets(spark, tiny).count()
    files = sorted(f for f in os.listdir(os.path.join(tmp_dir, "baskets")) if f.endswith(".parquet"))
    starts = [d for f in files for d in pq.read_table(os.path.join(tmp_dir, "baskets", f))["from"].to_pylist()]
    assert starts == sorted(starts)


def test_written_history_reads_back_typed_and_pruned(spark, tiny, tmp_dir):
    from pricelens.sources.files import read_history
    ingest.run_consolidate_history(spark, tiny, tmp_dir)
    back = read_history(spark, os.path.join(tmp_dir, "history"), ["date", "price"])
    assert back.columns == ["date", "price"]
    assert dict(back.dtypes) == {"date": "date", "price": "double"}
    assert back.count() == ingest.consolidate_history(spark, tiny).count()


def test_an_empty_refetch_clears_its_period(spark, tmp_dir):
    """Made-up baskets: the second fetch of the period has no items."""
    fetches = [(1, dt.datetime(2025, 1, 5), "6-1-2025", "12-1-2025", {"Alpha": {"basket": [{"name": "milk"}]}}),
               (2, dt.datetime(2025, 1, 6), "06-01-2025", "12-01-2025", {"Alpha": {"basket": []}})]
    for n, left in ((1, 1), (2, 0)):
        folder = os.path.join(tmp_dir, str(n))
        spark.createDataFrame(fetches[:n], BASKETS).write.parquet(os.path.join(folder, "baskets.parquet"))
        assert ingest.run_ingest_baskets(spark, folder, os.path.join(tmp_dir, "periods")).count() == left
