"""The bucketed archive and the clustered layout hold the consolidated history."""

from __future__ import annotations

import glob
import re

import pyarrow.parquet as pq

from pricelens.operators import history as H
from pricelens.sources.layout import write_clustered
from pricelens.sources.tables import read_observations


def test_filters_read_few_of_the_files(spark, sf_small, tmp_dir):
    rows, _ = H.split_unreadable_dates(H.distinct_rows(read_observations(spark, sf_small)))
    write_clustered(rows, f"{tmp_dir}/out", ["category_name", "date"], files=64)
    files = [pq.read_table(f, columns=["category_name", "date"]) for f in glob.glob(f"{tmp_dir}/out/*.parquet")]
    assert len(files) == 64
    for column in ("category_name", "date"):
        ranges = [(min(v), max(v)) for v in ([x for x in t[column].to_pylist() if x is not None] for t in files) if v]
        values = {x for t in files for x in t[column].to_pylist() if x is not None}
        share = sum(low <= x <= high for x in values for low, high in ranges) / len(values) / len(files)
        print(column, share)
        assert share < 0.25
