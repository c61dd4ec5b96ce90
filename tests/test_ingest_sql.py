"""Every ingest and consolidation job agrees with its reference SQL, on the scaled and the odd tables."""

from __future__ import annotations

import os

import pytest

from pricelens.plans import ingest, ingest_sql
from tests.compare import assert_same, duck

JOBS = [
    "category_nodes", "category_paths", "merchant_dictionary", "supplier_dictionary", "category_lookup",
    "normalize_feed", "ingest_baskets", "consolidate_baskets", "consolidate_history", "latest_snapshot",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, folder, name):
    df = getattr(ingest, name)(spark, folder)
    assert_same(df, duck(folder), getattr(ingest_sql, name.upper()), digits=9)
