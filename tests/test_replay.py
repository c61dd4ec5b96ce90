"""The loop-free replay equals a literal file-by-file simulation of the daily refresh rules."""

from __future__ import annotations

import datetime as dt
import os
import re
import statistics

import pandas as pd
import pytest

from pricelens.plans import incremental

DAY_FIRST = re.compile(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$")


def parse(s):
    if s is None or not DAY_FIRST.match(s):
        return None
    d, m, y = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def leaf(path):
    if path is None:
        return None
    out = path.rsplit(",", 1)[-1].strip()
    return out or None


def monday(d):
    return d - dt.timedelta(days=d.weekday())


def simulate(obs: pd.DataFrame) -> set:
    """Apply files one at a time, exactly as the daily refresh would."""
    obs = obs.astype(object).where(obs.notna(), None)
    obs["d"] = [parse(s) for s in obs["date"]]
    order = (obs.groupby("source_file")["landed_at"].min().reset_index()
             .sort_values(["landed_at", "source_file"])["source_file"])
    by_file = dict(tuple(obs.groupby("source_file")))
    cells, cats, weeks = {}, set(), set()
    open_week, open_keys, last = None, set(), None
    for f in order:
        rows = by_file[f]
        dates = [d for d in rows["d"] if d is not None]
        if not dates:
            continue
        latest = max(dates)
        if last is not None and latest <= last:
            continue
        counts = pd.Series([monday(d) for d in dates]).value_counts()
        week = max(counts.index, key=lambda w: (counts[w], w))
        keys = {(r.product_id, r.merchant, r.d, r.category_name, r.price)
                for r in rows.itertuples() if r.d is not None and week <= r.d <= week + dt.timedelta(days=6)}
        open_keys = open_keys | keys if week == open_week else keys
        open_week = week
        prices = {}
        for _, _, _, cat_path, price in open_keys:
            c = leaf(cat_path)
            if c is not None and price is not None:
                prices.setdefault(c, []).append(price)
        for c, ps in prices.items():
            cells[(c, week)] = statistics.median(ps)
        cats |= set(prices)
        weeks.add(week)
        last = latest
    out = set()
    if weeks:
        w = min(weeks)
        while w <= max(weeks):
            for c in cats:
                v = cells.get((c, w))
                out.add((c, w, None if v is None else round(v, 9)))
            w += dt.timedelta(days=7)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_simulation(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    obs = pd.read_parquet(os.path.join(path, "observations.parquet"))
    expected = simulate(obs)
    got = {(r.category, r.week_start, None if r.median_price is None else round(r.median_price, 9))
           for r in incremental.dominant_week_replay(spark, path).collect()}
    assert got == expected
