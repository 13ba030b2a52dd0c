"""Jobs whose result SQL cannot state exactly: approximate summaries within
their error bounds, CSV-based jobs against a plain reading of the files."""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from ledgerflow.plans import activity, enrichment
from ledgerflow.plans.expected import expected_sql
from tests.frames import duck
from tests.test_ingest import fields


def _ts(value) -> str:
    return pd.Timestamp(value).tz_localize(None).isoformat() if pd.Timestamp(value).tzinfo else \
        pd.Timestamp(value).isoformat()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_weekly_active_customers_within_ten_percent(spark, base):
    exact = duck("""
        SELECT epoch_ms(value.event_time - (value.event_time % 604800000 + 604800000) % 604800000) AS window_start,
               count(DISTINCT value.customer_id) AS n
        FROM txn_topic WHERE value.event_time IS NOT NULL AND value.customer_id IS NOT NULL GROUP BY 1""", base)
    want = {_ts(w): n for w, n in zip(exact.window_start, exact.n)}
    got = {_ts(r.window_start): r.active_customers
           for r in activity.approx_weekly_active_customers(spark, base).collect()}
    assert set(got) == set(want)
    for w, n in want.items():
        assert abs(got[w] - n) <= 0.1 * n, (w, got[w], n)


def test_lateness_quantiles_within_rank_error(spark, base):
    tagged = duck(expected_sql("tag_late_events"), base)
    tagged["lag"] = ((tagged.prior_max - tagged.event_time).dt.total_seconds() * 1000).fillna(0).clip(lower=0)
    tagged["window_start"] = tagged.event_time.dt.floor("D") - (
        (tagged.event_time.dt.floor("D") - np.datetime64("1970-01-01")).dt.days % 7).astype("timedelta64[D]")
    got = {_ts(r.window_start): r for r in activity.lateness_quantiles(spark, base).collect()}
    for w, grp in tagged.groupby("window_start"):
        r = got[_ts(w)]
        lags = np.sort(grp.lag.round().astype("int64").to_numpy())
        assert r.rows == len(lags)
        for q, v in [(0.5, r.p50_lag_ms), (0.9, r.p90_lag_ms), (0.99, r.p99_lag_ms)]:
            ranks = np.nonzero(lags == v)[0]
            assert len(ranks), (w, q, v)
            target = q * len(lags)
            assert min(abs(ranks + 1 - target).min(), abs(ranks - target).min()) <= 0.01 * len(lags) + 1


def test_heavy_hitters_bounds(spark, base):
    counts = duck("""SELECT value.customer_id AS c, count(DISTINCT seq) AS n FROM txn_topic
                     WHERE value.customer_id IS NOT NULL GROUP BY 1""", base)
    n = counts.n.sum()
    got = {r.customer_id: r.est_transactions for r in activity.heavy_hitter_customers(spark, base).collect()}
    exact = dict(zip(counts.c, counts.n))
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.005 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def _lines(base, table):
    return duckdb.sql(f"SELECT path, line_no, line FROM '{os.path.join(base, table)}.parquet'").fetchall()


def test_snapshot_merge_with_csv(spark, base):
    latest = {}
    for path, no, line in _lines(base, "customer_csv"):
        f = fields(line)
        if no == 1 or len(f) < 20:
            continue
        row = (f[0], f[1], f[7], f"{f[8]} {f[9]} {f[10]}", *f[11:20])
        if f[0] not in latest or (path, no) > latest[f[0]][0]:
            latest[f[0]] = ((path, no), row)
    want = {cid: (*row, "csv") for cid, (_, row) in latest.items()}
    snap = duck(expected_sql("customer_snapshot"), base)
    for rec in snap.itertuples(index=False):
        if rec.customer_id not in want:
            want[rec.customer_id] = (*[getattr(rec, c) for c in snap.columns[:13]], "topic")
    got = {r.customer_id: tuple(r) for r in enrichment.customer_snapshot_merge_csv(spark, base).collect()}
    assert got == want
