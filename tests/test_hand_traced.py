"""Small hand-traced cases: enrichment transitions, running share, lateness,
key rewriting and CSV typing.  All ids and values are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerflow.operators import enrich, prefix, routing, windows
from ledgerflow.schemas import CUSTOMER_ATTRIBUTES, ENRICHED_COLUMNS


def _enrichment_inputs(spark):
    t = spark.createDataFrame([(1, "T1", "C1"), (2, "T2", "C1"), (4, "T3", "C1"), (6, "T4", "C1"), (7, "T5", "C2")],
                              "seq long, transaction_id string, customer_id string")
    for c in ["account_id", "type", "operation", "k_symbol"]:
        t = t.withColumn(c, F.lit("x"))
    t = t.withColumn("event_time", F.lit(None).cast("timestamp")).withColumn("amount", F.lit(1.0)) \
        .withColumn("balance", F.lit(1.0))
    c = spark.createDataFrame([(3, "C1", "v1"), (5, "C1", "v2")], "seq long, customer_id string, full_name string")
    for a in CUSTOMER_ATTRIBUTES:
        if a != "full_name":
            c = c.withColumn(a, F.lit(None).cast("string"))
    return t, c


def _key(row):
    return row[0], row[2], row[1] or ""


def _sorted(rows):
    return sorted(rows, key=_key)


def _pairs(df):
    return sorted(((r.transaction_id, r.full_name, r.status) for r in df.select(*ENRICHED_COLUMNS).collect()),
                  key=_key)


def test_enrichment_transitions(spark):
    t, c = _enrichment_inputs(spark)
    assert _pairs(enrich.enrich(t, c)) == _sorted([
        ("T1", None, "missing"), ("T2", None, "missing"), ("T3", "v1", "matched"), ("T4", "v2", "matched"),
        ("T5", None, "missing")])
    assert _pairs(enrich.enrich_buffered(t, c)) == _sorted([
        ("T1", None, "missing"), ("T2", None, "missing"), ("T2", "v1", "replayed"), ("T3", "v1", "matched"),
        ("T4", "v2", "matched"), ("T5", None, "missing")])
    assert _pairs(enrich.enrich_buffered(t, c, keep="all", emit_unmatched=False)) == _sorted([
        ("T1", "v1", "replayed"), ("T2", "v1", "replayed"), ("T3", "v1", "matched"), ("T4", "v2", "matched")])
    main, side = enrich.split_missing(enrich.enrich(t, c))
    assert sorted(r.transaction_id for r in main.collect()) == ["T3", "T4"]
    assert sorted(r.transaction_id for r in side.collect()) == ["T1", "T2", "T5"]
    counts = prefix.running_count(t.select("seq", "customer_id"), ["customer_id"])
    assert sorted((r.seq, r.running_count) for r in counts.collect()) == [(1, 1), (2, 2), (4, 3), (6, 4), (7, 1)]


def test_running_share(spark):
    rows = spark.createDataFrame([(1, "credits"), (2, "debits"), (3, "debits"), (4, "credits")], "seq long, side string")
    got = [(r.share, r.line) for r in routing.running_share(rows).orderBy("seq").collect()]
    assert got == [(100.0, "Total credits ratio so far: 100.0"), (50.0, "Total debits ratio so far: 50.0"),
                   (200 / 3, "Total debits ratio so far: 66.66666666666667"),
                   (50.0, "Total credits ratio so far: 50.0")]


def test_lateness_walkthrough(spark):
    times = [dt.datetime(2024, 1, 3, 23, 59, 59, 999000), dt.datetime(2024, 1, 4), dt.datetime(2024, 1, 3, 23, 59, 55),
             dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 4, 0, 0, 5), dt.datetime(2024, 1, 2)]
    rows = spark.createDataFrame([(i + 1, t) for i, t in enumerate(times)], "seq long, event_time timestamp")
    marked = {r.seq: r for r in windows.mark_dropped(rows).collect()}
    assert [marked[i].late_periodic for i in range(1, 7)] == [False, False, False, True, False, True]
    assert [marked[i].dropped for i in range(1, 7)] == [False] * 5 + [True]
    assert marked[2].window_start == dt.datetime(2024, 1, 4) and marked[1].window_start == dt.datetime(2023, 12, 28)


def test_key_rewrite_and_routes(spark):
    df = spark.createDataFrame([("A0A1a", "credit"), ("AAA", "Credit"), (None, "Debit"), ("a", None)],
                               "account_id string, type string")
    got = routing.route(routing.rewrite_key(df, "account_id", "account_key"), "type").collect()
    assert [(r.account_key, r.route) for r in got] == [("C0C1a", "rejected"), ("CCC", "credits"), (None, "debits"),
                                                       ("a", "rejected")]
