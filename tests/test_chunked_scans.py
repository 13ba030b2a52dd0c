"""Ordered scans split into chunks give the single-window result whatever the
chunk width: one message per chunk, a few per chunk, or one chunk."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import asof, enrich, prefix, routing, snapshot, windows
from ledgerflow.plans import enrichment, inputs
from ledgerflow.plans.expected import expected_sql
from ledgerflow.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_FIELDS, ENRICHED_COLUMNS
from tests.frames import assert_same, duck

# seq advances by about 32768 per message in these tables.
WIDTHS = [32768, 400_000, 50_000_000, 1 << 40]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("width", WIDTHS)
def test_running_count(spark, odd, width):
    rows = inputs.transaction_messages(spark, odd).select("seq", "customer_id")
    got = prefix.running_count(rows, ["customer_id"], chunk=width).select("seq", "customer_id", "running_count")
    want = duck(expected_sql("customer_running_count"), odd)[["seq", "customer_id", "running_count"]]
    assert_same(got, want, f"running_count/{width}")


@pytest.mark.parametrize("width", WIDTHS)
def test_prior_max(spark, odd, width):
    rows = inputs.transaction_messages(spark, odd).select("seq", "event_time")
    got = windows.tag_late(rows, chunk=width).select("seq", "event_time", "prior_max", "late_per_event",
                                                     "late_periodic")
    assert_same(got, duck(expected_sql("tag_late_events"), odd), f"prior_max/{width}")


@pytest.mark.parametrize("width", WIDTHS)
def test_running_share(spark, odd, width):
    tagged = routing.sides(inputs.transaction_messages(spark, odd)).select("seq", "side")
    got = routing.running_share(tagged, chunk=width).select("seq", "side", "share", "line")
    assert_same(got, duck(expected_sql("credit_debit_share"), odd), f"share/{width}")


@pytest.mark.parametrize("width", WIDTHS)
def test_buffered_enrichment(spark, odd, width):
    got = enrich.enrich_buffered(inputs.transaction_messages(spark, odd), inputs.customer_messages(spark, odd),
                                 keep="last", chunk=width).select(*ENRICHED_COLUMNS)
    assert_same(got, duck(expected_sql("buffering_enrichment"), odd), f"buffered/{width}")


@pytest.mark.parametrize("width", WIDTHS)
def test_bounded_wait(spark, odd, width):
    got = enrich.enrich_waiting(inputs.transaction_messages(spark, odd, envelope=True),
                                inputs.customer_messages(spark, odd, envelope=True), 3_600_000, 10, chunk=width)
    assert_same(got, duck(expected_sql("bounded_wait_enrichment"), odd), f"waiting/{width}")


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_later_misses_are_counted_across_chunks(spark, width):
    """25 transactions before the customer's first version, each sent twice, and some after it."""
    facts = spark.range(40).selectExpr("id * 2 as seq", "'a' as k").unionByName(spark.createDataFrame([(3, "b")], "seq long, k string"))
    log = spark.createDataFrame([(49, "a"), (61, "a")], "seq long, k string")
    got = asof.asof_latest(facts.union(facts), log, F.col("k"), F.col("k"), F.struct("seq"), chunk=width).collect()
    assert {(r.k, r.seq): r.later_misses for r in got} == {("b", 3): None} | {("a", 2 * i): 24 - i if i < 25 else None for i in range(40)}
    assert len(got) == 41


def test_waiting_misses_need_no_shuffle_of_their_own(spark, odd):
    """Enriched rows are wide; shuffling and sorting them again to count misses takes most of a task's memory."""
    inputs_of = lambda envelope: [f(spark, odd, envelope) for f in (inputs.transaction_messages, inputs.customer_messages)]
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL")
    assert shuffles(enrich.enrich_waiting(*inputs_of(True), 3_600_000, 10)) == shuffles(enrich.enrich(*inputs_of(False))) > 0


@pytest.mark.parametrize("width", WIDTHS)
def test_version_history(spark, odd, width):
    history = snapshot.version_history(inputs.customer_messages(spark, odd), CUSTOMER_FIELDS, chunk=width)
    got = history.select("customer_id", "seq", "valid_to_seq", "is_current", "changed", *CUSTOMER_ATTRIBUTES)
    assert_same(got, duck(expected_sql("customer_version_history"), odd), f"history/{width}")


def test_planned_width_gives_enough_chunks(spark, odd):
    rows = inputs.transaction_messages(spark, odd)
    span = rows.select(F.max("seq") - F.min("seq") + 1).first()[0]
    width = prefix.plan_chunk(rows, min_chunks=16)
    assert -(-span // width) >= 16


def test_only_large_keys_are_split(spark, monkeypatch):
    monkeypatch.setattr(prefix, "ROWS_PER_CHUNK", 50)
    rows = spark.range(1000).selectExpr("id as seq", "if(id % 2 = 0, 'hot', concat('k', id % 97)) as k")
    tagged = prefix.chunked(rows, ["k"], "seq", None)
    chunks = {r.k: (r.n, r.s) for r in tagged.groupBy("k").agg(F.countDistinct("_chunk").alias("n"), F.max("_split").alias("s")).collect()}
    assert chunks.pop("hot") == (10, True) and set(chunks.values()) == {(1, False)}
    got = prefix.running_count(rows, ["k"]).where("k = 'hot'").selectExpr("seq div 2 + 1 as want", "running_count").collect()
    assert len(got) == 500 and all(r.want == r.running_count for r in got)


def test_retried_misses_are_spread_over_tasks(spark):
    """Neither well-formed ids, nor one id with most misses, nor misses without an id end in one task."""
    customers = spark.createDataFrame([(f"C{i}", "name", "mail", "d") for i in range(0, 300, 2)],
                                      "customer_id string, full_name string, email string, district_id string")
    ids = [f"C{i}" for i in range(300)] + ["C0"] * 400 + [None] * 400 + [" c2 "]
    misses = spark.createDataFrame(list(enumerate(ids)), "seq long, customer_id string").repartition(8)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = enrich.retry(misses, customers, many=100).withColumn("task", F.spark_partition_id()).collect()
        plain = misses.where("seq < 300")
        tasks = enrich.retry(plain, customers).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert Counter(r.reason for r in rows) == {"late_customer": 550, "unknown_customer": 150, "no_id": 400, "malformed_id": 1}
    assert {r.seq: r.found_customer_id for r in rows}[1100] == "C2" and len({r.seq for r in rows}) == 1101
    assert max(Counter(r.task for r in rows).values()) < 300 and max(r["count"] for r in tasks) < 150


def test_partitioned_writes_sort_bounded_parts(spark):
    """One large task's rows are written by several, so none sorts them all."""
    rows = spark.range(40_000).selectExpr("id as seq", "concat('C', id % 500) as customer_id", "sha2(string(id), 256) as text",
                                          "if(id % 9 = 0, 'missing', 'matched') as status").coalesce(1)
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "256k")
        out = enrichment._written(rows, "bounded-parts", "status")
    finally:
        spark.conf.set(name, before)
    files = out.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 40_000 and max(r["count"] for r in files) < 15_000
