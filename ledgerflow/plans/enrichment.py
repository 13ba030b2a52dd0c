"""Jobs joining transactions with the customer changelog: enrichment and its
variants, customer snapshots and history, and the audits built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.functions.columns import account_key
from ledgerflow.operators import audit, enrich, snapshot, windows
from ledgerflow.plans.inputs import customer_messages, transaction_messages
from ledgerflow.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_FIELDS, ENRICHED_COLUMNS
from ledgerflow.session import job, new_work_dir
from ledgerflow.sources import csv_lines, json_payloads, topics


@job
def enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction with the latest customer version that arrived
    before it, or nulls; customer updates emit nothing."""
    return enrich.enrich(transaction_messages(spark, base_dir), customer_messages(spark, base_dir))


@job
def enrich_at_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction with the customer version valid when it happened, whatever the order of arrival."""
    history = topics.customer_rows(topics.read_table(spark, base_dir, topics.CUSTOMER_HISTORY_TOPIC), envelope=True)
    return enrich.enrich_at_time(transaction_messages(spark, base_dir), history)


@job
def buffering_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrichment that also replays a key's last missed transaction once the
    key's first version arrives."""
    return enrich.enrich_buffered(transaction_messages(spark, base_dir), customer_messages(spark, base_dir),
                                  keep="last", emit_unmatched=True).select(*ENRICHED_COLUMNS)


@job
def bounded_wait_enrichment(spark: SparkSession, base_dir: str, wait_ms: int = 3_600_000, most: int = 10) -> DataFrame:
    """Enrichment in which a miss waits up to an hour for its customer, at most ten a customer.

    Each transaction comes out once.  Rows are written by status, so that the
    missing ones are an output of their own, and read back.
    """
    rows = enrich.enrich_waiting(transaction_messages(spark, base_dir, envelope=True),
                                 customer_messages(spark, base_dir, envelope=True), wait_ms, most)
    return _written(rows, "bounded-wait", "status").select(*ENRICHED_COLUMNS)


@job
def enrich_buffered_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrichment that holds every miss until its key's first version
    arrives and emits it only then."""
    return enrich.enrich_buffered(transaction_messages(spark, base_dir), customer_messages(spark, base_dir),
                                  keep="all", emit_unmatched=False).select(*ENRICHED_COLUMNS)


@job
def enrich_buffered_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions still waiting for a customer when the input ends."""
    rows = transaction_messages(spark, base_dir).select("seq", "transaction_id", "customer_id", "event_time")
    return enrich.pending(topics.one_per_seq(rows), customer_messages(spark, base_dir))


@job
def side_output_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits (status 'matched', the main output) and misses (status
    'missing', the side output) of one enrichment pass."""
    return enrichment(spark, base_dir)


@job
def enrich_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main output of the side-output enrichment: transactions that met
    their customer (inner as-of match)."""
    return enrich.split_missing(enrichment(spark, base_dir))[0]


@job
def enrich_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output: transactions that found no customer at arrival (anti
    as-of match), never retried."""
    return enrich.split_missing(enrichment(spark, base_dir))[1]


def _by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_messages(spark, base_dir).withColumn("account_id", account_key("account_id"))


@job
def enrich_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrichment keyed on the rewritten account id instead of the
    transaction's customer id."""
    return enrich.enrich(_by_account(spark, base_dir), customer_messages(spark, base_dir),
                         fact_key=F.col("account_id"))


@job
def resumable_account_enrichment(spark: SparkSession, base_dir: str, start_seq: int | None = None) -> DataFrame:
    """The deployed job's result: transactions after the start mark enriched
    by account key against every customer version.  (The resumable stream
    is ``streaming.jobs.start_account_enrichment``.)"""
    facts = _by_account(spark, base_dir)
    if start_seq is not None:
        facts = facts.where(F.col("seq") > F.lit(start_seq))
    return enrich.enrich(facts, customer_messages(spark, base_dir), fact_key=F.col("account_id"))


def _looked_up(spark: SparkSession, base_dir: str, *more: str, attributes: tuple = ()) -> DataFrame:
    """The lookup behind the enrichment, with only the columns that an aggregate needs."""
    return enrich.lookup(transaction_messages(spark, base_dir).select("seq", "customer_id", *more),
                         customer_messages(spark, base_dir), attributes=attributes)


@job
def enrichment_miss_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer id: missed transactions, when, and whether the customer
    arrived later."""
    looked = _looked_up(spark, base_dir)
    return audit.miss_summary(looked)


@job
def late_customer_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose first version arrived after some of their transactions."""
    looked = _looked_up(spark, base_dir)
    return audit.late_arrivals(looked)


@job
def enrichment_lag_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, how long transactions waited for the first customer
    version, in messages: for reports on late onboarding."""
    return audit.waiting_times(_looked_up(spark, base_dir))


@job
def missing_retry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take up the enrichment's misses afterwards: why each missed, and the
    customer if one can be found now.

    The misses are read from the written side output.  Recovered and still
    missing rows are written apart (``recovered=true`` and ``=false``).
    """
    outputs = _written(enrichment(spark, base_dir), "enriched", "status")
    customers = _written(customer_snapshot(spark, base_dir), "customer-table")
    misses = outputs.where(F.col("status") == enrich.MISSING).select("seq", "transaction_id", "customer_id")
    retried = enrich.retry(misses, customers).withColumn("recovered", F.col("found_customer_id").isNotNull())
    return _written(retried, "retried-misses", "recovered").drop("recovered")


def _written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` as a new table in the shared folder.

    A partitioned write sorts the rows of each task.  They are dealt out by
    customer first, in parts of bounded size, so a task sorts no more than that.
    """
    path = new_work_dir(df.sparkSession, name)
    rows = df.hint("rebalance", F.col("customer_id")) if partition_by else df
    rows.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@job
def orphan_transaction_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids used by transactions that no customer message carries."""
    txn = transaction_messages(spark, base_dir).select("seq", "customer_id")
    return audit.orphans(txn, customer_messages(spark, base_dir))


@job
def weekly_match_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window: transactions enriched and missed."""
    rows = windows.with_window(_looked_up(spark, base_dir, "event_time").where(F.col("event_time").isNotNull()))
    return (rows.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("latest").isNotNull()).alias("matched"),
                 F.count_if(F.col("latest").isNull()).alias("missing"))
            .withColumn("matched_share", F.col("matched").cast("double") / F.col("transactions").cast("double")))


@job
def weekly_count_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window, transactions by the district of the customer version each
    was enriched with (misses in the null district)."""
    looked = _looked_up(spark, base_dir, "event_time", attributes=("district_id",))
    return windows.window_counts(looked.select("event_time", "latest.district_id"), keys=["district_id"], distinct=None)


@job
def customer_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current customer table: per id the version with the greatest seq."""
    versions = customer_messages(spark, base_dir, envelope=True).drop("key")
    return snapshot.latest_per_key(versions).select(*CUSTOMER_FIELDS, "seq", "message_time")


@job
def customer_snapshot_merge_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current customer table with a CSV load upserted over it: file rows
    (the last line of the last file per id) win over the changelog."""
    loaded = csv_lines.accepted(csv_lines.typed_customers(topics.read_table(spark, base_dir, topics.CUSTOMER_CSV)))
    from_files = (loaded.groupBy("customer_id")
                  .agg(F.max_by(F.struct(*CUSTOMER_ATTRIBUTES), F.struct("path", "line_no")).alias("_v"))
                  .select("customer_id", "_v.*").withColumn("source", F.lit("csv")))
    from_topic = customer_snapshot(spark, base_dir).select(*CUSTOMER_FIELDS).withColumn("source", F.lit("topic"))
    return snapshot.prefer_source(from_files, from_topic)


@job
def customer_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer version with the arrival range during which it was current."""
    versions = customer_messages(spark, base_dir)
    history = snapshot.version_history(versions, CUSTOMER_FIELDS)
    return history.select("customer_id", "seq", "valid_to_seq", "is_current", "changed", *CUSTOMER_ATTRIBUTES)


@job
def customer_changes_per_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 7-day window of publish time: customer versions that were new
    customers, that changed at least one field, that re-sent an identical
    version, and how many distinct customers were touched."""
    versions = customer_messages(spark, base_dir, envelope=True).drop("key")
    history = snapshot.version_history(versions, CUSTOMER_FIELDS)
    rows = windows.with_window(history, "message_time")
    return (rows.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_if(F.col("is_first")).alias("new_customers"),
                 F.count_if(F.col("changed") & ~F.col("is_first")).alias("changed_versions"),
                 F.count_if(~F.col("changed")).alias("identical_versions"),
                 F.count_distinct("customer_id").alias("customers")))


@job
def customer_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 7-day window of publish time and field of the customer record, how
    many versions changed the field from the customer's previous version."""
    versions = topics.customer_rows(topics.read_table(spark, base_dir, topics.CUSTOMER_HISTORY_TOPIC), envelope=True)
    changes = snapshot.field_changes(versions.drop("key"), CUSTOMER_ATTRIBUTES)
    return snapshot.changes_per_window(windows.with_window(changes, "message_time"), CUSTOMER_ATTRIBUTES)


@job
def enrich_json_with_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON-topic transactions enriched from the current customer table."""
    messages = topics.read_table(spark, base_dir, topics.JSON_TOPIC).distinct()
    parsed = json_payloads.parse(messages).where(json_payloads.is_valid())
    txn = parsed.select("seq", *[F.expr(json_payloads.column_sql(c)) for c in ("transaction_id", "customer_id", "amount")])
    current = customer_snapshot(spark, base_dir).select(F.col("customer_id").alias("_id"), "full_name", "email",
                                                        "district_id")
    joined = txn.join(current, txn["customer_id"] == current["_id"], "left")
    return joined.select("seq", "transaction_id", "customer_id", "amount", "full_name", "email", "district_id",
                         F.col("_id").isNotNull().alias("matched"))

