"""Jobs over the transactions topic alone: typed replay, routing, running
counts and shares, weekly windows, lateness, audits and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.functions.columns import account_key, count_line, week_window
from ledgerflow.operators import audit, prefix, ranking, routing, windows
from ledgerflow.operators.intervals import MONEY, paired_before
from ledgerflow.operators.periods import active_periods, monthly_statements
from ledgerflow.plans.inputs import transaction_messages, transactions
from ledgerflow.schemas import TRANSACTION_FIELDS
from ledgerflow.session import job
from ledgerflow.sources import topics

TXN = ["seq", *TRANSACTION_FIELDS]


@job
def transaction_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transactions topic replayed from its first message as typed rows:
    envelope, payload fields, event time as a UTC timestamp; nothing
    filtered.  (The streaming form is ``streaming.jobs.transaction_source``.)"""
    return transactions(spark, base_dir, envelope=True)


@job
def customer_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer changelog replayed from its first message: one row per
    distinct message, every version and re-sent version, nulls as stored.
    (The streaming form is ``streaming.jobs.customer_source``.)"""
    return topics.one_per_seq(topics.customer_rows(topics.read_table(spark, base_dir, topics.CUSTOMER_TOPIC),
                                                   envelope=True))


@job
def scan_latest_transactions(spark: SparkSession, base_dir: str, start_seq: int | None = None) -> DataFrame:
    """Transactions published after the start mark (all when there is none)."""
    rows = transactions(spark, base_dir, envelope=True)
    return rows if start_seq is None else rows.where(F.col("seq") > F.lit(start_seq))


@job
def route_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction tagged 'credits', 'debits' or 'rejected' by exact type."""
    rows = routing.route(transactions(spark, base_dir))
    return rows.select("seq", "route", *TRANSACTION_FIELDS)


@job
def rewrite_account_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lookup key of each transaction: its account id with every 'A' as 'C'."""
    rows = topics.one_per_seq(transaction_messages(spark, base_dir).select("seq", "account_id", "customer_id"))
    return rows.withColumn("account_key", account_key("account_id"))


@job
def union_credits_debits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The credits and debits streams as one, from a single scan of the topic."""
    return routing.sides(transactions(spark, base_dir)).select("side", *TXN)


@job
def credit_debit_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each credit or debit in arrival order, the running percentage of
    rows so far on its side."""
    tagged = routing.sides(transaction_messages(spark, base_dir)).select("seq", "side")
    return routing.running_share(tagged).select("seq", "side", "share", "line")


@job
def customer_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each transaction, how many its customer has made so far."""
    rows = transaction_messages(spark, base_dir).select("seq", "customer_id")
    counted = prefix.running_count(rows, ["customer_id"])
    return counted.select("seq", "customer_id", "running_count", count_line("customer_id", "running_count").alias("line"))


@job
def customer_txn_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per customer, with the first and last arrival."""
    return audit.key_totals(transaction_messages(spark, base_dir).select("seq", "customer_id"))


@job
def dedup_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first delivery of each transaction id, and how many there were."""
    return audit.first_deliveries(transaction_messages(spark, base_dir), TXN)


@job
def redelivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids delivered under several arrival positions, and whether
    the copies agree."""
    topic = topics.read_table(spark, base_dir, topics.TRANSACTION_TOPIC)
    return audit.redeliveries(topic, F.col("value.transaction_id"))


@job
def weekly_customer_count_all_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per customer per 7-day window, every row and window."""
    rows = transaction_messages(spark, base_dir).where(F.col("customer_id").isNotNull())
    return windows.window_counts(rows, keys=["customer_id"])


@job
def weekly_customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the streaming weekly count emits: closed windows only, rows that
    arrived after their window closed dropped, one printed line per row."""
    rows = transaction_messages(spark, base_dir).select("seq", "customer_id", "event_time")
    counts = windows.closed_window_counts(rows, keys=["customer_id"])
    return counts.withColumn("line", windows.window_line(True)) \
        .select("window_start", "window_end", "customer_id", "transactions", "line")


@job
def tumbling_count_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions per 7-day window across customers, with a printed line."""
    counts = windows.window_counts(transaction_messages(spark, base_dir))
    return counts.withColumn("line", windows.window_line(False))


@job
def window_count_all_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-customer weekly counts as the stream emits them: closed windows,
    late rows dropped."""
    rows = transaction_messages(spark, base_dir).select("seq", "event_time")
    counts = windows.closed_window_counts(rows)
    return counts.withColumn("line", windows.window_line(False))


@job
def tag_late_events(spark: SparkSession, base_dir: str, delay_ms: int = windows.DEFAULT_DELAY_MS) -> DataFrame:
    """Each transaction marked late or not under the per-event and the
    periodic watermark policies."""
    rows = transaction_messages(spark, base_dir).select("seq", "event_time")
    return windows.tag_late(rows, delay_ms=delay_ms) \
        .select("seq", "event_time", "prior_max", "late_per_event", "late_periodic")


@job
def late_rows_dropped_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transactions the weekly count drops because their window had closed."""
    rows = transaction_messages(spark, base_dir).select("seq", "customer_id", "event_time")
    marked = windows.mark_dropped(rows)
    return marked.where(F.col("dropped")).select("seq", "customer_id", "event_time", "window_start", "watermark")


@job
def late_rows_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window: transactions, how many were late, how many were dropped."""
    rows = transaction_messages(spark, base_dir).select("seq", "event_time")
    marked = windows.mark_dropped(rows)
    return (marked.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("late_periodic")).alias("late"),
                 F.count_if(F.col("dropped")).alias("dropped")))


@job
def weekly_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window and route, how many transactions."""
    rows = routing.route(transaction_messages(spark, base_dir))
    return windows.window_counts(rows, keys=["route"])


@job
def weekly_count_by_account_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window, transactions per rewritten account key."""
    rows = transaction_messages(spark, base_dir).withColumn("account_key", account_key("account_id"))
    return windows.window_counts(rows.where(F.col("account_key").isNotNull()), keys=["account_key"])


@job
def top_customers_per_week(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most active customers of each window (ties by id)."""
    counts = weekly_customer_count_all_windows(spark, base_dir)
    top = ranking.top_k(counts, ["window_start"], [F.col("transactions").desc(), F.col("customer_id").asc()], k)
    return top.select("window_start", "rank", "customer_id", "transactions")


@job
def approx_weekly_active_customers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per window (HyperLogLog++ sketches,
    merged across partitions; memory per window is fixed)."""
    rows = transaction_messages(spark, base_dir).where(F.col("customer_id").isNotNull())
    w = F.window("event_time", "7 days")
    return (rows.where(F.col("event_time").isNotNull())
            .groupBy(w.alias("_w")).agg(F.approx_count_distinct("customer_id", rsd).alias("active_customers"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "active_customers"))


@job
def heavy_hitter_customers(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all transactions: the hot keys
    to plan keyed jobs around.  Counts are exact, combined map-side."""
    totals = customer_txn_totals(spark, base_dir)
    n = totals.select(F.sum("transactions")).scalar()
    return totals.where(F.col("transactions") >= n * F.lit(share)) \
        .select("customer_id", F.col("transactions").alias("est_transactions"))


@job
def lateness_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window, approximate median, 90th and 99th percentile of how far
    transactions arrive behind the event time already seen."""
    rows = transaction_messages(spark, base_dir).select("seq", "event_time")
    tagged = windows.with_window(windows.tag_late(rows))
    lag = F.greatest(F.coalesce(F.unix_millis("prior_max") - F.unix_millis("event_time"), F.lit(0)), F.lit(0))
    return ranking.lag_quantiles(tagged.withColumn("lag_ms", lag), ["window_start", "window_end"], "lag_ms",
                                 [0.5, 0.9, 0.99], ["p50_lag_ms", "p90_lag_ms", "p99_lag_ms"])


def _sided_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credits and debits, one row per message, with what is needed to add them up."""
    rows = transaction_messages(spark, base_dir).select("seq", "customer_id", "event_time", "type", "amount")
    return topics.one_per_seq(routing.sides(rows))


@job
def credits_before_debits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each debit with the credits that its customer got in the day before: money that may only pass through."""
    sided = _sided_amounts(spark, base_dir)
    debits = sided.where("side = 'debits'").select("seq", "customer_id", "event_time", "amount")
    found = paired_before(debits, sided.where("side = 'credits'"), "customer_id", "event_time", "amount", 86_400_000_000)
    return found.withColumnsRenamed({"pairs": "credits", "total": "credited", "last": "last_credit_seq"})


@job
def weekly_cash_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window and customer: credits and debits, and the money in and out."""
    rows = _sided_amounts(spark, base_dir).where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    of = lambda side: F.col("side") == side
    money = lambda side: F.coalesce(F.sum(F.when(of(side), F.col("amount").cast(MONEY))).cast("double"), F.lit(0.0))
    flow = rows.groupBy(week_window("event_time").alias("_w"), "customer_id").agg(
        F.count_if(of("credits")).alias("credits"), F.count_if(of("debits")).alias("debits"),
        money("credits").alias("credit_amount"), money("debits").alias("debit_amount"))
    return flow.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *flow.columns[1:])


@job
def customer_activity_periods(spark: SparkSession, base_dir: str, silent_days: int = 30) -> DataFrame:
    """Each customer's active periods, parted by 30 days without a transaction: who is dormant, who came back."""
    rows = transaction_messages(spark, base_dir).select("seq", "customer_id", "event_time")
    return active_periods(rows, "customer_id", "event_time", silent_days * 86_400_000)


@job
def monthly_account_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's months with opening and closing balance, money in and money out; redeliveries count once."""
    return monthly_statements(dedup_transactions(spark, base_dir))
