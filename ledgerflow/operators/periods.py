"""A key's history in time: active periods and monthly statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerflow.operators.intervals import MONEY
from ledgerflow.operators.prefix import DEFAULT_CHUNK, Running, neighbours, running_aggregates


def active_periods(rows: DataFrame, key: str, time: str, silence_ms: int, chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """Periods of a key's rows with less than ``silence_ms`` from one row to the next, whatever their order of arrival.

    Returns ``key``, ``active_from``, ``active_to``, ``transactions`` (distinct
    ``seq``), ``silent_before_ms`` (null for a key's first period) and
    ``ended``: whether the newest row of all keys is at least ``silence_ms``
    later.  Rows with a null key or time are left out.

    Rows are first counted per key and time; both scans over the times are
    chunked, so a key with very many rows is spread over many tasks.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    times = rows.groupBy(key, F.unix_millis(time).alias("_at")).agg(F.count_distinct("seq").alias("_n"))
    silent = F.col("_at") - F.col("prev._at")
    begins = F.col("prev").isNull() | (silent >= F.lit(silence_ms))
    marked = neighbours(times, [key], ["_at"], "_at", chunk).select(
        key, "_at", "_n", F.when(begins, F.col("_at")).alias("_begin"), F.when(begins, silent).alias("_silent"))
    spans = running_aggregates(marked, [Running("_from", "max", F.col("_begin"))], [key], "_at", chunk)
    newest = rows.select(F.unix_millis(F.max(time))).scalar()
    return spans.groupBy(key, "_from").agg(
        F.max("_at").alias("_to"), F.sum("_n").alias("transactions"), F.max("_silent").alias("silent_before_ms")).select(
        key, F.timestamp_millis("_from").alias("active_from"), F.timestamp_millis("_to").alias("active_to"), "transactions",
        "silent_before_ms", (newest - F.col("_to") >= F.lit(silence_ms)).alias("ended"))


def monthly_statements(rows: DataFrame, account: str = "account_id", time: str = "event_time") -> DataFrame:
    """Per account and calendar month: transactions, money in and out, opening and closing balance.

    An account has a row for each month from its first to its last.  Months
    without transactions carry the balance on.  The closing balance is that of
    the latest transaction so far that has one (by time, then ``seq``).

    Rows are added up per month before any window, so a window holds an
    account's months and not its transactions.
    """
    paid = lambda kind: F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("amount").cast(MONEY))).cast("double"), F.lit(0.0))
    latest = F.when(F.col("balance").isNotNull(), F.struct(time, "seq"))
    months = rows.where(F.col(account).isNotNull() & F.col(time).isNotNull()).groupBy(
        account, F.trunc(time, "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"), paid("Credit").alias("_in"), paid("Debit").alias("_out"), F.max_by("balance", latest).alias("_last"))
    in_order = Window.partitionBy(account).orderBy("_month")
    carried = lambda end: F.last("_last", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, end))
    last_before_next = F.coalesce(F.add_months(F.lead("_month").over(in_order), -1), F.col("_month"))
    filled = months.withColumns({"_before": carried(-1), "closing_balance": carried(0), "_until": last_before_next}).withColumn(
        "month", F.explode(F.sequence("_month", "_until", F.expr("interval 1 month"))))
    own = F.col("month") == F.col("_month")
    here = lambda value, other: F.when(own, F.col(value)).otherwise(other)
    return filled.select(account, "month", here("_n", F.lit(0)).alias("transactions"),
                         here("_before", F.col("closing_balance")).alias("opening_balance"), here("_in", F.lit(0.0)).alias("money_in"),
                         here("_out", F.lit(0.0)).alias("money_out"), "closing_balance")
