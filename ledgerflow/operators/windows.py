"""Event-time windows and lateness.

Windows are tumbling, ``[start, end)`` and aligned to the epoch.  In a
stream, Spark's watermark decides when a window closes and which rows are
too late.  The batch functions here give the deterministic definition that a
stream replayed one message at a time converges to: the watermark at a row
is the greatest event time among the rows that arrived before it, minus the
delay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.functions.columns import WEEK, java_timestamp_text, week_window
from ledgerflow.operators.prefix import DEFAULT_CHUNK, Running, running_aggregates

DEFAULT_DELAY_MS = 5000


def _minus_ms(ts: Column, ms: int) -> Column:
    return F.timestamp_millis(F.unix_millis(ts) - F.lit(ms))


def with_window(df: DataFrame, time: str = "event_time", size: str = WEEK) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of each row's window."""
    w = week_window(time, size)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")) \
        .withColumn("window_end", F.col("_w.end")).drop("_w")


def window_counts(df: DataFrame, time: str = "event_time", keys: list[str] | tuple = (), name: str = "transactions",
                  distinct: str | None = "seq", size: str = WEEK) -> DataFrame:
    """Rows per window (and keys), rows with a null time left out.

    With ``distinct`` the count is of distinct values of that column, so
    copies of a message count once without a separate de-duplication pass.
    """
    w = week_window(time, size)
    counted = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    return (df.where(F.col(time).isNotNull())
            .groupBy(w.alias("_w"), *keys).agg(counted.alias(name))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, name))


def tag_late(df: DataFrame, time: str = "event_time", delay_ms: int = DEFAULT_DELAY_MS, order: str = "seq",
             chunk: int | None = DEFAULT_CHUNK, newest: str | None = None) -> DataFrame:
    """Mark rows behind the event time already seen, under two policies.

    ``prior_max`` is the greatest time among earlier rows; ``late_per_event``
    is ``time < prior_max`` and ``late_periodic`` is
    ``time < prior_max - delay``.  Rows with a null time are left out, one
    row is kept per ``order`` value, nothing else is dropped.  With ``newest``
    the greatest time of all rows is added under that name.
    """
    rows = running_aggregates(df.where(F.col(time).isNotNull()),
                              [Running("prior_max", "max", F.col(time), inclusive=False, total=newest)],
                              order=order, chunk=chunk)
    return (rows
            .withColumn("late_per_event", F.coalesce(F.col(time) < F.col("prior_max"), F.lit(False)))
            .withColumn("late_periodic",
                        F.coalesce(F.col(time) < _minus_ms(F.col("prior_max"), delay_ms), F.lit(False))))


def mark_dropped(df: DataFrame, time: str = "event_time", delay_ms: int = DEFAULT_DELAY_MS, order: str = "seq",
                 size: str = WEEK, chunk: int | None = DEFAULT_CHUNK, newest: str | None = None) -> DataFrame:
    """Mark the rows a windowed count drops because their window had closed.

    Adds ``window_start``, ``window_end``, ``watermark`` (greatest earlier
    time minus the delay; null for the first row) and ``dropped``
    (``window_end <= watermark``).  Dropped rows still advance the watermark.
    """
    rows = tag_late(df, time, delay_ms, order, chunk, newest)
    rows = with_window(rows, time, size).withColumn("watermark", _minus_ms(F.col("prior_max"), delay_ms))
    return rows.withColumn("dropped", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))


def closed(counts: DataFrame, source: DataFrame, time: str = "event_time", delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Keep windows that have closed: ``window_end <= max(time) - delay``.

    The greatest time is a scalar subquery over ``source``, evaluated once.
    """
    newest = source.select(F.max(time)).scalar()
    return counts.where(F.col("window_end") <= _minus_ms(newest, delay_ms))


def closed_window_counts(df: DataFrame, time: str = "event_time", keys: list[str] | tuple = (),
                         delay_ms: int = DEFAULT_DELAY_MS, order: str = "seq", name: str = "transactions",
                         chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """What an append-mode windowed count emits over the whole input: closed
    windows only, counting the rows that were not dropped as late."""
    marked = mark_dropped(df, time, delay_ms, order, chunk=chunk, newest="_newest")
    kept = marked.where(~F.col("dropped"))
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    # The newest time of all rows comes with every row from the scan above;
    # a window is closed once the watermark it implies has passed its end.
    counts = kept.groupBy("window_start", "window_end", *keys).agg(F.count(F.lit(1)).alias(name),
                                                                    F.max("_newest").alias("_newest"))
    return counts.where(F.col("window_end") <= _minus_ms(F.col("_newest"), delay_ms)).drop("_newest")


def window_line(with_keys: bool) -> Column:
    """``[start - end]: Customer 'id' made 'n' transactions.`` or ``[start end]: n``."""
    start, end = java_timestamp_text("window_start"), java_timestamp_text("window_end")
    if with_keys:
        return F.format_string("[%s - %s]: Customer '%s' made '%s' transactions.", start, end,
                               F.col("customer_id"), F.col("transactions"))
    return F.format_string("[%s %s]: %s", start, end, F.col("transactions"))
