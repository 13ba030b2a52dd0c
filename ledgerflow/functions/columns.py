"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Tumbling event-time windows are seven days long and aligned to the epoch,
# so every window starts on a Thursday at 00:00 UTC.
WEEK = "7 days"

# Exact transaction types that are published, and the route each goes to.
ROUTES = {"Credit": "credits", "Debit": "debits"}
REJECTED_ROUTE = "rejected"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_window(time: str | Column, size: str = WEEK) -> Column:
    """The ``[start, end)`` tumbling window of a timestamp."""
    return F.window(_col(time), size)


def route_of(type_col: str | Column) -> Column:
    """'credits' or 'debits' by exact, case-sensitive type; anything else 'rejected'."""
    t = _col(type_col)
    expr = F.when(t == F.lit("Credit"), F.lit(ROUTES["Credit"]))
    expr = expr.when(t == F.lit("Debit"), F.lit(ROUTES["Debit"]))
    return expr.otherwise(F.lit(REJECTED_ROUTE))


def account_key(account_col: str | Column, old: str = "A", new: str = "C") -> Column:
    """The lookup key derived from an account id: every ``old`` becomes ``new``.

    Case-sensitive; null stays null.
    """
    return F.replace(_col(account_col), F.lit(old), F.lit(new))


def count_line(customer: str | Column, count: str | Column) -> Column:
    """The printed line of a customer's running count."""
    return F.format_string("Transactions for customer '%s' - %s.", _col(customer), _col(count))


def java_timestamp_text(ts: str | Column) -> Column:
    """A timestamp printed as ``2024-01-04 00:00:00.0``: seconds, then the
    fraction without trailing zeros but with at least one digit."""
    t = _col(ts)
    frac = F.regexp_replace(F.date_format(t, "SSS"), "0+$", "")
    frac = F.when(frac == F.lit(""), F.lit("0")).otherwise(frac)
    return F.concat(F.date_format(t, "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)


def java_double_text(value: str | Column) -> Column:
    """A double printed as the shortest decimal that reads back exactly
    (``100.0``, ``66.66666666666667``); Spark's cast uses the same digits."""
    return _col(value).cast("string")


def chunk_of(order: str, chunk: int) -> Column:
    """Floor of ``order / chunk`` in exact integer arithmetic."""
    return F.expr(f"(`{order}` - pmod(`{order}`, {int(chunk)})) div {int(chunk)}")


def epoch_millis_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp; null stays null."""
    return F.timestamp_millis(_col(ms))
