"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from ledgerflow.functions.columns import (
    WEEK,
    account_key,
    chunk_of,
    java_double_text,
    java_timestamp_text,
    route_of,
    week_window,
)

__all__ = ["WEEK", "account_key", "chunk_of", "java_double_text", "java_timestamp_text", "route_of", "week_window"]
