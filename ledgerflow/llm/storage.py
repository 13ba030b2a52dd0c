"""Intermediate tables in the shared folder, and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor costs a re-read and
    not the work before it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(facts: DataFrame, table: DataFrame, key: str, weight: str, hot_keys: int = 20_000) -> DataFrame:
    """Inner join of ``facts`` with ``table``, whose ``key`` is unique.

    ``weight`` is a column of ``table`` that says how many fact rows a key has.
    Keys with at least 1 in ``hot_keys`` of all fact rows are joined by
    broadcast: there can be no more than ``hot_keys`` of them, whatever the
    size of the data.  The other keys are joined by a shuffle in which none of
    them is large.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    is_hot = F.col(weight) * F.lit(hot_keys) >= F.lit(total)
    hot = F.broadcast(table.where(is_hot).drop(weight))
    rest = facts.join(F.broadcast(table.where(is_hot).select(key)), key, "left_anti")
    return facts.join(hot, key).unionByName(rest.join(table.where(~is_hot).drop(weight), key))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def ascii_lower(text: Column) -> Column:
    """A-Z to a-z, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
