"""Routing by type, key rewriting, merging streams and running shares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ledgerflow.functions.columns import ROUTES, account_key, java_double_text, route_of
from ledgerflow.operators.prefix import DEFAULT_CHUNK, count_so_far, running_aggregates


def route(df: DataFrame, type_col: str = "type", name: str = "route") -> DataFrame:
    """Tag each row 'credits', 'debits' or 'rejected' by exact type."""
    return df.withColumn(name, route_of(type_col))


def rewrite_key(df: DataFrame, column: str = "account_id", name: str | None = None,
                old: str = "A", new: str = "C") -> DataFrame:
    """Replace every ``old`` in ``column`` by ``new`` (into ``name`` if given)."""
    return df.withColumn(name or column, account_key(column, old, new))


def merge(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates kept, no order promised."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def sides(df: DataFrame, type_col: str = "type", name: str = "side") -> DataFrame:
    """Credits and debits only, tagged with their side."""
    tagged = df.withColumn(name, route_of(type_col))
    return tagged.where(F.col(name).isin(*ROUTES.values()))


def running_share(df: DataFrame, side: str = "side", order: str = "seq", labels: tuple = ("credits", "debits"),
                  chunk: int | None = DEFAULT_CHUNK, offsets: dict | None = None) -> DataFrame:
    """For each row, ``100.0 * rows so far on its side / rows so far``.

    Global over the whole input, in ``order``, the row itself included, one
    row per ``order`` value.  ``offsets`` are rows already counted per side
    (a stream's totals carried into the next micro-batch).  ``line`` prints
    the share with the side's label.
    """
    offsets = offsets or {}
    specs = [count_so_far("_total")] + [count_so_far(f"_n_{s}", F.col(side) == F.lit(s)) for s in labels]
    counted = running_aggregates(df, specs, keys=(), order=order, chunk=chunk)
    base = sum(int(offsets.get(s, 0)) for s in labels)
    mine = None
    for s in labels:
        n = F.col(f"_n_{s}") + F.lit(int(offsets.get(s, 0)))
        mine = (F.when if mine is None else mine.when)(F.col(side) == F.lit(s), n)
    share = (mine.cast("double") * F.lit(100.0)) / (F.col("_total") + F.lit(base)).cast("double")
    out = counted.withColumn("share", share)
    out = out.withColumn("line", F.concat(F.lit("Total "), F.col(side), F.lit(" ratio so far: "),
                                          java_double_text("share")))
    return out.drop("_total", *[f"_n_{s}" for s in labels])
