"""For each row, what happened for the same key in the time before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow.operators.prefix import DEFAULT_CHUNK, Running, running_aggregates

# Amounts are added up as decimals, so that the difference of two running sums is exact.
MONEY = "decimal(38, 8)"


def paired_before(rows: DataFrame, others: DataFrame, key: str, time: str, amount: str, micros: int,
                  chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """Each of ``rows`` with the ``others`` of its ``key`` less than ``micros`` before its ``time``, not at the same time.

    Adds ``pairs`` (their number), ``total`` (the sum of their non-null amounts,
    null if there are none) and ``last`` (the ``seq`` of the latest one, of
    equal times the greatest).  A null key or time has no pairs.

    No pair is formed: running totals are taken at the row's time and at the
    start of its interval, and their difference is what lies between.  Totals
    are kept per key and time, so a key with many rows is spread over many tasks.
    """
    at = F.unix_micros(time)
    facts = rows.withColumns({"_to": at, "_from": at - F.lit(micros)})
    found = others.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(F.col(key).alias("_key"), at.alias("_at")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(amount).alias("_paid"), F.sum(F.col(amount).cast(MONEY)).alias("_sum"),
        F.max("seq").alias("_seq"))
    asked = facts.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.explode(F.array("_to", "_from")).alias("_at"))
    every = found.unionByName(asked.where("_at is not null").distinct(), allowMissingColumns=True).groupBy("_key", "_at").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("_n", "_paid", "_sum")], F.max("_seq").alias("_seq"))
    latest = F.when(F.col("_n") > 0, F.struct("_at", "_seq"))
    sums = {c: F.col(c) for c in ("_n", "_paid", "_sum")}
    totals = running_aggregates(every, [Running(f"{c}_so_far", "sum", v) for c, v in sums.items()]
                                + [Running("_latest", "max", latest, inclusive=False)], ["_key"], "_at", chunk)
    names = [f"{c}_so_far" for c in sums]
    end = totals.select(F.col("_key").alias(key), F.col("_at").alias("_to"), F.col("_latest"),
                        *[(F.col(n) - F.col(c)).alias(f"{n}_to") for n, c in zip(names, sums)])
    start = totals.select(F.col("_key").alias(key), F.col("_at").alias("_from"), *[F.col(n).alias(f"{n}_from") for n in names])
    joined = facts.join(end, [key, "_to"], "left").join(start, [key, "_from"], "left")
    between = lambda c: F.coalesce(F.col(f"{c}_so_far_to") - F.col(f"{c}_so_far_from"), F.lit(0))
    return joined.select(*rows.columns, between("_n").cast("long").alias("pairs"),
                         F.when(between("_paid") > 0, between("_sum").cast("double")).alias("total"),
                         F.when(F.col("_latest._at") > F.col("_from"), F.col("_latest._seq")).alias("last"))
