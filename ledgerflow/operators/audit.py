"""Audits of a topic: redeliveries, orphans, totals, late customers, misses.

All of them are aggregates with map-side combining; copies of a message
(rows sharing ``seq``) are absorbed by counting distinct ``seq`` values
rather than by a separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def first_deliveries(transactions: DataFrame, fields: list[str], id_col: str = "transaction_id") -> DataFrame:
    """Per non-null id, the delivery with the smallest ``seq`` and the number
    of distinct ``seq`` values that carried the id.

    One shuffle by id: copies of a message share the id, so they are dropped
    inside that partitioning and the aggregate needs no second exchange.  A
    transaction id is carried by a handful of deliveries, so no id is hot.
    """
    rest = [c for c in fields if c not in (id_col, "seq")]
    return (transactions.where(F.col(id_col).isNotNull()).select(id_col, "seq", *rest)
            .repartition(id_col).distinct()
            .groupBy(id_col)
            .agg(F.min_by(F.struct("seq", *rest), F.col("seq")).alias("_t"), F.count(F.lit(1)).alias("deliveries"))
            .select(id_col, "_t.*", "deliveries"))


def redeliveries(topic: DataFrame, id_expr, id_col: str = "transaction_id") -> DataFrame:
    """Ids carried by two or more distinct ``seq`` values, and whether every
    delivery has an equal key and value (nulls comparing equal)."""
    body = F.struct("key", "value")
    return (topic.withColumn(id_col, id_expr).where(F.col(id_col).isNotNull())
            .select(id_col, "seq", "key", "value").repartition(id_col).distinct()
            .groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), F.min(body).alias("_lo"), F.max(body).alias("_hi"))
            .where(F.col("deliveries") >= 2)
            .select(id_col, "deliveries", "first_seq", "last_seq",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def key_totals(transactions: DataFrame, key: str = "customer_id", name: str = "transactions") -> DataFrame:
    """Per non-null key: distinct messages, smallest and greatest ``seq``."""
    return (transactions.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_distinct("seq").alias(name), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))


def orphans(transactions: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Key totals of the keys no customer message carries (exact match)."""
    totals = key_totals(transactions, key)
    known = customers.select(F.col("customer_id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return totals.join(known, totals[key] == known["_id"], "left_anti")


def late_arrivals(looked_up: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys whose first customer version arrived after some of their
    transactions.  Takes the as-of lookup output: every transaction before a
    key's first version is a miss, and only those are."""
    early = looked_up.where(F.col("latest").isNull() & F.col("first_version").isNotNull())
    return (early.groupBy(key)
            .agg(F.max("first_version.customer_seq").alias("first_version_seq"),
                 F.min("seq").alias("first_txn_seq"), F.count(F.lit(1)).alias("txns_before")))


def waiting_times(looked_up: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per key with transactions before its first version: how many waited,
    and the least, greatest and mean distance in ``seq``."""
    first = F.col("first_version.customer_seq")
    early = looked_up.where(F.col("latest").isNull() & F.col("first_version").isNotNull())
    return (early.withColumns({"_first": first, "_lag": first - F.col("seq")}).groupBy(key)
            .agg(F.max("_first").alias("first_version_seq"), F.count(F.lit(1)).alias("waiting"),
                 F.min("_lag").alias("min_lag"), F.max("_lag").alias("max_lag"), F.avg("_lag").alias("avg_lag")))


def miss_summary(looked_up: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per key (null being one group) of the missed transactions: how many,
    when, and the key's first version if it ever arrived."""
    misses = looked_up.where(F.col("latest").isNull())
    return (misses.groupBy(key)
            .agg(F.count(F.lit(1)).alias("misses"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.max("first_version.customer_seq").alias("first_version_seq"))
            .withColumn("resolved", F.col("first_version_seq").isNotNull()))
