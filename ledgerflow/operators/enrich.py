"""Enrichment of transactions with the customer version current at arrival.

All variants share one as-of lookup (``asof.asof_latest``) and differ only in
what they do with the misses:

* ``enrich``: one row per transaction, the customer or nulls
  (``status`` 'matched' or 'missing').
* ``split_missing``: the same rows as a main and a side output.
* ``enrich_buffered``: a missed transaction is also held until its key's
  first version arrives and then emitted again with it (``status``
  'replayed').  ``keep='last'`` holds one transaction per key (a later miss
  overwrites the slot); ``keep='all'`` holds every miss.  With
  ``emit_unmatched=False`` misses are not emitted at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.operators.asof import asof_latest
from ledgerflow.operators.prefix import DEFAULT_CHUNK
from ledgerflow.schemas import CUSTOMER_ATTRIBUTES, TRANSACTION_FIELDS

MATCHED, MISSING, REPLAYED = "matched", "missing", "replayed"


def customer_version(order: str = "seq", attributes: Sequence[str] = CUSTOMER_ATTRIBUTES) -> Column:
    """The part of a customer version an enriched row carries."""
    return F.struct(F.col(order).alias("customer_seq"), *[F.col(c) for c in attributes])


def _rows(df: DataFrame, version: str, status: Column | str) -> DataFrame:
    status_col = F.lit(status) if isinstance(status, str) else status
    return df.select(
        "seq", *TRANSACTION_FIELDS,
        F.col(f"{version}.customer_seq").alias("customer_seq"),
        *[F.col(f"{version}.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES],
        status_col.alias("status"))


def _emitted(version: str | None, status: str) -> Column:
    """One output row as a struct: the transaction, a customer version (or
    nulls) and the status."""
    if version is None:
        customer = [F.lit(None).cast("long").alias("customer_seq")] + \
                   [F.lit(None).cast("string").alias(c) for c in CUSTOMER_ATTRIBUTES]
    else:
        customer = [F.col(f"{version}.customer_seq").alias("customer_seq")] + \
                   [F.col(f"{version}.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES]
    return F.struct(F.col("seq"), *[F.col(c) for c in TRANSACTION_FIELDS], *customer, F.lit(status).alias("status"))


def lookup(transactions: DataFrame, customers: DataFrame, fact_key: Column | None = None,
           customer_key: str = "customer_id", chunk: int | None = DEFAULT_CHUNK,
           attributes: Sequence[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Transactions with ``latest`` and ``first_version`` customer structs:
    ``customer_seq`` and the given attributes, which travel through the shuffle."""
    key = F.col("customer_id") if fact_key is None else fact_key
    return asof_latest(transactions, customers, key, F.col(customer_key), customer_version(attributes=attributes),
                       chunk=chunk)


def enrich(transactions: DataFrame, customers: DataFrame, fact_key: Column | None = None,
           chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """One row per transaction with the latest earlier customer version, or
    nulls and status 'missing'.  Customer versions produce no rows."""
    looked = lookup(transactions, customers, fact_key, chunk=chunk)
    status = F.when(F.col("latest").isNull(), F.lit(MISSING)).otherwise(F.lit(MATCHED))
    return _rows(looked, "latest", status)


def enrich_waiting(transactions: DataFrame, customers: DataFrame, wait_ms: int, most: int,
                   chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """One row per transaction; a miss waits for its customer's first version.

    It comes out as 'replayed' with that version if it was published at most
    ``wait_ms`` after the transaction, and if fewer than ``most`` later misses
    of the customer were waiting by then.  Every other miss is 'missing'.
    Both inputs need their ``message_time``.
    """
    looked = lookup(transactions, customers, chunk=chunk, attributes=[*CUSTOMER_ATTRIBUTES, "message_time"])
    in_time = F.unix_micros("first_version.message_time") - F.unix_micros("message_time") <= F.lit(wait_ms * 1000)
    replayed = in_time & (F.col("later_misses") < F.lit(most))
    status = F.when(F.col("latest").isNotNull(), F.lit(MATCHED)).when(replayed, F.lit(REPLAYED)).otherwise(F.lit(MISSING))
    version = F.when(replayed, F.col("first_version")).otherwise(F.col("latest"))
    return _rows(looked.withColumns({"_status": status, "_version": version}), "_version", F.col("_status"))


def enrich_at_time(transactions: DataFrame, history: DataFrame, chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """One row per transaction with the customer version valid at its ``event_time``.

    That is the version of its id with the greatest ``message_time`` at or
    before that time, of equal times the one with the greatest ``seq``;
    arrival order plays no part.  ``valid_from`` is the version's message time.
    A null id, a null time or no such version is a miss.
    """
    at = "_at"
    facts = transactions.withColumn(at, F.unix_micros("event_time"))
    versions = history.withColumn(at, F.unix_micros("message_time"))
    version = F.struct(F.col("seq").alias("customer_seq"), F.col("message_time").alias("valid_from"), *CUSTOMER_ATTRIBUTES)
    found = asof_latest(facts, versions, F.when(F.col(at).isNotNull(), F.col("customer_id")), F.col("customer_id"), version,
                        order=at, chunk=chunk, tie="seq")
    status = F.when(F.col("latest").isNull(), MISSING).otherwise(MATCHED)
    return found.select("seq", *TRANSACTION_FIELDS, "latest.*", status.alias("status"))


def split_missing(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(main output of matched rows, side output of missing rows)."""
    return enriched.where(F.col("status") == MATCHED), enriched.where(F.col("status") == MISSING)


def enrich_buffered(transactions: DataFrame, customers: DataFrame, keep: str = "last",
                    emit_unmatched: bool = True, fact_key: Column | None = None,
                    chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """Enrichment that replays held misses once the key's first version arrives.

    One pass over the lookup: each transaction yields its matched row, or
    its missing row and/or its replayed row, through one ``explode``.
    """
    if keep not in ("last", "all"):
        raise ValueError("keep is 'last' or 'all'")
    looked = lookup(transactions, customers, fact_key, chunk=chunk)
    hit = F.col("latest").isNotNull()
    # Every miss of a key precedes its first version, so the misses that
    # will be replayed are those whose key has a version at all ('all'), or
    # only the last of them ('last').
    replayed = F.col("later_misses") == 0 if keep == "last" else F.col("first_version").isNotNull()
    out = F.when(hit, F.array(_emitted("latest", MATCHED))).otherwise(F.filter(F.array(
        F.when(F.lit(emit_unmatched), _emitted(None, MISSING)),
        F.when(replayed, _emitted("first_version", REPLAYED))), lambda r: r.isNotNull()))
    return looked.select(F.explode(out).alias("_r")).select("_r.*")


def pending(transactions: DataFrame, customers: DataFrame, fact_key: Column | None = None) -> DataFrame:
    """Transactions that will never meet a customer: a null key, or a key no
    customer version carries."""
    key = F.col("customer_id") if fact_key is None else fact_key
    ids = customers.select(F.col("customer_id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    t = transactions.withColumn("_key", key)
    return (t.join(ids, t["_key"] == ids["_id"], "left_anti").drop("_key"))


def retry(misses: DataFrame, customers: DataFrame, many: int = 100_000) -> DataFrame:
    """Missed transactions with the reason and the customer found afterwards.

    ``reason`` is the first that applies: ``no_id`` (null or blank),
    ``late_customer`` (the id is in the table now), ``malformed_id`` (it is,
    without spaces around it and in capitals) or ``unknown_customer``.
    ``customers`` has one row per id.

    Each id is looked up once.  The answers for ids with more than ``many``
    misses, at most one in that many rows, are broadcast, so no task gets all
    misses of such an id, or all those without one.
    """
    names = ["full_name", "email", "district_id"]
    table = lambda n: customers.select(F.col("customer_id").alias(n), F.struct("customer_id", *names).alias(f"{n}_row"))
    tidy = F.translate(F.trim("customer_id"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    usable = F.coalesce(F.trim("customer_id") != "", F.lit(False))
    ids = misses.where(usable).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    ids = ids.withColumns({"_exact": F.col("customer_id"), "_tidy": tidy})
    ids = ids.join(table("_exact"), "_exact", "left").join(table("_tidy"), "_tidy", "left")
    reason = (F.when(F.col("_exact_row").isNotNull(), "late_customer")
              .when(F.col("_tidy_row").isNotNull(), "malformed_id").otherwise("unknown_customer"))
    answers = ids.select("customer_id", "_n", reason.alias("reason"), F.coalesce("_exact_row", "_tidy_row").alias("_found"))
    frequent, others = answers.where(F.col("_n") > many), answers.where(F.col("_n") <= many)
    rest = misses.where(usable).join(F.broadcast(frequent.select("customer_id")), "customer_id", "left_anti")
    without_id = misses.where(~usable).withColumns({"reason": F.lit("no_id"),
                                                    "_found": F.lit(None).cast(answers.schema["_found"].dataType)})
    rows = misses.join(F.broadcast(frequent), "customer_id").unionByName(rest.join(others, "customer_id")).drop("_n")
    return rows.unionByName(without_id).select(
        *misses.columns, "reason", F.col("_found.customer_id").alias("found_customer_id"),
        *[F.col(f"_found.{n}").alias(n) for n in names])
