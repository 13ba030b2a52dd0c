"""Topic tables as typed rows.

A topic is a table of envelope rows ``(seq, key, message_time, value)``.
``seq`` is the arrival position; two rows with the same ``seq`` are the same
message delivered twice and are equal in every column, while a payload
published again under a new ``seq`` is a new message.  The functions here
flatten envelopes into typed rows and leave de-duplication to the job, which
can fold it into the shuffle it already does (see ``one_per_seq``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerflow.functions.columns import epoch_millis_to_timestamp
from ledgerflow.schemas import CUSTOMER_FIELDS, TRANSACTION_FIELDS

TRANSACTION_TOPIC = "txn_topic"
CUSTOMER_TOPIC = "customer_topic"
CUSTOMER_HISTORY_TOPIC = "customer_history_topic"
JSON_TOPIC = "txn_json_topic"
TRANSACTION_CSV = "txn_csv"
CUSTOMER_CSV = "customer_csv"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def transaction_columns(prefix: str = "value") -> list[Column]:
    """The nine payload fields, event time turned into a UTC timestamp."""
    cols = []
    for name in TRANSACTION_FIELDS:
        c = F.col(f"{prefix}.{name}")
        if name == "event_time":
            c = epoch_millis_to_timestamp(c)
        cols.append(c.alias(name))
    return cols


def transaction_rows(topic: DataFrame, envelope: bool = False) -> DataFrame:
    """Envelope rows of the transactions topic as ``seq`` plus typed fields.

    With ``envelope`` the key and message time are kept too.  Copies of a
    message are not removed here.
    """
    head = [F.col("seq")]
    if envelope:
        head += [F.col("key"), F.col("message_time")]
    return topic.select(*head, *transaction_columns())


def customer_rows(topic: DataFrame, envelope: bool = False) -> DataFrame:
    """Envelope rows of the customer changelog as ``seq`` plus the 13 fields."""
    head = [F.col("seq")]
    if envelope:
        head += [F.col("key"), F.col("message_time")]
    return topic.select(*head, *[F.col(f"value.{n}").alias(n) for n in CUSTOMER_FIELDS])


def one_per_seq(df: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    """Keep one row per ``seq``.

    With ``cluster_by`` the rows are first hash-partitioned on those columns
    (which copies of a message share) and de-duplicated inside that
    partitioning, so a following window or aggregate on the same columns
    reuses the shuffle instead of adding a second one.
    """
    if not cluster_by:
        # Copies are equal in every column, so a plain DISTINCT (hash
        # aggregation, combined map-side) removes them.
        return df.distinct()
    return df.repartition(*cluster_by).dropDuplicates([*cluster_by, "seq"])


def transactions(spark: SparkSession, base_dir: str, envelope: bool = False) -> DataFrame:
    """Distinct transaction messages of a data folder as typed rows."""
    return one_per_seq(transaction_rows(read_table(spark, base_dir, TRANSACTION_TOPIC), envelope))


def customer_versions(spark: SparkSession, base_dir: str, envelope: bool = False) -> DataFrame:
    """Distinct customer messages with a non-null id, as typed rows."""
    rows = customer_rows(read_table(spark, base_dir, CUSTOMER_TOPIC), envelope)
    return one_per_seq(rows.where(F.col("customer_id").isNotNull()))
