"""The inputs every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerflow.sources import topics


def transaction_messages(spark: SparkSession, base_dir: str, envelope: bool = False) -> DataFrame:
    """All rows of the transactions topic as typed rows, copies included."""
    return topics.transaction_rows(topics.read_table(spark, base_dir, topics.TRANSACTION_TOPIC), envelope)


def transactions(spark: SparkSession, base_dir: str, envelope: bool = False) -> DataFrame:
    """One row per transaction message (distinct ``seq``)."""
    return topics.one_per_seq(transaction_messages(spark, base_dir, envelope))


def customer_messages(spark: SparkSession, base_dir: str, envelope: bool = False) -> DataFrame:
    """Customer upserts with a non-null id, copies included."""
    rows = topics.customer_rows(topics.read_table(spark, base_dir, topics.CUSTOMER_TOPIC), envelope)
    return rows.where(F.col("customer_id").isNotNull())


def customer_versions(spark: SparkSession, base_dir: str, envelope: bool = False) -> DataFrame:
    """One row per customer message with a non-null id."""
    return topics.one_per_seq(customer_messages(spark, base_dir, envelope))


def csv_lines(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return topics.read_table(spark, base_dir, table)
