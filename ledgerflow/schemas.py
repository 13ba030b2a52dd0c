"""Record layouts: transactions, customers, topic envelopes."""

from __future__ import annotations

from pyspark.sql import types as T

# Payload fields of a transaction, in record order.
TRANSACTION_FIELDS = [
    "transaction_id", "account_id", "customer_id", "event_time", "type",
    "operation", "amount", "balance", "k_symbol",
]

# Payload fields of a customer upsert, in record order; all are strings.
CUSTOMER_FIELDS = [
    "customer_id", "sex", "social", "full_name", "phone", "email", "address1",
    "address2", "city", "state", "zipcode", "district_id", "birth_date",
]

# The customer fields an enriched row carries (the id equals the lookup key).
CUSTOMER_ATTRIBUTES = CUSTOMER_FIELDS[1:]

TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("k_symbol", T.StringType()),
])

# A transaction as it travels on a topic: event time in epoch milliseconds.
TRANSACTION_WIRE = T.StructType([
    T.StructField(f.name, T.LongType() if f.name == "event_time" else f.dataType) for f in TRANSACTION.fields
])

CUSTOMER = T.StructType([T.StructField(name, T.StringType()) for name in CUSTOMER_FIELDS])


def envelope(value_type: T.DataType) -> T.StructType:
    """A topic message: arrival position, key, publish time and payload."""
    return T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("message_time", T.TimestampType()),
        T.StructField("value", value_type),
    ])


TRANSACTION_ENVELOPE = envelope(TRANSACTION_WIRE)
CUSTOMER_ENVELOPE = envelope(CUSTOMER)

JSON_ENVELOPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("message_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

CSV_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Columns of an enriched transaction: the transaction, the matched customer
# version (all null on a miss) and the outcome.
ENRICHED_COLUMNS = ["seq", *[f.name for f in TRANSACTION.fields], "customer_seq", *CUSTOMER_ATTRIBUTES, "status"]
