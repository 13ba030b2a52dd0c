"""Typing raw CSV lines by position, with rejects instead of aborted loads.

The input is a table of ``(path, line_no, line)``: what a text scan of the
files yields (``spark.read.text`` plus the file name and line number, or a
landing table).  Line 1 of each file is a header.  Splitting, quoting and
validation are column expressions, so the whole load is one narrow pass.

Splitting rules: fields are separated by commas; a field that is wholly
double-quoted may hold commas and doubled quotes and loses its quotes; any
other field is taken as written.  A trailing carriage return is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerflow.session import new_work_dir

# One field, preceded by its comma: a quoted field (closed right before the
# next comma or the end), else everything up to the next comma.
# Possessive repeats: a long field needs no backtracking, and so no stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
QUOTED = r'\A"(?:[^"]++|"")*+"\z'
# A decimal number: optional sign, digits, optional fraction, spaces around.
DECIMAL = r'^ *[+-]?[0-9]+(\.[0-9]+)? *$'
# A date-time: yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional fraction.
DATE_TIME = r'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$'

# Transaction file layout: field position of each column.
TRANSACTION_POSITIONS = {
    "transaction_id": 0, "account_id": 1, "type": 2, "operation": 3, "amount": 4,
    "balance": 5, "k_symbol": 6, "event_time": 7, "customer_id": 8,
}
TRANSACTION_MIN_FIELDS = 9

# Customer file layout; fields 2 to 6 are not used and 8 to 10 are the parts
# of the full name.
CUSTOMER_POSITIONS = {
    "customer_id": 0, "sex": 1, "social": 7, "phone": 11, "email": 12, "address1": 13,
    "address2": 14, "city": 15, "state": 16, "zipcode": 17, "district_id": 18, "birth_date": 19,
}
CUSTOMER_NAME_PARTS = (8, 9, 10)
CUSTOMER_MIN_FIELDS = 20


def split_fields(line: Column) -> Column:
    """The fields of a CSV line, quotes removed from quoted fields."""
    text = F.regexp_replace(line, r"\r\z", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.rlike(QUOTED), F.regexp_replace(F.regexp_replace(f, r'\A"|"\z', ""), '""', '"')).otherwise(f))


def parse_decimal(field: Column) -> Column:
    """The number, or null when the text is not a decimal number."""
    return F.when(field.rlike(DECIMAL), F.trim(field).cast("double"))


def parse_date_time(field: Column) -> Column:
    """UTC timestamp truncated to the millisecond, or null when the text is
    not a real calendar date-time in the accepted layout."""
    base = F.try_to_timestamp(F.regexp_replace(F.substring(field, 1, 19), "T", " "), F.lit("yyyy-MM-dd HH:mm:ss"))
    millis = F.rpad(F.regexp_extract(field, r"\.([0-9]+)$", 1), 3, "0").cast("long")
    stamp = F.timestamp_millis(F.unix_millis(base) + F.coalesce(millis, F.lit(0)))
    return F.when(field.rlike(DATE_TIME) & base.isNotNull(), stamp)


def _body(lines: DataFrame, headers: bool) -> DataFrame:
    return (lines if headers else lines.where(F.col("line_no") != 1)).withColumn("_f", split_fields(F.col("line")))


def _field(i: int) -> Column:
    return F.get("_f", F.lit(i))


def typed_transactions(lines: DataFrame, headers: bool = False) -> DataFrame:
    """Every line (header lines only with ``headers``) with its typed fields and ``reason``: null when
    accepted, else 'short', 'bad_number' or 'bad_time' (first that applies)."""
    p = TRANSACTION_POSITIONS
    body = _body(lines, headers)
    amount, balance = parse_decimal(_field(p["amount"])), parse_decimal(_field(p["balance"]))
    event_time = parse_date_time(_field(p["event_time"]))
    reason = (F.when(F.size("_f") < TRANSACTION_MIN_FIELDS, F.lit("short"))
              .when(amount.isNull() | balance.isNull(), F.lit("bad_number"))
              .when(event_time.isNull(), F.lit("bad_time")))
    return body.select(
        "path", "line_no", "line",
        _field(p["transaction_id"]).alias("transaction_id"), _field(p["account_id"]).alias("account_id"),
        _field(p["customer_id"]).alias("customer_id"), event_time.alias("event_time"),
        _field(p["type"]).alias("type"), _field(p["operation"]).alias("operation"),
        amount.alias("amount"), balance.alias("balance"), _field(p["k_symbol"]).alias("k_symbol"),
        reason.alias("reason"))


def typed_customers(lines: DataFrame, headers: bool = False) -> DataFrame:
    """Every customer line (header lines only with ``headers``) with its fields and ``reason`` ('short'
    or null).  ``full_name`` joins the three name parts with single spaces."""
    p = CUSTOMER_POSITIONS
    body = _body(lines, headers)
    cols = {name: _field(i) for name, i in p.items()}
    cols["full_name"] = F.concat_ws(" ", *[_field(i) for i in CUSTOMER_NAME_PARTS])
    order = ["customer_id", "sex", "social", "full_name", "phone", "email", "address1", "address2", "city",
             "state", "zipcode", "district_id", "birth_date"]
    reason = F.when(F.size("_f") < CUSTOMER_MIN_FIELDS, F.lit("short"))
    return body.select("path", "line_no", "line", *[cols[c].alias(c) for c in order], reason.alias("reason"))


def accepted(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull()).drop("line", "reason")


def rejected(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files of any size as ``(path, line_no, start_byte, line)``.

    Spark divides large files among many tasks, none of which knows how many
    lines come before its part.  So the lines are written once to the shared
    folder with the part of the file they come from; the lines and bytes per
    part, added up along each file, then say where each part begins.

    Only a line feed ends a line, and the end of a file is not a further line.
    A carriage return stays in the text, a byte order mark does not.
    """
    folder = new_work_dir(spark, "text-lines")
    raw = spark.read.option("lineSep", "\n").text(paths)
    raw.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_part"),
               F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")).write.parquet(folder)
    lines = spark.read.schema("path string, _part long, _at long, line string").parquet(folder)
    size = F.octet_length("line") + F.lit(1).cast("long")
    earlier = Window.partitionBy("path").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("path", "_part").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).select(
        "path", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_lines"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes"))
    within = Window.partitionBy("path", "_part").orderBy("_at")
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = lines.withColumns({"_n": F.row_number().over(within), "_end": F.sum(size).over(upto)}).join(parts, ["path", "_part"])
    return placed.select("path", (F.col("_lines") + F.col("_n")).alias("line_no"),
                         (F.col("_bytes") + F.col("_end") - size).alias("start_byte"), "line")
