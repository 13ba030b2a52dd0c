"""CSV line typing against a plain Python reading of the same rules."""

import datetime as dt
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from ledgerflow.sources import csv_lines

DECIMAL = re.compile(r"^ *[+-]?[0-9]+(\.[0-9]+)? *$")
STAMP = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]+))?$")


def fields(line: str) -> list[str]:
    """Split on commas; a wholly double-quoted field keeps its commas and
    loses its quotes (doubled quotes become one)."""
    if line.endswith("\r"):
        line = line[:-1]
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, ok = i + 1, False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        j += 2
                        continue
                    ok = j + 1 == n or line[j + 1] == ","
                    break
                j += 1
            if ok:
                out.append(line[i + 1:j].replace('""', '"'))
                i = j + 1
                if i >= n:
                    return out
                i += 1
                continue
        k = line.find(",", i)
        if k < 0:
            out.append(line[i:])
            return out
        out.append(line[i:k])
        i = k + 1


def stamp(text: str):
    m = STAMP.match(text)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    ms = int((m.group(4) or "0")[:3].ljust(3, "0"))
    return base + dt.timedelta(milliseconds=ms)


def expected_transactions(rows):
    good, bad = [], []
    for path, no, line in rows:
        if no == 1:
            continue
        f = fields(line)
        if len(f) < 9:
            bad.append((path, no, line, "short"))
        elif not (DECIMAL.match(f[4]) and DECIMAL.match(f[5])):
            bad.append((path, no, line, "bad_number"))
        elif stamp(f[7]) is None:
            bad.append((path, no, line, "bad_time"))
        else:
            good.append((path, no, f[0], f[1], f[8], stamp(f[7]), f[2], f[3], float(f[4]), float(f[5]), f[6]))
    return good, bad


def _rows(base, table):
    return duckdb.sql(f"SELECT path, line_no, line FROM '{os.path.join(base, table)}.parquet'").fetchall()


def _py(row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


def test_text_files_to_numbered_lines(spark, tmp_path):
    from ledgerflow.sources import csv_lines

    # A made-up CSV file: header, CRLF line ends, a quoted comma, an empty line.
    text = ("id,acct,type,op,amount,balance,ks,time,cust\r\n"
            'T1,A1,Credit,"a, b",1,2,,2024-01-04T00:00:00,C1\r\n'
            "\r\n"
            "T2,A2,Debit,op,3,4,K,2024-01-05 00:00:00.5,C2\n")
    (tmp_path / "part.csv").write_text(text)
    lines = csv_lines.read_text_lines(spark, str(tmp_path / "part.csv"))
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == [(1, "id,acct,type,op,amount,balance,ks,time,cust\r"),
                   (2, 'T1,A1,Credit,"a, b",1,2,,2024-01-04T00:00:00,C1\r'), (3, "\r"),
                   (4, "T2,A2,Debit,op,3,4,K,2024-01-05 00:00:00.5,C2")]
    typed = csv_lines.typed_transactions(lines)
    assert sorted(r.transaction_id for r in csv_lines.accepted(typed).collect()) == ["T1", "T2"]
    assert [r.reason for r in csv_lines.rejected(typed).collect()] == ["short"]


def test_quoted_fields_keep_every_character(spark):
    long = "x" * 50_000
    fields = ["a\rb", "a\u0085b", "a\u2028b", long, 'say ""hi""' * 5_000, "a,b"]
    lines = spark.createDataFrame([("f", i + 2, f'"{f}",2') for i, f in enumerate(fields)], "path string, line_no long, line string")
    got = [r.f for r in lines.orderBy("line_no").select(csv_lines.split_fields(F.col("line")).alias("f")).collect()]
    assert got == [[f.replace('""', '"'), "2"] for f in fields]


def test_short_lines_can_be_collected(spark):
    lines = spark.createDataFrame([("f", 2, "1,2"), ("f", 3, "")], "path string, line_no long, line string")
    assert [r.reason for r in csv_lines.typed_transactions(lines).collect()] == ["short", "short"]
    assert [r.reason for r in csv_lines.typed_customers(lines).collect()] == ["short", "short"]
