"""Helpers to run expected-result SQL in DuckDB and compare frames."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["txn_topic", "customer_topic", "txn_json_topic", "txn_csv", "customer_csv",
          "customer_history_topic"]


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, datetime.date):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return v
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, expected: pd.DataFrame, label: str = "") -> None:
    got = spark_rows(spark_df)
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), f"{label}: columns {cols} vs {list(expected.columns)}"
    a, b = normalise(got, cols), normalise(expected, cols)
    assert len(a) == len(b), f"{label}: {len(a)} rows vs {len(b)} expected"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{label}: {len(diffs)} differing rows, first: {diffs[:3]}"
