"""Loads with arrival positions, topics that jobs read after a load, and large files read in parts."""

import os

import pytest

from ledgerflow.plans import enrichment
from ledgerflow.sources import csv_lines, topics


def _typed(spark, folder, name, n):
    """A made-up file of ``n`` transactions, every fifth line with a bad number."""
    lines = [(name, i + 1, f"T{i},A{i % 3},Credit,op,{'x' if i % 5 == 0 else i},2,,2024-01-04T00:00:00,C{i % 3}") for i in range(1, n)]
    df = spark.createDataFrame([(name, 1, "header"), *lines], "path string, line_no long, line string").repartition(7)
    return csv_lines.typed_transactions(df)


@pytest.mark.parametrize("part", [100, 1 << 20])
def test_lines_do_not_depend_on_how_a_file_is_divided(spark, tmp_path, part):
    texts = {"a": "".join(f"{i},é{'x' * (i % 70)}\r\n" for i in range(500)), "b": "one\n\n\"q\nr\"\n\n", "c": "no end", "d": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(part))
    try:
        rows = csv_lines.read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    for name, text in texts.items():
        lines = text.encode().split(b"\n")
        lines = lines[:-1] if lines[-1] == b"" else lines
        starts = [sum(len(x) + 1 for x in lines[:i]) for i in range(len(lines))]
        assert sorted((r.line_no, r.start_byte, r.line) for r in rows if r.path.endswith("/" + name)) == [
            (i + 1, s, x.decode()) for i, (s, x) in enumerate(zip(starts, lines))]
