"""Result lines written as text and printed by the executors."""

import os
import tempfile

from ledgerflow.plans import activity
from ledgerflow.sources import report


def test_lines_round_trip_as_text(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    counts = activity.tumbling_count_all(spark, base)
    out = os.path.join(tempfile.mkdtemp(), "lines")
    report.write_lines(counts, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(r.line for r in counts.collect())


def test_printer_writes_each_line(capsys):
    report._printer("line", to_stderr=False)(iter([{"line": "a"}, {"line": "b"}]))
    report._printer("line", to_stderr=True)(iter([{"line": "c"}]))
    captured = capsys.readouterr()
    assert captured.out == "a\nb\n" and captured.err == "c\n"
