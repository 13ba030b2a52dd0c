"""Rendering job results as text lines.

Jobs carry their printed form in a ``line`` column (see the templates in
``operators.windows`` and the plans).  Lines are written as text files, or
printed by the executors that hold them: nothing is gathered on the Spark
driver.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row into a new folder."""
    df.select(column).write.text(path)


def _printer(column: str, to_stderr: bool):
    def emit(rows) -> None:
        out = sys.stderr if to_stderr else sys.stdout
        for row in rows:
            print(row[column], file=out)
    return emit


def print_lines(df: DataFrame, column: str = "line", to_stderr: bool = False) -> None:
    """Print each row's line on the executor that holds it."""
    df.select(column).foreachPartition(_printer(column, to_stderr))


def start_printing(stream: DataFrame, checkpoint: str, column: str = "line", to_stderr: bool = False,
                   available_now: bool = False) -> StreamingQuery:
    """Print every line of a stream as its micro-batches complete."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: print_lines(batch, column, to_stderr))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
