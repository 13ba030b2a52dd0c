"""Replaying a topic table as files arriving over time, for stream tests."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def seq_cuts(table_path: str, parts: int) -> list[int]:
    seq = pq.read_table(table_path, columns=["seq"])["seq"]
    lo, hi = pc.min(seq).as_py(), pc.max(seq).as_py() + 1
    step = -(-(hi - lo) // parts)
    return [lo + i * step for i in range(parts)] + [hi]


def write_arrivals(table_path: str, folder: str, bounds: list[int], first: int, last: int, name: str) -> None:
    """Write the rows with ``bounds[i] <= seq < bounds[i+1]`` for cuts
    ``first..last-1``, one file per cut (empty cuts too), oldest first."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(table_path)
    stamp = time.time() - 10_000 + first * 10
    for i in range(first, last):
        mask = pc.and_(pc.greater_equal(table["seq"], bounds[i]), pc.less(table["seq"], bounds[i + 1]))
        path = os.path.join(folder, f"{name}-{i:05d}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (stamp + i * 10, stamp + i * 10))
