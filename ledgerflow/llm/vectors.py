"""Embedding columns as clean tables and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, key: str, vector: str, label: str | None = None) -> DataFrame:
    """``id``, ``vec`` (and ``label``): the rows whose vector can be compared.

    A vector is left out if it is null, zero, holds a null or non-finite
    component, or has another length than most.  So is a row with a null key.
    Rows that repeat a key count once, with the greatest vector and label.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    columns = [F.col(key).alias("id"), F.col(vector).alias("vec"), *([F.col(label).alias("label")] if label else [])]
    rows = table.select(columns).where("id is not null and vec is not null").where(
        F.forall("vec", finite) & F.exists("vec", lambda x: x != 0))
    usual = rows.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("vec") == (usual["size"] if usual else 0))
    if not label:
        return rows.groupBy("id").agg(F.max("vec").alias("vec"))
    return rows.groupBy("id").agg(F.max(F.struct("vec", "label")).alias("row")).select("id", "row.*")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a double-precision matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = np.asarray(flat.flatten(), dtype=np.float64)
    return values.reshape(len(flat), -1) if len(flat) else values.reshape(0, 1)
