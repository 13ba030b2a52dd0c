"""Near-duplicate embeddings: spherical k-means cells, cosine products within cells, one kept per group."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import lookup, stored
from ledgerflow.llm.vectors import matrix, usable_vectors

HOME, PARTNER, GUEST = 0, 1, 2


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def fit_cells(vectors: np.ndarray, cells: int, steps: int = 12) -> np.ndarray:
    """Unit centres of ``cells`` spherical k-means clusters; empty clusters keep their centre."""
    points = unit(vectors)
    centres = points[np.linspace(0, len(points) - 1, cells).astype(int)]
    for _ in range(steps):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        full = np.abs(sums).max(axis=1) > 1e-12
        centres[full] = unit(sums[full])
    return centres


def _assign(centres: np.ndarray, reach: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each vector's nearest cell and the other cells whose border lies within ``reach``."""
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit(matrix(batch.column("vec"))) @ centres.T
            home = np.argmax(near, axis=1)
            gap = (near[np.arange(len(near)), home][:, None] - near) / apart[home]
            close = gap <= reach
            close[np.arange(len(near)), home] = False
            also = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(close.sum(axis=1))]), pa.int32()),
                                            pa.array(np.nonzero(close)[1], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32()), also],
                                             [*batch.schema.names, "home", "also"])
    return assign


def _compare(threshold: float, cells: int) -> Callable[[pa.Table], pa.Table]:
    """Links within one pair of blocks, as a count and the smallest id of the local group for each linked vector."""

    def compare(table: pa.Table) -> pa.Table:
        role = np.asarray(table["role"])
        ids, vectors, home = np.asarray(table["id"]), unit(matrix(table["vec"])), np.asarray(table["home"])
        left, right = np.flatnonzero(role == HOME), np.flatnonzero(role != HOME)
        links, label = np.zeros(len(ids), np.int64), ids.copy()
        if not len(left):
            return pa.table({"id": ids[:0], "n": links[:0], "root": ids[:0]})
        parts = []
        if table["i"][0].as_py() == table["j"][0].as_py():
            same = vectors[left] @ vectors[left].T >= threshold
            np.fill_diagonal(same, False)
            parts.append((left, left, same))
            links[left] += same.sum(axis=1)
        also = table["also"].combine_chunks()
        lengths = np.diff(np.asarray(also.offsets))
        guest_in = np.zeros((len(ids), cells), dtype=bool)
        guest_in[np.repeat(np.arange(len(ids)), lengths), np.asarray(also.flatten())] = True
        for at in range(0, len(right), 2048):
            other = right[at: at + 2048]
            linked = vectors[left] @ vectors[other].T >= threshold
            # Two vectors that visit each other's cell are compared in the lower cell only.
            guests = role[other] == GUEST
            elsewhere = guest_in[left][:, home[other]] & (home[left][:, None] > home[other])
            linked &= ~(elsewhere & guests)
            parts.append((left, other, linked))
            links[left] += linked.sum(axis=1)
            links[other] += linked.sum(axis=0)
        while True:
            before = label.copy()
            for a, b, linked in parts:
                low_b = np.where(linked, label[b], np.iinfo(np.int64).max).min(axis=1)
                label[a] = np.minimum(label[a], low_b)
                low_a = np.where(linked, label[a][:, None], np.iinfo(np.int64).max).min(axis=0)
                label[b] = np.minimum(label[b], low_a)
            if (label == before).all():
                break
        found = links > 0
        return pa.table({"id": ids[found], "n": links[found], "root": label[found]})
    return compare


def near_duplicate_vectors(table: DataFrame, key: str, vector: str, label: str, threshold: float = 0.93,
                           cell_rows: int = 4_096, block_rows: int = 2_048, most_cells: int = 1_024,
                           sample_rows: int = 20_000, margin: float = 0.5) -> DataFrame:
    """Links between vectors of one label with cosine ``threshold`` or more, and the groups they form.

    One row per key: ``id``, ``n_links`` (vectors linked directly),
    ``component`` (the smallest id that links lead to) and ``kept`` (true for
    that smallest one).  Vectors that ``usable_vectors`` leaves out and rows
    with a null label are in no link.  Rows with a null key aren't returned;
    repeated keys count once.

    K-means is fitted on at most ``sample_rows`` vectors.  A vector is compared
    in its own cell and in every cell whose border is nearer than ``margin``
    times the distance of two vectors at the threshold.  1 finds every link.
    At 0.5, a link is missed only if the two vectors differ almost exactly
    across a border.  Cells larger than ``block_rows`` are compared in pairs of
    blocks, each in a task of its own; tasks return a count per vector, never
    the pairs.
    """
    rows = stored(usable_vectors(table, key, vector, label).where("label is not null").select(
        F.col("id").cast("long").alias("id"), "vec", F.col("label").cast("string").alias("label")), "vectors")
    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    everyone = table.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id")).distinct()
    if not largest:
        return everyone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"),
                               F.lit(True).alias("kept"))
    sample = rows.select("vec").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    centres = fit_cells(matrix(sample["vec"]), min(most_cells, len(sample), math.ceil(largest / cell_rows)))
    reach = margin * math.sqrt(2 - 2 * threshold)
    cell = lambda c: F.concat_ws(":", F.col(c), "label").alias("cell")
    placed = stored(rows.mapInArrow(_assign(centres, reach), f"id long, vec {dict(rows.dtypes)['vec']}, label string, "
                                    "home int, also array<int>"), "placed-vectors")
    visits = placed.select("id", "vec", "home", "also", cell("home"), F.lit(True).alias("own")).unionByName(
        placed.withColumn("visited", F.explode("also")).select("id", "vec", "home", "also", cell("visited"),
                                                               F.lit(False).alias("own")))
    sizes = visits.groupBy("cell").agg(F.count(F.lit(1)).alias("weight"),
                                       F.ceil(F.count_if("own") / block_rows).cast("int").alias("blocks"))
    blocked = lookup(visits, stored(sizes.where("blocks > 0"), "cell-sizes"), "cell", "weight").withColumn(
        "b", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    numbers = F.sequence(F.lit(0), F.col("blocks") - 1)
    place = lambda i, j, role: F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"), F.lit(role).alias("role"))
    at_home = F.concat(F.transform(numbers, lambda j: place(F.col("b"), j, HOME)),
                       F.transform(F.filter(numbers, lambda i: i < F.col("b")), lambda i: place(i, F.col("b"), PARTNER)))
    visiting = F.transform(numbers, lambda i: place(i, F.col("b"), GUEST))
    tasks = blocked.withColumn("at", F.explode(F.when(F.col("own"), at_home).otherwise(visiting))).select(
        "cell", "at.*", "id", "vec", "home", "also")
    found = stored(tasks.groupBy("cell", "i", "j").applyInArrow(
        _compare(threshold, len(centres)), "id long, n long, root long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (everyone.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
            .join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"),
                    F.col("component").isNull().alias("kept")))
