"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges(a, b)``: ``node``, ``component``.

    ``component`` is the smallest node that links lead to.  Nodes that are
    their component's smallest, or have no link to another node, are left out.

    Every node always keeps links to smaller nodes only.  A step points each
    link at the smallest neighbour of its smaller end, then lets each node tell
    all its smaller neighbours about the smallest one.  Both shorten paths to
    the component's minimum by a factor, so the number of steps grows with the
    logarithm of the longest path.  Each step is written to the shared folder.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    links, state = _step_written(links)
    while True:
        smallest = links.groupBy("u").agg(F.min("v").alias("p"))
        up = smallest.select(F.col("u").alias("v"), "p")
        links = links.join(up, "v", "left").select("u", F.coalesce("p", "v").alias("v")).distinct()
        told = links.join(links.groupBy("u").agg(F.min("v").alias("p")), "u")
        links = told.select(F.explode(F.array(F.struct(F.col("u"), F.col("p").alias("v")),
                                              F.struct(F.col("v").alias("u"), F.col("p").alias("v")))).alias("e"))
        links, after = _step_written(links.select("e.*").where("u <> v").distinct())
        if after == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = after


def _step_written(links: DataFrame) -> tuple[DataFrame, tuple]:
    seen = Observation()
    watched = links.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sum"))
    table = stored(watched, "links")
    return table, (seen.get["n"], seen.get["sum"])
