"""Removing passages that a document shares with an earlier one.

A passage is found by the short runs of lines it consists of: from each of its
lines on, or up to it, the shortest run with enough words lies within the
passage.  So each document yields at most two runs a line, and the hash of a
run leads to the earliest document that has it.  A run in a million documents
makes a million rows, not a million squared.

Each such pair of documents is aligned by a patience diff.  Its anchors are the
common runs, which carry their places in both documents, so the earlier text
itself need not travel to each of its partners.  Runs that continue each other
in both form a block; the longest series of blocks that stand in the same order
in both documents is the alignment.  Blocks outside it have moved or are
repeated.  They are common text too, and go with the others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import free_name, lookup, stored

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
AT_ONCE = 256
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to n - 1, modulo 2^64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def shortest_runs(lines: np.ndarray, words: np.ndarray, sizes: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """Document, first line, last line and hash of the shortest runs with ``least_words`` words.

    ``lines`` (hashes) and ``words`` (counts) hold the documents one after the
    other, ``sizes`` their numbers of lines.  There is a run from each line on
    and one up to each line, if the document has enough words there.
    """
    n, least = len(lines), max(least_words, 1)
    at, doc = np.arange(n), np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    last = np.searchsorted(total, total[:-1] + least, "left") - 1
    first = np.searchsorted(total, total[1:] - least, "right") - 1
    onward = last < ends[doc]
    upto = first >= (ends - sizes)[doc]
    upto[upto] = last[first[upto]] != at[upto]  # the others are among the first kind
    first, last = np.concatenate([at[onward], first[upto]]), np.concatenate([last[onward], at[upto]])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.astype(np.int64).view(np.uint64) * _powers(BASE, n))])
    run = (sums[last + 1] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), n)[first]
    start = (ends - sizes)[doc[first]]
    return doc[first], first - start, last - start, run.view(np.int64)


def _runs(least_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                lines, words = part.column("lines"), part.column("words")
                doc, first, last, hashed = shortest_runs(lines.flatten().to_numpy(), words.flatten().to_numpy(),
                                                         lines.value_lengths().to_numpy(), least_words)
                doc = pa.array(doc)
                yield pa.RecordBatch.from_arrays([part.column("id").take(doc), part.column("version").take(doc), pa.array(first, pa.int32()),
                                                  pa.array(last, pa.int32()), pa.array(hashed)], ["id", "version", "first", "last", "run"])
    return run


def longest_rising(values: np.ndarray) -> np.ndarray:
    """Where a longest strictly rising subsequence of ``values`` stands, by patience sorting."""
    tops, piles, below = [], [], []
    for i, value in enumerate(values.tolist()):
        pile = bisect_left(tops, value)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [i]
    chain = piles[-1:]
    while chain and below[chain[-1]] >= 0:
        chain.append(below[chain[-1]])
    return np.array(chain[::-1], dtype=np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True on each row that differs from the one before it, and on the first."""
    fresh = np.ones(len(columns[0]), dtype=bool)
    fresh[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return fresh


def align(pair: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Common blocks of pairs of documents: pair, first and last line, line in the earlier document, and whether in order.

    Each run reaches from ``first`` to ``last`` in the later document of its
    ``pair`` and begins at line ``at`` of the earlier one.  Blocks come by pair and first line.
    """
    order = np.lexsort((first, first - at, pair))
    pair, first, last, at = pair[order], first[order], last[order], at[order]
    line = np.cumsum(_changes(pair, first - at)) * (last.max(initial=0) + 2)
    reach = np.maximum.accumulate(last + line)
    begins = np.ones(len(first), dtype=bool)
    begins[1:] = (first + line)[1:] > reach[:-1] + 1
    ends = np.append(begins[1:], True)[:len(begins)]
    pair, first, last, at = pair[begins], first[begins], (reach - line)[ends], at[begins]
    order = np.lexsort((at, first, pair))
    pair, first, last, at = pair[order], first[order], last[order], at[order]

    in_order = np.ones(len(pair), dtype=bool)
    starts = np.flatnonzero(_changes(pair)) if len(pair) else np.empty(0, np.int64)
    falls = ~_changes(pair) & (at <= np.roll(at, 1)) if len(pair) else in_order
    for k in np.unique(np.searchsorted(starts, np.flatnonzero(falls), "right") - 1):
        whole = slice(starts[k], starts[k + 1] if k + 1 < len(starts) else len(pair))
        in_order[whole] = False
        in_order[starts[k] + longest_rising(at[whole])] = True
    return pair, first, last, at, in_order


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, the blocks it shares with earlier ones, and whether its lines are in one, up to the last that is."""
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = batch.column("runs")
        first, last, at, earlier, version = (runs.flatten().field(c).to_numpy().astype(np.int64) for c in range(5))
        doc = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
        order = np.lexsort((version, earlier, doc))
        pair = np.empty(len(doc), dtype=np.int64)
        pair[order] = np.cumsum(_changes(doc[order], earlier[order], version[order])) - 1
        of_pair = np.empty((2, pair.max() + 1), dtype=np.int64)
        of_pair[:, pair] = doc, earlier
        pair, first, last, at, in_order = align(pair, first, last, at)
        doc, earlier = of_pair[:, pair]

        edges = np.append(np.flatnonzero(_changes(doc)), len(doc)).astype(np.int32)
        lines = np.concatenate([[0], np.cumsum(np.maximum.reduceat(last, edges[:-1]) + 1)])
        depth = np.bincount(lines[doc] + first, minlength=lines[-1] + 1) - np.bincount(lines[doc] + last + 1, minlength=lines[-1] + 1)
        blocks = pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(earlier),
                                             pa.array(at, pa.int32()), pa.array(in_order)], ["first", "last", "earlier", "at", "in_order"])
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), batch.column("version"), pa.ListArray.from_arrays(pa.array(edges), blocks),
            pa.ListArray.from_arrays(pa.array(lines, pa.int32()), pa.array(np.cumsum(depth)[:-1] > 0))],
            ["id", "version", "passages", "gone"])


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 20) -> DataFrame:
    """The passages that each document shares with earlier ones: a row for each document that has any.

    Columns: ``id``; ``version``, a hash of the text; ``passages``, with the
    ``first`` and ``last`` line (from 0), the ``earlier`` document, the line
    ``at`` which it has the passage, and whether that is ``in_order`` with the
    others of the pair; ``gone``, whether a line is in any of them, up to the last that is.
    """
    lines = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("version"),
        F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE))).alias("all")).select(
        "id", "version", F.transform("all", lambda x: F.xxhash64(x)).alias("lines"),
        F.transform("all", lambda x: F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+"))).alias("words"))
    runs = stored(lines.mapInArrow(_runs(least_words), "id long, version long, first int, last int, run long"), "runs")
    own = F.struct("id", "version")
    shared = stored(runs.groupBy("run").agg(F.min(F.struct("id", "version", "first")).alias("owner"), F.max(own).alias("latest"),
                                            F.count(F.lit(1)).alias("n")).where(
        F.struct("owner.id", "owner.version") < F.col("latest")).drop("latest"), "shared-runs")
    repeated = lookup(runs, shared, "run", "n").where(F.struct("owner.id", "owner.version") < own)
    place = F.struct("first", "last", F.col("owner.first").alias("at"), F.col("owner.id").alias("earlier"),
                     F.col("owner.version").alias("earlier_version"))
    return repeated.groupBy("id", "version").agg(F.collect_set(place).alias("runs")).mapInArrow(
        _aligned, "id long, version long, passages array<struct<first int, last int, earlier long, at int, in_order boolean>>, "
                  "gone array<boolean>")


def remove_shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 20) -> DataFrame:
    """``docs`` with ``text`` freed from passages that an earlier document has too, and ``removed_lines``.

    The earlier document is the one with the smaller key; it keeps the passage.
    A passage is a run of whole lines, the same in both but for white space at
    their ends, with at least ``least_words`` words.  A copy of an earlier
    document ends up with an empty text; no row is dropped.

    Null and empty texts and rows with a null key stay as they are.  Rows with
    equal key and text count as one document and are edited alike.  Of
    different texts with one key, the one with the smaller hash is the earlier.
    If ``docs`` has a column ``removed_lines``, the new one gets an underscore.
    """
    cut = lambda c: F.split(c, "\n")
    gone = shared_passages(docs, key, text, least_words).drop("passages")
    removed = free_name(docs, "removed_lines")
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    joined = docs.select(own, F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("version")).join(gone, ["id", "version"], "left")
    kept = F.filter(cut(F.col(f"doc.`{text}`")), lambda _, i: ~F.coalesce(F.get("gone", i), F.lit(False)))
    edited = joined.withColumn("kept", F.when(F.col("gone").isNotNull(), kept))
    columns = [F.coalesce(F.array_join("kept", "\n"), F.col("doc.`%s`" % c)).alias(c) if c == text else F.col(f"doc.`{c}`")
               for c in docs.columns]
    lost = F.size(cut(F.col(f"doc.`{text}`"))) - F.size("kept")
    return edited.select(*columns, F.when(F.col("gone").isNotNull(), lost).otherwise(0).alias(removed))
