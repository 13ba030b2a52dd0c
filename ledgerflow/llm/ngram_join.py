"""Groups of texts whose sets of word n-grams have a high Jaccard similarity, found exactly.

The universe of n-gram hashes is cut into segments.  Two similar sets differ in
so few n-grams that some segment must be the same in both, or nearly so.  Each
set therefore leaves signatures of its segments, only sets with a common
signature are compared, and each comparison is exact.  There are a few segments
more than needed, so that each set can leave out its most common signatures:
phrases that many texts use don't bring all these texts together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import lookup, stored
from ledgerflow.llm.words import mix, shingle_sets, slices

SPREAD = np.uint64(0x9E3779B97F4A7C15)
# One segment to spare for so many changes: more of them cost signatures, fewer let more common phrases through.
SPARE = 12


class Bands:
    """Size bands such that similar sets are in the same band or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lowest = [1]

    def of(self, size: int) -> int:
        while self.lowest[-1] <= size:
            self.lowest.append(self.lowest[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.lowest, size, side="right")) - 1

    def most_changes(self, band: int) -> int:
        """In how many n-grams two similar sets can differ if the larger one is in this band."""
        self.of(self.lowest[-1]) if band + 1 >= len(self.lowest) else None
        largest = self.lowest[band + 1] - 1
        return 2 * largest * (100 - self.percent) // (100 + self.percent)

    @cache
    def plan(self, band: int) -> tuple[np.ndarray, int, bool]:
        """Upper ends of the segments, how many signatures a set may leave out, and whether near matches count.

        With whole segments, one more than there are changes must agree.  With
        one-deletion neighbourhoods, half as many suffice, but every n-gram
        costs a signature.  Costs are the signatures times the chance that
        common phrases fill a segment.  For whole segments there are some to
        spare: if two sets must agree in ``spare`` + 1 of them, the rarest of
        these stays when both leave out their ``spare`` most common ones.
        """
        changes, size = self.most_changes(band), self.lowest[band]
        spare = -(-changes // SPARE)
        whole, near = changes + 1 + spare, changes // 2 + 1
        crowd = lambda segments, less: 1 + 100 * 0.25 ** (size / segments - less)
        deletions = changes > 0 and (size + near) * crowd(near, 1) < whole * crowd(whole, 0)
        segments = near if deletions else whole
        ends = np.array([(i << 64) // segments - 1 for i in range(1, segments + 1)], dtype=np.uint64)
        return ends, 0 if deletions else spare, deletions

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        """Signatures of a sorted set, for its own band and the next one; the last bit tells the two apart."""
        values = mix(grams + SPREAD)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        own, found = self.of(len(grams)), []
        for band in (own, own + 1):
            ends, _, deletions = self.plan(band)
            edges = np.concatenate([[0], np.searchsorted(grams, ends, side="right")])
            name = (np.arange(len(ends), dtype=np.uint64) + np.uint64(band << 32)) * SPREAD
            whole = sums[edges[1:]] - sums[edges[:-1]]
            if deletions:
                segment = np.repeat(np.arange(len(ends)), np.diff(edges))
                whole, name = np.append(whole, whole[segment] - values), np.append(name, name[segment])
            found.append(mix(whole ^ name) & ~np.uint64(1) | np.uint64(band & 1))
        return np.concatenate(found)

    def spares(self, size: int) -> list[int]:
        """How many signatures a set may leave out, by their last bit."""
        own = self.of(size)
        return [self.plan(band)[1] for band in sorted((own, own + 1), key=lambda b: b & 1)]


def _set_id(grams: np.ndarray) -> int:
    return int(mix(mix(grams + SPREAD).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def _sketch(grams: np.ndarray) -> bytes:
    """Parities of the n-grams that fall on each of some places, about half as many places as n-grams.

    Two sets differ in at least as many n-grams as their sketches do in places.
    """
    places = max(256, 1 << (len(grams) - 1).bit_length() >> 1)
    return np.packbits(np.bincount((grams & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1).tobytes()


def least_changes(a: bytes, b: bytes) -> int:
    """A lower bound of the n-grams in which the sets of two sketches differ."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) != len(y):
        if len(x) < len(y):
            x, y = y, x
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _folded(sketch: bytes) -> np.ndarray:
    """A sketch brought down to 256 places, as four numbers."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.int64).reshape(-1, 4), axis=0)


def _sets(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        bands = Bands(percent)
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [(len(g), _set_id(g), _sketch(g)) if len(g) else (0, None, None)
                        for g in shingle_sets(part.column("text"), width)]
                n, name, sketch = zip(*rows)
                folded = pa.array([_folded(x) if x else None for x in sketch], pa.list_(pa.int64()))
                spares = pa.array([bands.spares(x) if x else None for x in n], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n, pa.int64()), pa.array(name, pa.int64()),
                                                  pa.array(sketch, pa.binary()), folded, spares],
                                                 ["id", "n", "set", "sketch", "folded", "spares"])
    return run


def _signed(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Signatures of each set, once per task."""
    def run(batches):
        bands, seen = Bands(percent), set()
        for batch in batches:
            for part in slices(batch, "text"):
                names, signatures = [], []
                for grams in shingle_sets(part.column("text"), width):
                    if len(grams) and (name := _set_id(grams)) not in seen:
                        seen.add(name)
                        names.append(name)
                        signatures.append(bands.signatures(grams))
                if names:
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.concatenate(signatures).view(np.int64)),
                        pa.array(np.repeat(np.array(names, np.int64), [len(s) for s in signatures]))], ["signature", "set"])
    return run


def _contents(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                grams = list(shingle_sets(part.column("text"), width))
                edges = np.concatenate([[0], np.cumsum([len(g) for g in grams])]).astype(np.int32)
                flat = np.concatenate(grams).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([_set_id(g) for g in grams], pa.int64()),
                                                  pa.ListArray.from_arrays(pa.array(edges), pa.array(flat))], ["set", "grams"])
    return run


def _possible(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs whose sizes and sketches allow the similarity."""
    def run(batches):
        for batch in batches:
            keep = [(100 + percent) * least_changes(s, t) <= (100 - percent) * (m + n) and
                    100 * min(m, n) >= percent * max(m, n) for m, n, s, t in zip(
                        *(batch.column(c).to_pylist() for c in ("a_n", "b_n", "a_sketch", "b_sketch")))]
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])
    return run


def _with_both(pairs: DataFrame, table: DataFrame, hot_keys: int) -> DataFrame:
    """Add the columns of ``table(set, ...)`` for ``a`` and for ``b``, each name with its prefix."""
    for side in ("a", "b"):
        named = table.select([F.col(c).alias(side if c == "set" else f"{side}_{c}") for c in table.columns])
        weights = pairs.groupBy(side).agg(F.count(F.lit(1)).alias("weight"))
        pairs = lookup(pairs, stored(named.join(weights, side), "pair-sides"), side, "weight", hot_keys)
    return pairs


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80,
                  small: int = 500_000) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Sets hold the distinct runs of ``width`` words; a shorter text is one run.
    Returns ``id``, ``n_shingles`` (the set's size) and ``component``, the
    smallest id that links lead to, for every row.  Null texts and texts
    without words have an empty set and are linked with nothing.  Repeated rows
    are kept, rows with a null key may be linked but never name a group.

    Texts with equal sets count as one from the start.  Among the sets with one
    signature, all are first compared with the one that shares the most
    signatures.  Later only those still apart from each other are, so a large group of near copies costs a
    comparison per copy and not one per pair.  Up to ``small`` keys of texts to
    be compared are sent to all executors; more are joined by a shuffle.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stored(rows.mapInArrow(_sets(width, percent), "id long, n long, set long, sketch binary, folded array<long>, "
                                                         "spares array<long>"), "sets")
    kinds = stored(sets.where("set is not null").groupBy("set").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min("n").alias("n"),
        F.min("sketch").alias("sketch"), F.min("folded").alias("folded"),
        F.min("spares").alias("spares")), "distinct-sets")

    signed = rows.mapInArrow(_signed(width, percent), "signature long, set long").withColumn(
        "part", F.shiftright("signature", 44))
    order = Window.partitionBy("part").orderBy("signature", "set")
    met = lambda f: (f("signature", 1).over(order) == F.col("signature")) & (f("set", 1).over(order) != F.col("set"))
    shared = signed.withColumn("met", F.coalesce(met(F.lag), F.lit(False)) | F.coalesce(met(F.lead), F.lit(False))).where("met")
    users = F.count(F.lit(1)).over(Window.partitionBy("part", "signature")).alias("users")
    shared = stored(shared.select("signature", "set", users).distinct(), "shared-signatures")
    band = F.col("signature").bitwiseAND(F.lit(1)).cast("int")
    common = F.row_number().over(Window.partitionBy("set", "band").orderBy(F.desc("users"), "signature"))
    rare = shared.join(kinds.select("set", "spares"), "set").withColumn("band", band).withColumn("common", common).where(
        F.col("common") > F.col("spares")[F.col("band")])
    rare = stored(rare.select("signature", "set", F.count(F.lit(1)).over(Window.partitionBy("set")).alias("ties")),
                  "rare-signatures")
    centre = rare.groupBy("signature").agg(F.max(F.struct("ties", "set"))["set"].alias("centre"), F.count(F.lit(1)).alias("users"))
    shared = stored(rare.join(centre.where("users > 1"), "signature").select("signature", "set", "centre"), "centred-signatures")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of sets that are similar enough."""
        pairs = stored(pairs.distinct(), "candidates")
        likely = stored(_with_both(pairs, kinds.select("set", "n", "sketch"), 20_000).mapInArrow(
            _possible(percent), "a long, b long"), "likely-pairs")
        needed = likely.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(kinds, "set").select(
            F.col("first").alias("id"))
        needed = stored(needed, "texts-to-compare")
        few = needed.count() <= small
        texts = rows.join(F.broadcast(needed) if few else needed, "id", "left_semi")
        contents = stored(texts.mapInArrow(_contents(width), "set long, grams array<long>").dropDuplicates(["set"]), "contents")
        both = _with_both(likely, contents, 500)
        common = F.size(F.array_intersect("a_grams", "b_grams"))
        return stored(both.where(100 * common >= percent * (F.size("a_grams") + F.size("b_grams") - common)).select("a", "b"),
                      "links")

    links = linked(shared.where("set <> centre").select(F.col("centre").alias("a"), F.col("set").alias("b")))
    group = stored(connected_components(links), "set-groups")
    named = shared.join(group.select(F.col("node").alias("set"), F.col("component").alias("g")), "set", "left").join(
        group.select(F.col("node").alias("centre"), F.col("component").alias("cg")), "centre", "left").join(
        kinds.select("set", "n", "folded"), "set")
    # Two sets that have many signatures in common meet in the first of them, and seldom again: later, the same
    # signatures have just gone before in both.
    by_set = Window.partitionBy("set").orderBy("signature")
    before = F.array_compact(F.array(*[F.lag("signature", i).over(by_set) for i in range(1, 5)]))
    named = stored(named.select("signature", "set", "n", "folded", F.coalesce("g", "set").alias("g"),
                                F.coalesce("cg", "centre").alias("cg"), before.alias("before")), "grouped-signatures")
    x, y = named.where("g <> cg").alias("x"), named.alias("y")
    changes = sum(F.bit_count(F.col("x.folded")[i].bitwiseXOR(F.col("y.folded")[i])) for i in range(4))
    near = ((100 + percent) * changes <= (100 - percent) * (F.col("x.n") + F.col("y.n"))) & (
        100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
    left = x.join(y, F.expr("x.signature = y.signature and x.g <> y.g and (y.g = y.cg or x.set < y.set)") & near
                  & ~F.arrays_overlap("x.before", "y.before")).select(
        F.col("x.set").alias("a"), F.col("y.set").alias("b"))
    links = links.unionByName(linked(left))

    group = connected_components(links)
    grouped = stored(kinds.join(group.select(F.col("node").alias("set"), "component"), "set", "left").select(
        "set", "first", "copies", F.coalesce("component", "set").alias("g")), "grouped-sets")
    smallest = grouped.groupBy("g").agg(F.min("first").alias("component"), F.count(F.lit(1)).alias("weight"))
    final = lookup(grouped, stored(smallest, "group-names"), "g", "weight").select("set", "copies", "component")
    own = lookup(sets.where("set is not null"), stored(final, "set-names"), "set", "copies")
    alone = sets.where("set is null").withColumn("component", F.col("id"))
    return own.select("id", "n", "component").unionByName(alone.select("id", "n", "component")).withColumnRenamed(
        "n", "n_shingles")
