"""Running aggregates in arrival order that stay parallel under key skew.

A running count per customer, a running share over the whole stream or the
greatest event time seen so far are all scans in ``seq`` order.  Written as
one analytic window, each puts a whole key (or, for global scans, the whole
table) into one task, and one customer may hold a third of all rows.

Here the rows of large keys are cut into chunks of the order column; every
other key is one chunk.  Rows are shuffled once by ``(key, chunk)``, so no
task holds more than one chunk of a large key, and sorted there by ``order``.  One window pass over that sorted data drops
copies of a message (they sit next to each other), computes the running
value inside the chunk and the chunk's total.  The first row of each chunk
carries that total into a small summary (one row per non-empty chunk of a
key), whose own running value over earlier chunks is joined back.  The
result equals the single-window result, and the input is shuffled once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerflow.functions.columns import chunk_of

# Target number of rows per chunk: large enough that the per-chunk summary
# is small next to the data, small enough that one chunk of one key fits a
# task comfortably.
ROWS_PER_CHUNK = 1 << 18

# ``None`` as a chunk width means: split only keys with more than
# ROWS_PER_CHUNK rows, and a global scan into at least two chunks per core.
DEFAULT_CHUNK = None

CHUNK = "_chunk"
SPLIT = "_split"


def plan_chunk(df: DataFrame, order: str = "seq", rows_per_chunk: int = ROWS_PER_CHUNK,
               min_chunks: int = 1) -> int:
    """Chunk width (in units of ``order``) giving about ``rows_per_chunk``
    rows per chunk, and at least ``min_chunks`` chunks.  One aggregate over
    the order column; three numbers come back."""
    row = df.select(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(order).alias("n")).first()
    if row is None or row["n"] == 0:
        return 1
    span = int(row["hi"]) - int(row["lo"]) + 1
    return max(1, -(-span // max(min_chunks, -(-int(row["n"]) // rows_per_chunk))))


def chunked(df: DataFrame, keys: list[str], order: str, chunk: int | None, rows_per_chunk: int | None = None) -> DataFrame:
    """Rows with a non-null key, shuffled by ``(keys, CHUNK)``.

    ``SPLIT`` says whether the row's key has several chunks.  With a given
    ``chunk`` width, and without keys, every key is split.  Else rows are
    counted per key, and only keys with more than ``rows_per_chunk`` are: at
    most one in that many rows is such a key, so their table is small.
    """
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if not keys and chunk is None:
        chunk = plan_chunk(rows, order, min_chunks=2 * df.sparkSession.sparkContext.defaultParallelism)
    if chunk is not None:
        # Non-nullable, so that the filters Spark infers for the join back are
        # the same on both of its sides and the shuffle is computed once.
        tagged = rows.withColumns({CHUNK: F.coalesce(chunk_of(order, chunk), F.lit(0).cast("long")), SPLIT: F.lit(True)})
        return tagged.repartition(*keys, CHUNK)
    limit = F.lit(rows_per_chunk or ROWS_PER_CHUNK)
    large = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    large = large.where(F.col("_n") > limit).select(
        *keys, "_lo", F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / limit)).alias("_width"))
    tagged = rows.join(F.broadcast(large), keys, "left").withColumns({
        CHUNK: F.coalesce(F.floor((F.col(order) - F.col("_lo")) / F.col("_width")).cast("long"), F.lit(0).cast("long")),
        SPLIT: F.col("_width").isNotNull()})
    return tagged.select(*df.columns, CHUNK, SPLIT).repartition(*keys, CHUNK)


def copy_of_previous(window, order: str, *same: str) -> Column:
    """True on a row repeating the previous row's ``order`` (and ``same``
    columns) in ``window``: a copy of the same message."""
    cond = F.lag(order).over(window) == F.col(order)
    for c in same:
        cond = cond & (F.lag(c).over(window) == F.col(c))
    return F.coalesce(cond, F.lit(False))


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``how`` is 'sum' or 'max' of ``value``, over the
    earlier rows and, when ``inclusive``, the row itself.  With ``total`` the
    aggregate over all rows of the key is added too, under that name."""

    name: str
    how: str
    value: Column
    inclusive: bool = True
    total: str | None = None


def count_so_far(name: str, when: Column | None = None, inclusive: bool = True) -> Running:
    """Number of rows so far (optionally only rows where ``when`` holds)."""
    one = F.lit(1).cast("long")
    return Running(name, "sum", one if when is None else F.when(when, one).otherwise(F.lit(0).cast("long")), inclusive)


def _agg(how: str, col: str) -> Column:
    return (F.sum if how == "sum" else F.max)(F.col(col))


def _combine(how: str, carry: Column, within: Column) -> Column:
    if how == "sum":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))
    return F.greatest(carry, within)


def running_aggregates(df: DataFrame, specs: list[Running], keys: list[str] | tuple = (), order: str = "seq",
                       chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """Add one column per ``Running`` spec, computed in ``order`` within ``keys``.

    ``order`` must be non-null and unique within a key, except that rows
    repeating an ``order`` value of their key are copies of one message and
    are kept once.  Rows with a null key are dropped.  With no keys the
    aggregate is global.
    """
    keys = list(keys)
    part = [*keys, CHUNK]
    rows = chunked(df, keys, order, chunk)
    rows = rows.withColumns({f"_v{i}": spec.value for i, spec in enumerate(specs)})

    inside = Window.partitionBy(*part).orderBy(order)
    rows = rows.withColumn("_dup", copy_of_previous(inside, order)).where(~F.col("_dup")).drop("_dup")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = inside.rowsBetween(Window.unboundedPreceding, -1)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    added = {"_rn": F.row_number().over(inside)}
    for i, s in enumerate(specs):
        added[f"_w{i}"] = _agg(s.how, f"_v{i}").over(upto if s.inclusive else prior)
        added[f"_t{i}"] = _agg(s.how, f"_v{i}").over(whole)
    rows = rows.withColumns(added)

    totals = [(i, s) for i, s in enumerate(specs) if s.total]
    by_key = (Window.partitionBy(*keys) if keys else Window).orderBy(CHUNK)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    every = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = (rows.where((F.col("_rn") == 1) & F.col(SPLIT))
             .select(*part, *[_agg(s.how, f"_t{i}").over(before).alias(f"_k{i}") for i, s in enumerate(specs)],
                     *[_agg(s.how, f"_t{i}").over(every).alias(s.total) for i, s in totals]))
    out = rows.join(carry, part, "left")
    out = out.withColumns({s.total: F.coalesce(s.total, f"_t{i}") for i, s in totals}) if totals else out
    out = out.withColumns({s.name: _combine(s.how, F.col(f"_k{i}"), F.col(f"_w{i}")) for i, s in enumerate(specs)})
    temp = [CHUNK, SPLIT, "_rn"] + [f"_{p}{i}" for i in range(len(specs)) for p in "vwtk"]
    return out.drop(*temp)


def running_count(df: DataFrame, keys: list[str], order: str = "seq", name: str = "running_count",
                  chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """1, 2, 3, ... per key in ``order``; one row per distinct ``order`` value."""
    return running_aggregates(df, [count_so_far(name)], keys, order, chunk)


def prior_max(df: DataFrame, value: str, name: str = "prior_max", keys: list[str] | tuple = (),
              order: str = "seq", chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """Greatest ``value`` among the earlier rows (null for the first row)."""
    return running_aggregates(df, [Running(name, "max", F.col(value), inclusive=False)], keys, order, chunk)


def neighbours(df: DataFrame, keys: list[str], payload: list[str], order: str = "seq",
               chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """Add ``prev`` (struct of ``payload`` of the previous row of the key) and
    ``next_order`` (the ``order`` of the next row of the key).

    Rows repeating an ``order`` value of their key are kept once; rows with a
    null key are dropped.
    """
    part = [*keys, CHUNK]
    rows = chunked(df, keys, order, chunk)
    rows = rows.withColumn("_row", F.struct(*[F.col(c) for c in payload]))
    inside = Window.partitionBy(*part).orderBy(order)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("_dup", copy_of_previous(inside, order)).where(~F.col("_dup")).drop("_dup")
    rows = rows.withColumns({
        "_prev": F.lag("_row").over(inside),
        "_next": F.lead(order).over(inside),
        "_last": F.last("_row").over(whole),
        "_first_order": F.first(order).over(whole),
        "_rn": F.row_number().over(inside),
    })
    by_key = Window.partitionBy(*keys).orderBy(CHUNK)
    links = (rows.where((F.col("_rn") == 1) & F.col(SPLIT))
             .select(*part, F.lag("_last").over(by_key).alias("_prev_chunk_last"),
                     F.lead("_first_order").over(by_key).alias("_next_chunk_first")))
    out = rows.join(links, part, "left")
    out = out.withColumns({
        "prev": F.coalesce(F.col("_prev"), F.col("_prev_chunk_last")),
        "next_order": F.coalesce(F.col("_next"), F.col("_next_chunk_first")),
    })
    return out.drop(CHUNK, SPLIT, "_row", "_prev", "_next", "_last", "_first_order", "_rn", "_prev_chunk_last",
                    "_next_chunk_first")
