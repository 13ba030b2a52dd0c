"""Keyed as-of lookup in arrival order, split into chunks for skewed keys.

For each fact row, find the changelog row of the same key with the greatest
order value below the fact's own: the record that was current when the fact
arrived.  A plain equi-join would pair a fact with every version of its key;
one window per key would put a hot key's whole history into one task.

Facts and changelog rows are tagged, unioned and shuffled once by
``(key, chunk of order)``, then sorted by order.  One window pass over each
chunk drops copies, finds the version seen so far inside the chunk, and the
chunk's first and last version.  Only large keys have several chunks.  The
first row of each of their chunks forms a small summary from which each chunk gets
the last version of the key's earlier chunks and the key's first version;
that is joined back to the facts whose chunk held no earlier version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerflow.operators.prefix import CHUNK, DEFAULT_CHUNK, SPLIT, chunked, copy_of_previous

_K, _SIDE, _VER = "_k", "_side", "_ver"


def asof_latest(facts: DataFrame, changelog: DataFrame, fact_key: Column, log_key: Column, version: Column,
                order: str = "seq", latest: str = "latest", first: str = "first_version",
                later_misses: str = "later_misses", chunk: int | None = DEFAULT_CHUNK, tie: str | None = None) -> DataFrame:
    """Add ``latest``, ``first`` (both of the type of ``version``) and
    ``later_misses`` to ``facts``.

    ``latest`` is ``version`` of the changelog row with ``log_key`` equal to
    ``fact_key`` and the greatest ``order`` below the fact's; ``first`` is
    ``version`` of the key's changelog row with the smallest ``order``, or
    null if the key has none.  ``later_misses`` is the number of the key's
    facts between a fact and that first version: 0 on the last of them, null
    on facts that have a ``latest`` or whose key has no version.  A null key
    never matches.  Copies of a message (same ``order`` on the same side)
    count once.  On equal ``order`` values the changelog row counts as
    earlier.

    If different messages can have equal ``order`` values, as with times,
    ``tie`` names a column of both inputs that tells them apart: of such
    changelog rows the one with the greatest ``tie`` is the latest, and only rows that
    share it too are copies.
    """
    ties = [tie] if tie else []
    fact_cols = facts.columns
    f = facts.withColumn(_K, fact_key)
    keyed = f.where(F.col(_K).isNotNull()).withColumn(_SIDE, F.lit(1))
    log = (changelog.withColumn(_K, log_key).where(F.col(_K).isNotNull())
           .select(_K, F.lit(0).alias(_SIDE), F.col(order), *ties, version.alias(_VER)))
    both = chunked(keyed.unionByName(log, allowMissingColumns=True), [_K], order, chunk)

    part = [_K, CHUNK]
    inside = Window.partitionBy(*part).orderBy(order, _SIDE, *ties)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_fact = F.col(_SIDE) == 1
    rows = both.withColumn("_dup", copy_of_previous(inside, order, _SIDE, *ties)).where(~F.col("_dup")).drop("_dup")
    # Counted before the versions are added, so that the rows this pass holds stay narrow.
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_nth", F.sum(_SIDE).over(upto))
    first_version = F.min(F.when(~is_fact, F.col("_nth"))).over(whole)
    rows = rows.withColumns({
        "_in": F.last(_VER, ignorenulls=True).over(upto),
        "_chunk_last": F.last(_VER, ignorenulls=True).over(whole),
        "_chunk_first": F.first(_VER, ignorenulls=True).over(whole),
        "_facts": F.max(_SIDE).over(whole),
        # Facts of the chunk before any version of the chunk.
        "_unversioned": F.coalesce(first_version, F.max("_nth").over(whole)),
        "_rn": F.row_number().over(inside),
    })

    null_type = log.schema[_VER].dataType
    by_key = Window.partitionBy(_K).orderBy(CHUNK)
    all_chunks = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = (rows.where((F.col("_rn") == 1) & F.col(SPLIT))
               .select(*part, "_facts", "_unversioned",
                       F.last("_chunk_last", ignorenulls=True).over(
                           by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
                       F.first("_chunk_first", ignorenulls=True).over(all_chunks).alias("_key_first")))
    # Chunks without an earlier version run up to the key's first version, so
    # misses of a chunk are followed by those of the next such chunks.
    missed = F.when(F.col("_carry").isNull(), F.col("_unversioned"))
    carry = (summary.withColumn("_follow", F.sum(missed).over(by_key.rowsBetween(1, Window.unboundedFollowing)))
             .where(F.col("_facts") == 1)
             .select(*part, "_carry", "_key_first", "_follow"))

    # A key with one chunk takes its first version from that chunk.
    current = F.coalesce(F.col("_in"), F.col("_carry"))
    earliest = F.when(F.col(SPLIT), F.col("_key_first")).otherwise(F.col("_chunk_first"))
    follow = F.col("_unversioned") - F.col("_nth") + F.coalesce(F.col("_follow"), F.lit(0))
    matched = (rows.where(is_fact).join(carry, part, "left")
               .select(*[F.col(c) for c in fact_cols], current.alias(latest), earliest.alias(first),
                       F.when(current.isNull() & earliest.isNotNull(), follow).alias(later_misses)))
    return matched.unionByName(_unkeyed(f, fact_cols, null_type, latest, first, later_misses))


def _unkeyed(f: DataFrame, fact_cols: list[str], null_type, latest: str, first: str, later_misses: str) -> DataFrame:
    """Facts with a null key: one row per message, never matched."""
    return (f.where(F.col(_K).isNull()).drop(_K).distinct()
            .select(*[F.col(c) for c in fact_cols],
                    F.lit(None).cast(null_type).alias(latest), F.lit(None).cast(null_type).alias(first),
                    F.lit(None).cast("long").alias(later_misses)))

