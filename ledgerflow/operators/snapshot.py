"""Current-state tables from a changelog: snapshot, upsert and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerflow.operators.prefix import DEFAULT_CHUNK, neighbours


def latest_per_key(changelog: DataFrame, key: str = "customer_id", order: str = "seq") -> DataFrame:
    """One row per non-null key: the row with the greatest ``order``.

    A max-by aggregate, so it is combined map-side before the shuffle and a
    hot key costs no more than any other.  Nothing is deleted.
    """
    rest = [c for c in changelog.columns if c != key]
    return (changelog.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_v"))
            .select(key, "_v.*"))


def upsert(current: DataFrame | None, batch: DataFrame, key: str = "customer_id", order: str = "seq") -> DataFrame:
    """Merge a batch of upserts into a snapshot: per key the greater ``order``
    wins, so replaying an old batch never overwrites newer state."""
    merged = batch if current is None else current.unionByName(batch)
    return latest_per_key(merged, key, order)


def prefer_source(primary: DataFrame, fallback: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per key, the primary row if there is one, else the fallback row.

    Both inputs hold at most one row per key.
    """
    cols = [c for c in primary.columns]
    p = primary.withColumn("_rank", F.lit(0))
    f = fallback.select(*cols).withColumn("_rank", F.lit(1))
    return (p.unionByName(f).groupBy(key)
            .agg(F.min_by(F.struct(*[c for c in cols if c != key]), F.col("_rank")).alias("_v"))
            .select(key, "_v.*"))


def version_history(changelog: DataFrame, fields: list[str], key: str = "customer_id", order: str = "seq",
                    chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """Each version with the arrival range during which it was current.

    ``valid_to_seq`` is the next version's ``order`` (null for the current
    one), ``is_first`` whether it is the key's first version, ``changed``
    whether any of ``fields`` differs from the previous version, nulls
    comparing equal (true for the first version).
    """
    linked = neighbours(changelog, [key], fields, order, chunk)
    same = F.struct(*[F.col(c) for c in fields]).eqNullSafe(F.col("prev"))
    return (linked
            .withColumn("valid_to_seq", F.col("next_order"))
            .withColumn("is_current", F.col("next_order").isNull())
            .withColumn("is_first", F.col("prev").isNull())
            .withColumn("changed", F.col("prev").isNull() | ~same)
            .drop("prev", "next_order"))


def field_changes(changelog: DataFrame, fields: list[str], key: str = "customer_id", order: str = "seq",
                  chunk: int | None = DEFAULT_CHUNK) -> DataFrame:
    """Each version with a key's predecessor, its ``fields`` replaced by
    whether they changed.  Text is compared exactly; null equals null."""
    linked = neighbours(changelog, [key], fields, order, chunk).where(F.col("prev").isNotNull())
    return linked.withColumns({f: ~F.col(f).eqNullSafe(F.col(f"prev.{f}")) for f in fields}).drop("prev", "next_order")


def changes_per_window(changes: DataFrame, fields: list[str]) -> DataFrame:
    """Per window and field with a change, the number of ``changes``: one
    aggregate per field, turned into rows after the shuffle."""
    counts = changes.groupBy("window_start", "window_end").agg(*[F.count_if(f).alias(f) for f in fields])
    return counts.unpivot(["window_start", "window_end"], fields, "field", "changes").where("changes > 0")
