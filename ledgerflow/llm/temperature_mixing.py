"""Mixing sources: flatten their shares by a temperature, then deal documents into training blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import free_name, stored

SLICES = 1_024
SALTS = 32


def find_exponent(shares: DataFrame, holds: Callable[[dict], bool], steps: int = 5, width: int = 16) -> float:
    """The smallest exponent from 0 to 1 for which ``holds`` is true (and stays true above it); 1 if none.

    ``holds`` gets, for an exponent a over all shares p: ``z``, the sum of p^a;
    ``entropy`` of the weights p^a / z; ``low`` and ``high``, the least and
    greatest p^(a-1).  Each pass over the sources tries ``width`` exponents and
    keeps the interval in which ``holds`` turns true.
    """
    low, high, p = 0.0, 1.0, F.col("share")
    for _ in range(steps):
        step = (high - low) / width
        tried = [low + step * i for i in range(width)]
        row = shares.agg(*[c.alias(f"{name}{i}") for i, a in enumerate(tried) for name, c in {
            "z": F.sum(F.pow(p, F.lit(a))), "logs": F.sum(F.pow(p, F.lit(a)) * F.log(p)),
            "low": F.min(F.pow(p, F.lit(a - 1))), "high": F.max(F.pow(p, F.lit(a - 1)))}.items()]).first()
        for i, a in enumerate(tried):
            z = row[f"z{i}"]
            if holds({"z": z, "entropy": math.log(z) - a * row[f"logs{i}"] / z,
                      "low": row[f"low{i}"], "high": row[f"high{i}"]}):
                low, high = max(low, a - step), a
                break
        else:
            low = high - step
    return high


def _unit_hash(*columns) -> Column:
    """A number from 0 to under 1 that looks random but depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                most_epochs: float = 2.0, least_entropy: float | None = None, budget: int | None = None,
                block_words: int = 1 << 20) -> DataFrame:
    """The documents as a mixture whose source weights are the words' shares to the power of an exponent.

    The exponent is the flattest one that repeats no source more than
    ``most_epochs`` times.  With ``least_entropy`` (in nats) it is instead the
    one nearest to the natural shares that reaches this entropy, as far as the
    repetition limit allows.  ``budget`` is the mixture's size in words.  By
    default it is the smallest with which every source is used in full, so
    that no document is lost.

    All columns of ``docs`` come back, a row per copy, with ``epoch`` (from 0)
    and ``block``.  Each epoch permutes a source's documents anew; a last
    partial epoch takes whole slices of about 1/1024 of the source while they
    fit the budget.  A source's copies are spread evenly over all blocks of
    about ``block_words`` words, so every block has the mixture's weights.

    A null source is a source of its own.  Sources without words stay in as
    they are, once.  Repeated rows are documents of their own; an empty table
    gives an empty one.  Columns named ``epoch`` or ``block`` keep their
    names and the new ones get an underscore.
    """
    epoch, block = free_name(docs, "epoch"), free_name(docs, "block")
    name = F.when(F.col(source).isNull(), "-").otherwise(F.concat(F.lit("="), F.col(source).cast("string")))
    slice_of = F.floor(_unit_hash(F.col(key)) * SLICES).cast("int")
    slices = stored(docs.select(name.alias("from"), slice_of.alias("slice"),
                                F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
                    .groupBy("from", "slice").agg(F.coalesce(F.sum("words"), F.lit(0)).alias("words")), "source-slices")
    sources = slices.groupBy("from").agg(F.sum("words").alias("all")).where("`all` > 0")
    total = sources.agg(F.sum("all")).first()[0] or 1
    shares = stored(sources.withColumn("share", F.col("all") / F.lit(float(total))), "source-shares")
    exponent, scale, size = _temperature(shares, total, most_epochs, least_entropy, budget)

    epochs = F.pow("share", F.lit(exponent - 1)) * F.lit(scale) + 1e-9
    whole = shares.withColumn("epochs", epochs).withColumn("full", F.floor("epochs").cast("int"))
    so_far = F.sum("words").over(Window.partitionBy("from").orderBy("slice"))
    fits = so_far <= F.col("all") * (F.col("epochs") - F.col("full"))
    plan = slices.join(whole, "from").withColumn("fits", fits).groupBy("from").agg(
        F.first("epochs").alias("epochs"), F.first("full").alias("full"),
        F.coalesce(F.max(F.when(F.col("fits"), F.col("slice") + 1)), F.lit(0)).alias("cut"))
    plan = stored(plan.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), "mixing-plan")

    blocks = max(1, round(size / block_words))
    own = [F.col(f"d.`{c}`") for c in docs.columns]
    placed = docs.alias("d").select(F.struct(*own).alias("doc"), name.alias("from"), slice_of.alias("slice"),
                                    (slice_of % SALTS).alias("salt"), F.col(key).alias("key"))
    copies = F.coalesce(F.col("full") + (F.col("slice") < F.col("cut")).cast("int"), F.lit(1))
    dealt = placed.join(plan, ["from", "salt"], "left").withColumn("epoch", F.explode(
        F.when(copies > 0, F.sequence(F.lit(0), copies - 1))))
    within = _unit_hash("key", "epoch") * F.when(F.col("epoch") < F.col("full"), 1.0).otherwise(
        F.col("epochs") - F.col("full"))
    at = F.coalesce((F.col("epoch") + within) / F.col("epochs"), _unit_hash("key"))
    return dealt.select("doc.*", F.col("epoch").alias(epoch),
                        F.least(F.floor(at * blocks), F.lit(blocks - 1)).cast("long").alias(block))


def _temperature(shares: DataFrame, total: int, most_epochs: float, least_entropy: float | None,
                 budget: int | None) -> tuple[float, float, float]:
    """The exponent a, the factor that turns p^(a-1) into a source's epochs, and the mixture's words."""
    if shares.isEmpty():
        return 1.0, 1.0, 0.0

    def factor(facts: dict) -> float:
        return 1 / facts["low"] if budget is None else budget / total / facts["z"]

    exponent = find_exponent(shares, lambda x: x["high"] * factor(x) <= most_epochs * (1 + 1e-9))
    if least_entropy is not None:
        exponent = max(exponent, find_exponent(shares, lambda x: x["entropy"] < least_entropy))
    z, low = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.min(F.pow("share", F.lit(exponent - 1)))).first()
    scale = factor({"z": z, "low": low})
    return exponent, scale, total * scale * z
