"""Top-k per group and approximate summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    A ``row_number`` filter: Spark keeps a partial top-k per group on the
    map side before the shuffle, so a group never ships more than ``k`` rows
    per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def lag_quantiles(df: DataFrame, group: list[str], lag: str, quantiles: list[float], names: list[str],
                  accuracy: int = 10000) -> DataFrame:
    """Row count and approximate quantiles of ``lag`` per group (each value is
    one of the group's own values, rank error at most rows / accuracy)."""
    q = F.percentile_approx(F.col(lag), quantiles, accuracy)
    return (df.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select(*group, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))
