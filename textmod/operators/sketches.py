"""Cheap, mergeable summaries: distinct counts, quantiles and heavy hitters.

Each is a partial aggregate computed in every map task and merged after the shuffle, so the
state per group is a fixed-size sketch no matter how many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.functions.text import normalise_text


def approx_distinct(df: DataFrame, keys: list[str], value: str, out: str = "users",
                    lg_k: int = 12) -> DataFrame:
    """Distinct ``value`` per group by a theta sketch: exact up to ``2 ** lg_k`` values, and estimated beyond
    (at ``lg_k`` 12 within 3.1% in 95% of all groups)."""
    return df.groupBy(*keys).agg(
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_k))).cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, keys: list[str], value: str,
                     probs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (values from the data, rank error about
    ``1/accuracy`` of the count) per group."""
    q = F.percentile_approx(value, list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    g = df.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q"))
    return g.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_texts(df: DataFrame, text: str = "text", k: int = 100) -> DataFrame:
    """The ``k`` most repeated normalised texts with their counts.  The counts are exact (one
    partially aggregated shuffle of distinct texts) and the top-k is a distributed
    take-ordered, so no group or task holds more than its share."""
    counts = (df.select(normalise_text(text).alias("norm_text")).where(F.col("norm_text").isNotNull())
              .groupBy("norm_text").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.col("n").desc(), F.col("norm_text")).limit(k)
