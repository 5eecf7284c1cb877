"""Exact row numbering within groups that may be very large.

``Window.partitionBy(group).orderBy(...)`` sends every row of a group to one task.  When a group
can hold a large share of the data (a split of a manifest, a day of requests), ``rank_within``
numbers rows without that: it range-partitions on (group, order) so every task gets a slice of
similar size, numbers rows inside each slice, and adds to every slice the number of rows of the
same group in earlier slices.  The only extra data moved is one count per (slice, group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmod.session import checkpoint_root


def rank_within(df: DataFrame, group_cols: list[str], order_by: list[Column], out: str = "rank",
                partitions: int | None = None, base: int = 1) -> DataFrame:
    """Adds ``out``: position ``base, base+1, ...`` of each row within its group by ``order_by``.

    ``order_by`` must be a total order inside a group (end it with a unique key) for the numbers
    to be reproducible.  The sliced data is checkpointed, so that the slice ids that the counts
    refer to stay fixed even if an executor is lost and tasks are recomputed."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_by)
    sliced = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    sliced = sliced.checkpoint(eager=True)
    stats = sliced.groupBy("_slice", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # Null-safe equality, so that rows with a null group key are numbered too.
    st = stats.drop("_n").select(*[F.col(c).alias(f"_s_{c}") for c in ["_slice", *group_cols]], "_first", "_before")
    cond = F.col("_slice") == F.col("_s__slice")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    joined = sliced.join(st, cond, "inner")
    return (joined.withColumn(out, (F.col("_pos") - F.col("_first") + F.col("_before") + F.lit(base)).cast("bigint"))
            .drop("_slice", "_pos", "_first", "_before", *[f"_s_{c}" for c in ["_slice", *group_cols]]))
