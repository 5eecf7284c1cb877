"""Labelled rows for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.operators.joins import broadcast_if_small
from textmod.session import stored


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def class_sizes(labels: DataFrame, label: str) -> dict[int, int]:
    """Rows that may be learnt from, per class; both classes are there, if only with 0."""
    found = labels.where(~is_held_out(F.col("doc_id")) & F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("y")).count()
    return {0: 0, 1: 0} | {r["y"]: r["count"] for r in found.collect()}


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text, y, fold`` of every document that may be learnt from; ``fold`` is from 0 to 3, by a hash of the id, so that
    it is the same in every run.

    Ids without a label of 0 or 1 and the held-out ids take no part."""
    chosen = stored(labels.where(~is_held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
                    .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("y")), "labelled-ids")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)).alias("fold")
    return stored(docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select("text", "y", fold), "labelled-rows")
