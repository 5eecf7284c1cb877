"""What reviewers decided: their votes, how they agree, and what their decisions say about scores.

Reviewers approve or remove a text, or escalate it, which decides nothing.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.functions.text import normalise_text

DECISIVE = ["approve", "remove"]


def last_decisions(actions: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``decision``: the latest approve or remove per key; of equally late ones, remove."""
    latest = F.max(F.struct("acted_at", "action"))  # "remove" sorts after "approve"
    return (actions.where(F.col("action").isin(DECISIVE)).groupBy(*keys).agg(latest.alias("_last"))
            .select(*keys, F.col("_last.action").alias("decision")))


def waits(queued: DataFrame, actions: DataFrame) -> DataFrame:
    """``queued`` (``request_id, first_ingest_ts`` and more) with ``wait_s``: whole seconds from arrival to the
    first approve or remove at or after it; null while undecided."""
    acted = actions.where(F.col("action").isin(DECISIVE)).select(F.col("request_id").alias("_id"), "acted_at")
    first = (queued.select("request_id", "first_ingest_ts")
             .join(acted, (F.col("request_id") == F.col("_id")) & (F.col("acted_at") >= F.col("first_ingest_ts")))
             .groupBy("request_id").agg(F.min("acted_at").alias("_decided")))
    micros = F.unix_micros("_decided") - F.unix_micros("first_ingest_ts")
    return queued.join(first, "request_id", "left").withColumn("wait_s", F.floor(micros / 1_000_000)).drop("_decided")


def krippendorff_alpha(votes: DataFrame, label: str) -> DataFrame:
    """Per ``label``: requests, votes and Krippendorff's alpha for nominal data, from the counts
    ``approve`` and ``remove`` of each request.  Without both kinds of vote alpha is null."""
    a, r = F.col("approve"), F.col("remove")
    sums = votes.where(a + r >= 2).groupBy(label).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(a + r).alias("votes"), F.sum(a).alias("_a"), F.sum(r).alias("_r"),
        F.sum(a * r / (a + r - 1)).alias("_s"))
    alpha = 1 - (F.col("votes") - 1) * F.col("_s") / (F.col("_a").cast("double") * F.col("_r"))
    return sums.select(label, "requests", "votes", F.when((F.col("_a") > 0) & (F.col("_r") > 0), alpha).alias("alpha"))


def fit_calibration(decided: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing function from ``top_score`` to the share of removed texts that fits the
    ``decision`` of all rows best by least squares; None without rows that have both."""
    points = (decided.where("top_score is not null and decision is not null").groupBy("top_score")
              .agg(F.avg((F.col("decision") == "remove").cast("double")).alias("removed"),
                   F.count(F.lit(1)).cast("double").alias("n")))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="top_score", labelCol="removed", weightCol="n",
                              predictionCol="removal_probability").fit(points)


def reviewed_examples(decided: DataFrame, held_out: DataFrame, min_words: int = 3) -> DataFrame:
    """One training example per different text that people decided on: ``text, harmful, removed, approved, model_errors``.

    ``decided`` has a row per request: ``request_id, text, verdict, decision``.  Texts that differ in case or white
    space only are the same.  Those that people removed as often as they approved them, shorter than
    ``min_words``, or in the texts ``held_out`` for evaluation give no example."""
    removed, approved = F.col("decision") == "remove", F.col("decision") == "approve"
    wrong = (approved & (F.col("verdict") == "BLOCK")) | (removed & (F.col("verdict") == "ALLOW"))
    groups = (decided.withColumn("norm_text", normalise_text("text")).where("norm_text is not null").groupBy("norm_text")
              .agg(F.min_by("text", "request_id").alias("text"), F.count_if(removed).alias("removed"),
                   F.count_if(approved).alias("approved"), F.count_if(wrong).alias("model_errors"))
              .where((F.col("removed") != F.col("approved")) & (F.size(F.split("norm_text", " ")) >= min_words)))
    known = held_out.select(normalise_text("text").alias("norm_text"))
    return groups.join(known, "norm_text", "left_anti").select(
        "text", (F.col("removed") > F.col("approved")).alias("harmful"), "removed", "approved", "model_errors")
