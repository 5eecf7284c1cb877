"""Moderation requests and decisions.

Requests are redelivered (exact copies) and re-sent (later ingest time), so every per-request
job starts from ``canonical_requests``: one hash aggregation on ``request_id``.  Scores are joined
on the same key; both sides are then hash-partitioned on ``request_id`` and the join needs no
further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.functions.labels import HARMFUL

PRODUCTION_VERSION = "mod-2025.12"
SHADOW_VERSION = "mod-2026.02"
VERDICTS = ["BLOCK", "REVIEW", "ALLOW"]


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def canonical_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: its (agreeing) fields, first arrival, delivery count and
    whether it was re-sent at a later ingest time."""
    return requests.groupBy("request_id").agg(
        F.min("client_id").alias("client_id"),
        F.min("user_id").alias("user_id"),
        F.min("text").alias("text"),
        F.min("lang").alias("lang"),
        F.min("event_ts").alias("event_ts"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.count(F.lit(1)).alias("deliveries"),
        (F.min("ingest_ts") != F.max("ingest_ts")).alias("resent"),
    )


def version_scores(model_scores: DataFrame, version: str) -> DataFrame:
    """The score map of each request under one model version (copies collapse)."""
    return (model_scores.where(F.col("model_version") == F.lit(version))
            .groupBy("request_id").agg(F.first("scores").alias("scores")))


def harmful_scores(scores: Column | str) -> Column:
    """The harmful entries of a score map; null and NaN scores count as absent."""
    m = F.col(scores) if isinstance(scores, str) else scores
    harmful = F.array(*[F.lit(h) for h in HARMFUL])
    return F.map_filter(m, lambda k, v: F.array_contains(harmful, k) & v.isNotNull() & ~F.isnan(v))


def decide(df: DataFrame, scores: str = "scores", review: float = 0.5, block: float = 0.9) -> DataFrame:
    """Adds ``top_score`` (largest harmful score), ``verdict`` and ``labels``.

    BLOCK above ``block``, REVIEW above ``review``, otherwise ALLOW; no harmful score at all is
    REVIEW.  ``labels`` holds the harmful labels above ``review`` with their scores, or null."""
    harmful = harmful_scores(scores)
    top = F.array_max(F.map_values(harmful))
    above = F.map_filter(harmful, lambda k, v: v > F.lit(review))
    return (df.withColumn("top_score", top)
            .withColumn("verdict", F.when(F.col("top_score").isNull(), "REVIEW")
                        .when(F.col("top_score") > block, "BLOCK")
                        .when(F.col("top_score") > review, "REVIEW")
                        .otherwise("ALLOW"))
            .withColumn("labels", F.when(F.size(above) > 0, above)))


def decide_requests(requests: DataFrame, model_scores: DataFrame, version: str = PRODUCTION_VERSION,
                    review: float = 0.5, block: float = 0.9, scored_only: bool = False) -> DataFrame:
    """A decision for every distinct request from its scores under ``version``.
    With ``scored_only`` only requests that have a score row of that version are kept."""
    canon = canonical_requests(requests)
    sc = version_scores(model_scores, version).withColumn("_scored", F.lit(True))
    joined = canon.join(sc, "request_id", "inner" if scored_only else "left")
    return decide(joined, "scores", review, block).withColumn("_scored", F.coalesce("_scored", F.lit(False)))


def service_levels(requests: DataFrame, model_scores: DataFrame, keys: list[str], version: str = PRODUCTION_VERSION) -> DataFrame:
    """Per combination of ``keys`` (columns of the canonical requests, or ``month``), and per each of them, and overall: distinct
    requests, those that ``version`` scored, and how long scoring took after their arrival, in whole milliseconds.

    Keys that a row sums over are null.  Times are whole milliseconds, so a percentile's buffer holds one count per different
    one, however many requests a total covers."""
    scored = model_scores.where(F.col("model_version") == version).groupBy("request_id").agg(F.min("scored_at").alias("scored_at"))
    waited = F.floor((F.unix_micros("scored_at") - F.unix_micros("first_ingest_ts")) / 1000).cast("bigint")
    rows = (canonical_requests(requests).join(scored, "request_id", "left")
            .withColumns({"month": F.trunc(utc_day("event_ts"), "month"), "ms": waited}).select(*keys, "ms"))
    percentiles = [F.expr(f"percentile_disc({p / 100}) within group (order by ms)").cast("bigint").alias(f"p{p}_ms") for p in (50, 95, 99)]
    counts = rows.cube(*keys).agg(F.count(F.lit(1)).alias("requests"), F.count("ms").alias("scored"), *percentiles)
    return counts.select(*keys, "requests", "scored", (F.col("scored") / F.col("requests")).alias("scored_share"), "p50_ms", "p95_ms", "p99_ms")


DECISION_COLUMNS = ["request_id", "client_id", "user_id", "event_ts", "verdict", "top_score", "labels"]


def merge_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``updates`` replace target rows with the same key, new keys are inserted,
    other target rows stay.  Merging the same updates again changes nothing."""
    cols = [c for c in target.columns if c != key]
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in cols]).withColumn("_u_hit", F.lit(True))
    joined = target.join(u, key, "full")
    return joined.select(key, *[F.when(F.col("_u_hit"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c)
                                for c in cols])


def verdict_counts(df: DataFrame) -> list[Column]:
    return [F.count_if(F.col("verdict") == v).cast("bigint").alias(n)
            for v, n in zip(VERDICTS, ["blocked", "reviewed", "allowed"])]
