"""Abuse detection and cheap dashboard summaries over requests and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.functions.text import normalise_text
from textmod.operators import abuse, similarity, sketches
from textmod.operators import requests as rq
from textmod.plans.moderation import decisions_frame
from textmod.session import stored
from textmod.tables import read_table


def copy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same normalised text sent by at least five users within one event-time hour."""
    return abuse.copy_campaigns(read_table(spark, data_dir, "requests"), k=5)


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users who took part in at least two common copy campaigns, among all requests and chat requests."""
    rows = [read_table(spark, data_dir, t).select("request_id", F.struct("ingest_ts", "user_id", "event_ts", "text").alias("r"))
            for t in ("requests", "chat_requests")]
    once = rows[0].union(rows[1]).groupBy("request_id").agg(F.min("r").alias("r")).select("request_id", "r.*")
    return abuse.coordinated_accounts(abuse.campaign_members(once, k=5), m=2)


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with three blocked requests within seven days, and when they first got there."""
    return abuse.repeat_offenders(decisions_frame(spark, data_dir))


def flag_rate_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users above four distinct requests in a UTC day."""
    return abuse.over_quota(read_table(spark, data_dir, "requests"), limit=4)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per client and UTC day."""
    r = read_table(spark, data_dir, "requests").withColumn("day", rq.utc_day("event_ts"))
    return sketches.approx_distinct(r, ["client_id", "day"], "user_id", "users")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each category score per model version and UTC day."""
    ms = read_table(spark, data_dir, "model_scores")
    e = (ms.select("model_version", rq.utc_day("scored_at").alias("day"),
                   F.explode("scores").alias("label", "score"))
         .where(F.col("score").isNotNull() & ~F.isnan("score")))
    return sketches.approx_quantiles(e, ["model_version", "day", "label"], "score")


def heavy_hitter_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most repeated normalised request texts, counting each request once."""
    c = rq.canonical_requests(read_table(spark, data_dir, "requests"))
    return sketches.top_texts(c, "text", 100)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct normalised request texts whose word three-gram sets overlap by a
    Jaccard index of at least 0.8."""
    r = read_table(spark, data_dir, "requests").select(normalise_text("text").alias("text"))
    return similarity.near_duplicate_pairs(r, "text", 0.8)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of near copies among the texts of requests and chat requests, with the number of
    requests that sent each text."""
    sent = [read_table(spark, data_dir, t).select("request_id", normalise_text("text").alias("norm_text"))
            for t in ("requests", "chat_requests")]
    texts = stored(sent[0].union(sent[1]).where("norm_text is not null").distinct().groupBy("norm_text")
                   .agg(F.count(F.lit(1)).alias("requests")), "request-texts")
    clusters = similarity.near_duplicate_clusters(texts, "norm_text")
    return clusters.withColumnRenamed("text", "norm_text").join(texts, "norm_text").select("norm_text", "cluster_id", "requests")


# --- Independent SQL statements (DuckDB dialect) ---------------------------------------------

_NORM = "nullif(trim(regexp_replace(lower(nfc_normalize(text)), '\\s+', ' ', 'g')), '')"

COPY_CAMPAIGNS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, {_NORM} AS norm_text,
       count(DISTINCT user_id) AS users, count(DISTINCT request_id) AS requests
FROM requests WHERE {_NORM} IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 5"""

COORDINATED_ACCOUNTS_SQL = f"""
WITH RECURSIVE once AS (
  SELECT request_id, unnest(min(struct_pack(ingest_ts, user_id, event_ts, text))) FROM (
    SELECT * FROM requests UNION ALL BY NAME SELECT * FROM chat_requests) GROUP BY request_id),
sent AS (SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS w, {_NORM} AS t, user_id FROM once WHERE {_NORM} IS NOT NULL),
found AS (SELECT w, t FROM sent GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 5),
member AS (SELECT DISTINCT user_id AS u, t FROM sent JOIN found USING (w, t)),
link AS (SELECT a.u AS a, b.u AS b FROM member a JOIN member b ON a.t = b.t AND a.u <> b.u GROUP BY 1, 2 HAVING count(*) >= 2),
reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a)
SELECT a, CAST(min(b) AS VARCHAR), (SELECT count(*) FROM member WHERE u = a) FROM reach GROUP BY a"""

FLAGGED_USERS_SQL = """
SELECT user_id, CAST(event_ts AS DATE) AS day, count(DISTINCT request_id) AS n
FROM requests GROUP BY 1, 2 HAVING count(DISTINCT request_id) > 4"""

HEAVY_HITTERS_SQL = f"""
WITH c AS (SELECT request_id, min(text) AS text FROM requests GROUP BY request_id)
SELECT {_NORM} AS norm_text, count(*) AS n FROM c WHERE {_NORM} IS NOT NULL
GROUP BY 1 ORDER BY n DESC, norm_text LIMIT 100"""


def _repeat_offenders_sql() -> str:
    from textmod.plans.moderation import _decisions_cte

    return "WITH" + _decisions_cte() + """,
per AS (SELECT user_id, CAST(event_ts AS DATE) AS day, count(*) AS b FROM dec WHERE verdict = 'BLOCK' GROUP BY 1, 2),
roll AS (SELECT user_id, day, sum(b) OVER (PARTITION BY user_id ORDER BY day
                                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS blocks FROM per)
SELECT user_id, min(day) AS first_day, arg_min(blocks, day) AS blocks FROM roll WHERE blocks >= 3 GROUP BY user_id"""


REPEAT_OFFENDERS_SQL = _repeat_offenders_sql()
