"""Moderation service reports over requests and stored model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.functions.labels import response_json as response_json_col
from textmod.operators import ranking
from textmod.operators import requests as rq
from textmod.session import new_work_dir, stored
from textmod.sources import sinks
from textmod.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "requests"), read_table(spark, data_dir, "model_scores")


def decisions_frame(spark: SparkSession, data_dir: str, version: str = rq.PRODUCTION_VERSION,
                    review: float = 0.5, block: float = 0.9) -> DataFrame:
    req, ms = _inputs(spark, data_dir)
    return rq.decide_requests(req, ms, version, review, block)


def canonical_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request with first arrival and delivery count; written as a table."""
    df = rq.canonical_requests(read_table(spark, data_dir, "requests")).select(
        "request_id", "client_id", "user_id", "text", "lang", "event_ts", "first_ingest_ts",
        "deliveries", "resent")
    path = new_work_dir(spark, "canonical-requests")
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def decide_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """BLOCK/REVIEW/ALLOW for every request from the production scores; written as a table."""
    df = decisions_frame(spark, data_dir).select(*rq.DECISION_COLUMNS)
    path = new_work_dir(spark, "decisions")
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The API's JSON response for every request."""
    d = decisions_frame(spark, data_dir)
    return d.select("request_id", response_json_col("verdict", "labels").alias("response"))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """REVIEW requests ranked within their day by top score (nulls last), then request id."""
    d = decisions_frame(spark, data_dir).where(F.col("verdict") == "REVIEW").select(
        "request_id", "top_score", "text", rq.utc_day("event_ts").alias("day"))
    ranked = ranking.rank_within(d, ["day"], [F.col("top_score").desc_nulls_last(),
                                              F.col("request_id").asc()])
    return ranked.select("day", "rank", "request_id", "top_score", "text")


def upsert_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores production decisions by event day, then merges in the shadow model's decisions for
    the requests it scored.  Only the days with new decisions are written again; copies of a
    request share their event time, so a request is always found in its own day."""
    req, ms = _inputs(spark, data_dir)

    def rows(decided: DataFrame, model_version) -> DataFrame:
        return decided.select("request_id", model_version.alias("model_version"), "verdict", "top_score",
                              rq.utc_day("event_ts").alias("event_day"))

    old = rows(rq.decide_requests(req, ms, rq.PRODUCTION_VERSION), F.when(F.col("_scored"), F.lit(rq.PRODUCTION_VERSION)))
    new = stored(rows(rq.decide_requests(req, ms, rq.SHADOW_VERSION, scored_only=True), F.lit(rq.SHADOW_VERSION)),
                 "new-decisions")
    base = new_work_dir(spark, "decision-table")
    sinks.write_table(old, f"{base}/v0", ["event_day"])
    table = spark.read.schema(old.schema).parquet(f"{base}/v0")
    days = [r[0] for r in new.select("event_day").distinct().collect()]
    touched = F.col("event_day").isin(days)
    sinks.write_table(rq.merge_by_key(table.where(touched), new, "request_id"), f"{base}/v1", ["event_day"])
    merged = spark.read.schema(old.schema).parquet(f"{base}/v1")
    return table.where(~touched).unionByName(merged).drop("event_day")


def shadow_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict confusion table of the shadow model against production."""
    req, ms = _inputs(spark, data_dir)
    old = rq.decide_requests(req, ms, rq.PRODUCTION_VERSION, scored_only=True).select(
        "request_id", F.col("verdict").alias("old_verdict"))
    new = rq.version_scores(ms, rq.SHADOW_VERSION)
    both = rq.decide(old.join(new, "request_id", "inner"), "scores").withColumnRenamed("verdict", "new_verdict")
    return both.groupBy("old_verdict", "new_verdict").agg(F.count(F.lit(1)).alias("n"))


def verdict_rates_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of blocked, reviewed and allowed requests per language."""
    d = decisions_frame(spark, data_dir)
    g = d.groupBy("lang").agg(F.count(F.lit(1)).alias("requests"), *rq.verdict_counts(d))
    return g.select("lang", "requests",
                    (F.col("blocked") / F.col("requests")).alias("block_rate"),
                    (F.col("reviewed") / F.col("requests")).alias("review_rate"),
                    (F.col("allowed") / F.col("requests")).alias("allow_rate"))


def client_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct users and verdict counts per client and UTC day."""
    d = decisions_frame(spark, data_dir).withColumn("day", rq.utc_day("event_ts"))
    return d.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("user_id").alias("users"),
        *rq.verdict_counts(d))


def service_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and client, with totals: how many requests the production model scored, and how fast."""
    return rq.service_levels(*_inputs(spark, data_dir), ["month", "client_id"]).where("requests > 0")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: requests, those first ingested over an hour late, and the worst delay."""
    c = rq.canonical_requests(read_table(spark, data_dir, "requests"))
    delay_us = F.unix_micros("first_ingest_ts") - F.unix_micros("event_ts")
    return (c.withColumn("day", rq.utc_day("event_ts")).withColumn("_d", delay_us)
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("_d") > F.lit(3_600_000_000)).cast("bigint").alias("late"),
                F.floor(F.max("_d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s")))


def unscored_texts(spark: SparkSession, data_dir: str, version: str = rq.SHADOW_VERSION) -> DataFrame:
    """Distinct request texts with no score of ``version`` on any request carrying them."""
    req, ms = _inputs(spark, data_dir)
    c = rq.canonical_requests(req).where(F.col("text").isNotNull())
    scored = (ms.where(F.col("model_version") == version).select("request_id").distinct()
              .withColumn("_cached", F.lit(True)))
    per_text = (c.join(scored, "request_id", "left")
                .groupBy("text").agg(F.max(F.coalesce("_cached", F.lit(False))).alias("_cached"),
                                     F.count(F.lit(1)).alias("requests"),
                                     F.min("event_ts").alias("first_event_ts")))
    return per_text.where(~F.col("_cached")).select("text", "requests", "first_event_ts")


# --- Independent SQL statements (DuckDB dialect) ---------------------------------------------

_HARMFUL_LIST = ("['toxic', 'hate_speech', 'harassment', 'misinformation', 'spam', 'self_harm', "
                 "'sexual_content']")


def _decisions_cte(version: str = rq.PRODUCTION_VERSION, name: str = "dec") -> str:
    return f"""
canon AS (
  SELECT request_id, min(client_id) AS client_id, min(user_id) AS user_id, min(text) AS text,
         min(lang) AS lang, min(event_ts) AS event_ts, min(ingest_ts) AS first_ingest_ts,
         count(*) AS deliveries
  FROM requests GROUP BY request_id
),
{name}_sc AS (
  SELECT request_id, any_value(scores) AS scores FROM model_scores
  WHERE model_version = '{version}' GROUP BY request_id
),
{name}_e AS (
  SELECT c.request_id, e.key AS k, e.value AS v
  FROM canon c JOIN {name}_sc s USING (request_id), unnest(map_entries(s.scores)) AS t(e)
  WHERE list_contains({_HARMFUL_LIST}, e.key) AND e.value IS NOT NULL AND NOT isnan(e.value)
),
{name}_top AS (
  SELECT request_id, max(v) AS top_score,
         map_from_entries(list({{'key': k, 'value': v}}) FILTER (WHERE v > 0.5)) AS labels,
         count(*) FILTER (WHERE v > 0.5) AS n_labels
  FROM {name}_e GROUP BY request_id
),
{name} AS (
  SELECT c.*, t.top_score, CASE WHEN t.n_labels > 0 THEN t.labels END AS labels,
         CASE WHEN t.top_score IS NULL THEN 'REVIEW' WHEN t.top_score > 0.9 THEN 'BLOCK'
              WHEN t.top_score > 0.5 THEN 'REVIEW' ELSE 'ALLOW' END AS verdict,
         s.request_id IS NOT NULL AS scored
  FROM canon c LEFT JOIN {name}_top t USING (request_id) LEFT JOIN {name}_sc s USING (request_id)
)"""


CANONICAL_REQUESTS_SQL = """
SELECT request_id, min(client_id), min(user_id), min(text), min(lang), min(event_ts),
       min(ingest_ts), count(*), min(ingest_ts) <> max(ingest_ts)
FROM requests GROUP BY request_id"""

DECISIONS_SQL = "WITH" + _decisions_cte() + """
SELECT request_id, client_id, user_id, event_ts, verdict, top_score, labels FROM dec"""

REVIEW_QUEUE_SQL = "WITH" + _decisions_cte() + """
SELECT CAST(event_ts AS DATE) AS day,
       row_number() OVER (PARTITION BY CAST(event_ts AS DATE)
                          ORDER BY top_score DESC NULLS LAST, request_id) AS rank,
       request_id, top_score, text
FROM dec WHERE verdict = 'REVIEW'"""

UPSERTED_DECISIONS_SQL = ("WITH" + _decisions_cte() + "," + _decisions_cte(rq.SHADOW_VERSION, "new")
                          .replace("canon AS (", "canon2 AS (", 1) + f"""
SELECT d.request_id,
       CASE WHEN n.scored THEN '{rq.SHADOW_VERSION}' WHEN d.scored THEN '{rq.PRODUCTION_VERSION}' END,
       CASE WHEN n.scored THEN n.verdict ELSE d.verdict END,
       CASE WHEN n.scored THEN n.top_score ELSE d.top_score END
FROM dec d JOIN new n USING (request_id)""")

SHADOW_AGREEMENT_SQL = ("WITH" + _decisions_cte() + "," + _decisions_cte(rq.SHADOW_VERSION, "new")
                        .replace("canon AS (", "canon2 AS (", 1) + """
SELECT d.verdict AS old_verdict, n.verdict AS new_verdict, count(*) AS n
FROM dec d JOIN new n USING (request_id) WHERE d.scored AND n.scored
GROUP BY 1, 2""")

VERDICT_RATES_BY_LANG_SQL = "WITH" + _decisions_cte() + """
SELECT lang, count(*) AS requests,
       avg(CASE WHEN verdict = 'BLOCK' THEN 1.0 ELSE 0.0 END),
       avg(CASE WHEN verdict = 'REVIEW' THEN 1.0 ELSE 0.0 END),
       avg(CASE WHEN verdict = 'ALLOW' THEN 1.0 ELSE 0.0 END)
FROM dec GROUP BY lang"""

CLIENT_DAILY_USAGE_SQL = "WITH" + _decisions_cte() + """
SELECT client_id, CAST(event_ts AS DATE) AS day, count(*), count(DISTINCT user_id),
       count(*) FILTER (WHERE verdict = 'BLOCK'), count(*) FILTER (WHERE verdict = 'REVIEW'),
       count(*) FILTER (WHERE verdict = 'ALLOW')
FROM dec GROUP BY 1, 2"""

LATE_ARRIVALS_SQL = "WITH" + _decisions_cte() + """
SELECT CAST(event_ts AS DATE) AS day, count(*),
       count(*) FILTER (WHERE epoch_us(first_ingest_ts) - epoch_us(event_ts) > 3600000000),
       CAST(floor(max(epoch_us(first_ingest_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT)
FROM canon GROUP BY 1"""

UNSCORED_TEXTS_SQL = "WITH" + _decisions_cte() + f"""
, cached AS (
  SELECT DISTINCT c.text FROM canon c JOIN model_scores m USING (request_id)
  WHERE m.model_version = '{rq.SHADOW_VERSION}' AND c.text IS NOT NULL
)
SELECT text, count(*), min(event_ts) FROM canon
WHERE text IS NOT NULL AND text NOT IN (SELECT text FROM cached)
GROUP BY text"""



SERVICE_LEVELS_SQL = f"""
WITH r AS (
  SELECT request_id, arg_min(client_id, ingest_ts) AS client_id, CAST(date_trunc('month', min(event_ts)) AS DATE) AS month, min(ingest_ts) AS arrival
  FROM requests GROUP BY request_id),
waited AS (
  SELECT r.*, CAST(floor((epoch_us(s.scored_at) - epoch_us(r.arrival)) / 1000) AS BIGINT) AS ms
  FROM r LEFT JOIN (SELECT request_id, min(scored_at) AS scored_at FROM model_scores WHERE model_version = '{rq.PRODUCTION_VERSION}' GROUP BY 1) s
  USING (request_id)),
levels AS (
  SELECT month, client_id, ms, 0 AS level FROM waited UNION ALL SELECT month, NULL, ms, 1 FROM waited
  UNION ALL SELECT NULL, client_id, ms, 2 FROM waited UNION ALL SELECT NULL, NULL, ms, 3 FROM waited),
ranked AS (SELECT *, row_number() OVER (PARTITION BY level, month, client_id ORDER BY ms NULLS LAST) AS place,
                  count(ms) OVER (PARTITION BY level, month, client_id) AS scored FROM levels)
SELECT month, client_id, count(*) AS requests, any_value(scored) AS scored, any_value(scored) / count(*) AS scored_share,
       {", ".join(f"min(ms) FILTER (WHERE place * 100 >= scored * {p}) AS p{p}_ms" for p in (50, 95, 99))}
FROM ranked GROUP BY level, month, client_id"""
