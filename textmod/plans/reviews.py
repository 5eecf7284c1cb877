"""Reports on human review, and score calibration from reviewers' decisions."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.functions.labels import HARMFUL
from textmod.ml.splits import assign_splits
from textmod.operators import requests as rq
from textmod.operators import reviews
from textmod.plans.abuse import _NORM
from textmod.plans.models import SPLIT_ASSIGNMENT_SQL
from textmod.plans.moderation import _decisions_cte, decisions_frame
from textmod.session import new_work_dir
from textmod.sources import sinks
from textmod.tables import read_table


def review_queue_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: requests sent to review, how many are decided, and how long those waited."""
    queued = (decisions_frame(spark, data_dir).where("verdict = 'REVIEW'")
              .select("request_id", "first_ingest_ts", rq.utc_day("event_ts").alias("day")))
    waited = reviews.waits(queued, read_table(spark, data_dir, "reviewer_actions"))
    # Waits are whole seconds, so the quantile buffers hold one count per different second.
    quantiles = [F.expr(f"percentile_disc({q}) within group (order by wait_s)").cast("bigint").alias(f"{name}_wait_s")
                 for q, name in [(0.5, "median"), (0.95, "p95")]]
    return waited.groupBy("day").agg(
        F.count(F.lit(1)).alias("queued"), F.count("wait_s").alias("decided"),
        F.count_if(F.col("wait_s").isNull()).alias("undecided"), *quantiles, F.max("wait_s").alias("max_wait_s"))


def transparency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and harmful category, and for all requests: blocked by the model, removed by
    people, and restored by them after a block."""
    decided = reviews.last_decisions(read_table(spark, data_dir, "reviewer_actions"), "request_id")
    labels = F.concat(F.coalesce(F.map_keys("labels"), F.array().cast("array<string>")), F.array(F.lit("all")))
    rows = decisions_frame(spark, data_dir).join(decided, "request_id", "left").select(
        F.trunc(rq.utc_day("event_ts"), "month").alias("month"), F.explode(labels).alias("label"),
        (F.col("verdict") == "BLOCK").alias("block"), F.coalesce("decision", F.lit("")).alias("decision"))
    return rows.groupBy("month", "label").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("block").alias("blocked"),
        F.count_if(~F.col("block") & (F.col("decision") == "remove")).alias("removed_by_people"),
        F.count_if(F.col("block") & (F.col("decision") == "approve")).alias("restored"))


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per harmful category: how far reviewers of the same request agree beyond chance."""
    votes = (reviews.last_decisions(read_table(spark, data_dir, "reviewer_actions"), "request_id", "reviewer_id")
             .groupBy("request_id").agg(*[F.count_if(F.col("decision") == d).alias(d) for d in reviews.DECISIVE]))
    scores = rq.harmful_scores("scores")
    top = F.filter(F.array(*[F.lit(h) for h in HARMFUL]), lambda h: F.element_at(scores, h) == F.col("top_score"))
    labelled = decisions_frame(spark, data_dir).select("request_id", F.coalesce(F.get(top, F.lit(0)), F.lit("unscored")).alias("label"))
    return reviews.krippendorff_alpha(votes.join(labelled, "request_id"), "label")


def calibrate_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The probability that a reviewer would remove each request's text, from its top score.

    The function learned from past decisions is saved; with the ``model_path`` of an earlier one,
    nothing is learned again."""
    scored = decisions_frame(spark, data_dir).select("request_id", "top_score")
    if model_path is None:
        model = reviews.fit_calibration(scored.join(
            reviews.last_decisions(read_table(spark, data_dir, "reviewer_actions"), "request_id"), "request_id"))
        if model is None:
            return scored.withColumn("removal_probability", F.lit(None).cast("double"))
        model_path = new_work_dir(spark, "calibration")
        model.save(model_path)
    known = IsotonicRegressionModel.load(model_path).transform(scored.where("top_score is not null"))
    return known.unionByName(scored.where("top_score is null"), allowMissingColumns=True)


def build_retraining_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """New training examples from reviewers' decisions, written as a table; texts of the evaluation data are left out."""
    decisions = reviews.last_decisions(read_table(spark, data_dir, "reviewer_actions"), "request_id")
    first = (read_table(spark, data_dir, "requests").groupBy("request_id")
             .agg(F.min(F.struct("ingest_ts", "text")).alias("r")).select("request_id", "r.text"))
    decided = decisions_frame(spark, data_dir).select("request_id", "verdict").join(decisions, "request_id").join(first, "request_id")
    train = assign_splits(read_table(spark, data_dir, "train_comments"), "comment_text").where("split != 'train'")
    held_out = train.select("comment_text").union(read_table(spark, data_dir, "test_comments").select("comment_text")).toDF("text")
    path = new_work_dir(spark, "retraining-set")
    sinks.write_table(reviews.reviewed_examples(decided, held_out), path)
    return spark.read.parquet(path)


# --- Independent SQL statements (DuckDB dialect) ---------------------------------------------

REVIEW_WAITS_SQL = "WITH" + _decisions_cte() + """,
q AS (SELECT request_id, CAST(event_ts AS DATE) AS day, first_ingest_ts FROM dec WHERE verdict = 'REVIEW'),
w AS (SELECT q.request_id, q.day,
             CAST(floor((epoch_us(min(a.acted_at)) - epoch_us(min(q.first_ingest_ts))) / 1000000) AS BIGINT) AS wait
      FROM q LEFT JOIN reviewer_actions a ON a.request_id = q.request_id AND a.acted_at >= q.first_ingest_ts
                                         AND a.action IN ('approve', 'remove')
      GROUP BY 1, 2)
SELECT day, count(*), count(wait), count(*) - count(wait), quantile_disc(wait, 0.5), quantile_disc(wait, 0.95), max(wait)
FROM w GROUP BY day"""

_DECIDED = """
h AS (SELECT request_id, arg_max(action, (acted_at, action)) AS decision FROM reviewer_actions
      WHERE action IN ('approve', 'remove') GROUP BY request_id)"""

TRANSPARENCY_SQL = "WITH" + _decisions_cte() + "," + _DECIDED + """,
r AS (SELECT date_trunc('month', CAST(event_ts AS DATE)) AS month, verdict, decision,
             unnest(list_append(coalesce(map_keys(labels), []), 'all')) AS label
      FROM dec LEFT JOIN h USING (request_id))
SELECT CAST(month AS DATE), label, count(*), count(*) FILTER (WHERE verdict = 'BLOCK'),
       count(*) FILTER (WHERE verdict <> 'BLOCK' AND decision = 'remove'),
       count(*) FILTER (WHERE verdict = 'BLOCK' AND decision = 'approve')
FROM r GROUP BY 1, 2"""

REVIEWER_AGREEMENT_SQL = "WITH" + _decisions_cte() + """,
v AS (SELECT request_id, reviewer_id, arg_max(action, (acted_at, action)) AS vote FROM reviewer_actions
      WHERE action IN ('approve', 'remove') GROUP BY 1, 2),
c AS (SELECT request_id, CAST(count(*) FILTER (WHERE vote = 'approve') AS DOUBLE) AS a,
             CAST(count(*) FILTER (WHERE vote = 'remove') AS DOUBLE) AS r
      FROM v GROUP BY 1 HAVING count(*) >= 2),
l AS (SELECT e.request_id, arg_min(e.k, list_position(""" + "['" + "', '".join(HARMFUL) + """'], e.k)) AS label
      FROM dec_e e JOIN dec_top t ON e.request_id = t.request_id AND e.v = t.top_score GROUP BY 1)
SELECT coalesce(label, 'unscored'), count(*), CAST(sum(a + r) AS BIGINT),
       CASE WHEN sum(a) > 0 AND sum(r) > 0 THEN 1 - (sum(a + r) - 1) * sum(a * r / (a + r - 1)) / (sum(a) * sum(r)) END
FROM c JOIN dec USING (request_id) LEFT JOIN l USING (request_id) GROUP BY 1"""

RETRAINING_SET_SQL = "WITH" + _decisions_cte() + "," + _DECIDED + f""",
s AS ({SPLIT_ASSIGNMENT_SQL}),
held AS (SELECT {_NORM} AS t FROM (SELECT comment_text AS text FROM test_comments UNION ALL
                                   SELECT comment_text FROM train_comments JOIN s USING (id) WHERE split <> 'train')),
f AS (SELECT request_id, arg_min(struct_pack(text), ingest_ts).text AS text FROM requests GROUP BY 1),
r AS (SELECT {_NORM} AS t, text, request_id, verdict, decision
      FROM f JOIN h USING (request_id) JOIN (SELECT request_id, verdict FROM dec) USING (request_id)),
g AS (SELECT t, arg_min(text, request_id) AS text, count(*) FILTER (WHERE decision = 'remove') AS removed,
             count(*) FILTER (WHERE decision = 'approve') AS approved,
             count(*) FILTER (WHERE (verdict, decision) IN (('BLOCK', 'approve'), ('ALLOW', 'remove'))) AS errors
      FROM r WHERE t IS NOT NULL GROUP BY t)
SELECT text, removed > approved, removed, approved, errors FROM g
WHERE removed <> approved AND len(string_split(t, ' ')) >= 3 AND t NOT IN (SELECT t FROM held WHERE t IS NOT NULL)"""
