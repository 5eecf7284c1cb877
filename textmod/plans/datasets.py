"""Dataset jobs: load, analyse, relabel and publish the labelled comments and annotated posts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.functions.labels import CLASS_NAMES, COMMENT_FLAGS, TAXONOMY
from textmod.operators import annotations as ann
from textmod.operators import posts as po
from textmod.operators import taxonomy as tx
from textmod.session import new_work_dir
from textmod.sources import sinks
from textmod.sources.comments import COMMENTS_CARD, comments_from_frames
from textmod.sources.posts import POSTS_CARD, posts_from_frames
from textmod.tables import read_table


def comments_frame(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    return comments_from_frames(read_table(spark, data_dir, "train_comments"),
                                read_table(spark, data_dir, "test_comments"),
                                read_table(spark, data_dir, "test_labels"), split)


def posts_frame(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    return posts_from_frames(read_table(spark, data_dir, "posts"),
                             read_table(spark, data_dir, "post_splits"), split)


def load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled comment dataset, written as a table partitioned by split and read back."""
    path = new_work_dir(spark, "comments")
    sinks.write_table(comments_frame(spark, data_dir), path, ["split"])
    return spark.read.parquet(path).select("split", "id", "comment_text", *COMMENT_FLAGS)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annotated post dataset, written as a table partitioned by split and read back."""
    path = new_work_dir(spark, "posts")
    sinks.write_table(posts_frame(spark, data_dir), path, ["split"])
    return spark.read.parquet(path).select("split", "example_idx", "id", "annotators", "rationales",
                                           "post_tokens")


def consensus_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict-majority class and its vote share per loaded post."""
    return po.consensus_label(posts_frame(spark, data_dir))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleiss' kappa per split over examples with three votes."""
    return po.fleiss_kappa(posts_frame(spark, data_dir))


def annotator_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each annotator's vote matches the post's majority class."""
    return po.annotator_quality(read_table(spark, data_dir, "posts"))


def target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per community named by at least two annotators."""
    return po.target_counts(read_table(spark, data_dir, "posts"), 2)


def token_rationales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of usable rationale masks marking each token of each post."""
    return po.token_rationales(read_table(spark, data_dir, "posts"))


def annotators_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotator records as parallel arrays with encoded labels."""
    return po.annotators_to_columns(read_table(spark, data_dir, "posts"))


def map_to_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, posts and tweets relabelled into the taxonomy."""
    lm = read_table(spark, data_dir, "label_map")
    c = tx.map_source_labels(read_table(spark, data_dir, "train_comments"),
                             tx.comment_source_labels(COMMENT_FLAGS), tx.read_mapping(lm, "comments", COMMENT_FLAGS),
                             empty_as=["clean"])
    p = tx.map_source_labels(read_table(spark, data_dir, "posts"), tx.post_source_labels(),
                             tx.read_mapping(lm, "posts", CLASS_NAMES))
    t = tx.map_source_labels(read_table(spark, data_dir, "tweet_source"),
                             F.array(F.col("label").cast("string")), tx.read_mapping(lm, "tweets", ["0", "1"]))
    return (c.select(F.lit("comments").alias("source"), F.col("id").alias("id"), "labels")
            .unionByName(p.select(F.lit("posts").alias("source"), F.col("post_id").alias("id"), "labels"))
            .unionByName(t.select(F.lit("tweets").alias("source"), F.col("id").cast("string").alias("id"),
                                  "labels")))


def training_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    lm = read_table(spark, data_dir, "label_map")
    comments = tx.map_source_labels(comments_frame(spark, data_dir), tx.comment_source_labels(COMMENT_FLAGS),
                                    tx.read_mapping(lm, "comments", COMMENT_FLAGS), empty_as=["clean"])
    c = comments.select(F.lit("comments").alias("source"), "id", "split",
                        F.col("comment_text").alias("text"), "labels")
    posts = po.consensus_label(posts_frame(spark, data_dir), "post_tokens").where(F.col("consensus").isNotNull())
    posts = tx.map_source_labels(posts, F.array("consensus"), tx.read_mapping(lm, "posts", CLASS_NAMES))
    p = posts.select(F.lit("posts").alias("source"), "id", "split",
                     F.array_join("post_tokens", " ").alias("text"), "labels")
    tasks = ann.task_consensus(read_table(spark, data_dir, "annotations")).where(F.size("labels") > 0)
    t = tasks.select(F.lit("tasks").alias("source"), F.col("task_id").cast("string").alias("id"),
                     F.lit("train").alias("split"), "text", tx.tidy_labels(F.col("labels")).alias("labels"))
    return c.unionByName(p).unionByName(t)


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One multi-label training table from comments, consensus posts and labelled tasks,
    written partitioned by source and split."""
    path = new_work_dir(spark, "training-table")
    sinks.write_table(training_table_frame(spark, data_dir), path, ["source", "split"])
    return spark.read.parquet(path).select("source", "id", "split", "text", "labels")


def _card(df: DataFrame, meta: dict, counts: DataFrame) -> DataFrame:
    static = dict(meta, schema=json.loads(df.schema.json()))
    per_split = counts.agg(F.sort_array(F.collect_list(F.struct("split", "num_rows"))).alias("splits"),
                           F.sum("num_rows").alias("num_rows"))
    return per_split.select(F.lit(json.dumps(static, sort_keys=True)).alias("metadata"), "splits", "num_rows")


def publish_labelled_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes both datasets partitioned by split, each with a dataset card (metadata, schema,
    class names, version, licence and per-split row counts); returns the row counts read back
    from the published files."""
    base = new_work_dir(spark, "published")
    out = []
    for name, frame, meta in (("comments", comments_frame(spark, data_dir), COMMENTS_CARD),
                              ("posts", posts_frame(spark, data_dir), POSTS_CARD)):
        sinks.write_table(frame, f"{base}/{name}/data", ["split"])
        published = spark.read.parquet(f"{base}/{name}/data")
        counts = sinks.counts_by(published, ["split"])
        _card(frame, meta, counts).coalesce(1).write.json(f"{base}/{name}/card")
        out.append(counts.select(F.lit(name).alias("dataset"), "split", F.col("num_rows").cast("bigint")))
    return out[0].unionByName(out[1])


# --- Independent SQL statements (DuckDB dialect) ---------------------------------------------

_FLAGS = ", ".join(f"CASE WHEN {f} = -1 THEN NULL ELSE {f} END AS {f}" for f in COMMENT_FLAGS)
_FLAG_LIST = ", ".join(COMMENT_FLAGS)

_COMMENTS_CTE = f"""
comments AS (
  SELECT 'train' AS split, id, comment_text, {_FLAGS} FROM train_comments
  UNION ALL
  SELECT 'test', id, comment_text, {_FLAGS}
  FROM test_comments JOIN test_labels USING (id) WHERE toxic <> -1
)"""

_POSTS_CTE = """
entries AS (
  SELECT CASE split WHEN 'val' THEN 'validation' ELSE split END AS split,
         row_number() OVER (PARTITION BY split ORDER BY pos) - 1 AS example_idx, post_id
  FROM (SELECT DISTINCT split, pos, post_id FROM post_splits)
),
loaded AS (
  SELECT e.split, e.example_idx, e.post_id AS id,
         list_transform(p.annotators, lambda a: {'label': CASE a.label WHEN 'hatespeech' THEN 0
             WHEN 'normal' THEN 1 WHEN 'offensive' THEN 2 END, 'annotator_id': a.annotator_id,
             'target': a.target}) AS annotators,
         p.rationales, p.post_tokens
  FROM entries e JOIN posts p USING (post_id)
),
voted AS (
  SELECT *, len(list_filter(annotators, lambda a: a.label IS NOT NULL)) AS votes,
         len(list_filter(annotators, lambda a: a.label = 0)) AS n0,
         len(list_filter(annotators, lambda a: a.label = 1)) AS n1,
         len(list_filter(annotators, lambda a: a.label = 2)) AS n2
  FROM loaded
),
consensus AS (
  SELECT split, example_idx, id, votes,
         CASE WHEN 2 * n0 > votes THEN 'hatespeech' WHEN 2 * n1 > votes THEN 'normal'
              WHEN 2 * n2 > votes THEN 'offensive' END AS consensus,
         CASE WHEN 2 * n0 > votes THEN n0 / votes WHEN 2 * n1 > votes THEN n1 / votes
              WHEN 2 * n2 > votes THEN n2 / votes END AS share,
         post_tokens
  FROM voted
)"""

LOADED_COMMENTS_SQL = "WITH" + _COMMENTS_CTE + "\nSELECT * FROM comments"

LOADED_POSTS_SQL = "WITH" + _POSTS_CTE + "\nSELECT * FROM loaded"

CONSENSUS_SQL = "WITH" + _POSTS_CTE + "\nSELECT split, example_idx, id, votes, consensus, share FROM consensus"

FLEISS_KAPPA_SQL = "WITH" + _POSTS_CTE + """,
per AS (SELECT split, (n0 * n0 + n1 * n1 + n2 * n2 - 3) / 6.0 AS p_i, n0, n1, n2 FROM voted WHERE votes = 3),
agg AS (SELECT split, count(*) AS examples, avg(p_i) AS pbar, sum(n0) / (3.0 * count(*)) AS p0,
               sum(n1) / (3.0 * count(*)) AS p1, sum(n2) / (3.0 * count(*)) AS p2 FROM per GROUP BY split)
SELECT split, examples,
       CASE WHEN p0 * p0 + p1 * p1 + p2 * p2 <> 1
            THEN (pbar - (p0 * p0 + p1 * p1 + p2 * p2)) / (1 - (p0 * p0 + p1 * p1 + p2 * p2)) END
FROM agg"""

ANNOTATOR_QUALITY_SQL = """
WITH v AS (
  SELECT post_id, annotators,
         len(list_filter(annotators, lambda a: a.label IS NOT NULL)) AS votes FROM posts
),
m AS (
  SELECT post_id, annotators,
         CASE WHEN 2 * len(list_filter(annotators, lambda a: a.label = 'hatespeech')) > votes THEN 'hatespeech'
              WHEN 2 * len(list_filter(annotators, lambda a: a.label = 'normal')) > votes THEN 'normal'
              WHEN 2 * len(list_filter(annotators, lambda a: a.label = 'offensive')) > votes THEN 'offensive'
         END AS maj FROM v
),
e AS (SELECT maj, unnest(annotators) AS a FROM m)
SELECT a.annotator_id, count(*), count(maj), count(*) FILTER (WHERE a.label = maj),
       CASE WHEN count(maj) > 0 THEN (count(*) FILTER (WHERE a.label = maj)) / count(maj) END
FROM e WHERE a.label IS NOT NULL GROUP BY a.annotator_id"""

TARGET_COUNTS_SQL = """
WITH a AS (SELECT post_id, unnest(annotators) AS a FROM posts),
t AS (SELECT post_id, a.annotator_id AS annotator_id, unnest(list_distinct(a.target)) AS community FROM a),
per AS (SELECT post_id, community, count(DISTINCT annotator_id) AS v FROM t
        WHERE community IS NOT NULL GROUP BY 1, 2)
SELECT community, count(*) AS posts FROM per WHERE v >= 2 GROUP BY community"""

TOKEN_RATIONALES_SQL = """
WITH u AS (
  SELECT post_id, post_tokens, list_filter(rationales, lambda m: len(m) = len(post_tokens)) AS masks
  FROM posts
),
t AS (SELECT post_id, post_tokens, masks, unnest(range(len(post_tokens))) AS position
      FROM u WHERE len(masks) > 0)
SELECT post_id, CAST(position AS INTEGER), post_tokens[position + 1], CAST(len(masks) AS INTEGER),
       list_sum(list_transform(masks, lambda m: coalesce(m[position + 1], 0))) / len(masks)
FROM t"""

ANNOTATOR_COLUMNS_SQL = """
SELECT post_id,
       list_transform(annotators, lambda a: CASE a.label WHEN 'hatespeech' THEN 0 WHEN 'normal' THEN 1
                                          WHEN 'offensive' THEN 2 END),
       list_transform(annotators, lambda a: a.annotator_id),
       list_transform(annotators, lambda a: a.target)
FROM posts"""

_TIDY = """CASE WHEN len(list_filter(ls, lambda l: l <> 'clean')) > 0
                THEN list_sort(list_distinct(list_filter(ls, lambda l: l <> 'clean')))
                ELSE list_sort(list_distinct(ls)) END"""

TAXONOMY_LABELS_SQL = f"""
WITH lm AS (SELECT DISTINCT * FROM label_map),
c AS (SELECT id, unnest(list_filter([{", ".join(f"CASE WHEN {f} = 1 THEN '{f}' END" for f in COMMENT_FLAGS)}],
                                    lambda x: x IS NOT NULL)) AS sl FROM train_comments),
cm AS (SELECT c.id, list(lm.label) AS ls FROM c JOIN lm ON lm.source = 'comments' AND lm.source_label = c.sl
       GROUP BY c.id),
p AS (SELECT post_id, unnest(list_filter(list_transform(annotators, lambda a: a.label), lambda x: x IS NOT NULL)) AS sl
      FROM posts),
pm AS (SELECT p.post_id, list(lm.label) AS ls FROM p JOIN lm ON lm.source = 'posts' AND lm.source_label = p.sl
       GROUP BY p.post_id),
tm AS (SELECT t.id, list(lm.label) AS ls FROM tweet_source t
       JOIN lm ON lm.source = 'tweets' AND lm.source_label = CAST(t.label AS VARCHAR) GROUP BY t.id)
SELECT 'comments', c.id, coalesce((SELECT {_TIDY} FROM cm WHERE cm.id = c.id), ['clean'])
FROM train_comments c
UNION ALL
SELECT 'posts', p.post_id, coalesce((SELECT {_TIDY} FROM pm WHERE pm.post_id = p.post_id), [])
FROM posts p
UNION ALL
SELECT 'tweets', CAST(t.id AS VARCHAR), (SELECT {_TIDY} FROM tm WHERE tm.id = t.id) FROM tweet_source t"""

PUBLISHED_COUNTS_SQL = "WITH" + _COMMENTS_CTE + "," + _POSTS_CTE + """
SELECT 'comments' AS dataset, split, count(*) FROM comments GROUP BY split
UNION ALL
SELECT 'posts', split, count(*) FROM loaded GROUP BY split"""



def _training_table_sql() -> str:
    from textmod.plans.annotation import _CHECKED_CTE, _TAX

    flags = ", ".join(f"CASE WHEN {f} = 1 THEN '{f}' END" for f in COMMENT_FLAGS)
    return ("WITH" + _COMMENTS_CTE + "," + _POSTS_CTE + "," + _CHECKED_CTE + f""",
lm AS (SELECT DISTINCT * FROM label_map),
cf AS (SELECT split, id, unnest(list_filter([{flags}], lambda x: x IS NOT NULL)) AS sl FROM comments),
cm AS (SELECT cf.split, cf.id, list(lm.label) AS ls FROM cf
       JOIN lm ON lm.source = 'comments' AND lm.source_label = cf.sl GROUP BY cf.split, cf.id),
pm AS (SELECT source_label, list(label) AS ls FROM lm WHERE source = 'posts' GROUP BY source_label),
tc AS (SELECT task_id, min(text) AS text, count(*) AS annotators, list(labels) AS all_labels
       FROM valid GROUP BY task_id),
tl AS (SELECT task_id, text,
              list_filter({_TAX}, lambda t: 2 * len(list_filter(all_labels, lambda x: list_contains(x, t)))
                                            > annotators) AS ls FROM tc)
SELECT 'comments' AS source, c.id, c.split, c.comment_text AS text,
       coalesce((SELECT {_TIDY} FROM cm WHERE cm.id = c.id AND cm.split = c.split), ['clean']) AS labels
FROM comments c
UNION ALL
SELECT 'posts', k.id, k.split, array_to_string(k.post_tokens, ' '),
       (SELECT {_TIDY} FROM pm WHERE pm.source_label = k.consensus)
FROM consensus k WHERE k.consensus IS NOT NULL
UNION ALL
SELECT 'tasks', CAST(task_id AS VARCHAR), 'train', text, {_TIDY} FROM tl WHERE len(ls) > 0""")


TRAINING_TABLE_SQL = _training_table_sql()

def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null and empty texts, duplicates, positive share and word-count quartiles of each
    text source: training comments, tweets, scored comments and requests."""
    from textmod.operators.profile import profile_texts
    from textmod.operators.requests import canonical_requests

    tc = read_table(spark, data_dir, "train_comments").select(
        F.lit("comments").alias("source"), F.col("comment_text").alias("text"),
        F.when(F.col("toxic").isin(0, 1), F.col("toxic")).alias("positive"))
    tw = read_table(spark, data_dir, "tweet_source").select(
        F.lit("tweets").alias("source"), F.col("tweet").alias("text"), F.col("label").alias("positive"))
    sc = (read_table(spark, data_dir, "scored_source").groupBy("comment_id")
          .agg(F.first("text", ignorenulls=True).alias("text"),
               F.first("hate_speech_score", ignorenulls=True).alias("s")))
    sc = sc.select(F.lit("scored").alias("source"), "text",
                   F.when(~F.isnan("s"), (F.col("s") > 0.5).cast("int")).alias("positive"))
    rq = canonical_requests(read_table(spark, data_dir, "requests")).select(
        F.lit("requests").alias("source"), "text", F.lit(None).cast("int").alias("positive"))
    return profile_texts(tc.unionByName(tw).unionByName(sc).unionByName(rq))


CORPUS_PROFILE_SQL = r"""
WITH src AS (
  SELECT 'comments' AS source, comment_text AS text, CASE WHEN toxic IN (0, 1) THEN toxic END AS positive
  FROM train_comments
  UNION ALL SELECT 'tweets', tweet, label FROM tweet_source
  UNION ALL SELECT 'scored', text, CASE WHEN NOT isnan(s) THEN CAST(s > 0.5 AS INTEGER) END
  FROM (SELECT comment_id, any_value(text) AS text, any_value(hate_speech_score) AS s
        FROM scored_source GROUP BY comment_id)
  UNION ALL SELECT 'requests', text, CAST(NULL AS INTEGER)
  FROM (SELECT request_id, min(text) AS text FROM requests GROUP BY request_id)
),
w AS (SELECT *, len(regexp_extract_all(text, '[^ \t\n\r\f\x0B]+')) AS wc FROM src)
SELECT source, count(*), count(*) FILTER (WHERE text IS NULL),
       count(*) FILTER (WHERE regexp_replace(text, '^\s+|\s+$', '', 'g') = ''),
       count(*) - count(DISTINCT text) - count(*) FILTER (WHERE text IS NULL),
       avg(positive),
       quantile_disc(wc, 0.25), quantile_disc(wc, 0.5), quantile_disc(wc, 0.75)
FROM w GROUP BY source"""


def dawid_skene_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's class posteriors and most likely class under the Dawid-Skene model."""
    from textmod.functions.labels import encode_class
    from textmod.operators.dawid_skene import dawid_skene_labels as fit

    posts = read_table(spark, data_dir, "posts")
    votes = (posts.select("post_id", F.explode("annotators").alias("a"))
             .where(F.col("a.label").isNotNull())
             .select(F.col("post_id").alias("item"), F.col("a.annotator_id").alias("annotator"),
                     encode_class(F.col("a.label")).alias("label")))
    return fit(votes, CLASS_NAMES).withColumnRenamed("item", "post_id")
