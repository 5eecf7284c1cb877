"""Experiment read-outs and drift monitoring over requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.functions.labels import TAXONOMY
from textmod.functions.text import word_count_bin
from textmod.operators import drift, experiments
from textmod.operators import requests as rq
from textmod.session import stored
from textmod.tables import read_table

UTC = dt.timezone.utc
FEB = (dt.datetime(2026, 2, 1, tzinfo=UTC), dt.datetime(2026, 3, 1, tzinfo=UTC))
JAN = (dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 2, 1, tzinfo=UTC))


def _between(col: str, span: tuple[dt.datetime, dt.datetime]):
    return (F.col(col) >= F.lit(span[0])) & (F.col(col) < F.lit(span[1]))


def _units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assignments").select("experiment", "user_id", "arm").distinct()


def _requests_per_user(spark: SparkSession, data_dir: str, span, out: str) -> DataFrame:
    r = read_table(spark, data_dir, "requests").where(_between("event_ts", span))
    return (r.select("user_id", "request_id").distinct()
            .groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias(out)))


def _activity_units(spark: SparkSession, data_dir: str) -> DataFrame:
    units = _units(spark, data_dir)
    y = _requests_per_user(spark, data_dir, FEB, "y")
    return units.join(y, "user_id", "left").na.fill(0.0, ["y"])


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm against control on distinct February requests per user."""
    return experiments.welch_compare(_activity_units(spark, data_dir), "y")


def cuped(spark: SparkSession, data_dir: str) -> DataFrame:
    """ab_test adjusted by each user's January requests (CUPED)."""
    x = _requests_per_user(spark, data_dir, JAN, "x")
    units = _activity_units(spark, data_dir).join(x, "user_id", "left").na.fill(0.0, ["x"])
    return experiments.cuped_compare(units, "y", "x")


def ab_test_block_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arm against control on the share of a user's February requests that are blocked."""
    # Copies of a request agree on event_ts, so the month can be read from the scan on.
    sent = read_table(spark, data_dir, "requests").where(_between("event_ts", FEB))
    d = rq.decide_requests(sent, read_table(spark, data_dir, "model_scores"))
    y = d.groupBy("user_id").agg(F.avg(F.when(F.col("verdict") == "BLOCK", 1.0).otherwise(0.0)).alias("y"))
    units = _units(spark, data_dir).join(y, "user_id", "inner")
    return experiments.welch_compare(units, "y").select(
        "experiment", "arm", "n_control", "n_arm", "diff", "se", "t", "df")


# Bin of a missing language; the leading control character keeps it apart from any code.
NULL_LANG_BIN = "\u0000null"


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of February's requests against January's on language and word count.

    The canonical requests of both months are binned on both features in one pass and counted
    once per (month, feature, bin); the baseline and current sides are read from that small
    table, whose exchange Spark reuses."""
    # Copies of a request agree on event_ts, so the months can be read from the scan on.
    both = _between("event_ts", JAN) | _between("event_ts", FEB)
    c = rq.canonical_requests(read_table(spark, data_dir, "requests").where(both))
    side = F.when(_between("event_ts", JAN), F.lit("base")).when(_between("event_ts", FEB), F.lit("cur"))
    feats = F.array(
        F.struct(F.lit("lang").alias("feature"), F.coalesce("lang", F.lit(NULL_LANG_BIN)).alias("bin")),
        F.struct(F.lit("word_count").alias("feature"), word_count_bin("text").alias("bin")))
    counts = (c.select(side.alias("side"), F.explode(feats).alias("f")).where(F.col("side").isNotNull())
              .groupBy("side", "f.feature", "f.bin").agg(F.count(F.lit(1)).alias("n")))
    base = counts.where(F.col("side") == "base").drop("side")
    cur = counts.where(F.col("side") == "cur").drop("side")
    return drift.population_stability(cur, base, ["feature"], ["feature"])


def monitor_drift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of requests, PSI of word counts against the training comments."""
    base = read_table(spark, data_dir, "train_comments").select(
        word_count_bin("comment_text").alias("bin"), F.lit(1).alias("n"))
    c = rq.canonical_requests(read_table(spark, data_dir, "requests"))
    cur = c.select(rq.utc_day("event_ts").alias("day"), word_count_bin("text").alias("bin"), F.lit(1).alias("n"))
    return drift.population_stability(cur, base, ["day"])


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version, day and category, how far the scores lie from production's January scores.

    The bins learnt from January are stored, so that later days are compared without its rows."""
    scored = read_table(spark, data_dir, "model_scores")
    each = F.array(*[F.struct(F.lit(c).alias("label"), F.col("scores")[c].alias("value")) for c in TAXONOMY])
    january = scored.where((F.col("model_version") == rq.PRODUCTION_VERSION) & _between("scored_at", JAN)).select(F.inline(each))
    bins = stored(drift.learn_bins(january, "label"), "score-bins")
    later = scored.where(F.col("scored_at") >= F.lit(FEB[0])).select("model_version", rq.utc_day("scored_at").alias("day"), F.inline(each))
    return drift.drift_from_bins(later, bins, ["model_version", "day", "label"], "label")


# --- Independent SQL statements (DuckDB dialect) ---------------------------------------------

_FEB_SQL = "event_ts >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'"
_JAN_SQL = "event_ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2026-02-01 00:00:00+00'"


def _welch_sql(units: str, metric: str, extra: str = "") -> str:
    return f"""
s AS (SELECT experiment, arm, count(*) AS n, avg({metric}) AS mean, var_samp({metric}) AS var
      FROM {units} GROUP BY experiment, arm),
j AS (SELECT a.experiment, a.arm, c.n AS n_control, a.n AS n_arm, c.mean AS mean_control,
             a.mean AS mean_arm, a.var / a.n AS va, c.var / c.n AS vc
      FROM s a JOIN s c ON a.experiment = c.experiment AND c.arm = 'control' AND a.arm <> 'control'),
w AS (SELECT *, mean_arm - mean_control AS diff, sqrt(va + vc) AS se,
             (CASE WHEN n_arm > 1 THEN va * va / (n_arm - 1) END)
             + (CASE WHEN n_control > 1 THEN vc * vc / (n_control - 1) END) AS den
      FROM j)
SELECT experiment, arm, {extra} n_control, n_arm, mean_control, mean_arm, diff, se,
       CASE WHEN se <> 0 THEN diff / se END AS t,
       CASE WHEN den <> 0 THEN (va + vc) * (va + vc) / den END AS df
FROM w"""


_UNITS_SQL = f"""
units AS (SELECT DISTINCT experiment, user_id, arm FROM assignments),
yy AS (SELECT user_id, count(DISTINCT request_id) AS y FROM requests WHERE {_FEB_SQL} GROUP BY user_id),
xx AS (SELECT user_id, count(DISTINCT request_id) AS x FROM requests WHERE {_JAN_SQL} GROUP BY user_id),
u AS (SELECT experiment, arm, CAST(coalesce(yy.y, 0) AS DOUBLE) AS y, CAST(coalesce(xx.x, 0) AS DOUBLE) AS x
      FROM units LEFT JOIN yy USING (user_id) LEFT JOIN xx USING (user_id)),"""

AB_TEST_SQL = "WITH" + _UNITS_SQL + _welch_sql("u", "y")

CUPED_SQL = "WITH" + _UNITS_SQL + """
pe AS (SELECT experiment,
              CASE WHEN coalesce(var_samp(x), 0) <> 0 THEN covar_samp(x, y) / var_samp(x) ELSE 0 END AS theta,
              avg(x) AS mx FROM u GROUP BY experiment),
a AS (SELECT u.*, pe.theta, y - pe.theta * (x - pe.mx) AS ya FROM u JOIN pe USING (experiment)),
vr AS (SELECT experiment, 1 - var_samp(ya) / nullif(var_samp(y), 0) AS variance_removed FROM a GROUP BY experiment),
r AS (WITH""" + _welch_sql("a", "ya") + """)
SELECT r.experiment, r.arm, pe.theta, r.diff, r.se, r.t, r.df, vr.variance_removed
FROM r JOIN pe USING (experiment) JOIN vr USING (experiment)"""


def _block_rate_sql() -> str:
    from textmod.plans.moderation import _decisions_cte

    return ("WITH" + _decisions_cte() + """,
units AS (SELECT DISTINCT experiment, user_id, arm FROM assignments),
yy AS (SELECT user_id, avg(CASE WHEN verdict = 'BLOCK' THEN 1.0 ELSE 0.0 END) AS y FROM dec
       WHERE """ + _FEB_SQL + """ GROUP BY user_id),
u AS (SELECT experiment, arm, y FROM units JOIN yy USING (user_id)),""" + _welch_sql("u", "y")
            .replace("SELECT experiment, arm,  n_control, n_arm, mean_control, mean_arm, diff, se,",
                     "SELECT experiment, arm, n_control, n_arm, diff, se,"))


BLOCK_RATE_TEST_SQL = _block_rate_sql()

_WORD_BIN_SQL = r"""CASE WHEN text IS NULL THEN 'null' ELSE (CASE
  WHEN len(regexp_extract_all(text, '[^ \t\n\r\f\x0B]+')) = 0 THEN '0'
  WHEN len(regexp_extract_all(text, '[^ \t\n\r\f\x0B]+')) <= 2 THEN '1-2'
  WHEN len(regexp_extract_all(text, '[^ \t\n\r\f\x0B]+')) <= 5 THEN '3-5'
  WHEN len(regexp_extract_all(text, '[^ \t\n\r\f\x0B]+')) <= 10 THEN '6-10'
  WHEN len(regexp_extract_all(text, '[^ \t\n\r\f\x0B]+')) <= 20 THEN '11-20'
  WHEN len(regexp_extract_all(text, '[^ \t\n\r\f\x0B]+')) <= 50 THEN '21-50'
  ELSE '51+' END) END"""

_PSI_SQL = """
bins AS (SELECT DISTINCT g, bin FROM (SELECT g, bin FROM cur UNION ALL SELECT g, bin FROM base_g)),
pq AS (
  SELECT b.g, b.bin,
         greatest(coalesce((SELECT n FROM base_g x WHERE x.g = b.g AND x.bin = b.bin), 0)
                  / (SELECT sum(n) FROM base_g x WHERE x.g = b.g), 1e-6) AS p,
         greatest(coalesce((SELECT n FROM cur x WHERE x.g = b.g AND x.bin = b.bin), 0)
                  / (SELECT sum(n) FROM cur x WHERE x.g = b.g), 1e-6) AS q
  FROM bins b
)
SELECT g, sum((q - p) * ln(q / p)) AS psi, sum((q - p) * ln(q / p)) > 0.2 AS alert FROM pq GROUP BY g"""

MONITOR_DRIFT_SQL = f"""
WITH canon AS (SELECT request_id, min(text) AS text, min(event_ts) AS event_ts FROM requests GROUP BY request_id),
days AS (SELECT DISTINCT CAST(event_ts AS DATE) AS g FROM canon),
base AS (SELECT {_WORD_BIN_SQL.replace('text', 'comment_text')} AS bin, count(*) AS n FROM train_comments GROUP BY 1),
base_g AS (SELECT d.g, b.bin, b.n FROM days d, base b),
cur AS (SELECT CAST(event_ts AS DATE) AS g, {_WORD_BIN_SQL} AS bin, count(*) AS n FROM canon GROUP BY 1, 2),
""" + _PSI_SQL

DETECT_DRIFT_SQL = f"""
WITH canon AS (SELECT request_id, min(text) AS text, min(lang) AS lang, min(event_ts) AS event_ts
               FROM requests GROUP BY request_id),
feat AS (
  SELECT 'lang' AS g, coalesce(lang, chr(0) || 'null') AS bin, {_JAN_SQL} AS is_base, {_FEB_SQL} AS is_cur FROM canon
  UNION ALL
  SELECT 'word_count', {_WORD_BIN_SQL}, {_JAN_SQL}, {_FEB_SQL} FROM canon
),
base_g AS (SELECT g, bin, count(*) AS n FROM feat WHERE is_base GROUP BY 1, 2),
cur AS (SELECT g, bin, count(*) AS n FROM feat WHERE is_cur GROUP BY 1, 2),
""" + _PSI_SQL

SCORE_DRIFT_SQL = f"""
WITH label AS (SELECT unnest({TAXONOMY}) AS label),
each AS (
  SELECT model_version, CAST(scored_at AS DATE) AS day, label, CASE WHEN NOT isnan(scores[label]) THEN scores[label] END AS score,
         model_version = '{rq.PRODUCTION_VERSION}' AND {_JAN_SQL.replace('event_ts', 'scored_at')} AS is_base,
         scored_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AS is_cur
  FROM model_scores, label),
ranked AS (SELECT label, score, row_number() OVER w AS place, count(*) OVER (PARTITION BY label) AS n
           FROM each WHERE is_base AND score IS NOT NULL WINDOW w AS (PARTITION BY label ORDER BY score)),
edges AS (SELECT DISTINCT label, score AS edge FROM ranked, range(10, 100, 10) p(percent)
          WHERE place = (percent * n + 99) // 100),
binned AS (SELECT e.*, CASE WHEN score IS NOT NULL THEN (SELECT count(*) FROM edges x WHERE x.label = e.label AND x.edge < e.score) ELSE -1 END AS bin
           FROM each e),
base AS (SELECT label, bin, count(*) / sum(count(*)) OVER (PARTITION BY label) AS p FROM binned WHERE is_base GROUP BY 1, 2),
cur AS (SELECT model_version, day, label, bin, count(*) AS n FROM binned WHERE is_cur GROUP BY 1, 2, 3, 4),
days AS (SELECT model_version, day, label, sum(n) AS total FROM cur GROUP BY 1, 2, 3),
bins AS (SELECT label, bin FROM base UNION SELECT label, bin FROM cur),
shares AS (
  SELECT d.*, greatest(coalesce(c.n, 0) / d.total, 1e-6) AS q, greatest(coalesce(b.p, 0), 1e-6) AS p, EXISTS (SELECT * FROM base) AS known
  FROM days d JOIN bins USING (label) LEFT JOIN cur c USING (model_version, day, label, bin) LEFT JOIN base b USING (label, bin))
SELECT model_version, day, label, CAST(total AS BIGINT) AS rows, CASE WHEN any_value(known) THEN sum((q - p) * ln(q / p)) END AS psi,
       CASE WHEN any_value(known) THEN sum((q - p) * ln(q / p)) > 0.2 END AS alert
FROM shares GROUP BY 1, 2, 3, total"""
