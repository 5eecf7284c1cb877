"""Training-set curation: sample the two sources into labelling tasks, auto-label them with a
word-list scorer, clean duplicates and short texts, and count examples per label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators import curate, scoring
from textmod.session import new_work_dir, stored
from textmod.sources import sinks
from textmod.tables import read_table

# The stand-in hate-speech word list of the auto-labelling scorer.
DEFAULT_WORDS = ["clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid",
                 "trash", "worthless"]


def tasks_frame(spark: SparkSession, data_dir: str, n: int = 500, low: float = 0.3,
                high: float = 0.7, seed: int = 42) -> DataFrame:
    return curate.labelling_tasks(read_table(spark, data_dir, "tweet_source"),
                                  read_table(spark, data_dir, "scored_source"), n, low, high, seed)


def auto_labelled_frame(spark: SparkSession, data_dir: str, words: list[str] | None = None,
                        threshold: float = 0.5) -> DataFrame:
    tasks = tasks_frame(spark, data_dir)
    scored = scoring.score_texts(tasks, scoring.word_list_scorer(words or DEFAULT_WORDS))
    return scoring.threshold_labels(scored, "hate_score", threshold)


def build_labelling_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced labelling tasks, written as JSON Lines and read back."""
    path = new_work_dir(spark, "label-tasks")
    sinks.write_label_tasks(tasks_frame(spark, data_dir), path)
    return sinks.read_label_tasks(spark, path)


def auto_label_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelling task with its word-list score, labels and confidence, written as JSON
    Lines with null fields kept and read back."""
    path = new_work_dir(spark, "auto-labelled")
    sinks.write_auto_labelled(auto_labelled_frame(spark, data_dir), path)
    return sinks.read_auto_labelled(spark, path)


def clean_auto_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean training set.  Writes the CSV export (text, labels, hate_score, confidence)
    and the cleaning counts beside it; returns the cleaned rows with their keys."""
    labelled = stored(auto_labelled_frame(spark, data_dir), "auto-labelled")  # read for the rows and for the report
    cleaned = curate.clean_labelled(labelled).select(
        "source", "id", "text", "labels", "hate_score", "confidence")
    path = new_work_dir(spark, "clean-auto-labelled")
    sinks.write_table(cleaned, f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    sinks.write_clean_csv(rows, f"{path}/csv")
    sinks.write_table(curate.cleaning_report(labelled), f"{path}/report")
    return rows


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, duplicate, short and kept counts of the cleaning step."""
    return curate.cleaning_report(auto_labelled_frame(spark, data_dir))


def training_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples per label after sampling, auto-labelling and cleaning."""
    labelled = auto_labelled_frame(spark, data_dir)
    cleaned = curate.drop_short_texts(curate.dedup_texts(labelled))
    return curate.label_counts(cleaned, "labels").select("label", F.col("n").cast("bigint"))


# --- Independent SQL statements of the curation results (DuckDB dialect) --------------------

_TASKS_CTE = r"""
tasks AS (
  SELECT source, id, text, source_label FROM (
    SELECT *, row_number() OVER (PARTITION BY source, source_label
                                 ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS rn
    FROM (
      SELECT 'tweets' AS source, CAST(id AS BIGINT) AS id, tweet AS text,
             CAST(label AS INTEGER) AS source_label
      FROM tweet_source
      UNION ALL
      SELECT 'comments', comment_id, text, CASE WHEN s > 0.7 THEN 1 ELSE 0 END
      FROM (SELECT comment_id, any_value(text) AS text, any_value(hate_speech_score) AS s
            FROM scored_source GROUP BY comment_id)
      WHERE s IS NOT NULL AND NOT isnan(s) AND (s > 0.7 OR s < 0.3)
    )
  ) WHERE rn <= 500
)"""

_AUTO_CTE = _TASKS_CTE + r""",
scored AS (
  SELECT *, CASE WHEN text IS NOT NULL THEN h / (h + 0.5) END AS hate_score FROM (
    SELECT *, CAST(len(list_filter(regexp_extract_all(lower(text), '\p{L}+'),
           lambda x: list_contains(['clown', 'disgusting', 'idiot', 'loser', 'moron', 'pathetic',
                               'scum', 'stupid', 'trash', 'worthless'], x))) AS DOUBLE) AS h
    FROM tasks)
),
auto AS (
  SELECT source, id, text, source_label, hate_score,
         CASE WHEN hate_score > 0.5 THEN ['hate_speech', 'toxic']
              WHEN hate_score <= 0.5 THEN ['clean'] END AS labels,
         CASE WHEN hate_score IS NOT NULL THEN 2 END AS confidence
  FROM scored
)"""

_CLEAN_CTE = _AUTO_CTE + r""",
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY source, id) AS rn
    FROM auto WHERE text IS NOT NULL) WHERE rn = 1
),
kept AS (
  SELECT * FROM dedup WHERE len(regexp_extract_all(text, '[^ \t\n\r\f\x0B]+')) >= 3
)"""

LABELLING_TASKS_SQL = "WITH" + _TASKS_CTE + "\nSELECT * FROM tasks"

AUTO_LABELLED_TASKS_SQL = "WITH" + _AUTO_CTE + "\nSELECT * FROM auto"

CLEAN_AUTO_LABELLED_SQL = "WITH" + _CLEAN_CTE + r"""
SELECT source, id, text, array_to_string(list_sort(labels), ',') AS labels, hate_score, confidence
FROM kept"""

CLEANING_COUNTS_SQL = "WITH" + _CLEAN_CTE + r"""
SELECT (SELECT count(*) FROM auto) AS input,
       (SELECT count(*) FROM auto WHERE text IS NOT NULL) - (SELECT count(*) FROM dedup) AS duplicates,
       (SELECT count(*) FROM dedup) + (SELECT count(*) FROM auto WHERE text IS NULL)
         - (SELECT count(*) FROM kept) AS short,
       (SELECT count(*) FROM kept) AS kept"""

TRAINING_LABEL_COUNTS_SQL = "WITH" + _CLEAN_CTE + r"""
SELECT label, count(*) AS n FROM (SELECT unnest(list_distinct(labels)) AS label FROM kept)
GROUP BY label"""
