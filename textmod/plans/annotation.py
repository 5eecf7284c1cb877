"""Labelling-form jobs over the ``annotations`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from textmod.operators import annotations as ann
from textmod.operators import curate
from textmod.session import new_work_dir, stored
from textmod.sources import sinks
from textmod.sources.json import read_json_arrays
from textmod.tables import read_table


def _annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotations")


def validate_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors and validity of every submission; invalid ones are written to a quarantine table."""
    v = ann.validate_annotations(_annotations(spark, data_dir))
    path = new_work_dir(spark, "annotations-checked")
    sinks.write_table(v, path)
    checked = spark.read.parquet(path)
    sinks.write_quarantine(checked.where(~F.col("valid")), f"{path}-quarantine")
    return checked.select("annotation_id", "task_id", "errors", "valid")


def annotation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight checkbox values of every submission."""
    return ann.annotation_flags(_annotations(spark, data_dir)).select("annotation_id", "flags")


def task_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label set and mean confidence per task over valid submissions."""
    return ann.task_consensus(_annotations(spark, data_dir))


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two labels are ticked together in one valid submission."""
    return ann.label_cooccurrence(_annotations(spark, data_dir))


def tasks_needing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks that need another labeller."""
    return ann.tasks_needing_labels(_annotations(spark, data_dir)).select(
        "task_id", "valid", "distinct_sets", "reason")


def annotator_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions, invalid submissions and mean confidence per labeller and day."""
    return ann.annotator_workload(_annotations(spark, data_dir))


SUBMISSION = StructType([StructField("id", LongType()), StructField("annotator_id", LongType()), StructField("labels", ArrayType(StringType())),
                         StructField("confidence", IntegerType()), StructField("created_at", TimestampType())])
LABELLED_TASK = StructType([StructField("id", LongType()), StructField("text", StringType()), StructField("annotations", ArrayType(SUBMISSION))])


def publish_human_labels(spark: SparkSession, export: str) -> DataFrame:
    """A clean labelled dataset from the labelling tool's JSON files below ``export``.

    A task keeps the labels that most of its valid submissions tick.  Tasks without such labels, later tasks with the same
    text and texts under three words go.  The dataset is written as CSV (text, labels, confidence) and invalid submissions as a
    quarantine table with their errors."""
    tasks = read_json_arrays(spark, export, LABELLED_TASK)
    each = tasks.select(F.col("id").alias("task_id"), "text", F.explode("annotations").alias("s")).select(
        "task_id", "text", F.col("s.id").alias("annotation_id"), "s.annotator_id", "s.labels", "s.confidence", "s.created_at")
    path = new_work_dir(spark, "human-labels")
    submissions = stored(each, "submissions")
    sinks.write_quarantine(ann.validate_annotations(submissions).where(~F.col("valid")), f"{path}/quarantine")
    agreed = ann.task_consensus(submissions).where(F.size("labels") > 0).withColumnRenamed("mean_confidence", "confidence")
    sinks.write_table(curate.clean_labelled(agreed, order_by=["task_id"]), f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows").select("task_id", "text", "labels", "confidence", "annotators")
    sinks.write_clean_csv(rows, f"{path}/csv", ["text", "labels", "confidence"])
    return rows


# --- Independent SQL statements (DuckDB dialect) ---------------------------------------------

_TAX = ("['toxic', 'hate_speech', 'harassment', 'misinformation', 'spam', 'self_harm', "
        "'sexual_content', 'clean']")
_HARM = ("['toxic', 'hate_speech', 'harassment', 'misinformation', 'spam', 'self_harm', "
         "'sexual_content']")

_CHECKED_CTE = f"""
checked AS (
  SELECT *, list_filter([
      CASE WHEN len(list_filter(labels, lambda l: l IS NULL OR NOT list_contains({_TAX}, l))) > 0
           THEN 'unknown_label' END,
      CASE WHEN confidence IS NULL OR confidence < 1 OR confidence > 3 THEN 'bad_confidence' END,
      CASE WHEN list_contains(labels, 'clean')
            AND len(list_filter(labels, lambda l: list_contains({_HARM}, l))) > 0
           THEN 'clean_with_harm' END,
      CASE WHEN len(labels) = 0 THEN 'no_label' END], lambda e: e IS NOT NULL) AS errors
  FROM annotations
),
valid AS (SELECT * FROM checked WHERE len(errors) = 0)"""

VALIDATED_ANNOTATIONS_SQL = "WITH" + _CHECKED_CTE + """
SELECT annotation_id, task_id, errors, len(errors) = 0 AS valid FROM checked"""

ANNOTATION_FLAGS_SQL = f"""
SELECT annotation_id,
       list_transform({_TAX}, lambda t: CASE WHEN list_contains(labels, t) THEN 1 ELSE 0 END) AS flags
FROM annotations"""

TASK_CONSENSUS_SQL = "WITH" + _CHECKED_CTE + f""",
counts AS (
  SELECT task_id, min(text) AS text, count(*) AS annotators, avg(confidence) AS mean_confidence,
         list_transform({_TAX}, lambda t: 0) AS z,
         list(labels) AS all_labels
  FROM valid GROUP BY task_id
)
SELECT task_id, text, annotators,
       list_filter({_TAX}, lambda t: 2 * len(list_filter(all_labels, lambda ls: list_contains(ls, t))) > annotators),
       mean_confidence
FROM counts"""

LABEL_PAIRS_SQL = "WITH" + _CHECKED_CTE + """,
items AS (SELECT DISTINCT annotation_id, unnest(labels) AS l FROM valid)
SELECT a.l AS label_a, b.l AS label_b, count(*) AS n
FROM items a JOIN items b ON a.annotation_id = b.annotation_id AND a.l < b.l
GROUP BY 1, 2"""

TASKS_NEEDING_LABELS_SQL = "WITH" + _CHECKED_CTE + """
SELECT task_id, count(*) FILTER (WHERE len(errors) = 0) AS valid,
       count(DISTINCT CASE WHEN len(errors) = 0 THEN array_to_string(list_sort(list_distinct(labels)), ',') END),
       CASE WHEN count(*) FILTER (WHERE len(errors) = 0) < 2 THEN 'too_few' ELSE 'disagreement' END
FROM checked GROUP BY task_id
HAVING count(*) FILTER (WHERE len(errors) = 0) < 2
    OR count(DISTINCT CASE WHEN len(errors) = 0 THEN array_to_string(list_sort(list_distinct(labels)), ',') END) > 1"""

ANNOTATOR_WORKLOAD_SQL = "WITH" + _CHECKED_CTE + """
SELECT annotator_id, CAST(created_at AS DATE) AS day, count(*),
       count(*) FILTER (WHERE len(errors) > 0),
       avg(CASE WHEN confidence BETWEEN 1 AND 3 THEN confidence END)
FROM checked GROUP BY 1, 2"""
