"""Labelling-form submissions: validation, checkbox flags, per-task consensus and workload.

Per-task and per-labeller jobs aggregate the eight 0/1 flags with plain sums, which Spark
combines map-side; no job collects a task's submissions into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmod.functions.labels import HARMFUL, TAXONOMY, labels_to_flags
from textmod.operators.requests import utc_day

# Error codes of a submission, in reporting order.
ERRORS = ["unknown_label", "bad_confidence", "clean_with_harm", "no_label"]


def validate_annotations(df: DataFrame, labels: str = "labels", confidence: str = "confidence",
                         taxonomy: list[str] = TAXONOMY) -> DataFrame:
    """Adds ``errors`` (codes in a fixed order, each once) and ``valid``.

    unknown_label: a name outside the taxonomy (case-sensitive); bad_confidence: stars null or
    outside 1 to 3; clean_with_harm: clean beside a harmful label; no_label: empty set."""
    tax = F.array(*[F.lit(t) for t in taxonomy])
    harmful = F.array(*[F.lit(h) for h in HARMFUL])
    lab = F.col(labels)
    unknown = F.coalesce(F.exists(lab, lambda l: l.isNull() | ~F.array_contains(tax, l)), F.lit(False))
    bad_conf = F.coalesce(~F.col(confidence).between(1, 3), F.lit(True))
    has_clean = F.coalesce(F.array_contains(lab, "clean"), F.lit(False))
    has_harm = F.coalesce(F.exists(lab, lambda l: F.array_contains(harmful, l)), F.lit(False))
    empty = F.coalesce(F.size(lab) == 0, F.lit(False))
    errors = F.array_compact(F.array(
        F.when(unknown, F.lit(ERRORS[0])), F.when(bad_conf, F.lit(ERRORS[1])),
        F.when(has_clean & has_harm, F.lit(ERRORS[2])), F.when(empty, F.lit(ERRORS[3]))))
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def annotation_flags(df: DataFrame, labels: str = "labels") -> DataFrame:
    """Adds ``flags``: the eight checkbox values in taxonomy order."""
    return df.withColumn("flags", labels_to_flags(labels))


def task_consensus(annotations: DataFrame, taxonomy: list[str] = TAXONOMY) -> DataFrame:
    """Per task with a valid submission: valid submissions, labels ticked by more than half of
    them (taxonomy order), mean confidence and the task text."""
    v = validate_annotations(annotations).where("valid")
    v = annotation_flags(v)
    sums = [F.sum(F.get(F.col("flags"), i)).alias(f"_c{i}") for i in range(len(taxonomy))]
    g = v.groupBy("task_id").agg(F.min("text").alias("text"), F.count(F.lit(1)).alias("annotators"),
                                 F.avg("confidence").alias("mean_confidence"), *sums)
    picked = F.array_compact(F.array(*[
        F.when(F.col(f"_c{i}") * 2 > F.col("annotators"), F.lit(t)) for i, t in enumerate(taxonomy)]))
    return g.select("task_id", "text", "annotators", picked.alias("labels"), "mean_confidence")


def label_cooccurrence(annotations: DataFrame, taxonomy: list[str] = TAXONOMY) -> DataFrame:
    """Valid submissions ticking both labels of each unordered pair (label_a < label_b)."""
    v = annotation_flags(validate_annotations(annotations).where("valid"))
    pairs = sorted((a, b) for i, a in enumerate(taxonomy) for b in taxonomy[i + 1:] if a != b)
    pairs = [(min(a, b), max(a, b)) for a, b in pairs]
    idx = {t: i for i, t in enumerate(taxonomy)}
    sums = [F.sum(F.get(F.col("flags"), idx[a]) * F.get(F.col("flags"), idx[b])).alias(f"_p{k}")
            for k, (a, b) in enumerate(pairs)]
    g = v.agg(*sums)
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("label_a"), F.lit(b).alias("label_b"),
                 F.coalesce(F.col(f"_p{k}"), F.lit(0)).cast("bigint").alias("n"))
        for k, (a, b) in enumerate(pairs)]))
    return g.select(rows.alias("p")).select("p.*").where(F.col("n") > 0)


def tasks_needing_labels(annotations: DataFrame) -> DataFrame:
    """Tasks with fewer than two valid submissions (too_few), or whose valid label sets
    differ (disagreement)."""
    v = validate_annotations(annotations)
    label_set = F.array_join(F.array_sort(F.array_distinct("labels")), ",")
    g = v.groupBy("task_id").agg(
        F.count_if("valid").cast("bigint").alias("valid"),
        F.countDistinct(F.when(F.col("valid"), label_set)).alias("distinct_sets"))
    return (g.where((F.col("valid") < 2) | (F.col("distinct_sets") > 1))
            .withColumn("reason", F.when(F.col("valid") < 2, "too_few").otherwise("disagreement")))


def annotator_workload(annotations: DataFrame) -> DataFrame:
    """Per labeller and UTC day: submissions, invalid ones and mean confidence (1 to 3 only)."""
    v = validate_annotations(annotations).withColumn("day", utc_day("created_at"))
    conf = F.when(F.col("confidence").between(1, 3), F.col("confidence"))
    return v.groupBy("annotator_id", "day").agg(
        F.count(F.lit(1)).alias("submitted"), F.count_if(~F.col("valid")).cast("bigint").alias("invalid"),
        F.avg(conf).alias("mean_confidence"))
