"""Building a labelled training set: sample sources, combine, deduplicate, clean, count.

All steps are declarative DataFrame plans.  Per-class sampling counts rows
by hash prefix first and then ranks only the few rows that can be among the first n; deduplication is a hash aggregate with map-side combining, so one
very common text does not concentrate its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmod.functions.hashing import seeded_md5
from textmod.functions.labels import labels_to_string
from textmod.functions.text import word_count


def bin_by_score(df: DataFrame, score: str, low: float, high: float, out: str = "source_label") -> DataFrame:
    """Low and high classes from a continuous score: 1 above ``high``, 0 below ``low``;
    the middle band, null and NaN are dropped."""
    s = F.nanvl(F.col(score), F.lit(None).cast("double"))
    label = F.when(s > high, F.lit(1)).when(s < low, F.lit(0))
    return df.withColumn(out, label).where(F.col(out).isNotNull())


def one_row_per_key(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Reduces rows that repeat a key (and agree on ``cols``) to one row per key."""
    return df.groupBy(key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def balanced_sample(df: DataFrame, strata: list[str], key: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Up to ``n`` rows per stratum: those whose seeded MD5 of the key is smallest, ties by key.
    A smaller stratum gives all its rows.  The choice depends only on the keys, never on row
    order or partitioning."""
    hashed = df.withColumn("_hash", seeded_md5(F.col(key), seed)).withColumn("_prefix", F.substring("_hash", 1, 4))
    # Counts per class and hash prefix show how far the first n rows reach; only rows up to there
    # are ranked, so no task gets a whole class.
    counts = hashed.groupBy(*strata, "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*strata).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    reached = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where(F.col("_before") < n)
               .groupBy(*[F.col(c).alias(f"_s_{c}") for c in strata]).agg(F.max("_prefix").alias("_last")))
    same = F.col("_prefix") <= F.col("_last")
    for c in strata:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    w = Window.partitionBy(*strata).orderBy("_hash", F.col(key))
    return (hashed.join(reached, same).withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= n).select(*df.columns))


def combine_sources(frames: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """UNION ALL of several sources with a ``source`` column; duplicates stay."""
    parts = [f.select(F.lit(name).alias("source"), *[F.col(c) for c in columns]) for name, f in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def labelling_tasks(tweets: DataFrame, scored_comments: DataFrame, n: int = 500,
                    low: float = 0.3, high: float = 0.7, seed: int = 42) -> DataFrame:
    """Balanced labelling tasks from a labelled tweet source and a scored comment source.

    Tweets keep their label.  Scored comments (one row per comment and annotator) are reduced to
    one row per comment, then binned by score.  Each (source, class) keeps ``n`` rows by seeded
    hash order.  Columns: ``source, id, text, source_label``."""
    t = tweets.select(F.lit("tweets").alias("source"), F.col("id").cast("bigint").alias("id"),
                      F.col("tweet").alias("text"), F.col("label").cast("int").alias("source_label"))
    c = one_row_per_key(scored_comments, "comment_id", ["text", "hate_speech_score"])
    c = bin_by_score(c, "hate_speech_score", low, high).select(
        F.lit("comments").alias("source"), F.col("comment_id").cast("bigint").alias("id"),
        "text", F.col("source_label").cast("int"))
    return balanced_sample(t.unionByName(c), ["source", "source_label"], "id", n, seed)


def dedup_texts(df: DataFrame, text: str = "text", order_by: list[str] | None = None) -> DataFrame:
    """Keeps one row per exact text (case, spaces and Unicode form matter), the one with the
    smallest ``order_by`` tuple.  Null texts are never duplicates of each other."""
    order_by = order_by or ["source", "id"]
    cols = df.columns
    keyed = df.where(F.col(text).isNotNull())
    best = (keyed.groupBy(text)
            .agg(F.min_by(F.struct(*cols), F.struct(*order_by)).alias("_row"))
            .select("_row.*"))
    return best.unionByName(df.where(F.col(text).isNull()))


def drop_short_texts(df: DataFrame, text: str = "text", min_words: int = 3) -> DataFrame:
    """Removes texts with fewer than ``min_words`` words; null text counts as short."""
    return df.where(word_count(F.col(text)) >= min_words)


def clean_labelled(df: DataFrame, text: str = "text", min_words: int = 3,
                   order_by: list[str] | None = None) -> DataFrame:
    """Deduplicate exact texts, then drop short texts; labels become a sorted CSV string."""
    cleaned = drop_short_texts(dedup_texts(df, text, order_by), text, min_words)
    return cleaned.withColumn("labels", labels_to_string("labels"))


def cleaning_report(df: DataFrame, text: str = "text", min_words: int = 3) -> DataFrame:
    """Counts for ``clean_labelled``: input, duplicates removed, short removed, kept.

    One aggregation per text: a text seen ``k`` times contributes ``k - 1`` duplicates; its
    survivor is short or kept.  Null texts are each their own row and count as short."""
    per_text = (df.groupBy(F.col(text).alias("_t"))
                .agg(F.count(F.lit(1)).alias("_k"))
                .withColumn("_short", F.coalesce(word_count(F.col("_t")) < min_words, F.lit(True))))
    null_rows = F.col("_t").isNull()
    return per_text.agg(
        F.sum("_k").cast("bigint").alias("input"),
        F.sum(F.when(null_rows, 0).otherwise(F.col("_k") - 1)).cast("bigint").alias("duplicates"),
        F.sum(F.when(null_rows, F.col("_k")).when(F.col("_short"), 1).otherwise(0)).cast("bigint").alias("short"),
        F.sum(F.when(~null_rows & ~F.col("_short"), 1).otherwise(0)).cast("bigint").alias("kept"),
    ).na.fill(0)


def label_counts(df: DataFrame, labels: Column | str = "labels", by: list[str] | None = None) -> DataFrame:
    """Rows per label; a row counts once under each of its labels; null label sets are skipped."""
    lab = F.col(labels) if isinstance(labels, str) else labels
    by = by or []
    return (df.select(*by, F.explode(F.array_distinct(lab)).alias("label"))
            .groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n")))
