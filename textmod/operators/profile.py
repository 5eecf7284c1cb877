"""Corpus profiles: per text source, row and text counts, class balance and word-count
quartiles.

Equal texts are counted together first, then texts with as many words.  That leaves one row per
source and word count, from which the exact nearest-rank quartiles are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmod.functions.text import word_count

QUARTILES = [("q1_words", 0.25), ("median_words", 0.5), ("q3_words", 0.75)]


def profile_texts(df: DataFrame, by: tuple[str, ...] = ("source",), text: str = "text",
                  positive: str = "positive", totals: bool = False) -> DataFrame:
    """Input columns: those of ``by``, text, positive (1, 0 or null for unknown).  One row per group of ``by``.

    With ``totals``, further rows give the same figures over the values of the last column, of the last two, and so on up to
    all rows; ``summed`` says how many columns a row sums over.  Texts that several groups share count once there."""
    texts = df.groupBy(*by, text).agg(F.count(F.lit(1)).alias("_n"), F.sum(positive).alias("_positive"),
                                      F.count(positive).alias("_known"))
    source = [*by]
    if totals:
        levels = texts.withColumn("summed", F.explode(F.sequence(F.lit(0), F.lit(len(by)))))
        kept = [F.when(F.col("summed") < len(by) - i, F.col(c)).alias(c) for i, c in enumerate(by)]
        source = [*by, "summed"]
        texts = levels.select(*kept, "summed", text, "_n", "_positive", "_known").groupBy(*source, text).agg(
            *[F.sum(c).alias(c) for c in ("_n", "_positive", "_known")])
    blank = F.regexp_replace(F.col(text), r"^(?U)\s+|(?U)\s+$", "") == ""
    lengths = texts.groupBy(*source, word_count(F.col(text)).alias("_words")).agg(
        F.sum("_n").alias("_n"), F.count(text).alias("_texts"), F.sum(F.when(blank, F.col("_n")).otherwise(0)).alias("_blank"),
        F.sum("_positive").alias("_positive"), F.sum("_known").alias("_known"))
    counted = F.when(F.col("_words").isNotNull(), F.col("_n"))  # null texts have no word count
    by_source = Window.partitionBy(*source)
    ranked = lengths.withColumns({"_upto": F.sum(counted).over(by_source.orderBy("_words")),
                                  "_all": F.sum(counted).over(by_source)})
    nulls = F.coalesce(F.sum(F.when(F.col("_words").isNull(), F.col("_n"))), F.lit(0))
    return ranked.groupBy(*source).agg(
        F.sum("_n").alias("rows"), nulls.alias("null_texts"), F.sum("_blank").alias("empty_texts"),
        (F.sum("_n") - F.sum("_texts") - nulls).alias("duplicate_texts"),
        (F.sum("_positive") / F.sum("_known")).alias("positive_share"),
        *[F.min(F.when(F.col("_upto") >= F.col("_all") * share, F.col("_words"))).alias(name) for name, share in QUARTILES])
