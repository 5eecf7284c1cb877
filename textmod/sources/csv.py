"""Literal CSV readers for labelled comments.

Files have a header; quoted fields may span lines and double their quotes.  Every field is read
as a string and cast by header name, so column order does not matter and ids keep leading
zeros.  Nothing but an empty field is null: ``NA``, ``N/A``, spaces, tabs, carriage returns and
backslashes stay as written.  A malformed line or an uncastable flag fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.functions.labels import COMMENT_FLAGS
from textmod.sources.validate import require

INTEGER_TEXT = r"^-?[0-9]+$"


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns as strings, named by the header."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("quote", '"').option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def cast_flags(df: DataFrame, flags: list[str]) -> DataFrame:
    """Casts the named flag columns to int; a non-integer value fails the job."""
    present = [f for f in flags if f in df.columns]
    ok = F.lit(True)
    for f in present:
        ok = ok & (F.col(f).isNull() | F.col(f).rlike(INTEGER_TEXT))
    checked = require(df, ok, F.concat(F.lit("flag is not an integer in row with id "),
                                       F.coalesce(F.col("id"), F.lit("?"))))
    return checked.select(*[F.col(c).cast("int").alias(c) if c in present else F.col(c) for c in df.columns])


def read_labelled_csv(spark: SparkSession, path: str, flags: list[str] = COMMENT_FLAGS) -> DataFrame:
    """Comments from CSV: ``id`` and ``comment_text`` (if present) as literal strings, an empty
    text as null, and the flag columns present as ints, in the order id, comment_text, flags."""
    raw = read_raw_csv(spark, path)
    df = cast_flags(raw, flags)
    cols = [c for c in ["id", "comment_text", *flags] if c in df.columns]
    out = df.select(*cols)
    if "comment_text" in cols:
        out = out.withColumn("comment_text", F.when(F.col("comment_text") != "", F.col("comment_text")))
    return out


def read_csv_pair(spark: SparkSession, text_path: str, labels_path: str,
                  flags: list[str] = COMMENT_FLAGS) -> tuple[DataFrame, DataFrame]:
    """The test texts file and the test labels file, each read literally."""
    return read_labelled_csv(spark, text_path, flags), read_labelled_csv(spark, labels_path, flags)


def compare_ids(texts: DataFrame, labels: DataFrame, flags: list[str] = COMMENT_FLAGS) -> DataFrame:
    """One row per id in either file, with where it appears, its text and its flags."""
    t = texts.select("id", "comment_text").withColumn("in_texts", F.lit(True))
    lab = labels.select("id", *flags).withColumn("in_labels", F.lit(True))
    j = t.join(lab, "id", "full")
    return j.select("id", F.coalesce("in_texts", F.lit(False)).alias("in_texts"),
                    F.coalesce("in_labels", F.lit(False)).alias("in_labels"), "comment_text", *flags)
