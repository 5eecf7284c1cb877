"""Writers for the pipeline's files.  Each writes a folder of part files, never one file
through one task, and each has a reader with an explicit schema so a file round-trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_SCHEMA = "source string, id bigint, text string, source_label int"
AUTO_LABELLED_SCHEMA = ("source string, id bigint, text string, source_label int, hate_score double, "
                        "labels array<string>, confidence int")
CLEAN_CSV_COLUMNS = ["text", "labels", "hate_score", "confidence"]
CLEAN_CSV_SCHEMA = "text string, labels string, hate_score double, confidence int"


def write_label_tasks(df: DataFrame, path: str) -> None:
    """Labelling tasks as JSON Lines."""
    df.write.mode("errorifexists").json(path)


def read_label_tasks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TASK_SCHEMA).json(path)


def write_auto_labelled(df: DataFrame, path: str) -> None:
    """Auto-labelled rows as JSON Lines; null fields are written as ``null``, not left out."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_auto_labelled(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AUTO_LABELLED_SCHEMA).json(path)


def write_clean_csv(df: DataFrame, path: str, columns: list[str] = CLEAN_CSV_COLUMNS) -> None:
    """The clean training set as CSV with a header: text, labels, hate_score, confidence, or other ``columns``.
    Quotes are doubled, texts are not trimmed, and multi-line texts are quoted."""
    (df.select(*columns).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("mode", "FAILFAST").schema(CLEAN_CSV_SCHEMA).csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """A Parquet table, optionally partitioned into ``column=value`` folders.  Their rows are brought together first, so
    that a small folder gets one file; Spark splits those of a large one."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Rows rejected by a validation step, with their errors, as a Parquet table."""
    write_table(df, path)


def counts_by(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("num_rows"))
