"""The labelled comment dataset: a train table with six binary flags, and test texts whose
flags live in a separate table.

``-1`` marks an unscored flag.  Test rows whose ``toxic`` flag is unscored are dropped; in every
remaining row each unscored flag becomes null.  Ids and texts are kept exactly as given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from textmod.functions.labels import COMMENT_FLAGS
from textmod.session import path_exists
from textmod.sources.conform import class_code, conform
from textmod.sources.validate import require

SPLITS = ("train", "test")
COMMENTS = StructType([StructField("split", StringType(), False), StructField("id", StringType()), StructField("comment_text", StringType()),
                       *[class_code(f, ["false", "true"]) for f in COMMENT_FLAGS]])
COMMENT_COLUMNS = COMMENTS.names
# Dataset card values of the comment dataset.
COMMENTS_CARD = {
    "name": "labelled_comments",
    "version": "1.1.0",
    "description": "One row per comment: its id, its text and six 0/1 flags, null where a flag was not scored.",
    "license": "CC0; comment text under CC-SA-3.0",
    "class_names": {f: ["false", "true"] for f in COMMENT_FLAGS},
}


def _check_split(split: str | None) -> None:
    if split is not None and split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; expected one of {SPLITS}")


def attach_labels(texts: DataFrame, labels: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Inner equi-join on the shared columns (or ``on``); repeated keys multiply and null keys match."""
    keys = on or [c for c in texts.columns if c in labels.columns]
    if not keys:
        raise ValueError("texts and labels share no column to join on")
    right = labels.withColumnsRenamed({k: f"_label_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_label_{k}")) for k in keys]
    return texts.join(right, same, "inner").drop(*[f"_label_{k}" for k in keys])


def _checked_flags(df: DataFrame) -> DataFrame:
    """Flags as given are never null; ``conform`` checks the classes they stand for."""
    return require(df, F.forall(F.array(*COMMENT_FLAGS), lambda f: f.isNotNull()), F.concat(F.lit("null flag for id "), F.col("id")))


def mask_missing_labels(df: DataFrame, cols: list[str] = COMMENT_FLAGS, sentinel: int = -1) -> DataFrame:
    """Each flag equal to ``sentinel`` becomes null; others become int."""
    return df.select(*[F.when(F.col(c) == sentinel, F.lit(None)).otherwise(F.col(c)).cast("int").alias(c)
                       if c in cols else F.col(c) for c in df.columns])


def comments_from_frames(train: DataFrame | None, test_texts: DataFrame | None,
                         test_labels: DataFrame | None, split: str | None = None,
                         check_keys: bool = True) -> DataFrame:
    """The dataset from its three tables.  Columns: split, id, comment_text, six flags.

    A repeated id within a split, a null flag or a flag other than -1, 0, 1 fails the job;
    ``check_keys=False`` skips the repeated-id check and the shuffle it needs."""
    _check_split(split)
    parts = []
    if split in (None, "train"):
        parts.append(train.select(F.lit("train").alias("split"), F.col("id").cast("string"),
                                  F.col("comment_text").cast("string"), *COMMENT_FLAGS))
    if split in (None, "test"):
        t = attach_labels(test_texts.select(F.col("id").cast("string"), F.col("comment_text").cast("string")),
                          test_labels.select(F.col("id").cast("string"), *COMMENT_FLAGS), ["id"])
        t = t.where(~F.col("toxic").eqNullSafe(-1))
        parts.append(t.select(F.lit("test").alias("split"), "id", "comment_text", *COMMENT_FLAGS))
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    df = _checked_flags(df)
    if check_keys:
        # The ids are counted apart from the texts, so that only ids are shuffled for the check.
        # It runs with any use of the rows, as they are kept only once it has passed.
        ids = df.groupBy("split", "id").agg(F.count(F.lit(1)).alias("_n"))
        once = require(ids, F.col("_n") == 1, F.concat(F.lit("repeated id in split: "), F.col("id")))
        df = df.where(once.agg(F.count(F.lit(1))).scalar() >= 0)
    return conform(mask_missing_labels(df), COMMENTS)


def load_comments(spark: SparkSession, data_dir: str, split: str | None = None, fmt: str = "parquet",
                  check_keys: bool = True) -> DataFrame:
    """Loads the dataset from a folder.

    ``fmt="parquet"`` reads the tables ``train_comments``, ``test_comments`` and ``test_labels``;
    ``fmt="csv"`` reads ``train.csv``, ``test.csv`` and ``test_labels.csv`` (files or folders) with
    the literal CSV reader.  A missing folder raises FileNotFoundError, an unknown split
    ValueError, both before any Spark job."""
    _check_split(split)
    root = os.path.expanduser(data_dir).rstrip("/")
    if not path_exists(spark, root):
        raise FileNotFoundError(f"{root} does not exist")
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown format {fmt!r}")
    names = ("train_comments", "test_comments", "test_labels") if fmt == "parquet" else (
        "train", "test", "test_labels")

    def read(name: str) -> DataFrame:
        if fmt == "parquet":
            return spark.read.parquet(f"{root}/{name}.parquet")
        from textmod.sources.csv import read_labelled_csv

        return read_labelled_csv(spark, f"{root}/{name}.csv")

    train = read(names[0]) if split in (None, "train") else None
    texts = read(names[1]) if split in (None, "test") else None
    labels = read(names[2]) if split in (None, "test") else None
    return comments_from_frames(train, texts, labels, split, check_keys)
