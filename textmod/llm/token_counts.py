"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is reduced to one small table of signed sums: inserted documents count plus, deleted
ones minus, and a revised document is its old text minus and its new one plus.  Totals are the sum of
all batches, so nothing is ever counted again.  A batch is committed by renaming its finished folder to
the batch's name; committing the same batch again, after a failure or by mistake, changes nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from os.path import basename
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.tokens import encoder, vocabulary_path
from textmod.session import new_work_dir, path_exists, write_once
from textmod.tables import read_table

_KEYS = ["source", "lang", "tokenizer"]
_SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


def signed_sums(changes: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` that ``changes`` (``source, lang, text, sign``)
    add or take away.  Null texts are documents without tokens, rows without a sign count nothing, and
    null sources and languages are groups of their own.  The tokenizer's version is its file's name."""
    path = vocabulary_path(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: [0, 0])  # a task sends one row per source and language
        for batch in batches:
            for source, lang, text, sign in zip(*batch.columns):
                total, sign = sums[source.as_py(), lang.as_py()], sign.as_py() or 0
                total[0] += sign
                total[1] += sign * (len(encoder(path).encode(text.as_py() or "")) // 4)
        rows = [{"source": s, "lang": g, "documents": n, "tokens": t} for (s, g), (n, t) in sums.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("source", pa.string()), ("lang", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]))

    partial = changes.select(F.col("source").cast("string"), F.col("lang").cast("string"), "text", F.col("sign").cast("int")).mapInArrow(
        count, "source string, lang string, documents long, tokens long")
    return partial.withColumn("tokenizer", F.lit(basename(path))).groupBy(*_KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


class TokenTotals:
    """The totals kept in the folder ``path``, which every executor must reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def commit(self, batch: str, changes: DataFrame, vocabulary: str | None = None) -> bool:
        """Adds a batch of changes under its own name; False if that batch is there already."""
        return write_once(signed_sums(changes, vocabulary), f"{self.path}/batch={quote(batch, safe='')}")

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, documents, tokens`` over all batches, without groups that have
        become empty."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], _SUMS)
        return (self.spark.read.schema(_SUMS).parquet(self.path).groupBy(*_KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents, committed as the first batch of a new store."""
    store = TokenTotals(spark, new_work_dir(spark, "token-totals"))
    store.commit("documents", read_table(spark, data_dir, "documents").withColumn("sign", F.lit(1)))
    return store.totals()
