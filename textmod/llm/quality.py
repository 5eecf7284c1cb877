"""Document quality by regularised quadratic discriminant analysis of text statistics.

Each document becomes a few transformed statistics: how long it is, how its letters, signs and lines
are made up, how much of it repeats.  Good and poor documents each get a mean and a covariance; the
covariance is shrunk towards the common one and towards equal variances, so that it stays invertible
with few rows.  A document's score compares the two normal log-densities, whose Mahalanobis distances
come from Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.samples import class_sizes, is_held_out, labelled_rows
from textmod.tables import read_table

THRESHOLD = 0.3
SHRINK_TO_COMMON = 0.2
SHRINK_TO_EQUAL = 0.05
#: Added to every variance, so that texts without any variation can be fitted too.
LEAST_VARIANCE = 1e-6
STATISTICS = ["length", "word_length", "capitals", "signs", "symbols", "digits", "word_endings", "repeated_words",
              "different_words", "repeated_lines", "byte_entropy"]

_BYTES = np.arange(256)
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_LETTERS = _CAPITALS | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_PROSE_SIGNS = np.isin(_BYTES, list(b".,;:'\"-?!()"))
_SYMBOLS = (_BYTES > 32) & (_BYTES < 128) & ~_LETTERS & ~_DIGITS & ~_PROSE_SIGNS


def _share(part: float, whole: float) -> float:
    """The log-odds of a share, kept finite, so that small shares spread out."""
    return log((part + 0.5) / (whole - part + 0.5))


def statistics(text: str | None) -> list[float]:
    """The values named in STATISTICS; a text without words has those of zero counts."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts, words, lines = np.bincount(np.frombuffer(raw, np.uint8), minlength=256), raw.split(), raw.split(b"\n")
    n, size, letters = len(words), len(raw), int(counts[_LETTERS].sum())
    shares = counts[counts > 0] / max(1, size)
    return [
        log1p(n), log1p(size / max(1, n)), _share(int(counts[_CAPITALS].sum()), letters),
        _share(int(counts[_PROSE_SIGNS].sum()), size), _share(int(counts[_SYMBOLS].sum()), size),
        _share(int(counts[_DIGITS].sum()), size), _share(sum(not w[-1:].isalpha() and w[-1] < 128 for w in words), n),
        _share(sum(map(bytes.__eq__, words, words[1:])), n), log((len(set(words)) + 1) / (n + 1)) / log(n + 3),
        _share(len(lines) - len(set(lines)), len(lines)), float(-(shares * np.log(shares)).sum()),
    ]


@dataclass
class QualityModel:
    """Per class (poor, good): its share, mean, inverse Cholesky factor and log-determinant."""

    centre: np.ndarray
    spread: np.ndarray
    classes: list[tuple[float, np.ndarray, np.ndarray, float]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the good class, from 0 to 1."""
        if len(self.classes) < 2:
            return np.full(len(rows), 0.5)
        x = (rows - self.centre) / self.spread
        poor, good = (log(share) - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1) - half_log_det
                      for share, mean, factor, half_log_det in self.classes)
        return 1 / (1 + np.exp(-np.clip(good - poor, -500, 500)))


def _moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Rows, sums and sums of products of the statistics in each class, added up in Spark."""
    width = len(STATISTICS) + 1

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.array([[1.0, *statistics(t)] for t in frame["text"]]).reshape(-1, width)
            for y in (0, 1):
                part = x[frame["y"].to_numpy() == y]
                yield pd.DataFrame({"y": y, "cell": np.arange(width * width), "value": (part.T @ part).ravel()})

    cells = rows.mapInPandas(add, "y int, cell int, value double").groupBy("y", "cell").agg(F.sum("value").alias("value"))
    found = {}
    for y, part in cells.toPandas().groupby("y"):  # two small matrices
        products = part.sort_values("cell")["value"].to_numpy().reshape(width, width)
        if products[0, 0]:
            found[int(y)] = products[0, 0], products[0, 1:], products[1:, 1:]
    return found


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits on all labelled documents.

    ``labels`` has ``doc_id, quality`` (1 good, 0 poor); other labels and held-out ids are ignored.
    If a class has no rows, as with empty tables, every text scores 0.5."""
    sizes, width = class_sizes(labels, "quality"), len(STATISTICS)
    moments = _moments(labelled_rows(docs, labels, "quality"))
    if len(moments) < 2:
        return QualityModel(np.zeros(width), np.ones(width), [])
    n, total, products = (sum(m[i] for m in moments.values()) for i in range(3))
    centre = total / n
    spread = np.sqrt(np.maximum(np.diag(products) / n - centre ** 2, 1e-9))

    means = {y: (m[1] / m[0] - centre) / spread for y, m in moments.items()}
    scatter = {y: (m[2] - np.outer(m[1], m[1]) / m[0]) / np.outer(spread, spread) for y, m in moments.items()}
    common = sum(scatter.values()) / n
    classes = []
    for y in (0, 1):
        own = (1 - SHRINK_TO_COMMON) * scatter[y] / moments[y][0] + SHRINK_TO_COMMON * common
        own = (1 - SHRINK_TO_EQUAL) * own + (SHRINK_TO_EQUAL * np.trace(own) / width + LEAST_VARIANCE) * np.eye(width)
        factor = np.linalg.cholesky(own)
        classes.append((sizes[y] / sum(sizes.values()), means[y], np.linalg.inv(factor), float(np.log(np.diag(factor)).sum())))
    return QualityModel(centre, spread, classes)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality``, from 0 to 1; an input column of that name is replaced.

    Null texts are scored as empty ones.  Every row gets its own score, so repeated rows stay and get equal ones, and
    an empty table stays empty."""
    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))))

    return docs.withColumn("quality", quality("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
