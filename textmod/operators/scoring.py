"""Scoring texts and turning scores into labels."""

from __future__ import annotations

from typing import Callable, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.functions.text import letter_tokens

Scorer = Union[Callable[[Column], Column], object]


def word_list_scorer(words: list[str], weight: float = 0.5) -> Callable[[Column], Column]:
    """A transparent stand-in scorer: with ``h`` letter tokens of the text in ``words``
    (repeats counted), the score is ``h / (h + weight)``; a null text scores null."""
    vocab = F.array(*[F.lit(w.lower()) for w in sorted(set(words))])

    def score(text: Column) -> Column:
        hits = F.size(F.filter(letter_tokens(text), lambda t: F.array_contains(vocab, t)))
        return F.when(text.isNotNull(), hits.cast("double") / (hits + F.lit(weight)))

    return score


def score_texts(df: DataFrame, scorer: Scorer, text: str = "text", out: str = "hate_score",
                positive: str | None = None) -> DataFrame:
    """Adds ``out``, a 0-to-1 score per row, from the caller's model.

    ``scorer`` is a Column function, or a fitted MLlib pipeline with a ``probability`` column.  Of
    a pipeline, ``positive`` names the class to read, as its ``StringIndexerModel`` knows it."""
    if callable(scorer) and not hasattr(scorer, "transform"):
        return df.withColumn(out, scorer(F.col(text)).cast("double"))
    from pyspark.ml.functions import vector_to_array

    classes = next((s.labels for s in getattr(scorer, "stages", []) if hasattr(s, "labels")), [])
    if positive not in classes:
        raise ValueError(f"the model has no class {positive!r}, only {list(classes)}")
    scored = scorer.transform(df)
    return (scored.withColumn(out, vector_to_array(F.col("probability"))[list(classes).index(positive)])
            .select(*df.columns, out))


def threshold_labels(df: DataFrame, score: str = "hate_score", threshold: float = 0.5,
                     confidence: int = 2) -> DataFrame:
    """Automatic labels from a score: above the threshold ``[hate_speech, toxic]``, otherwise
    ``[clean]``; a null or NaN score gives null labels.  Labelled rows get ``confidence``."""
    s = F.nanvl(F.col(score), F.lit(None).cast("double"))
    labels = (F.when(s > threshold, F.array(F.lit("hate_speech"), F.lit("toxic")))
              .when(s <= threshold, F.array(F.lit("clean"))))
    return (df.withColumn("labels", labels)
            .withColumn("confidence", F.when(F.col("labels").isNotNull(), F.lit(confidence))))
