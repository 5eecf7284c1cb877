"""Words and rolling word windows of texts, as Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words: digits, a-z and every character beyond ASCII.  Null has no words."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def text_key(text: Column) -> Column:
    """A short stand-in for a text: copies share it, also when they share or lack an id."""
    return F.md5(F.coalesce(text, F.lit("")))


def word_places(texts: DataFrame, span: int, words: str = "words") -> DataFrame:
    """One row per place of ``texts`` at which ``span`` words begin: ``at``, from 0.  (A text with
    fewer words gives one row without ``at``.)

    ``words`` must be a column, not an expression, or it would be computed for every place."""
    places = F.when(F.size(words) >= span, F.sequence(F.lit(0), F.size(words) - span))
    # An outer explode, since an inner one adds a filter that computes the words once more.
    return texts.select("*", F.explode_outer(places).alias("at"))


def window_hash(shape: Sequence[int], words: str = "words", mask: int = 0) -> Column:
    """A hash of the words that ``shape`` picks out, counted from ``at``, and of the mask's number.
    It runs in generated code: the array is read in place and only the hash is new."""
    return F.xxhash64(F.lit(mask), *[F.get(F.col(words), F.col("at") + i) for i in shape])
