"""Text expressions: words, letter tokens and the normal form used to compare texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, tab, newline, carriage return,
# form feed and vertical tab.
WORD_PATTERN = r"[^ \t\n\r\f\x0B]+"

# A token is a maximal run of Unicode letters.
LETTER_RUN_PATTERN = r"\p{L}+"

# Word-count bins for drift monitoring: label and inclusive upper bound (None is open-ended).
WORD_COUNT_BINS = [
    ("0", 0),
    ("1-2", 2),
    ("3-5", 5),
    ("6-10", 10),
    ("11-20", 20),
    ("21-50", 50),
    ("51+", None),
]
NULL_BIN = "null"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text: Column | str) -> Column:
    """Number of words in a text; null for a null text."""
    return F.regexp_count(_col(text), F.lit(WORD_PATTERN)).cast("bigint")


def word_count_bin(text: Column | str) -> Column:
    """The drift bin of a text's word count; a null text has a bin of its own."""
    n = word_count(text)
    expr = F.when(_col(text).isNull(), F.lit(NULL_BIN))
    for label, upper in WORD_COUNT_BINS:
        expr = expr.when(n <= upper, F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr


def letter_tokens(text: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters, in text order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LETTER_RUN_PATTERN), 0)


# Unicode NFC runs in the JVM through ICU4J, which Spark ships for its collations: the static
# ``Normalizer.compose(text, false)`` is canonical composition (NFC), called with ``reflect``.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfc(text: Column | str) -> Column:
    """Unicode NFC form, computed in the JVM.  Only texts with non-ASCII characters are
    normalised (ASCII text is already in NFC); null stays null."""
    c = _col(text)
    composed = F.reflect(F.lit(ICU_NORMALIZER), F.lit("compose"), c, F.lit(False))
    return F.when(c.rlike(r"[^\x00-\x7F]"), composed).otherwise(c)


def normalise_text(text: Column | str) -> Column:
    """Comparison form of a text: NFC, lower case, white-space runs collapsed, trimmed.
    Empty results become null, so they drop out of grouping by text; ``nullif`` computes the
    form once for the comparison and the result."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(nfc(text)), r"(?U)\s+", " ")), F.lit(""))
