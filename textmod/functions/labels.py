"""Label vocabularies and their encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight-category moderation taxonomy, in labelling-form order.
TAXONOMY = ["toxic", "hate_speech", "harassment", "misinformation", "spam", "self_harm",
            "sexual_content", "clean"]
# The harmful categories: every taxonomy entry except clean.
HARMFUL = TAXONOMY[:-1]
# Post vote classes, in code order: hatespeech=0, normal=1, offensive=2.
CLASS_NAMES = ["hatespeech", "normal", "offensive"]
# The six binary flags of a labelled comment.
COMMENT_FLAGS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _names(names: list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def encode_class(name: Column | str, names: list[str] = CLASS_NAMES) -> Column:
    """Class name to its position in ``names``; null stays null; an unknown name raises."""
    c = _col(name)
    pos = F.array_position(_names(names), c)
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(pos > 0, (pos - 1).cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("unknown class name: "), c)).cast("int")))


def is_known_class(name: Column | str, names: list[str] = CLASS_NAMES) -> Column:
    c = _col(name)
    return c.isNull() | c.isin(*names)


def decode_class(code: Column | str, names: list[str] = CLASS_NAMES) -> Column:
    """Class code to its name; null or out of range gives null."""
    c = _col(code)
    return F.when((c >= 0) & (c < len(names)), F.get(_names(names), c.cast("int")))


def labels_to_string(labels: Column | str) -> Column:
    """Label set as a sorted comma-separated string, e.g. ``hate_speech,toxic``."""
    return F.array_join(F.array_sort(_col(labels)), ",")


def labels_from_string(text: Column | str) -> Column:
    """Inverse of ``labels_to_string``; the empty string gives the empty set."""
    return F.array_remove(F.split(_col(text), ","), "")


def labels_to_flags(labels: Column | str, taxonomy: list[str] = TAXONOMY) -> Column:
    """One 0/1 value per taxonomy entry, in taxonomy order; unknown names are ignored."""
    c = _col(labels)
    return F.transform(
        _names(taxonomy),
        lambda t: F.coalesce(F.exists(c, lambda l: l == t), F.lit(False)).cast("int"),
    )


def flags_to_labels(flags: Column | str, taxonomy: list[str] = TAXONOMY) -> Column:
    """Inverse of ``labels_to_flags``: the taxonomy names whose flag is 1, in taxonomy order."""
    c = _col(flags)
    return F.filter(_names(taxonomy), lambda t, i: F.get(c, i) == 1)


def response_json(verdict: Column | str, labels: Column | str) -> Column:
    """The API response ``{"verdict": ..., "labels": {name: score}}``; entries sorted by name,
    ``{}`` when there are no labels."""
    m = _col(labels)
    empty = F.create_map().cast("map<string,double>")
    sorted_map = F.map_from_entries(F.array_sort(F.map_entries(m)))
    return F.to_json(F.struct(_col(verdict).alias("verdict"),
                              F.coalesce(sorted_map, empty).alias("labels")))
