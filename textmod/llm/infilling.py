"""Fill-in-the-middle examples: a text's middle part moves to its end, so that a language model learns to
fill gaps.

A text is cut into units, runs of letters or single other characters, at two random places.  Whole batches
go through ``pyarrow.compute``: units become lists, the lists are flattened with the position of their text,
each unit's number says to which part it belongs, and the units of each part are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
SEED = 1
#: Texts are cut together up to this many bytes; a longer text goes alone.
BATCH_BYTES = 4 << 20

#: A run of ASCII letters or one other character, as UTF-8 bytes.
_UNIT = rb"([A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC0-\xFF][\x80-\xBF]*)"
_GAP = b"\xff"  # never part of UTF-8
_RESULT = "units long, form string, prefix_chars long, middle_chars long, output string"


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four random numbers below 2^32 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long").alias(f"draw_{at}") for at in (1, 9, 17, 25)]


def _remainder(number: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))


def _small_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts (the last column) have up to BATCH_BYTES together."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64) // BATCH_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if b > a)


def _parts(texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """The number of units of each text, and its prefix, middle and suffix."""
    marked = pc.replace_substring_regex(texts, pattern=_UNIT, replacement=b"\\1" + _GAP)
    units = pc.split_pattern(marked, pattern=_GAP)  # with an empty piece after the last unit
    pieces = pc.cast(pc.list_value_length(units), pa.int64())
    cuts = [_remainder(draw, pieces) for draw in (first_draw, second_draw)]
    prefix_end, middle_end = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    owner = pc.list_parent_indices(units)
    before = pc.subtract(pc.cumulative_sum(pieces), pieces)
    number = pc.subtract(pa.array(np.arange(len(owner))), pc.take(before, owner))
    in_prefix = pc.less(number, pc.take(prefix_end, owner))
    in_suffix = pc.greater_equal(number, pc.take(middle_end, owner))
    in_middle = pc.invert(pc.or_(in_prefix, in_suffix))

    def joined(belongs: pa.Array, sizes: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], pc.cumulative_sum(sizes).to_numpy()])
        kept = pc.filter(pc.list_flatten(units), belongs)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), kept), pa.scalar(b"", kept.type))

    return pc.subtract(pieces, 1), [joined(in_prefix, prefix_end), joined(in_middle, pc.subtract(middle_end, prefix_end)),
                                    joined(in_suffix, pc.subtract(pieces, middle_end))]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", marked_percent: int = MARKED_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, units, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``form`` tells how ``output`` is built: ``psm`` is prefix, suffix, middle, each after its mark; ``spm``,
    for ``suffix_first_percent`` of these, has the suffix first; ``plain`` is the text as it was.  That
    goes for all but ``marked_percent`` of the texts, for empty ones (null counts as empty) and for
    texts that hold one of the marks themselves, so that ``original_text`` can always undo the change.

    The cuts depend on the id and ``seed`` alone, so rows that repeat give equal results; a null id counts as an
    empty one.  Other columns are ignored, and an empty table gives an empty result."""
    marks = {name: pa.scalar(mark.encode(), pa.large_binary()) for name, mark in
             [("P", PREFIX), ("S", SUFFIX), ("M", MIDDLE), ("", "")]}

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (small for whole in batches for small in _small_batches(whole)):
            owner, *draws, texts = batch.columns
            texts = pc.fill_null(pc.cast(texts, pa.large_binary()), b"")
            units, (prefix, middle, suffix) = _parts(texts, draws[0], draws[1])
            plain = pc.or_(pc.equal(units, 0), pc.greater_equal(_remainder(draws[2], 100), marked_percent))
            for mark in (PREFIX, SUFFIX, MIDDLE):
                plain = pc.or_(plain, pc.match_substring(texts, pattern=mark))
            suffix_first = pc.less(_remainder(draws[3], 100), suffix_first_percent)
            choice = pc.make_struct(plain, suffix_first, field_names=["plain", "spm"])
            output = pc.case_when(choice, texts,
                                  pc.binary_join_element_wise(marks["S"], suffix, marks["P"], prefix, marks["M"], middle, marks[""]),
                                  pc.binary_join_element_wise(marks["P"], prefix, marks["S"], suffix, marks["M"], middle, marks[""]))
            chars = [pc.if_else(plain, None, pc.cast(pc.utf8_length(pc.cast(part, pa.large_string())), pa.int64()))
                     for part in (prefix, middle)]
            yield pa.RecordBatch.from_arrays(
                [owner, units, pc.case_when(choice, "plain", "spm", "psm"), *chars, pc.cast(output, pa.string())],
                ["doc_id", "units", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), *_draws(F.col(doc_id), seed), F.col(text).alias("text"))
    return rows.mapInArrow(arrange, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_RESULT}")


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's arrangement, with digests of the example and of the text restored from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
