"""Packing of tokenised documents into as few fixed-length sequences as possible, by minimum bin
slack.

Documents longer than a sequence are cut into full sequences and one shorter first piece.  Pieces
are then packed by length alone, so the packing is planned on the number of pieces of each length:
at most as many numbers as a sequence has tokens, however large the corpus.  For one bin after
another, subset-sum dynamic programming over a bitset finds the fullest combination of the lengths
that are left, with the longest one in it, and takes it out.  The same combination is taken as often as the
counts allow, so each step uses up a length and the plan has few steps.

Spark then numbers the pieces of each length and looks up each piece's place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.tokens import encoder, vocabulary_path
from textmod.operators.ranking import rank_within
from textmod.session import stored
from textmod.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def token_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT, vocabulary: str | None = None) -> DataFrame:
    """Tokenises each document, ends it with ``end_id`` and cuts it into pieces of at most
    ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.  Only the first piece of a
    long document may be shorter than ``capacity``."""
    path, end = vocabulary_path(vocabulary), end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for owner, content in zip(batch.column(0), batch.column(1)):
                ids = encoder(path).encode(content.as_py() or "") + end
                total = len(ids) // 4
                length, start, piece = (total - 1) % capacity + 1, 0, 0
                while start < total:
                    rows.append((owner.as_py(), piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    start, piece, length = start + length, piece + 1, capacity
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64()])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, longer lengths first among equals.

    Bit *s* of a bitset says whether some combination sums to *s*; one bitset is kept per step,
    which tells on the way back which pieces made up the best sum."""
    sums, steps = [1], []
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0:  # 1, 2, 4, ... pieces at once make up every number of them
            take = min(take, left)
            sums.append((sums[-1] | sums[-1] << take * length) & (1 << room + 1) - 1)
            steps.append((length, take))
            left, take = left - take, take * 2
        if sums[-1] >> room:
            break
    best, chosen = sums[-1].bit_length() - 1, {}
    for (length, take), before in zip(reversed(steps), reversed(sums[:-1])):
        if not before >> best & 1:
            best -= take * length
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: rows ``length, first, last, sequence,
    each, offset``.  Pieces number ``first`` to ``last`` (exclusive) of that length lie, ``each`` to
    a sequence, in the sequences from ``sequence`` on, and start at ``offset`` there."""
    left, used, sequence, plan = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        chosen = fullest_combination(others, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], used[length] + times * each, sequence, each, offset))
            offset += each * length
            used[length] += times * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0, without gaps) and ``offset``, the token at which the
    piece starts in that sequence.  ``pieces`` needs ``doc_id, piece, length``, with lengths from 1
    to ``capacity``.  An empty table gives an empty result."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "_length long, _first long, _last long, _sequence long, _each long, _offset long")
    numbered = rank_within(pieces, ["length"], [F.col("doc_id"), F.col("piece")], "_number", base=0)
    at = F.col("_number") - F.col("_first")
    # A few rows per length, so the plan's size is bounded by the capacity.
    return (numbered.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                          & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_last")))
            .select(*pieces.columns, (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + at % F.col("_each") * F.col("length")).alias("offset")))


def pack_table(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Every document of ``docs`` in pieces, each with its place in a sequence of ``capacity`` tokens.

    Null and empty texts are documents of one token, the end mark.  Repeated rows and rows without
    ``doc_id`` are packed like any other; an empty table gives an empty result."""
    return pack(stored(token_pieces(docs, capacity=capacity, vocabulary=vocabulary), "token-pieces"), capacity)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_table(read_table(spark, data_dir, "documents"))
