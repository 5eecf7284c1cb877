"""Shards of near-equal size that keep similar documents together, by k-d tree partitioning.

All documents start in one cell of a space of metadata: length, language, source and id.  A cell
that is to become several shards is split across the dimension in which its documents are spread
widest, at the weighted median: the value that parts its bytes in proportion to the shards on either
side.  The tree is complete when every cell holds the bytes of one shard.

The median is found by counting.  Each pass adds up the bytes of every cell in up to 1024 slices of
the current range, and the slice that holds the median becomes the next range, until it is a single value or
has few bytes.  Documents that agree on the value are parted by a hash of their id, so copies and hot
sources don't unbalance a split.  Only these sums, a fixed number per shard, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators.ranking import rank_within
from textmod.session import stored
from textmod.tables import read_table

SHARDS = 24
SLICES = 1024
#: A coordinate is a whole number below 2 ** 40: 20 bits of the metadata value, 20 of the id's hash.
BITS = 40
DIMENSIONS = ["length", "language", "source", "identity"]
#: A median is settled once its slice has less than this share of a shard's bytes.
TOLERANCE = 0.0005


@dataclass
class Cell:
    """``shards`` numbers from ``first`` on; ``low`` to ``high`` is the range that holds the median."""

    first: int
    shards: int
    dimension: int = 0
    low: int = 0
    high: int = 1 << BITS
    before: int = 0


def _coordinates(text_bytes: Column, lang: Column, source: Column, doc_id: Column) -> list[Column]:
    """One whole number per dimension; the id's hash in the lower bits tells equal values apart."""
    tie = F.pmod(F.xxhash64(doc_id, text_bytes), F.lit(1 << 20))

    def placed(value: Column) -> Column:
        return value.cast("long") * (1 << 20) + tie

    named = [placed(F.pmod(F.xxhash64(F.coalesce(c.cast("string"), F.lit(""))), F.lit(1 << 20))) for c in (lang, source)]
    length = F.least(F.floor(F.log2(text_bytes + F.lit(1.0)) * 16_384), F.lit((1 << 20) - 1))
    return [placed(length), *named, placed(F.pmod(F.xxhash64(doc_id, F.lit("identity")), F.lit(1 << 20)))]


def _by_cell(cells: list[Cell], value) -> Column:
    """``value(cell)`` for the row's cell: a chain over at most as many cells as shards."""
    return F.element_at(F.create_map(*[x for c in cells for x in (F.lit(c.first), value(c))]), F.col("cell"))


def _split(rows: DataFrame, cells: list[Cell]) -> list[Cell]:
    """Sets each cell's dimension and the coordinate ``low`` below which its first half lies."""
    spread = [F.stddev_pop(F.col("place")[d] / F.lit(float(1 << BITS))).alias(str(d)) for d in range(len(DIMENSIONS))]
    widths = {r["cell"]: r for r in rows.groupBy("cell").agg(F.sum("size").alias("bytes"), *spread).collect()}
    cells = [c for c in cells if c.first in widths]
    for c in cells:
        c.dimension = max(range(len(DIMENSIONS)), key=lambda d: widths[c.first][str(d)] or 0)
    open_cells = list(cells)
    while open_cells:
        place = F.element_at("place", _by_cell(open_cells, lambda c: F.lit(c.dimension + 1)))
        low = _by_cell(open_cells, lambda c: F.lit(c.low).cast("long"))
        width = _by_cell(open_cells, lambda c: F.lit(max(1, (c.high - c.low) // SLICES)).cast("long"))
        high = _by_cell(open_cells, lambda c: F.lit(c.high).cast("long"))
        sums = (rows.where(F.col("cell").isin([c.first for c in open_cells]))
                .select("cell", "size", place.alias("at"), low.alias("low"), high.alias("high"), width.alias("width"))
                .where("at >= low and at < high").groupBy("cell", F.expr("(at - low) div width").alias("slice"))
                .agg(F.sum("size").alias("bytes")).collect())
        unsettled = []
        for c in open_cells:
            total = widths[c.first]["bytes"]
            goal, step = total * (c.shards // 2) / c.shards, max(1, (c.high - c.low) // SLICES)
            for r in sorted((r for r in sums if r["cell"] == c.first), key=lambda r: r["slice"]):
                if c.before + r["bytes"] >= goal:
                    c.low, c.high = c.low + r["slice"] * step, min(c.high, c.low + (r["slice"] + 1) * step)
                    if step > 1 and r["bytes"] > TOLERANCE * total / c.shards:
                        unsettled.append(c)
                    elif goal - c.before > r["bytes"] / 2:
                        c.low = c.high
                    break
                c.before += r["bytes"]
        open_cells = unsettled
    return cells


def kd_shards(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
              source: str = "source") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row: its bytes (those of the UTF-8 text and
    eight more), its shard from 0 to ``shards - 1``, and its place there, from 0 without gaps.

    Null texts have no bytes of their own; null languages and sources form a group like any other.
    Repeated rows share a shard, in slots of their own.  An empty table gives an empty result."""
    utf8 = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long")
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), (utf8 + 8).alias("size"),
                              F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
                              F.array(*_coordinates(utf8, F.col(lang), F.col(source), F.col(doc_id))).alias("place")),
                  "shard-metadata").withColumn("cell", F.lit(0))
    cells = [Cell(0, shards)]
    while cells := [c for c in cells if c.shards > 1]:
        cells = _split(rows, cells)
        if not cells:
            break
        place = F.element_at("place", _by_cell(cells, lambda c: F.lit(c.dimension + 1)))
        upper = place >= _by_cell(cells, lambda c: F.lit(c.low).cast("long"))
        moved = F.when(upper, _by_cell(cells, lambda c: F.lit(c.first + c.shards // 2))).otherwise(F.col("cell"))
        rows = stored(rows.withColumn("cell", F.coalesce(moved, F.col("cell"))), "shard-cells")
        cells = [half for c in cells for half in (Cell(c.first, c.shards // 2), Cell(c.first + c.shards // 2, c.shards - c.shards // 2))]
    placed = rows.select("doc_id", "size", "text_crc32", F.col("cell").alias("shard"))
    return rank_within(placed, ["shard"], [F.col("doc_id"), F.col("text_crc32")], "slot", base=0)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes.  Shards aren't kept when their number grows, so
    ``grown_shard`` is null."""
    return kd_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
