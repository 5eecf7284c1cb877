"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

A document's fingerprint has 64 bits; bit *b* is set if it is set in more than half of the hashes
of the document's word shingles.  Documents whose fingerprints differ in at most two bits are
linked, and linked documents form groups (connected components).

Pigeonring filtering: the 64 bits form a ring of three segments.  If two fingerprints differ in at
most two bits, some segment starts a chain that never exceeds its share of the budget: that
segment differs in no bit, it and the next one in at most one, all three in at most two.  The
second rule leaves one half of the next segment without a difference, so a pair must agree exactly
on a segment and on half of its successor.  That is an equality of about 32 bits, which Spark joins
on; the rest of the chain and then the full distance are checked on the joined pairs.

Copies are reduced to distinct fingerprints before anything is joined.  Where many different
fingerprints share a key, pairs are not formed: two fingerprints differ in at most two bits exactly
when some value is within one bit of both, so every member is listed under the values within one
bit of it, and those listed under one value are linked in a chain.  This is exact too, and its
size is linear in the members.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmod.operators.components import connected_components
from textmod.session import stored
from textmod.tables import read_table

SEED = 42
SEGMENTS = [(0, 22), (22, 43), (43, 64)]
#: Keys shared by more fingerprints than this are linked through common neighbours, not pairwise.
PAIRWISE_LIMIT = 64
_BLOCK = 1 << 16


def _mask(start: int, end: int) -> int:
    bits = ((1 << (end - start)) - 1) << start
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_of(text: str | None, words_per_shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint; zero for a text without words.  A text with fewer words
    than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _BLOCK):
        part = words[at:min(at + _BLOCK, n) + words_per_shingle - 1]
        shingles = zip(*(part[i:] for i in range(words_per_shingle))) if len(words) >= words_per_shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """The fingerprint as a signed long.  Words are what white space separates, with A-Z in lower
    case; shingles are hashed by XXH64 and counted as often as they occur.  Null counts as empty."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint_of(t, words_per_shingle) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return fingerprints(text)


def _keys() -> list[int]:
    """The bits on which a pair must agree: a segment and one half of the next one."""
    keys = []
    for i, (start, end) in enumerate(SEGMENTS):
        left, right = SEGMENTS[(i + 1) % len(SEGMENTS)]
        middle = (left + right) // 2
        keys += [_mask(start, end) | _mask(left, middle), _mask(start, end) | _mask(middle, right)]
    return keys


def _chain_holds(x: Column, key: Column) -> Column:
    """Whether the differing bits ``x`` keep within the budgets of the chain that ``key`` starts:
    none in its first segment (the join's own rule), one in the first two, two in all."""
    first_two = F.lit(None).cast("long")
    for i, (start, end) in enumerate(SEGMENTS):
        both = F.lit(_mask(start, end) | _mask(*SEGMENTS[(i + 1) % len(SEGMENTS)]))
        first_two = F.when(F.floor(key / 2) == i, x.bitwiseAND(both)).otherwise(first_two)
    return (F.bit_count(first_two) <= 1) & (F.bit_count(x) <= 2)


def similar_fingerprints(fingerprints: DataFrame, column: str = "fingerprint",
                         pairwise_limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints at distance one or two.

    Every such pair is connected by the links, though not always directly, and no link joins
    fingerprints further apart.  ``fingerprints`` must be distinct."""
    keys = [F.struct(F.lit(k).alias("key"), F.col(column).bitwiseAND(F.lit(bits)).alias("bits"))
            for k, bits in enumerate(_keys())]
    keyed = fingerprints.select(F.col(column).alias("f"), F.inline(F.array(*keys)))
    sizes = keyed.groupBy("key", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, ["key", "bits"]), "fingerprint-keys")

    few = shared.where(F.col("n") <= pairwise_limit)
    pairs = (few.select("key", "bits", F.col("f").alias("a"))
             .join(few.select("key", "bits", F.col("f").alias("b")), ["key", "bits"])
             .where((F.col("a") < F.col("b")) & _chain_holds(F.col("a").bitwiseXOR(F.col("b")), F.col("key")))
             .select("a", "b"))

    near = F.array(F.col("f"), *[F.col("f").bitwiseXOR(F.lit(_mask(b, b + 1))) for b in range(64)])
    by_value = Window.partitionBy("value").orderBy("f")  # at most 65 fingerprints lie within one bit of a value
    chained = (shared.where(F.col("n") > pairwise_limit).select("f").distinct()
               .select("f", F.explode(near).alias("value"))
               .select(F.lag("f").over(by_value).alias("a"), F.col("f").alias("b")).where("a is not null"))
    return pairs.union(chained).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among the documents that can be reached over
    links, the document itself included.  ``fingerprint`` has 16 lower-case hex digits.  Empty and
    null texts share the fingerprint zero and are linked like any other.  Repeated rows come back
    as often as they occur, a row without ``doc_id`` takes its group's ``component_id`` (null if no
    member has an id), and an empty table gives an empty result."""
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words_per_shingle).alias("f")),
                    "fingerprints")
    distinct = stored(prints.groupBy("f").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(distinct, "f")).withColumnRenamed("node", "f")
    members = distinct.join(groups, "f")
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(first, "component").select("f", "component_id")
    owners = stored(distinct.join(linked, "f", "left")
                    .select("f", F.coalesce("component_id", "first_id").alias("component_id")), "fingerprint-groups")
    return prints.join(owners, "f").select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat an id one stays.  Rows without an id stay, as nothing tells them apart."""
    groups = near_duplicates(docs, doc_id, text, words_per_shingle)
    ids = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"), F.min("component_id").alias("_first"))
    gone = stored(ids.where("doc_id is not null and doc_id != _first").select(F.col("doc_id").alias("_gone")), "duplicates")
    repeated = stored(ids.where("doc_id = _first and _rows > 1").select(F.col("doc_id").alias("_again")), "repeated-ids")
    kept = docs.join(gone, docs[doc_id] == gone["_gone"], "left_anti")
    once = kept.join(repeated, kept[doc_id] == repeated["_again"], "left_anti")
    return once.union(kept.join(repeated, kept[doc_id] == repeated["_again"], "left_semi").dropDuplicates([doc_id]))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the first document of its near-duplicate group."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
