"""Near-duplicate texts by MinHash locality-sensitive hashing on word three-gram sets.

Plan:
1. distinct texts with a 64-bit id each, written once to the shared work folder (the id is stored
   with the text, so every later read sees the same one);
2. ``bands * rows`` seeded min-hashes of a text's shingle hashes, computed inside the row, and from
   them one row (id, signature) per band;
3. the only shuffle of these rows, the largest ones of the job, finds the signatures that several texts share;
   all others are dropped there;
4. id pairs proposed by shared signatures, as two longs, so no text is shuffled while candidates are formed;
5. only then are the two texts and shingle sets joined back, the exact Jaccard index computed
   and filtered, so every reported pair is truly similar.

With ``bands=30, rows=6`` a pair at Jaccard 0.8 is missed with probability
``(1 - 0.8^6)^30`` (about 1e-4), while a pair at 0.5 is proposed with probability about 0.38
and one at 0.3 with about 0.02; proposed pairs below the threshold are removed by the exact
check.  (Twenty bands of seven miss almost 1% of the pairs at the threshold.)  Pairs within a
band bucket are mostly the output itself: texts in one bucket share six min-hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmod.operators.components import connected_components
from textmod.session import stored


def word_shingles(words: Column, n: int = 3) -> Column:
    """Distinct sequences of ``n`` consecutive words, from a column of word arrays.  Pass a
    materialised column: the lambda reads it once per position, so an expression here would
    be re-evaluated for every shingle.  For the same reason, filter on the word count rather
    than on the result, since a pushed-down filter inlines the expression again."""
    starts = F.sequence(F.lit(0), F.size(words) - n)
    return F.when(F.size(words) >= n, F.array_distinct(
        F.transform(starts, lambda i: F.array_join(F.slice(words, i + 1, n), " "))))


def _with_ids(texts: DataFrame, text: str, n: int) -> DataFrame:
    """The distinct texts ``t`` of at least ``n`` words with an ``id``."""
    docs = (texts.select(F.col(text).alias("t")).where(F.col("t").isNotNull()).distinct()
            .where(F.size(F.split(F.col("t"), " ")) >= n))
    return stored(docs.withColumn("id", F.monotonically_increasing_id()), "texts")


def _with_shingles(docs: DataFrame, n: int) -> DataFrame:
    return docs.withColumn("_w", F.split(F.col("t"), " ")).withColumn("sh", word_shingles(F.col("_w"), n)).drop("_w")


def _mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _signatures(docs: DataFrame, bands: int, rows: int, n: int) -> DataFrame:
    """One row ``id, sig`` per text and band; signatures of different bands differ."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = _mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows)
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes = batch.column("h").flatten().to_numpy().view(np.uint64)
            sizes = pc.list_value_length(batch.column("h")).to_numpy()
            starts = np.cumsum(sizes) - sizes
            for band in range(bands):
                sig = np.full(len(starts), band, dtype=np.uint64)
                for seed in seeds[band]:
                    sig = _mix(sig ^ np.minimum.reduceat(_mix(hashes ^ seed), starts))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sig.view(np.int64))], ["id", "sig"])

    hashed = _with_shingles(docs, n).select("id", F.transform("sh", lambda s: F.xxhash64(s)).alias("h"))
    return hashed.mapInArrow(sign, "id long, sig long")


def _shared_signatures(signatures: DataFrame) -> DataFrame:
    """The rows whose signature several texts have, with the number of these ``texts`` and their ``first`` and ``last`` id."""
    same = Window.partitionBy("sig")
    return signatures.select("id", "sig", F.min("id").over(same).alias("first"), F.max("id").over(same).alias("last"),
                             F.count(F.lit(1)).over(same).alias("texts")).where("first != last")


def _sharing_texts(texts: DataFrame, text: str, bands: int, rows: int, n: int) -> tuple[DataFrame, DataFrame]:
    """The texts that share a signature with another, as ``id, t`` and their shingles ``sh``, and the signatures they share."""
    docs = _with_ids(texts, text, n)
    shared = stored(_shared_signatures(_signatures(docs, bands, rows, n)), "shared-signatures")
    return stored(_with_shingles(docs.join(shared.select("id").distinct(), "id"), n), "sharing-texts"), shared


def _similar(cand: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The candidates ``id_a, id_b`` whose shingle sets reach the threshold, with both texts."""
    sa = docs.select(F.col("id").alias("id_a"), F.col("t").alias("ta"), F.col("sh").alias("sa"))
    sb = docs.select(F.col("id").alias("id_b"), F.col("t").alias("tb"), F.col("sh").alias("sb"))
    scored = (cand.join(sa, "id_a").join(sb, "id_b")
              .withColumn("jaccard", F.size(F.array_intersect("sa", "sb"))
                          / F.size(F.array_union("sa", "sb"))))
    return scored.where(F.col("jaccard") >= threshold)


def near_duplicate_pairs(texts: DataFrame, text: str = "text", threshold: float = 0.8,
                         bands: int = 30, rows: int = 6, n: int = 3) -> DataFrame:
    """Pairs ``text_a < text_b`` of distinct texts whose shingle sets have Jaccard index at least
    ``threshold``, with that index.  ``texts`` should hold distinct, normalised texts."""
    docs, shared = _sharing_texts(texts, text, bands, rows, n)
    left = shared.select(F.col("id").alias("id_a"), "sig")
    right = shared.select(F.col("id").alias("id_b"), "sig")
    cand = (left.join(right, "sig", "inner").where(F.col("id_a") < F.col("id_b"))
            .select("id_a", "id_b").distinct())
    return (_similar(cand, docs, threshold)
            .select(F.least("ta", "tb").alias("text_a"), F.greatest("ta", "tb").alias("text_b"), "jaccard"))


def _pairs_left(shared: DataFrame, docs: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``id_a, id_b`` that may be similar and share a signature, but not yet a group.

    In a signature's largest group all are linked already, so one text of each pair is outside of it.
    Two similar texts also share one of their rarest shingles: with ``o`` shingles in common, the first
    ``size - o + 1`` of each in any fixed order meet.  So a family of texts with a common frame is
    split by what differs in them, and no similar pair is lost."""
    # Of up to three texts, two of which are representatives, all pairs have been compared.
    placed = (shared.where("texts > 3").join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("id", "sig", F.coalesce("component", "id").alias("c")))
    mixed = (placed.groupBy("sig", "c").agg(F.count(F.lit(1)).alias("k"))
             .groupBy("sig").agg(F.count(F.lit(1)).alias("groups"), F.max_by("c", "k").alias("main"))
             .where("groups > 1").select("sig", "main"))
    members = placed.join(mixed, "sig").groupBy("id", "c").agg(F.max(F.col("c") != F.col("main")).alias("outside"))
    shingles = stored(docs.join(members, "id").select("id", "c", "outside", F.size("sh").alias("n"), F.explode("sh").alias("s"))
                      .withColumn("s", F.xxhash64("s")), "shingles")

    def first(least_common: float) -> Column:
        return F.col("n") - F.ceil(F.col("n") * F.lit(least_common) - 1e-9) + 1

    rarest = (shingles.join(shingles.groupBy("s").agg(F.count(F.lit(1)).alias("k")), "s").groupBy("id", "c", "outside", "n")
              .agg(F.sort_array(F.collect_list(F.struct("k", "s"))).alias("by_k"))
              .select("id", "c", "outside", "n", F.posexplode(F.slice("by_k", F.lit(1), first(threshold).cast("int"))).alias("at", "s"))
              .withColumn("s", F.col("s.s")))
    # The smaller set of a pair has more in common with the other, for its size, than the larger one.
    small = rarest.where(F.col("at") < first(2 * threshold / (1 + threshold))).alias("a")
    return (small.join(rarest.alias("b"), "s")
            .where("a.c != b.c AND (a.outside OR b.outside) AND a.n <= b.n").where(F.col("a.n") >= F.col("b.n") * threshold - 1e-9)
            .select(F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b")).distinct())


def near_duplicate_clusters(texts: DataFrame, text: str = "text", threshold: float = 0.8,
                            bands: int = 30, rows: int = 6, n: int = 3) -> DataFrame:
    """``text, cluster_id`` for every distinct text that is linked to another: the clusters are the
    connected components of the links between similar texts.

    In each band a text is first compared with two representatives of its signature, not with all that
    share it, so a family of copies costs as many comparisons as it has members.  Where that leaves
    several groups under one signature, the pairs between them are compared too."""
    docs, shared = _sharing_texts(texts, text, bands, rows, n)
    cand = (shared.select("id", F.explode(F.array("first", "last")).alias("other"))
            .where("id != other").select(F.least("id", "other").alias("id_a"), F.greatest("id", "other").alias("id_b")).distinct())
    groups = connected_components(_similar(cand, docs, threshold).select("id_a", "id_b"), "id_a", "id_b")
    more = _similar(_pairs_left(shared, docs, groups, threshold), docs, threshold).select("id_a", "id_b")
    groups = connected_components(groups.toDF("id_a", "id_b").union(more), "id_a", "id_b")
    return groups.join(docs.select(F.col("id").alias("node"), "t"), "node").select(
        F.col("t").alias("text"), F.col("component").cast("string").alias("cluster_id"))
