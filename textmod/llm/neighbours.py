"""Approximate nearest neighbours through a hierarchical k-means tree, searched best bin first.

The tree is fitted on a bounded sample; every vector is then put into one of its leaves.  A query
visits leaves in the order in which a priority queue of branches, nearest centre first, reaches them.
How many leaves to visit is calibrated: for some queries the exact neighbours are found among all
vectors, and the number of visits widens until enough of them lie in the visited leaves.

Equal vectors are searched as one.  Vectors and queries meet by leaf, in blocks of bounded size, so a
crowded leaf is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmod.session import stored
from textmod.tables import read_table

NEIGHBOURS = 10
#: The tree is fitted on at most about this many different vectors.
SAMPLE = 20_000
BRANCHES = 8
LEAF_VECTORS = 100
CALIBRATION_QUERIES = 200
RECALL = 0.97
BLOCK = 20_000
QUERY_EVERY = 100


class KMeansTree:
    """``children[node]`` lists a node's children, none for a leaf; ``centres[node]`` is its centre."""

    def __init__(self, vectors: np.ndarray, leaf_vectors: int = LEAF_VECTORS, seed: int = 1):
        self.centres, self.children = [vectors.mean(axis=0)], [[]]
        rng, work = np.random.default_rng(seed), [(0, vectors)]
        while work:
            node, members = work.pop()
            if len(members) <= leaf_vectors:
                continue
            centres = members[rng.choice(len(members), BRANCHES, replace=False)]
            for _ in range(8):
                nearest = _squared_distances(members, centres).argmin(axis=1)
                centres = np.array([members[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c]
                                    for c in range(len(centres))])
            nearest = _squared_distances(members, centres).argmin(axis=1)
            parts = [c for c in range(len(centres)) if (nearest == c).any()]
            if len(parts) < 2:
                continue
            for c in parts:
                self.children[node].append(len(self.centres))
                work.append((len(self.centres), members[nearest == c]))
                self.centres.append(centres[c])
                self.children.append([])
        self.centres = np.array(self.centres)
        self.leaves = sum(not c for c in self.children)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by the nearest centre at every level."""
        leaf, work = np.zeros(len(vectors), dtype=np.int64), [(0, np.arange(len(vectors)))]
        while work:
            node, rows = work.pop()
            if not self.children[node]:
                leaf[rows] = node
                continue
            nearest = _squared_distances(vectors[rows], self.centres[self.children[node]]).argmin(axis=1)
            work += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node]) if (nearest == i).any()]
        return leaf

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best bin first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                distances = ((self.centres[self.children[node]] - query) ** 2).sum(axis=1)
                for item in zip(distances.tolist(), self.children[node]):
                    heapq.heappush(queue, item)
            else:
                found.append(node)
        return found


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1)


def _nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """``query, vector, score`` of the ``k`` nearest vectors of each query, by exact distance."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query": [], "vector": [], "score": []})
    q, v = (np.array(x["embedding"].tolist(), dtype=np.float64) for x in (queries, vectors))
    ids, most, near, scores = vectors["vector"].to_numpy(), min(k, len(v)) - 1, [], []
    # The quick form of the distances is a little off; all that may be as near as the k-th are measured exactly.
    margin = 1e-9 * ((q ** 2).sum(axis=1) + (v ** 2).sum(axis=1).max())
    for at in range(0, len(q), 256):
        rough = _squared_distances(q[at:at + 256], v)
        limits = np.partition(rough, most, axis=1)[:, most] + margin[at:at + 256]
        for row, within in zip(q[at:at + 256], rough <= limits[:, None]):
            chosen = np.flatnonzero(within)
            exact = np.sqrt(((v[chosen] - row) ** 2).sum(axis=1))
            order = np.lexsort((ids[chosen], exact))[:k]
            near.append(ids[chosen[order]])
            scores.append(exact[order])
    return pd.DataFrame({"query": np.repeat(queries["query"].to_numpy(), [len(n) for n in near]), "vector": np.concatenate(near),
                         "score": np.concatenate(scores)})


_FOUND = "query long, vector long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("score", "vector")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Rows with an id and a vector of the usual length that is finite throughout and not zero."""
    value = F.col(embedding)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = vectors.where(F.col(vec_id).isNotNull() & finite & F.exists(value, lambda x: x != 0)).select(
        F.col(vec_id).cast("long").alias("vec_id"), value.cast("array<double>").alias("embedding"))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def _sampled(table: DataFrame, rows: int, salt: str) -> pd.DataFrame:
    """About ``rows`` rows, chosen by a hash of ``vector``."""
    share = min(1.0, rows / max(1, table.count()))
    return table.where(F.pmod(F.xxhash64("vector", F.lit(salt)), F.lit(1 << 30)) < int(share * (1 << 30))).toPandas()


def _calibrated_visits(tree: KMeansTree, queries: pd.DataFrame, placed: DataFrame, k: int, recall: float) -> int:
    """The fewest leaves in which the queries' exact neighbours lie often enough."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaves = frame.set_index("vector")["leaf"]
            found = _nearest(queries, frame, k)
            yield found.assign(leaf=leaves.reindex(found["vector"]).to_numpy())

    exact = _best(placed.mapInPandas(search, _FOUND + ", leaf long"), k).toPandas()
    if exact.empty:
        return tree.leaves
    rank = {q: {leaf: n for n, leaf in enumerate(tree.visits(np.array(v), tree.leaves), 1)}
            for q, v in zip(queries["query"], queries["embedding"])}
    needed = np.sort([rank[q][leaf] for q, leaf in zip(exact["query"], exact["leaf"])])
    return int(needed[int(np.ceil(recall * len(needed))) - 1])


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS, recall: float = RECALL, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row that the condition ``is_query`` (on ``vec_id``)
    selects, its ``k`` nearest other rows by Euclidean distance, ties to the smaller id.

    Null and zero vectors, those with a null or non-finite component or another length than most, and
    rows without an id take no part.  Ids must not repeat with different vectors.  A row has fewer
    neighbours only if fewer exist; an empty table gives an empty result."""
    rows = stored(_usable(vectors, vec_id, embedding).distinct(), "vectors")
    # The k + 1 smallest ids of equal vectors are all that any query can return.
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    different = stored(rows.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
                       .groupBy("embedding").agg(F.min("vec_id").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("ids")),
                       "different-vectors")
    asked = stored(rows.where(is_query).join(different, "embedding")
                   .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "embedding"), "queries")
    queries = asked.select("query", "embedding").dropDuplicates(["query"])

    sample = _sampled(different.select("vector", "embedding"), SAMPLE, "tree")
    if sample.empty:
        sample = different.select("vector", "embedding").limit(1).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = KMeansTree(np.array(sample["embedding"].tolist()))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=tree.leaf_of(np.array(frame["embedding"].tolist())))

    placed = stored(different.select("vector", "embedding").mapInPandas(
        place, "vector long, embedding array<double>, leaf long"), "placed-vectors")
    trial = _sampled(queries.withColumnRenamed("query", "vector"), CALIBRATION_QUERIES, "trial").rename(columns={"vector": "query"})
    most = _calibrated_visits(tree, trial, placed, k + 1, recall)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(leaf=[tree.visits(np.array(v), most) for v in frame["embedding"]]).explode("leaf").astype({"leaf": "int64"})

    visiting = queries.mapInPandas(visit, "query long, embedding array<double>, leaf long")
    # Leaves are cut into blocks of vectors, and their visitors into blocks of queries.
    crowded = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))  # a row per leaf of the tree
    query_blocks = 1 + queries.count() * most // max(1, tree.leaves) // BLOCK
    left = (visiting.join(F.broadcast(crowded), "leaf")
            .select("leaf", "query", "embedding", F.pmod(F.xxhash64("query"), F.lit(query_blocks)).alias("part"),
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    right = (placed.join(F.broadcast(crowded), "leaf")
             .select("leaf", "vector", "embedding", F.pmod(F.xxhash64("vector"), "blocks").alias("block"),
                     F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)).cast("array<long>")).alias("part")))
    keys = ["leaf", "block", "part"]
    found = _best(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda q, v: _nearest(q, v, k + 1), _FOUND), k + 1)

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.join(different.select("vector", "ids"), "vector").join(asked.select("query_id", "query"), "query")
            .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
            .select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
