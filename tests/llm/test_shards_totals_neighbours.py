"""Sharding, token totals and nearest neighbours on small made-up tables with odd rows."""

import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from textmod.llm import neighbours, sharding
from textmod.llm.token_counts import TokenTotals
from textmod.llm.tokens import encoder, vocabulary_path
from textmod.session import new_work_dir


def test_shards_have_equal_bytes(spark):
    rng = random.Random(1)
    rows = [(i, "é" * rng.randint(0, 60), rng.choice(["en", None]), rng.choice(["a", "b", None]), 1) for i in range(1500)]
    rows += [(i, "the same text", "en", "hot", 1) for i in range(2000, 2800)]
    rows += [(3000, None, None, None, 1), (0, *rows[0][1:]), (None, "no id", "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    found = sharding.kd_shards(docs, 7).collect()
    assert (sorted(((r.doc_id, r.size, r.text_crc32) for r in found), key=str)
            == sorted(((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows), key=str))
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(7))
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())
    sizes = [sum(r.size for r in part) for part in shards.values()]
    assert max(sizes) - min(sizes) < 0.03 * np.mean(sizes)
    assert sharding.kd_shards(docs.where("false"), 7).count() == 0


def test_token_totals_follow_changes(spark):
    def tokens(text):
        return len(encoder(vocabulary_path()).encode(text or "")) // 4

    first = [("a", "en", "one two three"), ("a", "en", None), (None, None, "four"), ("b", "de", "wort")]
    changes = [("a", "en", "one two three", -1), ("a", "en", "one two", 1), ("b", "de", "wort", -1), ("a", "fr", "mot", 1), ("a", "fr", "x", None)]
    schema = "source string, lang string, text string, sign int, tokens string"
    store = TokenTotals(spark, new_work_dir(spark, "totals-test"))
    assert store.totals().count() == 0
    inserts = spark.createDataFrame([(*r, 1, "") for r in first], schema)
    assert store.commit("day/1", inserts) and not store.commit("day/1", inserts)
    assert store.commit("day/2", spark.createDataFrame([(*r, "") for r in changes], schema))
    assert store.commit("empty", inserts.where("false"))
    expected = defaultdict(lambda: [0, 0])
    for s, g, t, sign in [(*r, 1) for r in first] + changes:
        expected[s, g][0] += sign or 0
        expected[s, g][1] += (sign or 0) * tokens(t)
    assert {(r.source, r.lang): [r.documents, r.tokens] for r in store.totals().collect()} == {k: v for k, v in expected.items() if any(v)}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(12, size=1200)] + 0.3 * rng.normal(size=(1200, 8))).astype(np.float32)
    vectors[300:700] = vectors[300]  # a common vector
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2100, [0.0] * 8, 1), (2200, [float("nan")] * 8, 1), (2300, [1.0, None] * 4, 1), (2400, [1.0], 1),
           (None, [1.0] * 8, 1), (2500, [float("inf")] * 8, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits, exact = 0, vectors.astype(float)
    assert sorted(found) == list(range(0, 1200, 20))
    for q, near in found.items():
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1200), distance)) if i != q][:10]
        assert len(near) == 10 and near == sorted(near, key=lambda x: (x[1], x[0]))
        assert np.allclose([s for _, s in near], distance[[i for i, _ in near]], atol=1e-12)
        hits += len(set(best) & {i for i, _ in near})
    assert hits >= 0.9 * 600
    assert neighbours.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert neighbours.nearest_neighbours(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_equally_near_vectors_come_by_id(spark):
    """Sixty vectors at the same distance from the query."""
    rows = [(0, [1.0] + [0.0] * 60)] + [(i, [1.0] + [float(i == j) for j in range(1, 61)]) for i in range(60, 0, -1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11)) and {r.score for r in found} == {1.0}
