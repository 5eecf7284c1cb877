"""Near-duplicate request texts against an exact all-pairs computation over the same tables:
every reported pair is truly similar with its exact Jaccard index, and at least 90% of the
similar pairs are reported."""

import os
import random
from itertools import combinations
from urllib.parse import urlparse

import duckdb
import pytest

from textmod.operators import similarity
from textmod.plans import abuse
from textmod.session import checkpoint_root

EXACT_PAIRS_SQL = f"""
WITH t AS (SELECT DISTINCT {abuse._NORM} AS text FROM requests),
w AS (SELECT text, string_split(text, ' ') AS ws FROM t WHERE text IS NOT NULL),
s AS (SELECT DISTINCT text, array_to_string(ws[i:i + 2], ' ') AS sh
      FROM w, range(1, len(ws) - 1) r(i) WHERE len(ws) >= 3),
n AS (SELECT text, count(*) AS k FROM s GROUP BY text),
inter AS (SELECT a.text AS text_a, b.text AS text_b, count(*) AS i
          FROM s a JOIN s b ON a.sh = b.sh AND a.text < b.text GROUP BY 1, 2)
SELECT text_a, text_b, i / (na.k + nb.k - i) AS jaccard
FROM inter JOIN n na ON na.text = text_a JOIN n nb ON nb.text = text_b
WHERE i / (na.k + nb.k - i) >= 0.8"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicates_against_exact_pairs(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW requests AS SELECT * FROM read_parquet('{d}/requests.parquet')")
    exact = {(a, b): j for a, b, j in con.execute(EXACT_PAIRS_SQL).fetchall()}
    got = {(r.text_a, r.text_b): r.jaccard for r in abuse.near_duplicate_texts(spark, d).collect()}
    assert exact
    for pair, j in got.items():
        assert pair in exact and j == pytest.approx(exact[pair])
    assert len(got) >= 0.9 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_against_exact_pairs(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute(f"""CREATE VIEW requests AS SELECT request_id, text FROM read_parquet('{d}/requests.parquet')
                    UNION ALL SELECT request_id, text FROM read_parquet('{d}/chat_requests.parquet')""")
    pairs = [(a, b) for a, b, _ in con.execute(EXACT_PAIRS_SQL).fetchall()]
    sent = dict(con.execute(f"SELECT {abuse._NORM}, count(DISTINCT request_id) FROM requests GROUP BY 1").fetchall())
    owner = {t: t for pair in pairs for t in pair}

    def root(t):
        while owner[t] != t:
            t = owner[t]
        return t

    for a, b in pairs:
        owner[root(a)] = root(b)
    rows = abuse.near_duplicate_clusters(spark, d).collect()
    cluster = {r.norm_text: r.cluster_id for r in rows}
    assert len(cluster) == len(rows) and all(r.requests == sent[r.norm_text] for r in rows)
    members = {}
    for text, c in cluster.items():
        members.setdefault(c, set()).add(root(text))
    assert all(len(roots) == 1 for roots in members.values())
    assert sum(a in cluster and cluster[a] == cluster.get(b) for a, b in pairs) >= 0.9 * len(pairs)


def test_a_large_family_of_copies_stays_linear(spark):
    """Made-up texts that all differ in one word."""
    words = [f"w{i}" for i in range(60)]
    family = [(" ".join([*words[:30], f"x{i}", *words[31:]]),) for i in range(1000)]
    found = similarity.near_duplicate_clusters(spark.createDataFrame(family + [("quite another text",)], "text string")).collect()
    assert len(found) == 1000 and len({r.cluster_id for r in found}) == 1


@pytest.mark.parametrize("values", [40, 80])
def test_a_family_of_mostly_different_texts_keeps_its_similar_pairs(spark, values):
    """Made-up texts with one frame and four varying words: those with two of them in common are similar."""
    rng = random.Random(values)
    family = sorted({tuple(rng.randrange(values) for _ in range(4)) for _ in range(2000)})

    def text(member):
        words = [f"w{i}" for i in range(62)]
        for slot, value in enumerate(member):
            words[10 + 12 * slot] = f"x{slot}_{value}"
        return " ".join(words)

    pairs = [(a, b) for a, b in combinations(family, 2) if sum(x == y for x, y in zip(a, b)) >= 2]
    found = similarity.near_duplicate_clusters(spark.createDataFrame([(text(m),) for m in family], "text string")).collect()
    cluster = {r.text: r.cluster_id for r in found}
    share = sum(text(a) in cluster and cluster[text(a)] == cluster.get(text(b)) for a, b in pairs) / len(pairs)
    assert share >= 0.99, share


def test_unrelated_texts_leave_little_behind(spark):
    """Made-up texts without near copies: what is written for them stays close to their own size."""
    rng = random.Random(9)
    texts = [(" ".join(f"{rng.randrange(16 ** 6):06x}" for _ in range(20)),) for _ in range(4000)]
    folder = urlparse(checkpoint_root(spark)).path

    def size():
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    before = size()
    assert similarity.near_duplicate_clusters(spark.createDataFrame(texts, "text string"), "text").count() == 0
    assert size() - before < 2 * sum(len(t) for t, in texts)
