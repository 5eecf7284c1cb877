"""The sketch jobs against brute force over the same tables: exact group sets and counts, and
estimates within the stated error."""

import bisect
import math
import os

import duckdb
import pytest

from textmod.operators import sketches
from textmod.plans import abuse


def _con(d):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("requests", "model_scores"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_quantiles_within_one_percent_rank(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    exact = {}
    rows = _con(d).execute("""
        WITH m AS (SELECT DISTINCT ON (request_id, model_version) * FROM model_scores),
        e AS (SELECT model_version, CAST(scored_at AS DATE) AS day, unnest(map_keys(scores)) AS label,
                     unnest(map_values(scores)) AS score FROM m)
        SELECT model_version, CAST(day AS VARCHAR), label, list_sort(list(score)) FROM e
        WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2, 3""").fetchall()
    for v, day, label, scores in rows:
        exact[(v, day, label)] = scores
    got = {(r.model_version, r.day.isoformat(), r.label): r for r in abuse.approx_score_quantiles(spark, d).collect()}
    assert exact and set(got) == set(exact)
    for key, scores in exact.items():
        r, n = got[key], len(scores)
        assert r.n == n
        for p, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(1, math.ceil(p * n))
            lo, hi = bisect.bisect_left(scores, value) + 1, bisect.bisect_right(scores, value)
            assert lo <= hi, f"{key} p{p}: {value} is not a value of the group"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, f"{key} p{p}: ranks {lo}-{hi}, wanted {target}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_users_error(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    exact = {(c, day): n for c, day, n in _con(d).execute(
        "SELECT client_id, CAST(CAST(event_ts AS DATE) AS VARCHAR), count(DISTINCT user_id) FROM requests "
        "GROUP BY 1, 2").fetchall()}
    got = {(r.client_id, r.day.isoformat()): r.users for r in abuse.approx_distinct_users(spark, d).collect()}
    assert exact and set(got) == set(exact)
    small = [k for k, n in exact.items() if n < 100]
    assert all(got[k] == exact[k] for k in small)
    close = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)


def test_small_groups_are_counted_exactly(spark):
    values = spark.range(99 * 20_000).selectExpr("id div 99 as key", "id * 7919 as value")
    assert [r[0] for r in sketches.approx_distinct(values, ["key"], "value").select("users").distinct().collect()] == [99]
