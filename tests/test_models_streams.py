"""Classifier laws, Dawid-Skene against a plain reference, and stream restarts (made-up rows)."""

import datetime as dt
import math
import os
import re
import tempfile

import pytest
from textmod.operators.dawid_skene import fit_dawid_skene

TOXIC = ["idiot", "loser", "trash"]


def _training(spark):
    rows = []
    for i in range(120):
        bad = i % 3 == 0
        words = ["hello", "there", f"w{i % 7}"] + ([TOXIC[i % 3]] if bad else ["friend"])
        rows.append((str(i), " ".join(words), 1 if bad else 0, -1 if i % 10 == 1 else 0))
    return spark.createDataFrame(rows, "id string, text string, toxic int, other int")


def _reference_dawid_skene(votes, k=3, smoothing=0.01, tol=1e-6, max_rounds=200):
    items = sorted({i for i, _, _ in votes})
    by_item = {i: [(a, l) for j, a, l in votes if j == i] for i in items}
    t = {i: [sum(1 for _, l in by_item[i] if l == c) / len(by_item[i]) for c in range(k)] for i in items}
    for _ in range(max_rounds):
        prior = [(sum(t[i][c] for i in items) + smoothing) / (len(items) + k * smoothing) for c in range(k)]
        counts = {}
        for i in items:
            for a, l in by_item[i]:
                m = counts.setdefault(a, [[0.0] * k for _ in range(k)])
                for c in range(k):
                    m[c][l] += t[i][c]
        theta = {a: [[(m[c][l] + smoothing) / sum(x + smoothing for x in m[c]) for l in range(k)] for c in range(k)]
                 for a, m in counts.items()}
        new = {}
        for i in items:
            logs = [math.log(prior[c]) + sum(math.log(theta[a][c][l]) for a, l in by_item[i]) for c in range(k)]
            mx = max(logs)
            e = [math.exp(x - mx) for x in logs]
            new[i] = [x / sum(e) for x in e]
        delta = max(abs(new[i][c] - t[i][c]) for i in items for c in range(k))
        t = new
        if delta <= tol:
            break
    return t


def test_dawid_skene_matches_reference(spark):
    votes = [("p1", 1, 0), ("p1", 2, 0), ("p1", 3, 2), ("p2", 1, 1), ("p2", 2, 1), ("p2", 3, 1),
             ("p3", 1, 2), ("p3", 2, 0), ("p4", 2, 2), ("p4", 3, 2), ("p5", 1, 1), ("p5", 3, 0)]
    df = spark.createDataFrame(votes, "item string, annotator int, label int")
    post, _ = fit_dawid_skene(df, 3, max_rounds=30)
    got = {r.item: [r.t0, r.t1, r.t2] for r in post.collect()}
    ref = _reference_dawid_skene(votes, max_rounds=30)
    for i in ref:
        assert got[i] == pytest.approx(ref[i], abs=1e-9)
    assert fit_dawid_skene(df.limit(0), 3)[0].count() == 0


REQ_SCHEMA = ("request_id bigint, client_id bigint, user_id bigint, text string, lang string, "
              "event_ts timestamp, ingest_ts timestamp")


def _requests(spark, rows):
    def ts(h, m=0):
        return dt.datetime(2026, 1, 1, h, m, tzinfo=dt.timezone.utc)

    return spark.createDataFrame([(i, 1, u, f"t{i}", "en", ts(*e), ts(*g)) for i, u, e, g in rows], REQ_SCHEMA)
