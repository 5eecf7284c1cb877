"""Operators on small hand-made inputs with hand-worked results (all rows are made up)."""

import itertools
import json
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from textmod.functions.labels import flags_to_labels, labels_to_flags, response_json
from textmod.operators import annotations as ann
from textmod.operators import curate, experiments, scoring, similarity, sketches
from textmod.operators import requests as rq
from textmod.operators.profile import profile_texts
from textmod.operators.ranking import rank_within


def test_bin_and_balanced_sample(spark):
    scored = spark.createDataFrame([(i, f"t{i}", s) for i, s in enumerate([0.9, 0.8, 0.5, 0.2, 0.1, None])],
                                   "id bigint, text string, score double")
    binned = curate.bin_by_score(scored, "score", 0.3, 0.7)
    assert binned.count() == 4
    labelled = spark.createDataFrame([(i, f"x{i}", lab) for i, lab in enumerate([1, 1, 1, 0])],
                                     "id bigint, text string, label int")
    a = curate.balanced_sample(labelled, ["label"], "id", n=2)
    b = curate.balanced_sample(binned, ["source_label"], "id", n=2)
    assert a.count() == 3 and b.count() == 4
    again = curate.balanced_sample(labelled.repartition(3), ["label"], "id", n=2)
    assert sorted(a.collect()) == sorted(again.collect())


CLEANING = [(1, "go back under your bridge", 0.93), (2, "the bus was late again", 0.04), (3, "nobody wants your kind here", 0.81),
            (4, "the bus was late again", 0.04), (5, "The bus was late again", 0.04), (6, "lol", 0.02), (7, "lol", 0.02),
            (8, "right on the line", 0.5), (9, "the scorer failed here", float("nan"))]


def test_cleaning_report_and_label_counts(spark):
    df = spark.createDataFrame(CLEANING, "id bigint, text string, hate_score double").withColumn("source", F.lit("s"))
    labelled = scoring.threshold_labels(df)
    r = curate.cleaning_report(labelled).first()
    assert (r.input, r.duplicates, r.short, r.kept) == (9, 2, 1, 6)
    cleaned = curate.drop_short_texts(curate.dedup_texts(labelled))
    counts = {x.label: x.n for x in curate.label_counts(cleaned).collect()}
    assert counts == {"clean": 3, "hate_speech": 2, "toxic": 2}
    assert {x.confidence for x in labelled.where("labels is not null").collect()} == {2}
    once = curate.clean_labelled(labelled)
    twice = curate.clean_labelled(once.withColumn("labels", F.split("labels", ",")))
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))


def test_word_list_scorer():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    s = scoring.word_list_scorer(["idiot", "loser"])
    df = spark.createDataFrame([("You IDIOT, idiot loser!",), ("fine",), (None,)], "t string")
    got = [r[0] for r in df.select(s(F.col("t"))).collect()]
    assert got == [pytest.approx(3 / 3.5), 0.0, None]


ANNOTATIONS = [(1, ["toxic", "hate_speech"], 3, []), (2, ["rude"], 2, ["unknown_label"]),
               (3, ["spam"], 4, ["bad_confidence"]), (4, ["spam", "clean"], 1, ["clean_with_harm"]),
               (5, [], 1, ["no_label"]), (6, ["Toxic"], None, ["unknown_label", "bad_confidence"])]


def test_validate_annotations_and_flags(spark):
    df = spark.createDataFrame([(i, 100, "t", labs, c) for i, labs, c, _ in ANNOTATIONS],
                               "annotation_id bigint, task_id bigint, text string, labels array<string>, confidence int")
    got = {r.annotation_id: (r.errors, r.valid) for r in ann.validate_annotations(df).collect()}
    for i, _, _, errs in ANNOTATIONS:
        assert got[i] == (errs, not errs)
    flags = {r.annotation_id: r.flags for r in ann.annotation_flags(df).collect()}
    assert flags[1] == [1, 1, 0, 0, 0, 0, 0, 0]
    back = df.select("annotation_id", flags_to_labels(labels_to_flags("labels")).alias("l"))
    assert {r.annotation_id: r.l for r in back.collect()}[4] == ["spam", "clean"]


def test_decisions_and_response_json(spark):
    rows = [(1, {"hate_speech": 0.97, "toxic": 0.93, "spam": 0.11}), (2, {"toxic": 0.9}),
            (3, {"toxic": 0.08, "clean": 0.9}), (4, None), (5, {"toxic": float("nan"), "spam": 0.6})]
    df = spark.createDataFrame(rows, "id bigint, scores map<string,double>")
    d = rq.decide(df).withColumn("response", response_json("verdict", "labels"))
    got = {r.id: (r.verdict, r.labels, r.response) for r in d.collect()}
    assert got[1][0] == "BLOCK" and got[1][1] == {"hate_speech": 0.97, "toxic": 0.93}
    assert got[2][:2] == ("REVIEW", {"toxic": 0.9})
    assert got[3][:2] == ("ALLOW", None) and got[4][:2] == ("REVIEW", None)
    assert got[5][:2] == ("REVIEW", {"spam": 0.6})
    assert json.loads(got[1][2]) == {"verdict": "BLOCK", "labels": {"hate_speech": 0.97, "toxic": 0.93}}
    assert got[1][2].index("hate_speech") < got[1][2].index("toxic")
    assert json.loads(got[3][2]) == {"verdict": "ALLOW", "labels": {}}


def test_merge_is_idempotent(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    u = spark.createDataFrame([(2, "B"), (3, "C")], "k bigint, v string")
    once = rq.merge_by_key(t, u, "k")
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "B"), (3, "C")]
    assert sorted(map(tuple, rq.merge_by_key(once, u, "k").collect())) == sorted(map(tuple, once.collect()))


def _units(spark):
    ys = [("control", 1.0, 1.0), ("control", 2.0, 1.0), ("control", 3.0, 3.0), ("control", 4.0, 3.0),
          ("treatment", 3.0, 1.0), ("treatment", 4.0, 2.0), ("treatment", 5.0, 3.0), ("treatment", 8.0, 4.0)]
    return spark.createDataFrame([("e", a, y, x) for a, y, x in ys], "experiment string, arm string, y double, x double")


def test_welch(spark):
    r = experiments.welch_compare(_units(spark)).first()
    assert (r.diff, r.se, r.t, r.df) == (pytest.approx(2.5), pytest.approx(1.258306, abs=1e-6),
                                         pytest.approx(1.986799, abs=1e-6), pytest.approx(4.900452, abs=1e-6))


def test_cuped(spark):
    r = experiments.cuped_compare(_units(spark)).first()
    assert r.theta == pytest.approx(1.526316, abs=1e-6)
    assert r.diff == pytest.approx(1.736842, abs=1e-6)
    assert r.variance_removed == pytest.approx(0.702590, abs=1e-6)


def test_rank_within_matches_window(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    mine = rank_within(df, ["g"], order, partitions=7)
    ref = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, mine.select("g", "v", "id", "rank").collect()), key=repr) == \
        sorted(map(tuple, ref.select("g", "v", "id", "rank").collect()), key=repr)


def test_approx_distinct_exact_when_small(spark):
    rows = [(g, u) for g in range(5) for u in range(g * 20 + 1) for _ in range(2)]
    df = spark.createDataFrame(rows, "g int, u long")
    got = {r.g: r.users for r in sketches.approx_distinct(df, ["g"], "u").collect()}
    assert got == {g: g * 20 + 1 for g in range(5)}


def _shingles(t):
    w = t.split(" ")
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates_against_brute_force(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(30)]
    base = [" ".join(rnd.choice(vocab) for _ in range(rnd.randint(3, 25))) for _ in range(60)]
    texts = set(base)
    for t in base[:30]:
        texts.add(t + " " + rnd.choice(vocab))
        texts.add(rnd.choice(vocab) + " " + t)
    texts = sorted(texts)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {(r.text_a, r.text_b): r.jaccard for r in similarity.near_duplicate_pairs(df, "text").collect()}
    truth = {}
    for a, b in itertools.combinations(texts, 2):
        sa, sb = _shingles(a), _shingles(b)
        if len(a.split(" ")) >= 3 and len(b.split(" ")) >= 3:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.8:
                truth[(min(a, b), max(a, b))] = j
    assert set(got) <= set(truth)
    assert all(got[p] == pytest.approx(truth[p]) for p in got)
    assert len(got) >= 0.9 * len(truth)


def _brute_cuped(units):
    import statistics as st

    out = {}
    for e in sorted({u[0] for u in units}):
        us = [u for u in units if u[0] == e]
        xs, ys = [u[3] for u in us], [u[2] for u in us]
        vx = st.variance(xs) if len(xs) > 1 else None
        theta = st.covariance(xs, ys) / vx if vx else 0.0
        mx = st.mean(xs)
        adj = [(u[1], u[2] - theta * (u[3] - mx)) for u in us]
        vy = st.variance(ys) if len(ys) > 1 else None
        va = st.variance([a for _, a in adj]) if len(adj) > 1 else None
        removed = 1 - va / vy if vy else None
        arms = {a: [v for arm, v in adj if arm == a] for a in {u[1] for u in us}}
        if "control" not in arms:
            continue
        c = arms["control"]
        for a, vals in arms.items():
            if a == "control":
                continue
            diff = st.mean(vals) - st.mean(c)
            va_ = st.variance(vals) / len(vals) if len(vals) > 1 else None
            vc_ = st.variance(c) / len(c) if len(c) > 1 else None
            se = math.sqrt(va_ + vc_) if va_ is not None and vc_ is not None else None
            out[(e, a)] = (theta, diff, se, removed)
    return out


def test_cuped_against_brute_force(spark):
    rnd = random.Random(11)
    units = [("e1", rnd.choice(["control", "b", "c"]), float(rnd.randint(0, 9)), float(rnd.randint(0, 5)))
             for _ in range(300)]
    units += [("e2", "control", 3.0, 2.0), ("e2", "control", 5.0, 2.0), ("e2", "b", 4.0, 2.0)]  # constant x, one-unit arm
    units += [("e3", "b", 1.0, 1.0), ("e3", "c", 2.0, 3.0)]  # no control arm
    df = spark.createDataFrame(units, "experiment string, arm string, y double, x double")
    got = {(r.experiment, r.arm): r for r in experiments.cuped_compare(df).collect()}
    want = _brute_cuped(units)
    assert set(got) == set(want)
    for k, (theta, diff, se, removed) in want.items():
        r = got[k]
        assert r.theta == pytest.approx(theta, abs=1e-9)
        assert r.diff == pytest.approx(diff, abs=1e-9)
        assert (r.se is None) == (se is None) and (se is None or r.se == pytest.approx(se, abs=1e-9))
        assert (r.variance_removed is None) == (removed is None)
        assert removed is None or r.variance_removed == pytest.approx(removed, abs=1e-9)


def test_nfc_matches_python_unicodedata(spark):
    import unicodedata

    from textmod.functions.text import nfc, normalise_text

    # Made-up strings: decomposed and composed accents, Hangul jamo, a singleton that NFC
    # replaces (Angstrom sign), a compatibility ligature NFC keeps, stacked marks, ASCII, null.
    samples = ["e\u0301", "\u00e9", "\u1100\u1161\u11a8", "\u212b", "\ufb01", "a\u0323\u0307",
               "q\u0307\u0323", "plain text", "  Mixed\tCASE  e\u0301 ", None]
    df = spark.createDataFrame([(t,) for t in samples], "t string")
    rows = df.select("t", nfc("t").alias("n"), normalise_text("t").alias("norm")).collect()
    for r in rows:
        want = unicodedata.normalize("NFC", r.t) if r.t is not None else None
        assert r.n == want
    by_text = {r.t: r.norm for r in rows}
    assert by_text["  Mixed\tCASE  e\u0301 "] == "mixed case \u00e9"
    assert by_text[None] is None


def test_profile_totals_equal_separate_profiles(spark):
    """Made-up texts, some of them in several groups."""
    rows = [(a, b, t, p) for i, (a, b) in enumerate([("x", 1), ("x", 2), ("y", 1), (None, 2)]) for t, p in
            [("one", 1), ("one two", 0), ("", None), (None, 1), (f"only here {i}", 0)]] * 2
    df = spark.createDataFrame(rows, "a string, b int, text string, positive int")
    found = profile_texts(df, ("a", "b"), totals=True).collect()
    figures = profile_texts(df, ("a",)).columns[1:]
    for summed, by in [(0, ("a", "b")), (1, ("a",)), (2, ())]:
        want = profile_texts(df.withColumn("all", F.lit(1)), by or ("all",)).collect()
        got = [r for r in found if r.summed == summed]
        assert sorted(repr([r[c] for c in (*by, *figures)]) for r in got) == sorted(repr([r[c] for c in (*by, *figures)]) for r in want)
