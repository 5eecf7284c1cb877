"""Comment and post loaders on small hand-made tables (all rows are made up for the tests)."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from textmod.sources.comments import attach_labels, comments_from_frames, load_comments

FLAGS = "toxic int, severe_toxic int, obscene int, threat int, insult int, identity_hate int"


def _comments(spark, train_rows=None, label_rows=None):
    train = spark.createDataFrame(train_rows or [
        ("001", "first line\nsecond \"quoted\", line", 0, 0, 0, 0, 0, 0),
        ("002", "what a clown", 1, 0, 0, 0, 1, 0),
        ("003", "NA", -1, 0, 0, 0, 0, 0)], f"id string, comment_text string, {FLAGS}")
    texts = spark.createDataFrame([("t1", "thanks for the edit"), ("t2", "never scored"), ("t3", "partly scored"),
                                   ("t4", "has no label row")], "id string, comment_text string")
    labels = spark.createDataFrame(label_rows or [
        ("t1", 0, 0, 0, 0, 0, 0), ("t2", -1, 0, 0, 0, 1, 0), ("t3", 1, 0, -1, 0, 1, 0), ("t5", 1, 0, 0, 0, 0, 0)],
        f"id string, {FLAGS}")
    return train, texts, labels


def test_comments_train_kept_test_joined_and_masked(spark):
    df = comments_from_frames(*_comments(spark))
    rows = {(r.split, r.id): r for r in df.collect()}
    assert set(rows) == {("train", "001"), ("train", "002"), ("train", "003"), ("test", "t1"), ("test", "t3")}
    assert rows[("train", "001")].comment_text == "first line\nsecond \"quoted\", line"
    assert rows[("train", "003")].comment_text == "NA" and rows[("train", "003")].toxic is None
    assert rows[("test", "t3")].obscene is None and rows[("test", "t3")].toxic == 1


@pytest.mark.parametrize("bad", [
    [("001", "x", 2, 0, 0, 0, 0, 0)],
    [("001", "x", None, 0, 0, 0, 0, 0)],
    [("001", "x", 0, 0, 0, 0, 0, 0), ("001", "y", 0, 0, 0, 0, 0, 0)],
])
def test_comments_bad_rows_fail_the_job(spark, bad):
    df = comments_from_frames(*_comments(spark, train_rows=bad))
    with pytest.raises(Exception):
        df.count()


@pytest.mark.parametrize("key", ["001", None])
def test_comments_repeated_id_fails_any_use_of_the_rows(spark, key):
    bad = [(key, "x", 0, 0, 0, 0, 0, 0), (key, None, 0, 0, 0, 0, 0, 0), ("002", "y", 0, 0, 0, 0, 0, 0)]
    df = comments_from_frames(*_comments(spark, train_rows=bad))
    for use in (df, df.select("comment_text"), df.where("comment_text = 'y'")):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            use.collect()


def test_comments_id_check_leaves_texts_where_they_are(spark):
    # "t1" is also a test id, which is no repeat.
    df = comments_from_frames(*_comments(spark, train_rows=[("t1", "x", 0, 0, 0, 0, 0, 0)]))
    assert df.where("id = 't1'").count() == 2
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grouped = [line for line in plan if "Aggregate" in line]
    assert grouped and not any("comment_text" in line for line in grouped)


def test_comments_unknown_split_and_missing_folder(spark):
    with pytest.raises(ValueError):
        comments_from_frames(*_comments(spark), split="validation")
    with pytest.raises(FileNotFoundError):
        load_comments(spark, "/nonexistent/folder/for/test")


POSTS = [
    ("p1", [("offensive", 1, ["A"]), ("offensive", 2, ["A", "B"]), ("normal", 3, [])],
     [[0, 0, 1], [0, 1, 1]], ["what", "a", "clown"]),
    ("p2", [("normal", 1, [])], [], ["café", "time"]),
    ("p3", [("hatespeech", 1, ["B"]), ("normal", 2, []), ("offensive", 3, [])], [[1]], ["go", "away"]),
    ("p4", [], [], ["unlisted"]),
]
POST_SCHEMA = ("post_id string, annotators array<struct<label:string,annotator_id:int,target:array<string>>>, "
               "rationales array<array<int>>, post_tokens array<string>")


def _posts(spark, manifest=None):
    posts = spark.createDataFrame(POSTS, POST_SCHEMA)
    m = spark.createDataFrame(manifest or [("train", 10, "p2"), ("train", 20, "p1"), ("train", 35, "p2"),
                                           ("val", 3, "p3")], "split string, pos bigint, post_id string")
    return posts, m


def test_csv_reader_keeps_text_literal(spark):
    from textmod.sources.csv import read_labelled_csv

    d = tempfile.mkdtemp(prefix="textmod-test-")
    with open(os.path.join(d, "train.csv"), "w", encoding="utf-8", newline="") as f:
        f.write('toxic,id,comment_text,severe_toxic,obscene,threat,insult,identity_hate\n'
                '0,007,"a\r\nb ""q"" \\",0,0,0,0,0\n1,008,NA,0,0,0,0,0\n0,009,,0,0,0,0,0\n')
    rows = {r.id: r for r in read_labelled_csv(spark, d).collect()}
    assert rows["007"].comment_text == 'a\r\nb "q" \\' and rows["008"].comment_text == "NA"
    assert rows["009"].comment_text is None and rows["008"].toxic == 1
    with open(os.path.join(d, "bad.csv"), "w", encoding="utf-8") as f:
        f.write("id,comment_text,toxic\n1,x,maybe\n")
    with pytest.raises(Exception):
        read_labelled_csv(spark, os.path.join(d, "bad.csv")).count()


def test_attached_labels_match_null_keys(spark):
    texts = spark.createDataFrame([(1, None, "a"), (None, "x", "b"), (2, "y", "c"), (2, "y", "d")], "id int, part string, text string")
    labels = spark.createDataFrame([(1, None, 0), (None, "x", 1), (2, None, 1), (2, "y", 1)], "id int, part string, toxic int")
    joined = attach_labels(texts, labels)
    assert joined.columns == ["id", "part", "text", "toxic"]
    assert sorted((r.text, r.toxic) for r in joined.collect()) == [("a", 0), ("b", 1), ("c", 1), ("d", 1)]


GOOD_TASK = {"id": 1, "text": "three words here", "annotations": [
    {"id": 5, "annotator_id": 1, "labels": ["toxic"], "confidence": 2, "created_at": "2026-01-01T00:00:00.000Z"}]}
