"""Benchmark passages against a comparison of every document place with every item place."""

import random

from textmod.llm import decontamination


def plain_pairs(docs, items):
    """(doc, item) where at least 11 of 13 aligned words are equal, or all of an item of 5 to 10 words."""
    found = set()
    for d, text in docs:
        a = (text or "").lower().split()
        for i, item in items:
            b = (item or "").lower().split()
            for shift in range(-len(b), len(a)):
                same = [0 <= shift + k < len(a) and a[shift + k] == w for k, w in enumerate(b)]
                if any(sum(same[k:k + 13]) >= 11 for k in range(len(b))) or 5 <= len(b) <= 10 and all(same):
                    found.add((d, i))
                    break
    return found


def test_changed_passages_against_all_places(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_HASHES", 150)  # several blocks
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([4, 5, 8, 10, 11, 12, 13, 20, 30])))) for i in range(30)]
    items += [(100, None), (101, ""), (None, items[3][1])]
    docs = []
    for d in range(150):
        text, passage = rng.choices(words, k=rng.randint(0, 40)), rng.choice(items[:30])[1].split()
        for k in rng.sample(range(len(passage)), min(len(passage), rng.randint(0, 4))):
            passage[k] = "changed"
        start = rng.randint(0, 5)
        docs.append((d, " ".join(text[:20] + passage[start:start + rng.randint(10, 30)] + text[20:])))
    docs += [(200, None), (201, ""), (7, docs[7][1]), (None, docs[8][1])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_pairs(docs, [x for x in items if x[0] is not None])
    found = decontamination.find_contaminated(frame, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 30
    kept = decontamination.remove_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in expected}


def test_empty_tables(spark):
    docs, bench = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "item_id long, text string"))
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert decontamination.find_contaminated(docs, bench).count() == 0
    assert decontamination.remove_contaminated(one, bench).count() == 1
