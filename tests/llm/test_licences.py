"""Licence scans against a plain search for the phrases."""

import random
import re

from textmod.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_scan(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for label, phrase in licences.PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_against_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["under the mit license", "Under THE\nMIT-License.", "Apache License, Version 2.0", "cc by nc", "CC BY-NC 4.0", "the",
             "under", "cc by", "by nc", "Ünder the mit license", "license", "é", "x_y"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(150)]
    texts += ["", None, "cc", "cc by nc cc by nc", "cc by nc " * 5000, texts[0]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "again"), (None, "cc by nc", "")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string, notice string")).collect()
    key = str
    assert (sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found), key=key)
            == sorted(((i, *plain_scan(t)) for i, t, _ in rows), key=key))
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)


def test_changed_notices(spark):
    notice = dict(reversed(licences.NOTICES))["bsd"].split()
    changed = [*notice[:8], "also", *notice[8:]]
    rows = [(1, " ".join(notice)), (2, "x y " + " ".join(changed)), (3, " ".join(notice[:12])),
            (4, "the GNU General Public License, version 3"), (5, "the GNU General Public License, version 2")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {1: "bsd", 2: "bsd", 3: "", 4: "gpl-3", 5: "gpl-2"}


def test_file_headers_and_licence_texts(spark):
    """Usual headers; and a made-up licence given as a table, found with a few of its words changed."""
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    own = " ".join(f"clause{i} says word{i % 7}" for i in range(60))
    texts = [header.format("General Public", "3"), header.format("General Public", "2"), header.format("Lesser General Public", "2.1"),
             header.format("Affero General Public", "3"), "before " + own.replace("clause30", "changed") + " after", own[:300]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    licences_table = spark.createDataFrame([("house", own), ("house", own), ("none", None), ("short", "two words")], "label string, text string")
    found = {r.doc_id: r.labels for r in licences.scan_licences(docs, licences=licences_table).collect()}
    assert found == {0: "gpl-3", 1: "gpl-2", 2: "lgpl-2.1", 3: "agpl-3", 4: "house", 5: ""}


def test_empty_table(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
