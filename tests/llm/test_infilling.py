"""Fill-in-the-middle examples against a plain version that works on one text at a time."""

import hashlib
import re

from pyspark.sql import functions as F

from textmod.llm import infilling

# Made-up texts: odd characters, marks inside the text, nothing at all, and a long one.
TEXTS = ["The cat, the hat.", "", None, "a", "é日本x́ \r\n\t", "holds <P> itself", "almost <P", "><S", "\x00\x7f𝒳" * 3, "ab1cd " * 200_000]


def plain_version(doc_id, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_the_plain_version_and_can_be_undone(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "extra") for i in range(120)] + [(None, "no id"), (3, "a")]
    docs = spark.createDataFrame([(*r[:2], "extra") for r in rows], "doc_id long, text string, output string").repartition(3)
    made = infilling.fill_in_middle(docs)
    found = made.withColumn("back", infilling.original_text(F.col("output"), F.col("form"))).collect()
    key = repr
    assert sorted((tuple(r)[:-1] for r in found), key=key) == sorted(((i, *plain_version(i, t)) for i, t, *_ in rows), key=key)
    assert sorted((r["doc_id"], r["back"]) for r in found if r["doc_id"] is not None) == sorted((i, t or "") for i, t, *_ in rows if i is not None)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_shares_seed_and_empty_table(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some words to cut").alias("text"))
    forms = dict(infilling.fill_in_middle(docs, marked_percent=50, suffix_first_percent=50, seed=7).groupBy("form").count().collect())
    assert 1850 < forms["plain"] < 2150 and 900 < forms["spm"] < 1100
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
