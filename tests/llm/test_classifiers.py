"""The quality and toxicity classifiers on made-up texts, and on held-out labels of the test tables."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from textmod.llm import quality

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vel", "dor", "ni", "pe"]
ODD_TEXTS = [None, "", "   \n\n", "!!!", "1234", "é" * 3000, "word " * 60_000, "\U00020000 x"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents: every third one has words on the stem 'grob', every fifth one is shouted."""
    rng, docs, labels = random.Random(6), [], []
    for i in range(600):
        text = prose(rng, rng.randint(20, 200))
        if i % 3 == 0:
            text += " " + " ".join("grob" + rng.choice(SYLLABLES) for _ in range(3)) + " " + prose(rng, 20)
        docs.append((i, text.upper() + "!! %%" if i % 5 == 0 else text + "."))
        labels.append((i, int(i % 5 != 0), int(i % 3 == 0)))
    docs += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (1, docs[1][1])]
    labels += [(5000, None, None), (1, 1, 0), (7, 9, 9), (None, 1, 1)]
    return (spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, label double"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("fit,score,column,is_positive", [
    (quality.fit_quality, quality.score_quality, "quality", lambda i: i % 5 != 0),
])
def test_scores_of_made_up_documents(spark, tables, fit, score, column, is_positive):
    docs, labels = tables
    rows = score(docs, fit(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= r[column] <= 1 for r in rows)
    known = [r for r in rows if r.doc_id is not None and r.doc_id < 600]
    assert np.mean([(r[column] >= 0.5) == is_positive(r.doc_id) for r in known]) > 0.97
    nothing_learnt = score(docs, fit(docs, labels.where("false"))).select(column).distinct().collect()
    assert [r[0] for r in nothing_learnt] == [0.5]
    assert score(docs.where("false"), fit(docs.where("false"), labels)).count() == 0


@pytest.mark.parametrize("job,label,recall,specificity", [
    (quality.document_quality, "quality", 0.95, 0.95)])
def test_held_out_labels(spark, data_root, job, label, recall, specificity):
    folder = os.path.join(data_root, "sf0.1")
    rows = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = {r[0]: r[1] for r in rows.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).collect()}
    assert right[1] >= recall and right[0] >= specificity


@pytest.mark.parametrize("texts", [["good words here", "BAD!!!"], ["all the same"] * 8])
def test_quality_of_texts_without_variation(spark, texts):
    """One labelled text of each class, or equal texts in both."""
    ids = [i for i in range(100) if zlib.crc32(str(i).encode()) % 5][:len(texts)]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, n % 2) for n, i in enumerate(ids)], "doc_id long, quality int")
    assert all(0 <= r["quality"] <= 1 for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect())


def test_quality_scores_against_the_density_formula(spark, tables):
    docs, labels = tables
    known = docs.join(labels.where("quality in (0, 1)"), "doc_id").where(~quality.is_held_out(F.col("doc_id")))
    rows = known.dropDuplicates(["doc_id"]).select("text", "quality").collect()
    x, y = np.array([quality.statistics(r[0]) for r in rows]), np.array([r[1] for r in rows])
    z, densities = (x - x.mean(axis=0)) / x.std(axis=0), []
    common = sum(np.cov(z[y == c].T, bias=True) * (y == c).mean() for c in (0, 1))
    for c in (0, 1):
        own = 0.8 * np.cov(z[y == c].T, bias=True) + 0.2 * common
        own = 0.95 * own + (0.05 * np.trace(own) / len(own) + quality.LEAST_VARIANCE) * np.eye(len(own))
        far = z - z[y == c].mean(axis=0)
        densities.append(np.log((y == c).mean()) - 0.5 * np.einsum("ij,jk,ik->i", far, np.linalg.inv(own), far) - 0.5 * np.linalg.slogdet(own)[1])
    want = 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))
    assert np.allclose(quality.fit_quality(docs, labels).score(x), want, atol=0.01)
