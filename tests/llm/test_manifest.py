"""The manifest and its proofs against a plain tree that keeps every node."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from textmod.llm import manifest
from textmod.session import new_work_dir


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root over ``nodes``, and for each its siblings' digests up to the root."""
    paths, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            start = at - at % 3
            paths[leaf] += "".join(nodes[start:at] + nodes[at + 1:start + 3])
        nodes, places = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [at // 3 for at in places]
    return (nodes or [None])[0], paths


def plain_manifest(rows):
    by_source = {}
    for source, doc_id, leaf in rows:
        by_source.setdefault(source, []).append(((doc_id is not None, doc_id or 0), leaf, doc_id))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf, _ in sorted(by_source[s], key=lambda r: r[:2])]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    return root, sorted((str(doc_id), leaf, trees[s][0], path + above) for s, above in zip(names, upper)
                        for (_, leaf, doc_id), path in zip(sorted(by_source[s], key=lambda r: r[:2]), trees[s][1]))


# Sources of one leaf, exactly one subtree, one leaf more, and several stored levels; ids that repeat or are missing.
SIZES = {"é": 1, None: 2, "b": 27, "c": 28, "web": 800, "": 3, "z": 4}


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "STORED_LEVELS", levels)
    monkeypatch.setattr(manifest, "SUBTREE", 3 ** levels)
    rows = [(s, i * 7 % 1000, digest(f"{s} {i}")) for s, n in SIZES.items() for i in range(n)]
    rows += [("b", None, digest("no id")), ("b", 7, digest("again")), ("b", 7, digest("again"))]
    leaves = spark.createDataFrame([(*r, "x") for r in rows], "source string, doc_id long, leaf string, path_note string").repartition(5)
    folder = new_work_dir(spark, "manifest")
    root, want = plain_manifest(rows)
    assert manifest.build_manifest(leaves, folder) == root
    found = manifest.proofs(spark, folder).withColumn("root", manifest.folded(F.col("leaf"), F.col("path")))
    found = found.withColumn("siblings", manifest.siblings(F.col("path"))).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["siblings"]) for r in found) == want
    assert {r["root"] for r in found} == {root} and {r["path_note"] for r in found} == {"x"}


def test_single_leaf_and_empty_table(spark):
    leaves = spark.createDataFrame([("a", 1, digest("a"))], "source string, doc_id long, leaf string")
    assert manifest.build_manifest(leaves, new_work_dir(spark, "manifest")) == digest("a")
    folder = new_work_dir(spark, "manifest")
    assert manifest.build_manifest(leaves.limit(0), folder) is None
    assert manifest.proofs(spark, folder).count() == 0


def test_row_digest_tells_rows_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, None, "é"), (12, "", "é"), (1, "2", "é")], "a int, b string, c string")
    found = [r[0] for r in rows.select(manifest.row_digest([F.col(c) for c in rows.columns])).collect()]
    assert found == [digest("1:12:é-"), digest("1:1-2:é"), digest("2:120:2:é"), digest("1:11:22:é")]


def test_documents_whose_copy_changed_do_not_pass(spark, tmp_path):
    rows = [(i, "two\nlines" if i % 3 else "one line", "en", "web", 9) for i in range(40)] + [(90, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.document_proofs(spark, str(tmp_path)).withColumn("even", F.crc32(F.col("doc_id").cast("string")) % 2 == 0).collect()
    assert len(found) == 41
    for r in found:
        assert r["verified"] == (not (r["even"] and r["doc_id"] < 90 and r["doc_id"] % 3 > 0))
