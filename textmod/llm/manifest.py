"""A Merkle manifest of a corpus: one digest that stands for all documents, and proofs that a document is
part of it.

Every document is a leaf.  The leaves of a source form a tree, ``FANOUT`` nodes under each parent, and the
sources' roots form another one.  Only every ``STORED_LEVELS``-th level is stored, as subtrees: a row holds the
nodes that have one ancestor at the next stored level.  Whatever lies between is computed again from such a
row when proofs need it and is not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.operators.ranking import rank_within
from textmod.session import new_work_dir, path_exists, stored, write_once
from textmod.tables import read_table

FANOUT = 3
STORED_LEVELS = 6
SUBTREE = FANOUT ** STORED_LEVELS
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(value: Column) -> Column:
    return F.sha2(value, 256)


def row_digest(columns: list[Column]) -> Column:
    """A digest of a row's values, each with its length in front, so that no two rows are written alike."""
    parts = []
    for c in columns:
        value = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(F.concat(*parts))


def _subtrees(nodes: DataFrame, keys: list[str], members: list[str]) -> DataFrame:
    """Nodes numbered from 0 in ``place``, as rows of up to SUBTREE neighbours."""
    return nodes.groupBy(*keys, F.floor(F.col("place") / SUBTREE).alias("subtree")).agg(
        F.array_sort(F.collect_list(F.struct("place", *members))).alias("members"))


def _with_interior(subtrees: DataFrame) -> DataFrame:
    """Adds the levels above the members, ``level_1`` and up.  A whole tree of ``size`` nodes ends at its
    root; levels above that are null."""
    rows = subtrees.withColumn("level_0", F.col("members.node"))
    for k in range(1, STORED_LEVELS + 1):
        below = F.col(f"level_{k - 1}")
        parents = F.transform(F.sequence(F.lit(1), F.size(below), F.lit(FANOUT)),
                              lambda at: digest(F.array_join(F.slice(below, at, FANOUT), "")))
        rows = rows.withColumn(f"level_{k}", F.when((F.size(below) > 1) | (F.col("size") > SUBTREE), parents))
    return rows


def _store_tree(subtrees: DataFrame, folder: str) -> DataFrame:
    """Stores the levels of all trees (``tree, size, subtree, members``) below ``folder``, from the given one up, and
    returns ``tree, node`` with their roots."""
    spark, roots, level = subtrees.sparkSession, None, 0
    while True:
        write_once(subtrees, f"{folder}/level-{level}")
        kept = spark.read.schema(subtrees.schema).parquet(f"{folder}/level-{level}")
        tops = F.coalesce(*[F.get(f"level_{k}", F.lit(0)) for k in range(STORED_LEVELS, -1, -1)])
        nodes = _with_interior(kept).select("tree", "size", F.col("subtree").alias("place"), tops.alias("node"))
        done = nodes.where(F.col("size") <= SUBTREE).select("tree", "node")
        roots = done if roots is None else roots.union(done)
        if kept.where(F.col("size") > SUBTREE).isEmpty():
            return roots
        above = nodes.where(F.col("size") > SUBTREE).withColumn("size", F.ceil(F.col("size") / SUBTREE))
        subtrees, level = _subtrees(above, ["tree", "size"], ["node"]), level + 1


def build_manifest(leaves: DataFrame, folder: str) -> str | None:
    """Stores the manifest of ``leaves`` (``source, doc_id, leaf``) in the new folder ``folder``; returns the root.

    A source's leaves are ordered by ``doc_id``, then by digest, nulls first; sources by name.  Further columns
    are kept with their leaf and come back with its proof; they must have an order.  Without rows there is no root."""
    spark = leaves.sparkSession
    carried = [c for c in leaves.columns if c not in ("source", "leaf")]
    ordered = rank_within(leaves, ["source"], [F.col("doc_id").asc_nulls_first(), F.col("leaf").asc()], out="place", base=0)
    documents = stored(_subtrees(ordered.withColumnRenamed("leaf", "node"), ["source"], ["node", *carried]), "document-subtrees")
    sizes = documents.groupBy("source").agg(F.sum(F.size("members")).alias("size"))
    sources = stored(rank_within(sizes, [], [F.col("source").asc_nulls_first()], out="tree", base=0), "sources")
    named = sources.withColumnRenamed("source", "name")
    subtrees = documents.join(named, documents["source"].eqNullSafe(named["name"])).select("tree", "size", "subtree", "members")
    source_roots = _store_tree(subtrees, f"{folder}/documents").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "node")
    number = F.lit(sources.count()).alias("size")
    top = _store_tree(_subtrees(source_roots.select("*", number), ["tree", "size"], ["node"]), f"{folder}/sources").first()
    root = top["node"] if top else None
    write_once(spark.createDataFrame([(root,)], "root string"), f"{folder}/root")
    return root


def _steps_up(index: Column) -> Column:
    """For the member at ``index`` (from 0) of a subtree: per level, the digests before and after it in its run."""
    steps = []
    for k in range(STORED_LEVELS):
        own = F.floor(index / FANOUT ** k).cast("int")
        at = own % FANOUT
        level = F.col(f"level_{k}")
        steps.append(F.when(F.col(f"level_{k + 1}").isNotNull(), F.struct(
            F.array_join(F.slice(level, own - at + 1, at), "").alias("before"),
            F.array_join(F.slice(level, own + 2, FANOUT - 1 - at), "").alias("after"))))
    return F.array_compact(F.array(*steps))


def _member_paths(spark: SparkSession, folder: str, root_paths: DataFrame) -> DataFrame:
    """Every member of the lowest level with its tree's columns in ``root_paths`` (``tree, path``, others) and the whole ``path``
    up to the top."""
    levels = 1
    while path_exists(spark, f"{folder}/level-{levels}"):
        levels += 1
    extra = [c for c in root_paths.columns if c not in ("tree", "path")]
    higher = None
    for level in reversed(range(levels)):
        subtrees = _with_interior(spark.read.parquet(f"{folder}/level-{level}"))
        paths = subtrees.where(F.col("size") <= SUBTREE).join(root_paths, "tree")
        if higher is not None:
            above = higher.select("tree", F.col("place").alias("subtree"), "path", *extra)
            paths = paths.unionByName(subtrees.where(F.col("size") > SUBTREE).join(above, ["tree", "subtree"]))
        members = F.transform("members", lambda m, i: F.struct(m.alias("member"), F.concat(_steps_up(i), F.col("path")).alias("path")))
        found = paths.select("tree", *extra, F.inline(members)).select("tree", *extra, "member.*", "path")
        higher = stored(found, "proof-steps") if level else found
    return higher


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf of a stored manifest: its columns, ``leaf``, ``subroot`` (its source's root) and ``path``.

    ``path`` has a step for each level up to the root, with the joined digests of the node's siblings ``before`` and
    ``after`` it; ``folded`` turns it into the root."""
    top = spark.createDataFrame([(0, [])], "tree long, path array<struct<before:string,after:string>>")
    sources = _member_paths(spark, f"{folder}/sources", top).select(F.col("place").alias("tree"), F.col("node").alias("subroot"), "path")
    return _member_paths(spark, f"{folder}/documents", stored(sources, "source-proofs")).withColumnRenamed("node", "leaf").drop("tree", "place")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def siblings(path: Column) -> Column:
    """The digests of a path in order, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, and for each document whether a copy of it passes for the original.

    The copies of half the documents, by id, have lost their line breaks."""
    docs = read_table(spark, data_dir, "documents")
    altered = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.col("text").contains("\n")
    copy = [F.replace("text", F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in LEAF_COLUMNS]
    leaves = docs.select("source", "doc_id", row_digest([F.col(c) for c in LEAF_COLUMNS]).alias("leaf"),
                         F.when(altered, row_digest(copy)).alias("copy"))
    folder = new_work_dir(spark, "manifest")
    root = F.lit(build_manifest(stored(leaves, "leaves"), folder)).cast("string")
    found = folded(F.coalesce("copy", "leaf"), F.col("path"))
    return proofs(spark, folder).select("doc_id", "leaf", "subroot", root.alias("root"), digest(siblings(F.col("path"))).alias("proof_sha256"),
                                        found.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
