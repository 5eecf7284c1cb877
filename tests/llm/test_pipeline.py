"""The whole corpus pipeline on a few made-up documents, odd ones among them."""

import random

import corpus_pipeline


def test_pipeline_on_odd_documents(spark, tmp_path):
    rng = random.Random(2)

    def prose(n):
        return " ".join("".join(rng.choices(["ka", "lo", "mi", "ren", "tu", "sa"], k=3)) for _ in range(n))

    question = prose(25)
    docs = [(i, prose(60) + (" grobka grobmi groblo" if i % 4 == 0 else "")) for i in range(200)]
    docs += [(300, None), (301, ""), (302, docs[1][1]), (302, docs[1][1]), (303, f"{prose(20)} {question} {prose(5)}"), (None, "no id at all"),
             (304, "password = abcdefgh1 " + prose(40)), (305, "kalomi " * 50_000)]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in found}
    assert not kept & {302, 303} and {1, 304, 305} <= kept
    assert len(kept & set(range(0, 200, 4))) < 5 and len(kept & {i for i in range(200) if i % 4}) > 140
    fill = {}
    for r in found:
        fill.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in fill.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 1024


def test_pipeline_on_empty_tables(spark, tmp_path):
    for name, schema in [("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")]:
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
