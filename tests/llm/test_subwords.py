"""SentencePiece ids, places and texts against the sentencepiece library."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from textmod.llm import subwords

# Made-up texts with characters that normalisation changes, merges, splits or drops.
TEXTS = ["", " ", "Hello  world ", "été ", "  ＡＢ  c\t㍿é ▁ ", "각 x", "ﬁne print​", "日本\n語\r\n", "\x01a\x7f",
         "½ of ½", "🙂🙂 \U0001f468‍\U0001f469", "a" * 50, "Ǻ", " 　 ", "ｶﾞｷﾞ", "̈́x", "▁", "no▁break"]


def with_rules(**rules) -> bytes:
    """The installed model with another normalisation."""
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    rewritten = sentencepiece_model_pb2.ModelProto.FromString(normaliser.serialized_model_proto())
    with open(subwords.model_path(), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.normalizer_spec.CopyFrom(rewritten.normalizer_spec)
    for name in ("add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"):
        setattr(model.normalizer_spec, name, rules.get(name, False))
    return model.SerializeToString()


def random_texts(n: int) -> list[str]:
    draw = random.Random(5)
    letters = "".join(TEXTS) + "abc  ゙́̈"
    return ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("rules", [{}, {"add_dummy_prefix": True, "escape_whitespaces": True},
                                   {"add_dummy_prefix": True, "escape_whitespaces": True, "remove_extra_whitespaces": True}])
def test_normalises_like_the_library(rules, tmp_path):
    path = tmp_path / "changed.model"
    path.write_bytes(with_rules(**rules))
    own, library = subwords.PieceEncoder(str(path)), sentencepiece.SentencePieceProcessor(model_file=str(path))
    for text in TEXTS + random_texts(2000):
        ids, starts, ends = own.encode(text)
        assert ids.tolist() == library.encode(text), repr(text)
        assert (starts <= ends).all() and (starts[1:] >= starts[:-1]).all() and (not len(ends) or ends[-1] <= len(text.encode()))


def test_pieces_cover_the_bytes_they_came_from(tmp_path):
    path = tmp_path / "changed.model"
    path.write_bytes(with_rules(add_dummy_prefix=True, escape_whitespaces=True))
    text = "Ａ㍿é"
    encoder = subwords.PieceEncoder(str(path))
    ids, starts, ends = encoder.encode(text)
    spans = {(a, b): text.encode()[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())}
    assert set(spans.values()) == {"Ａ", "㍿", "é"}
    assert encoder.decode(ids.tolist()) == "A株式会社é"


def test_tables_give_the_library_ids_and_round_trip(spark):
    # The last text has a long run of spaces and goes alone.
    texts = [*TEXTS, None, *random_texts(300), " " * 100_000 + "end"]
    docs = spark.createDataFrame([(i // 2, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    found = subwords.encode_texts(docs).withColumn("back", subwords.decoded(F.col("ids"))).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=subwords.model_path())
    want = [(i // 2, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in enumerate(texts)]
    assert sorted((r["doc_id"], r["ids"], r["back"]) for r in found) == sorted(want)
    assert subwords.encode_texts(docs.limit(0)).count() == 0


def test_plain_models_cover_the_text_without_gaps():
    text = "Ein  Text,\nmit 日本 🙂 und\tmehr"
    ids, starts, ends = subwords.encoder(subwords.model_path()).encode(text)
    assert starts[0] == 0 and ends[-1] == len(text.encode()) and (starts[1:] == ends[:-1]).all()
