"""Packing: tokens against the ``tokenizers`` library, sequences against their laws and bounds."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from textmod.llm import packing
from textmod.llm.tokens import encoder, vocabulary_path

TEXTS = ["", "a", " a  b", "a\n b \n c  ", "x<|endoftext|> y", "é ü don't 12 3%%% \x00", "word " * 3000, "lang" * 2000, None]


def test_ids_equal_the_tokenizers_library():
    reference = Tokenizer.from_file(vocabulary_path())
    for text in filter(None, TEXTS):
        ids = np.array(reference.encode(text, add_special_tokens=False).ids, dtype="<u4")
        assert encoder(vocabulary_path()).encode(text) == ids.tobytes()


def test_ids_of_a_very_long_run_of_spaces():
    text = "some words" + " " * 2_000_000 + "and <|endoftext|> more"
    ids = Tokenizer.from_file(vocabulary_path()).encode(text, add_special_tokens=False).ids
    assert encoder(vocabulary_path()).encode(text) == np.array(ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("seed", range(5))
def test_fullest_combination_against_all_combinations(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 30) for _ in range(10)]
    sums = {0}
    for x in lengths:
        sums |= {s + x for s in sums}
    chosen = packing.fullest_combination(Counter(lengths), 40)
    assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 40)
    assert all(n <= Counter(lengths)[k] for k, n in chosen.items())


def test_packing_of_documents(spark):
    rng = random.Random(2)
    texts = TEXTS + [" ".join("word" for _ in range(rng.randint(0, 700))) for _ in range(200)] + ["same text"] * 150
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, texts[3], 3)]
    found = packing.pack_table(spark.createDataFrame(rows, "doc_id long, text string, length int")).collect()

    reference = Tokenizer.from_file(vocabulary_path())
    expected = Counter()
    for i, text, _ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids + [2]
        first = (len(ids) - 1) % 1024 + 1
        for piece, start in enumerate([0, *range(first, len(ids), 1024)]):
            part = np.array(ids[start:start + (1024 if piece else first)], dtype="<u4")
            expected[i, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected

    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 1024 + 1


def test_empty_table(spark):
    assert packing.pack_table(spark.createDataFrame([], "doc_id long, text string")).count() == 0
