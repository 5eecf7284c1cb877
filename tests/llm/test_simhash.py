"""Near-duplicate groups against a brute-force search over all pairs of fingerprints."""

import random

import pytest
import xxhash

from textmod.llm import simhash


def brute_groups(prints: dict[int, int]) -> dict[int, int]:
    """Smallest reachable id per document, by comparing all pairs."""
    owner = {i: i for i in prints}

    def root(i):
        while owner[i] != i:
            i = owner[i]
        return i

    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                ra, rb = root(a), root(b)
                owner[max(ra, rb)] = min(ra, rb)
    return {i: root(i) for i in ids}


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


TEXTS = ["", None, "one", "One", "two words", "a b c", "A  b\tc\n", "Ünï Öd É x", "x " * 70_000 + "y z",
         "a b c d", "the same words again and the same words again"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint_of(text) == plain_fingerprint(text or "")


@pytest.mark.parametrize("limit", [2, 64])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, limit):
    rng = random.Random(5)
    prints = []
    for _ in range(25):  # families around a centre, and lone values
        centre = rng.getrandbits(64)
        prints += [centre] + [centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)]
    prints = {i: p for i, p in enumerate(dict.fromkeys(prints + [rng.getrandbits(64) for _ in range(50)]))}
    signed = {p - (1 << 64) if p >> 63 else p: i for i, p in prints.items()}
    links = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "f long"), "f", limit).collect()
    assert all(0 < ((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2 for r in links)
    owner = {i: i for i in prints}
    for _ in prints:
        for r in links:
            owner[signed[r.a]] = owner[signed[r.b]] = min(owner[signed[r.a]], owner[signed[r.b]])
    assert owner == brute_groups(prints)


def test_groups_of_odd_rows(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    base = rng.sample(words, 300)
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    for i in range(100, 130):
        copy = list(base)
        copy[rng.randrange(300)] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(200, " ".join(base)), (200, " ".join(base)), (None, " ".join(base))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, f string, component_id int")
    found = simhash.near_duplicates(docs).collect()
    expected = brute_groups({i: plain_fingerprint(t or "") for i, t in rows if i is not None})
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert all(int(r.fingerprint, 16) == plain_fingerprint(dict(rows)[r.doc_id] or "") for r in found)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(expected.values()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.one_per_group(docs).count() == 0
