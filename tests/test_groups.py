"""Linked accounts and scores per community against plain versions, on made-up rows."""

import random
from itertools import combinations

import pytest

from textmod.operators import abuse


def _components(links):
    group = {n: n for pair in links for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("m", [1, 2, 3])
@pytest.mark.parametrize("listed", [0, 4, 64])
def test_accounts_with_common_texts_share_a_group(spark, m, listed):
    rng = random.Random(m)
    texts = {u: set(rng.sample(range(40), rng.choice([1, 2, 3, 4, 8]))) for u in range(40)}
    texts |= {u: {100, 101, 102} for u in range(50, 60)}  # the same texts
    members = spark.createDataFrame([(u, str(t)) for u, ts in texts.items() for t in ts], "user_id long, norm_text string")
    want = _components([(a, b) for a, b in combinations(texts, 2) if len(texts[a] & texts[b]) >= m])
    got = {r.user_id: (r.group_id, r.texts) for r in abuse.coordinated_accounts(members, m, listed).collect()}
    assert got == {u: (str(g), len(texts[u])) for u, g in want.items()}


def test_no_members_give_no_groups(spark):
    none = spark.createDataFrame([], "user_id long, norm_text string")
    assert abuse.coordinated_accounts(none).collect() == []


def _auc(positives, negatives):
    wins = [1.0 if p > n else 0.5 if p == n else 0.0 for p in positives for n in negatives]
    return sum(wins) / len(wins) if wins else None
