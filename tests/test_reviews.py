"""Score calibration against a plain version on made-up decisions, and by its laws on the tables."""

import os

import pytest

from textmod.operators import reviews
from textmod.plans import reviews as jobs


def _best_monotone(points):
    """Plain pool-adjacent-violators over (score, removed) pairs: score -> fitted value."""
    blocks = []
    for score in sorted({s for s, _ in points}):
        ys = [y for s, y in points if s == score]
        blocks.append([[score], sum(ys), len(ys)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            scores, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + total, blocks[-1][2] + n]
    return {s: total / n for scores, total, n in blocks for s in scores}


def test_calibration_is_the_best_monotone_fit(spark):
    points = [((i * 37 % 50) / 50, int((i * 29 % 50) + i % 7 * 4 > 30)) for i in range(200)]
    rows = [(s, "remove" if y else "approve") for s, y in points] + [(None, "remove"), (0.5, None)]
    df = spark.createDataFrame(rows, "top_score double, decision string")
    model, expected = reviews.fit_calibration(df), _best_monotone(points)
    got = {r.top_score: r.removal_probability for r in model.transform(df.where("top_score is not null")).collect()}
    assert got == pytest.approx(expected)
    assert reviews.fit_calibration(df.limit(0)) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_calibration_laws(spark, data_root, scale):
    rows = jobs.calibrate_scores(spark, os.path.join(data_root, scale)).collect()
    assert len({r.request_id for r in rows}) == len(rows)
    assert all(r.removal_probability is None for r in rows if r.top_score is None)
    scored = sorted((r.top_score, r.removal_probability) for r in rows if r.top_score is not None)
    values = [p for _, p in scored]
    assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1
