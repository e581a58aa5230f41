"""Whitening and hard negatives against plain numpy. All vectors are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from encore.llm import negatives, whitening


def covariance(x, weights):
    x = x - np.average(x, axis=0, weights=weights)
    return (x * weights[:, None]).T @ x / weights.sum()


@pytest.mark.parametrize("weights", ["counts", "one"])
def test_whitened_vectors_are_uncorrelated(spark, weights):
    random = np.random.default_rng(4)
    different = random.integers(-40, 40, (60, 5)) @ random.integers(-2, 3, (5, 5)) + 10**9
    # A third of all rows hold the same vector.
    x = np.concatenate([different, np.repeat(different[:1], 30, axis=0)])
    rows = [(i, [int(v) for v in row], "x") for i, row in enumerate(x)]
    odd = [(100, None, "a"), (101, [], "a"), (102, [1, None, 1, 1, 1], "a"), (103, [1, 2], "a")]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, key string").repartition(4)
    got = {r.vec_id: r for r in whitening.whiten(df, components=3, weights=weights).collect()}
    assert sorted(got) == list(range(90))
    times = np.array([31] + [1] * 59 if weights == "counts" else [1] * 60)
    n, sums = int(times.sum()), (different * times[:, None]).sum(axis=0)
    assert {(r.n, int(r.deviation)) for r in got.values()} == {(n, sum(int(v) ** 2 for v in n * row - sums)) for row in x}
    white = np.array([got[i].whitened for i in range(60)])
    assert np.allclose(covariance(white, times), np.eye(3), atol=1e-9)
    v = covariance(different.astype(float) - 10**9, times)
    shares = np.sort(np.linalg.eigvalsh(v))[::-1][:3] / np.trace(v)
    assert np.allclose(got[0].explained, shares) and got[0].identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    df = spark.createDataFrame([(i, [3, 4]) for i in range(4)], "vec_id long, vector array<long>")
    assert [(r.whitened, int(r.deviation)) for r in whitening.whiten(df).collect()] == [([], 0)] * 4
    assert whitening.whiten(df.limit(0)).count() == 0
    far = spark.createDataFrame([(0, [0]), (1, [6 * 10**9])], "vec_id long, vector array<long>")
    assert {int(r.deviation) for r in whitening.whiten(far).collect()} == {36 * 10**18}


def brute_negatives(rows, anchors, positives, negatives):
    out = Counter()
    for i, label, x in rows:
        if i not in anchors:
            continue
        scored = sorted((-int(x @ y), j, other) for j, other, y in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(n, s) for s, n, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p][:negatives]
            out.update((i, j, rank, n, -p, -s) for rank, (n, s) in enumerate(hard, 1))
    return out


@pytest.mark.parametrize("width", [2, 12, 40])
def test_hard_negatives_equal_a_full_search(spark, width):
    random = np.random.default_rng(width)
    # Few different values, so that many scores are equal.
    rows = [(i, int(random.integers(3)), random.integers(-2, 4, width) / 2) for i in range(240)]
    odd = [(300, None, [1.0] * width), (301, 1, None), (302, 1, []), (303, 1, [float("nan")] * width), (None, 1, [1.0] * width),
           (304, 1, [1.0] * (width - 1)), (305, 2, [None] * width)]
    df = spark.createDataFrame(
        [(i, l, [float(v) for v in x], "x") for i, l, x in rows] + [(*r, "x") for r in odd],
        "vec_id long, label int, embedding array<double>, id string",
    ).repartition(4)
    anchors = df.where("vec_id % 20 = 0")
    got = negatives.mine(df, anchors.unionAll(anchors.limit(2)), positives=4, anchors_at_once=5)
    whole = [(i, l, (x * 256).astype(int)) for i, l, x in rows]
    assert Counter(map(tuple, got.collect())) == brute_negatives(whole, range(0, 240, 20), 4, 3)
    assert negatives.mine(df.limit(0), df).count() == 0 == negatives.mine(df, df.limit(0)).count()


def test_bounds_hold_at_every_level():
    random = np.random.default_rng(8)
    x, y = random.integers(-300, 300, (2, 50, 30)).astype(float)
    for segments in (1, 4, 16, 64):
        a, b = negatives._summaries(x, segments), negatives._summaries(y, segments)
        half = a.shape[1] // 2
        means, spread = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
        assert (np.abs(x @ y.T - means) <= spread + 1e-6).all()
